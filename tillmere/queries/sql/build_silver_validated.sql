SELECT * FROM validated_lines
