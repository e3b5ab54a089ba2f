SELECT * FROM lifetime_values
