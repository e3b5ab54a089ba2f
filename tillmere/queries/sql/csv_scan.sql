SELECT * FROM customer_rows
