SELECT customer_id, order_id, product_id, first_name, last_name, email, country, state, loyalty_tier
FROM order_rows LEFT JOIN customer_rows USING (customer_id)
