-- uses: complete_orders
SELECT * REPLACE (row_number() OVER () AS order_id), order_id AS quoted_id FROM complete_orders
