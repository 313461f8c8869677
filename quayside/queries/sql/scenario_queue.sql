-- uses: current_orders
SELECT order_id, order_date AS queue, row_number() OVER (PARTITION BY order_date ORDER BY order_id) AS turn,
       unnest([80, 100, 125, 150, 200]) AS capacity_percent
FROM current_orders
