-- uses: current_orders
-- Who competes with whom and in which turn, and what percentage of its daily capacity a plant offers them.
SELECT order_id, order_date AS queue, row_number() OVER (PARTITION BY order_date ORDER BY order_id) AS turn,
       100 AS capacity_percent
FROM current_orders
