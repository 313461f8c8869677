-- uses: current_orders
SELECT order_id, order_date AS queue,
       row_number() OVER (PARTITION BY order_date ORDER BY ingestion_timestamp, order_id) AS turn,
       100 AS capacity_percent
FROM current_orders
