-- uses: current_orders
SELECT * FROM current_orders JOIN (
    SELECT order_id, count(*) AS version_count, min(ingestion_timestamp) AS first_ingestion_timestamp
    FROM complete_orders GROUP BY order_id
) USING (order_id)
