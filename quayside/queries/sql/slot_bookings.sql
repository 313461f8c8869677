-- uses: picked_options current_orders=first_versions order_queue=arrival_queue
SELECT order_id, o.order_date, ingestion_timestamp,
       CASE WHEN candidate_plant_code IS NOT NULL THEN 'BOOKED'
            WHEN order_id IN (SELECT order_id FROM valid_shipping_options) THEN 'CAPACITY_BLOCKED'
            ELSE 'NO_VALID_OPTIONS_AFTER_NETWORK_CONSTRAINTS' END AS status,
       candidate_plant_code AS booked_plant_code, candidate_carrier AS booked_carrier,
       optimized_option_rank AS booked_option_rank, total_logistics_cost AS booked_total_cost
FROM current_orders o LEFT JOIN picked_options USING (order_id)
