-- uses: complete_orders
SELECT * FROM complete_orders
QUALIFY row_number() OVER (
    PARTITION BY order_id
    ORDER BY ingestion_timestamp,
             order_date DESC, orig_port DESC NULLS LAST, carrier DESC, tpt_day_count DESC, service_level DESC,
             ship_ahead_day_count DESC, ship_late_day_count DESC, customer DESC, product_id DESC, plant_code DESC,
             dest_port DESC, unit_quant DESC, weight DESC, source_file_path DESC) = 1
