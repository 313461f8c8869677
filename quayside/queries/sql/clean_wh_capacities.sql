-- uses: typed_wh_capacities
SELECT * FROM typed_wh_capacities WHERE plant_code IS NOT NULL AND daily_order_capacity IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY plant_code ORDER BY ingestion_timestamp DESC, daily_order_capacity DESC, source_file_path DESC) = 1
