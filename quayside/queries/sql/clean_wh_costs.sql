-- uses: typed_wh_costs
SELECT * FROM typed_wh_costs WHERE plant_code IS NOT NULL AND cost_per_unit IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY plant_code ORDER BY ingestion_timestamp DESC, cost_per_unit DESC, source_file_path DESC) = 1
