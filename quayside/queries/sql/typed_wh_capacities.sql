SELECT @code(plant_code) AS plant_code, @whole(daily_capacity) AS daily_order_capacity,
       source_file_path, ingestion_timestamp
FROM wh_capacities
