SELECT trim(order_id, ' ') AS order_id, @date(order_date) AS order_date, @code(orig_port) AS orig_port,
       @code(carrier) AS carrier, @whole(tpt_day_count) AS tpt_day_count, @code(service_level) AS service_level,
       @whole(ship_ahead_day_count) AS ship_ahead_day_count, @whole(ship_late_day_count) AS ship_late_day_count,
       @code(customer) AS customer, @code(product_id) AS product_id, @code(plant_code) AS plant_code,
       @code(dest_port) AS dest_port, @whole(unit_quant) AS unit_quant, @number(weight) AS weight,
       source_file_path, ingestion_timestamp
FROM order_list
