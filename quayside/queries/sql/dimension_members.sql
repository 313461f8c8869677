-- uses: dim_date dim_product dim_customer dim_plant dim_port dim_carrier dim_transport_mode dim_service_level
SELECT 'dim_date' AS dimension_name, CAST(date_key AS VARCHAR) AS member_key FROM dim_date
UNION ALL SELECT 'dim_product', product_id FROM dim_product
UNION ALL SELECT 'dim_customer', customer FROM dim_customer
UNION ALL SELECT 'dim_plant', plant_code FROM dim_plant
UNION ALL SELECT 'dim_port', port FROM dim_port
UNION ALL SELECT 'dim_carrier', carrier FROM dim_carrier
UNION ALL SELECT 'dim_transport_mode', transport_mode FROM dim_transport_mode
UNION ALL SELECT 'dim_service_level', service_level FROM dim_service_level
