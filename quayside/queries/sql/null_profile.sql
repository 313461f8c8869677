-- uses: typed_orders typed_freight_rates typed_plant_links typed_wh_costs typed_wh_capacities
WITH links AS (
    SELECT DISTINCT * FROM typed_plant_links
), filled AS (
    SELECT 'order_list' AS table_name, count(*) AS row_count,
           count(COLUMNS(['order_id', 'order_date', 'carrier', 'service_level', 'customer', 'product_id',
                          'plant_code', 'dest_port', 'unit_quant', 'weight']))
    FROM typed_orders
    UNION ALL BY NAME
    SELECT 'freight_rates' AS table_name, count(*) AS row_count, count(COLUMNS(* EXCLUDE (carrier_type)))
    FROM (SELECT DISTINCT * FROM typed_freight_rates)
    UNION ALL BY NAME
    SELECT 'plant_ports' AS table_name, count(*) AS row_count, count(plant_code) AS plant_code,
           count(linked_code) AS port
    FROM links WHERE table_name = 'plant_ports'
    UNION ALL BY NAME
    SELECT 'products_per_plant' AS table_name, count(*) AS row_count, count(plant_code) AS plant_code,
           count(linked_code) AS product_id
    FROM links WHERE table_name = 'products_per_plant'
    UNION ALL BY NAME
    SELECT 'vmi_customers' AS table_name, count(*) AS row_count, count(plant_code) AS plant_code,
           count(linked_code) AS customer
    FROM links WHERE table_name = 'vmi_customers'
    UNION ALL BY NAME
    SELECT 'wh_costs' AS table_name, count(*) AS row_count, count(COLUMNS(['plant_code', 'cost_per_unit']))
    FROM typed_wh_costs
    UNION ALL BY NAME
    SELECT 'wh_capacities' AS table_name, count(*) AS row_count, count(COLUMNS(['plant_code', 'daily_order_capacity']))
    FROM typed_wh_capacities
)
SELECT table_name, column_name, row_count, row_count - filled_count AS null_count,
       if(table_name = 'order_list', 'WARNING', 'FATAL') AS severity
FROM filled UNPIVOT (filled_count FOR column_name IN (COLUMNS(* EXCLUDE (table_name, row_count))))
