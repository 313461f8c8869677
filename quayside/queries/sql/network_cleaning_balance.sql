-- uses: clean_freight_rates clean_plant_links clean_wh_costs clean_wh_capacities
SELECT table_name, bronze_rows, bronze_rows - usable AS quarantined_rows, usable - silver_rows AS duplicate_rows,
       silver_rows
FROM (
    SELECT 'freight_rates' AS table_name, count(*) AS bronze_rows,
           (SELECT count(*) FROM usable_freight_rates) AS usable,
           (SELECT count(*) FROM clean_freight_rates) AS silver_rows
    FROM freight_rates
    UNION ALL
    SELECT name, count(table_name), count(plant_code || linked_code),
           (SELECT count(*) FROM clean_plant_links c WHERE c.table_name = name)
    FROM (VALUES ('plant_ports'), ('products_per_plant'), ('vmi_customers')) names(name)
    LEFT JOIN typed_plant_links ON table_name = name GROUP BY name
    UNION ALL
    SELECT 'wh_costs', count(*), count(plant_code || cost_per_unit), (SELECT count(*) FROM clean_wh_costs)
    FROM typed_wh_costs
    UNION ALL
    SELECT 'wh_capacities', count(*), count(plant_code || daily_order_capacity),
           (SELECT count(*) FROM clean_wh_capacities)
    FROM typed_wh_capacities
)
