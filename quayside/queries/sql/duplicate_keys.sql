-- uses: silver_orders typed_wh_costs typed_wh_capacities
SELECT check_name, key_value, count(*) AS row_count, if(check_name = 'raw_order_id', 'WARNING', 'FATAL') AS severity
FROM (
    SELECT 'raw_order_id' AS check_name, order_id AS key_value FROM typed_orders
    UNION ALL SELECT 'silver_order_id', order_id FROM silver_orders
    UNION ALL SELECT 'wh_costs_plant', plant_code FROM typed_wh_costs
    UNION ALL SELECT 'wh_capacities_plant', plant_code FROM typed_wh_capacities
)
GROUP BY check_name, key_value HAVING count(*) > 1
