-- uses: fact_warehouse_capacity_usage fact_optimized_capacity_usage
SELECT 'historical' AS source, order_date, plant_code, daily_order_capacity, order_count,
       -remaining_order_capacity AS excess_orders, 'INFO' AS severity
FROM fact_warehouse_capacity_usage WHERE is_capacity_exceeded
UNION ALL
SELECT 'optimized', order_date, plant_code, daily_order_capacity, optimized_order_count, -remaining_order_capacity,
       'FATAL'
FROM fact_optimized_capacity_usage WHERE is_capacity_exceeded
