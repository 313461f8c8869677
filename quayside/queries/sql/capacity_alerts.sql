-- uses: fact_warehouse_capacity_usage
SELECT order_date, plant_code, daily_order_capacity, order_count, total_weight,
       -remaining_order_capacity AS excess_orders
FROM fact_warehouse_capacity_usage WHERE is_capacity_exceeded
