-- uses: fact_optimized_capacity_usage
SELECT plant_code, count(*) AS active_date_count, CAST(sum(COLUMNS('_order_count$|_unit_quantity$')) AS BIGINT),
       sum(optimized_total_weight) AS optimized_total_weight,
       CAST(trunc(avg(daily_order_capacity)) AS INTEGER) AS average_daily_order_capacity,
       avg(COLUMNS('(.*_ratio)$')) AS 'average_\1',
       CAST(sum(remaining_order_capacity) AS BIGINT) AS total_remaining_order_capacity,
       count(*) FILTER (is_capacity_exceeded) AS capacity_exceeded_day_count
FROM fact_optimized_capacity_usage GROUP BY plant_code
