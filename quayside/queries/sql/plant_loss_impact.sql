-- uses: ranked_options
WITH offers AS (
    SELECT order_id, candidate_plant_code AS plant_code,
           min(optimized_option_rank) = min(min(optimized_option_rank)) OVER (PARTITION BY order_id) AS is_first,
           min(total_logistics_cost) AS cost,
           min(min(total_logistics_cost)) OVER (
               PARTITION BY order_id ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE CURRENT ROW
           ) AS other_cost
    FROM ranked_options WHERE warehouse_daily_order_capacity > 0 GROUP BY order_id, candidate_plant_code
)
SELECT plant_code, count(*) AS served_orders, count(*) FILTER (is_first) AS first_choice_orders,
       count(*) FILTER (other_cost IS NULL) AS stranded_orders,
       coalesce(sum(other_cost - cost) FILTER (is_first), 0) AS extra_cost
FROM offers GROUP BY plant_code
