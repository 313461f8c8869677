-- uses: order_option_summary
WITH barred AS (
    SELECT order_id, candidate_plant_code AS plant_code, min(total_logistics_cost) AS cost
    FROM priced_routes WHERE is_candidate_plant_vmi_restricted AND NOT is_listed GROUP BY ALL
)
SELECT plant_code, count(order_id) AS barred_orders,
       count(order_id) FILTER (minimum_option_cost IS NULL) AS stranded_orders,
       count(*) FILTER (cost < minimum_option_cost) AS cheaper_orders,
       coalesce(sum(minimum_option_cost - cost) FILTER (cost < minimum_option_cost), 0) AS forgone_savings
FROM (SELECT DISTINCT plant_code FROM vmi_listings)
LEFT JOIN barred USING (plant_code) LEFT JOIN order_option_summary USING (order_id)
GROUP BY plant_code
