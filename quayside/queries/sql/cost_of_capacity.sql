-- uses: picked_options
SELECT wanted.candidate_plant_code AS plant_code, count(*) AS first_choice_orders,
       count(*) FILTER (got.candidate_plant_code = wanted.candidate_plant_code) AS kept_orders,
       count(*) FILTER (got.candidate_plant_code <> wanted.candidate_plant_code) AS displaced_orders,
       count(*) FILTER (got.order_id IS NULL) AS blocked_orders,
       coalesce(sum(got.total_logistics_cost - wanted.total_logistics_cost), 0) AS extra_cost,
       count(DISTINCT wanted.order_date) FILTER (got.candidate_plant_code IS DISTINCT FROM wanted.candidate_plant_code)
           AS constrained_days
FROM ranked_options wanted LEFT JOIN picked_options got USING (order_id)
WHERE wanted.optimized_option_rank = 1 GROUP BY 1
