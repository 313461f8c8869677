-- uses: fact_optimized_order_assignment
SELECT o.plant_code AS historical_plant_code, optimized_plant_code, count(*) AS order_count,
       sum(o.weight) AS total_weight, count(*) FILTER (optimized_carrier <> carrier) AS carrier_changes,
       sum(estimated_savings) AS estimated_savings,
       count(*) / sum(count(*)) OVER (PARTITION BY o.plant_code) AS share_of_plant
FROM current_orders o LEFT JOIN fact_optimized_order_assignment USING (order_id)
GROUP BY o.plant_code, optimized_plant_code
