-- uses: valid_shipping_options
SELECT order_id, count(*) AS valid_option_count, count(DISTINCT candidate_plant_code) AS candidate_plant_count,
       string_agg(DISTINCT candidate_plant_code, ', ' ORDER BY candidate_plant_code) AS candidate_plants,
       min(total_logistics_cost) AS minimum_option_cost, max(total_logistics_cost) AS maximum_option_cost
FROM valid_shipping_options GROUP BY order_id
