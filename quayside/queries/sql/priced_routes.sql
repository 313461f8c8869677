-- uses: matched_rate_bands clean_wh_costs clean_wh_capacities vmi_listings
SELECT m.*, cost_per_unit AS warehouse_cost_per_unit, daily_order_capacity AS warehouse_daily_order_capacity,
       m.customer IN (SELECT customer FROM vmi_listings) AS is_vmi_customer,
       candidate_plant_code IN (SELECT plant_code FROM vmi_listings) AS is_candidate_plant_vmi_restricted,
       listed.customer IS NOT NULL AS is_listed,
       candidate_plant_code = m.plant_code AND candidate_orig_port = orig_port AND candidate_carrier = carrier
           AS is_historical_option,
       greatest(freight_min_cost, weight * freight_rate) AS freight_cost,
       unit_quant * cost_per_unit AS warehouse_handling_cost,
       freight_cost + warehouse_handling_cost AS total_logistics_cost
FROM matched_rate_bands m
JOIN clean_wh_costs costs ON costs.plant_code = m.candidate_plant_code
JOIN clean_wh_capacities capacities ON capacities.plant_code = m.candidate_plant_code
LEFT JOIN vmi_listings listed ON listed.plant_code = m.candidate_plant_code AND listed.customer = m.customer
