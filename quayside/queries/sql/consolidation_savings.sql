-- uses: clean_freight_rates picked_options
WITH loads AS (
    SELECT order_date, candidate_plant_code AS plant_code, candidate_orig_port AS orig_port, dest_port, service_level,
           count(*) AS order_count, round(sum(weight), 6) AS total_weight, sum(freight_cost) AS separate_freight_cost
    FROM picked_options GROUP BY ALL HAVING count(*) > 1
)
SELECT l.*, carrier AS consolidated_carrier, greatest(min_cost, total_weight * rate) AS consolidated_freight_cost,
       separate_freight_cost - consolidated_freight_cost AS estimated_savings
FROM loads l
LEFT JOIN clean_freight_rates r
  ON r.orig_port = l.orig_port AND r.dest_port = l.dest_port AND r.service_level = l.service_level
 AND total_weight BETWEEN min_weight_quant AND max_weight_quant
QUALIFY row_number() OVER (PARTITION BY order_date, plant_code, l.orig_port, l.dest_port, l.service_level
                           ORDER BY consolidated_freight_cost, carrier) = 1
