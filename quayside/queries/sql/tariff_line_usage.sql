-- uses: clean_freight_rates picked_options
SELECT r.*, count(order_id) AS order_count, coalesce(sum(weight), 0) AS total_weight,
       coalesce(sum(p.freight_cost), 0) AS freight_cost,
       count(*) FILTER (weight * rate < min_cost) AS minimum_charge_orders,
       coalesce(sum(min_cost - weight * rate) FILTER (weight * rate < min_cost), 0) AS minimum_charge_premium
FROM clean_freight_rates r
LEFT JOIN picked_options p
  ON r.carrier = candidate_carrier AND r.orig_port = candidate_orig_port AND r.dest_port = p.dest_port
 AND r.service_level = p.service_level AND r.mode_dsc = candidate_transport_mode
 AND r.min_weight_quant = freight_min_weight_quant AND r.max_weight_quant = freight_max_weight_quant
 AND r.min_cost = freight_min_cost AND r.rate = freight_rate AND r.tpt_day_count = candidate_tpt_day_count
 AND r.carrier_type IS NOT DISTINCT FROM candidate_carrier_type
GROUP BY ALL
