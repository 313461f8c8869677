-- uses: candidate_ports clean_freight_rates
SELECT c.*, r.carrier AS candidate_carrier, r.mode_dsc AS candidate_transport_mode,
       r.carrier_type AS candidate_carrier_type, r.tpt_day_count AS candidate_tpt_day_count,
       r.min_weight_quant AS freight_min_weight_quant, r.max_weight_quant AS freight_max_weight_quant,
       r.min_cost AS freight_min_cost, r.rate AS freight_rate
FROM candidate_ports c
JOIN clean_freight_rates r
  ON r.orig_port = c.candidate_orig_port AND r.dest_port = c.dest_port AND r.service_level = c.service_level
 AND c.weight BETWEEN r.min_weight_quant AND r.max_weight_quant
