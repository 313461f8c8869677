-- uses: valid_shipping_options
SELECT *, CAST(row_number() OVER (
    PARTITION BY order_id
    ORDER BY total_logistics_cost, candidate_tpt_day_count, candidate_plant_code, candidate_carrier,
             candidate_orig_port, candidate_transport_mode, freight_min_weight_quant, freight_max_weight_quant,
             freight_min_cost, freight_rate, candidate_carrier_type NULLS FIRST) AS INTEGER) AS optimized_option_rank
FROM valid_shipping_options
