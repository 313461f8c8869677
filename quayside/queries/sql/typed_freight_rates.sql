SELECT @code(carrier) AS carrier, @code(orig_port) AS orig_port, @code(dest_port) AS dest_port,
       @number(min_weight_quant) AS min_weight_quant, @number(max_weight_quant) AS max_weight_quant,
       @code(service_level) AS service_level, @number(min_cost) AS min_cost, @number(rate) AS rate,
       @code(mode_dsc) AS mode_dsc, @whole(tpt_day_count) AS tpt_day_count, @code(carrier_type) AS carrier_type
FROM freight_rates
