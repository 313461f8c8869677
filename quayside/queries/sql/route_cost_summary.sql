-- uses: fact_optimized_order_assignment
SELECT optimized_plant_code, optimized_orig_port, dest_port, optimized_carrier, optimized_transport_mode, service_level,
       count(*) AS optimized_order_count, CAST(sum(unit_quant) AS BIGINT) AS total_unit_quantity,
       sum(weight) AS total_weight,
       CAST(trunc(avg(optimized_tpt_day_count)) AS INTEGER) AS average_optimized_tpt_day_count, @cost_totals()
FROM fact_optimized_order_assignment GROUP BY ALL
