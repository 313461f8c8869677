-- uses: fact_optimized_order_assignment
SELECT optimized_carrier, optimized_carrier_type, optimized_transport_mode, count(*) AS optimized_order_count,
       CAST(sum(unit_quant) AS BIGINT) AS total_unit_quantity, sum(weight) AS total_weight, @cost_totals(),
       avg(optimized_total_cost) AS average_optimized_order_cost
FROM fact_optimized_order_assignment GROUP BY ALL
