-- uses: carrier_cost_summary warehouse_capacity_summary
SELECT summary_name,
       row_number() OVER (
           PARTITION BY summary_name
           ORDER BY round(measure, 6) DESC NULLS LAST, code, carrier_type NULLS FIRST, transport_mode) AS position,
       code, carrier_type, transport_mode, measure
FROM (
    SELECT 'carrier_cost_summary', optimized_carrier, optimized_carrier_type, optimized_transport_mode,
           estimated_savings
    FROM carrier_cost_summary
    UNION ALL
    SELECT 'warehouse_capacity_summary', plant_code, NULL, NULL, average_candidate_capacity_pressure_ratio
    FROM warehouse_capacity_summary
) entries(summary_name, code, carrier_type, transport_mode, measure)
