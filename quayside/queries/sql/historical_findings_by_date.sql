-- uses: fact_unassigned_order_diagnostic placements=historical_placements
SELECT order_date, 'plant' AS subject, capacity_diagnostic_status AS finding, count(*) AS finding_count
FROM fact_optimized_capacity_usage GROUP BY ALL
UNION ALL
SELECT order_date, 'order', constraint_diagnostic_reason, count(*) FROM fact_unassigned_order_diagnostic GROUP BY ALL
