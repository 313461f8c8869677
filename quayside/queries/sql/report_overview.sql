-- uses: selected_rank_distribution unassigned_demand_breakdown top_unassigned_products unassigned_port_drilldown
-- uses: plant_pressure_ranking spare_capacity_ranking top_routes_by_savings summary_ranks
SELECT 'selected_rank_distribution' AS report_name, 'all' AS section, CAST(optimized_option_rank AS BIGINT) AS position,
       [CAST(optimized_option_rank AS VARCHAR)] AS subject, optimized_order_count AS order_count,
       optimized_order_percentage AS measure
FROM selected_rank_distribution
UNION ALL
SELECT 'unassigned_demand_breakdown', breakdown, position, [breakdown, constraint_diagnostic_reason, member],
       unassigned_order_count, unassigned_total_weight
FROM unassigned_demand_breakdown
UNION ALL
SELECT 'top_unassigned_products', 'all', position, [constraint_diagnostic_reason, product_id],
       unassigned_order_count, unassigned_total_weight
FROM top_unassigned_products
UNION ALL
SELECT 'unassigned_port_drilldown', 'all', position,
       [constraint_diagnostic_reason, CAST(candidate_plant_count AS VARCHAR), candidate_plants],
       unassigned_order_count, unassigned_total_weight
FROM unassigned_port_drilldown
UNION ALL
SELECT 'plant_pressure_ranking', 'all', position, [CAST(order_date AS VARCHAR), plant_code],
       optimized_order_count, candidate_capacity_pressure_ratio
FROM plant_pressure_ranking
UNION ALL
SELECT 'spare_capacity_ranking', 'all', position, [CAST(order_date AS VARCHAR), plant_code],
       optimized_order_count, remaining_order_capacity
FROM spare_capacity_ranking
UNION ALL
SELECT 'top_routes_by_savings', 'all', position,
       [optimized_plant_code, optimized_orig_port, dest_port, optimized_carrier, optimized_transport_mode, service_level],
       optimized_order_count, estimated_savings
FROM top_routes_by_savings
UNION ALL
SELECT 'rank_summary', summary_name, position, [code, carrier_type, transport_mode], NULL, measure FROM summary_ranks
