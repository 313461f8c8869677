-- uses: fact_cost_comparison
SELECT historical_order_count, orders_with_optimized_assignment AS optimized_order_count,
       orders_unassigned_under_constraints AS unassigned_order_count, assignment_coverage_percentage
FROM fact_cost_comparison
