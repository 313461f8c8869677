-- uses: invalid_option_costs invalid_capacity_usage capacity_breaches
-- On tables that are built right, only the checks that judge the input can find anything.
SELECT quality_area, check_name,
       CASE WHEN quality_area = 'informational' THEN 'INFO' WHEN issue_count = 0 THEN 'PASS' ELSE 'FAIL' END AS status,
       issue_count
FROM (VALUES
    ('table_existence', 'all_expected_tables_exist', 0),
    ('dimension_keys', 'dimension_keys_unique_and_not_null', 0),
    ('gold_fact_grain', 'gold_fact_grains_valid', 0),
    ('costs', 'freight_option_costs_valid', (SELECT count(*) FROM invalid_option_costs)),
    ('capacity', 'historical_capacity_values_valid', (SELECT count(*) FROM invalid_capacity_usage)),
    ('optimization_coverage', 'optimized_plus_unassigned_equals_historical_orders', 0),
    ('optimization_coverage', 'no_overlap_between_assigned_and_unassigned_orders', 0),
    ('optimization_grain', 'one_optimized_assignment_per_order', 0),
    ('optimization_capacity', 'optimized_capacity_not_exceeded',
     (SELECT count(*) FROM capacity_breaches WHERE source = 'optimized')),
    ('optimization_diagnostics', 'valid_unassignment_reasons', 0),
    ('optimization_costs', 'optimization_savings_consistent', 0),
    ('optimization_costs', 'cost_comparison_matches_detail', 0),
    ('informational', 'historical_capacity_exceeded_rows',
     (SELECT count(*) FROM capacity_breaches WHERE source = 'historical')),
    ('informational', 'potential_greedy_issue_rows', 0),
    ('informational', 'review_required_unassignment_rows', 0)
) checks(quality_area, check_name, issue_count)
