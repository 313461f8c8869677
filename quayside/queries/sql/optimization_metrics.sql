-- uses: assignment_coverage fact_unassigned_order_diagnostic
SELECT * FROM (SELECT CAST(COLUMNS(*) AS DOUBLE) FROM assignment_coverage)
UNPIVOT INCLUDE NULLS (metric_value FOR metric_name IN (COLUMNS(*)))
UNION ALL
SELECT metric, count(order_id)
FROM (VALUES ('capacity_blocked_order_count', 'CAPACITY_BLOCKED'),
             ('no_valid_option_order_count', 'NO_VALID_OPTIONS_AFTER_NETWORK_CONSTRAINTS'),
             ('potential_greedy_issue_order_count', 'POTENTIAL_GREEDY_ISSUE')) metrics(metric, reason)
LEFT JOIN fact_unassigned_order_diagnostic ON constraint_diagnostic_reason = reason
GROUP BY metric
