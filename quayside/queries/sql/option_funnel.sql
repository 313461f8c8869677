-- uses: funnel_candidates
SELECT stage_number, stage, count(order_id) AS row_count, count(DISTINCT order_id) AS order_count,
       coalesce(lag(order_count) OVER (ORDER BY stage_number) - order_count, 0) AS orders_lost
FROM (VALUES (1, 'orders'), (2, 'candidate_plants'), (3, 'candidate_ports'), (4, 'rate_bands'),
             (5, 'warehouse_terms'), (6, 'vmi_rules')) stages(stage_number, stage)
LEFT JOIN funnel_candidates USING (stage_number)
GROUP BY stage_number, stage
