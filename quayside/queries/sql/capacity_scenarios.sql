-- uses: picked_options cheapest_historical_option order_queue=scenario_queue
SELECT capacity_percent, count(order_id) AS assigned_orders,
       count(*) FILTER (optimized_option_rank = 1) AS first_choice_orders,
       (SELECT count(DISTINCT order_id) FROM valid_shipping_options) - count(order_id) AS blocked_orders,
       sum(total_logistics_cost) AS optimized_total_cost,
       sum(historical_total_logistics_cost - total_logistics_cost) AS estimated_savings
FROM (SELECT unnest([80, 100, 125, 150, 200]) AS capacity_percent)
LEFT JOIN picked_options USING (capacity_percent) LEFT JOIN cheapest_historical_option USING (order_id)
GROUP BY capacity_percent
