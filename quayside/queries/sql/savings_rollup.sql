-- uses: fact_optimized_order_assignment
SELECT coalesce(month, 'all') AS year_month, coalesce(service, 'all') AS service_level,
       coalesce(mode, 'all') AS optimized_transport_mode, count(*) AS orders_compared,
       count(DISTINCT customer) AS customer_count, @cost_totals(),
       avg(CAST(optimized_tpt_day_count AS BIGINT) - historical_tpt_day_count) AS average_tpt_change
FROM (
    SELECT *, strftime(order_date, '%Y-%m') AS month, service_level AS service, optimized_transport_mode AS mode
    FROM fact_optimized_order_assignment WHERE historical_total_cost IS NOT NULL
)
GROUP BY CUBE (month, service, mode) HAVING count(*) > 0
