-- uses: current_orders
SELECT carrier, service_level, strftime(order_date, '%Y-%m') AS year_month, count(*) AS order_count,
       count(*) FILTER (ship_late_day_count > 0) AS late_orders,
       count(*) FILTER (ship_ahead_day_count > 0) AS early_orders,
       count(*) FILTER (ship_late_day_count = 0) / count(*) AS on_time_share,
       avg(ship_late_day_count) FILTER (ship_late_day_count > 0) AS average_late_days,
       list(tpt_day_count ORDER BY tpt_day_count)[(95 * count(*) + 99) // 100] AS p95_tpt_day_count
FROM current_orders GROUP BY 1, 2, 3
