-- uses: fact_optimized_order_assignment
SELECT customer, count(*) AS optimized_order_count, @cost_totals(),
       avg(savings_percentage) AS average_order_savings_percentage
FROM fact_optimized_order_assignment GROUP BY ALL
