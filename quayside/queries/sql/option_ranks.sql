-- uses: ranked_options
SELECT order_id, optimized_option_rank, order_date, COLUMNS('^candidate_'), freight_min_weight_quant,
       freight_max_weight_quant, freight_min_cost, freight_rate, warehouse_daily_order_capacity, total_logistics_cost
FROM ranked_options
