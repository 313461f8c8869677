-- uses: order_option_summary
SELECT row_number() OVER (ORDER BY valid_option_count, order_id) AS position,
       order_id, valid_option_count, minimum_option_cost, maximum_option_cost
FROM order_option_summary QUALIFY position <= 50
