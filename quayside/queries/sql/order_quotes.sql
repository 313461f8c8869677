-- uses: ranked_options order_option_summary current_orders=quote_requests
SELECT quoted_id AS order_id, o.order_date, ingestion_timestamp, coalesce(valid_option_count, 0) AS valid_option_count,
       candidate_plant_code, candidate_orig_port, candidate_carrier, candidate_transport_mode, candidate_tpt_day_count,
       total_logistics_cost
FROM current_orders o
LEFT JOIN order_option_summary USING (order_id)
LEFT JOIN (SELECT * FROM ranked_options WHERE optimized_option_rank = 1) USING (order_id)
