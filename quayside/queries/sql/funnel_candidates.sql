-- uses: valid_shipping_options
SELECT 1 AS stage_number, order_id FROM current_orders
UNION ALL SELECT 2, order_id FROM candidate_plants
UNION ALL SELECT 3, order_id FROM candidate_ports
UNION ALL SELECT 4, order_id FROM matched_rate_bands
UNION ALL SELECT 5, order_id FROM priced_routes
UNION ALL SELECT 6, order_id FROM valid_shipping_options
