-- uses: valid_shipping_options
SELECT order_id, freight_cost AS historical_freight_cost,
       warehouse_handling_cost AS historical_warehouse_handling_cost,
       total_logistics_cost AS historical_total_logistics_cost
FROM valid_shipping_options WHERE is_historical_option
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY total_logistics_cost, freight_cost) = 1
