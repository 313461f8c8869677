-- uses: priced_routes
SELECT order_id, order_date, customer, product_id, dest_port, unit_quant, weight, service_level,
       ship_ahead_day_count, ship_late_day_count, plant_code AS historical_plant_code,
       orig_port AS historical_orig_port, carrier AS historical_carrier, tpt_day_count AS historical_tpt_day_count,
       COLUMNS('^candidate_'), freight_min_weight_quant, freight_max_weight_quant, freight_min_cost, freight_rate,
       warehouse_cost_per_unit, warehouse_daily_order_capacity, is_vmi_customer, is_candidate_plant_vmi_restricted,
       is_historical_option, freight_cost, warehouse_handling_cost, total_logistics_cost
FROM priced_routes WHERE is_listed OR NOT is_candidate_plant_vmi_restricted
