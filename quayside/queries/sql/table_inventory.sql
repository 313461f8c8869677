-- uses: dimension_members fact_order_shipment fact_warehouse_capacity_usage fact_unassigned_order_diagnostic
-- uses: carrier_cost_summary customer_savings_summary route_cost_summary warehouse_capacity_summary
SELECT * FROM (VALUES
    ('silver', 'order_list', @rows(silver_orders)),
    ('silver', 'freight_rates', @rows(clean_freight_rates)),
    ('silver', 'plant_ports', (SELECT count(*) FROM clean_plant_links WHERE table_name = 'plant_ports')),
    ('silver', 'products_per_plant', (SELECT count(*) FROM clean_plant_links WHERE table_name = 'products_per_plant')),
    ('silver', 'wh_costs', @rows(clean_wh_costs)),
    ('silver', 'wh_capacities', @rows(clean_wh_capacities)),
    ('silver', 'vmi_customers', @rows(vmi_listings)),
    ('silver', 'valid_shipping_options', @rows(valid_shipping_options)),
    ('gold', 'dim_date', @rows(dim_date)),
    ('gold', 'dim_product', @rows(dim_product)),
    ('gold', 'dim_customer', @rows(dim_customer)),
    ('gold', 'dim_plant', @rows(dim_plant)),
    ('gold', 'dim_port', @rows(dim_port)),
    ('gold', 'dim_carrier', @rows(dim_carrier)),
    ('gold', 'dim_transport_mode', @rows(dim_transport_mode)),
    ('gold', 'dim_service_level', @rows(dim_service_level)),
    ('gold', 'fact_order_shipment', @rows(fact_order_shipment)),
    ('gold', 'fact_freight_cost_option', @rows(valid_shipping_options)),
    ('gold', 'fact_warehouse_capacity_usage', @rows(fact_warehouse_capacity_usage)),
    ('optimization', 'fact_optimized_order_assignment', @rows(fact_optimized_order_assignment)),
    ('optimization', 'fact_optimized_capacity_usage', @rows(fact_optimized_capacity_usage)),
    ('optimization', 'fact_unassigned_order_diagnostic', @rows(fact_unassigned_order_diagnostic)),
    ('optimization', 'fact_cost_comparison', 1),
    ('materialized', 'carrier_cost_summary', @rows(carrier_cost_summary)),
    ('materialized', 'customer_savings_summary', @rows(customer_savings_summary)),
    ('materialized', 'route_cost_summary', @rows(route_cost_summary)),
    ('materialized', 'warehouse_capacity_summary', @rows(warehouse_capacity_summary)),
    ('materialized', 'historical_vs_optimized_summary', 1)
) inventory(layer, table_name, row_count)
