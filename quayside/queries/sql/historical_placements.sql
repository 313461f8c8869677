-- uses: fact_order_shipment
SELECT order_id, plant_code AS placed_at FROM fact_order_shipment WHERE historical_total_logistics_cost IS NOT NULL
