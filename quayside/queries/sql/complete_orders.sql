-- uses: silver_orders
SELECT * FROM silver_orders
WHERE order_id IS NOT NULL AND order_date IS NOT NULL AND carrier IS NOT NULL AND service_level IS NOT NULL
  AND customer IS NOT NULL AND product_id IS NOT NULL AND plant_code IS NOT NULL AND dest_port IS NOT NULL
