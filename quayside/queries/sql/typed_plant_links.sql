SELECT 'plant_ports' AS table_name, @code(plant_code) AS plant_code, @code(port) AS linked_code FROM plant_ports
UNION ALL SELECT 'products_per_plant', @code(plant_code), @code(product_id) FROM products_per_plant
UNION ALL SELECT 'vmi_customers', @code(plant_code), @code(customer) FROM vmi_customers
