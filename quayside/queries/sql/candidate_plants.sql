-- uses: current_orders clean_plant_links
SELECT o.*, stock.plant_code AS candidate_plant_code
FROM current_orders o
JOIN clean_plant_links stock ON stock.table_name = 'products_per_plant' AND stock.linked_code = o.product_id
