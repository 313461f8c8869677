-- uses: clean_plant_links
SELECT plant_code, linked_code AS customer FROM clean_plant_links WHERE table_name = 'vmi_customers'
