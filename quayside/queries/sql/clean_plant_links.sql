-- uses: typed_plant_links
SELECT *, count(*) AS source_row_count
FROM typed_plant_links WHERE plant_code IS NOT NULL AND linked_code IS NOT NULL GROUP BY ALL
