-- uses: picked_options
SELECT order_id, candidate_plant_code AS placed_at FROM picked_options
