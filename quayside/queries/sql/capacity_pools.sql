-- uses: valid_shipping_options
WITH RECURSIVE claims AS (
    SELECT DISTINCT order_id, candidate_plant_code AS plant_code FROM valid_shipping_options
), links AS MATERIALIZED (
    SELECT DISTINCT a.plant_code, b.plant_code AS neighbour FROM claims a JOIN claims b USING (order_id)
), reach AS (
    SELECT * FROM links
    UNION SELECT reach.plant_code, links.neighbour FROM reach JOIN links ON links.plant_code = reach.neighbour
), members AS (
    SELECT plant_code, min(neighbour) AS pool_id FROM reach GROUP BY ALL
), demand AS (
    SELECT pool_id, count(DISTINCT order_id) AS pool_order_count FROM members JOIN claims USING (plant_code) GROUP BY 1
)
SELECT plant_code, pool_id, count(*) OVER pool AS pool_plant_count, pool_order_count,
       CAST(sum(greatest(daily_order_capacity, 0)) OVER pool AS BIGINT) AS pool_daily_capacity
FROM members JOIN demand USING (pool_id) JOIN clean_wh_capacities USING (plant_code)
WINDOW pool AS (PARTITION BY pool_id)
