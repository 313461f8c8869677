-- uses: ranked_options order_queue
-- The greedy rule taken literally: one order per queue and step, with a tally of the slots taken at each plant.
WITH RECURSIVE plants AS (
    SELECT plant_code AS candidate_plant_code, row_number() OVER (ORDER BY plant_code) AS plant
    FROM clean_wh_capacities
), visits AS MATERIALIZED (
    SELECT capacity_percent, queue, turn, order_id,
           list({'rank': optimized_option_rank, 'plant': plant,
                 'slots': CAST(warehouse_daily_order_capacity AS BIGINT) * capacity_percent // 100}
                ORDER BY optimized_option_rank) AS wishes
    FROM order_queue LEFT JOIN ranked_options USING (order_id) LEFT JOIN plants USING (candidate_plant_code)
    GROUP BY ALL
), walk AS (
    SELECT DISTINCT capacity_percent, queue, CAST(0 AS BIGINT) AS turn, CAST(NULL AS VARCHAR) AS order_id,
           CAST(NULL AS INTEGER) AS optimized_option_rank, (SELECT list(0) FROM plants) AS taken
    FROM visits
    UNION ALL
    SELECT capacity_percent, queue, turn, order_id, pick.rank,
           list_transform(taken, lambda used, plant: if(plant = pick.plant, used + 1, used))
    FROM (
        SELECT v.*, taken, list_filter(wishes, lambda wish: taken[wish.plant] < wish.slots)[1] AS pick
        FROM walk w
        JOIN visits v ON v.capacity_percent = w.capacity_percent AND v.queue = w.queue AND v.turn = w.turn + 1
    )
)
SELECT capacity_percent, ranked_options.* FROM walk JOIN ranked_options USING (order_id, optimized_option_rank)
