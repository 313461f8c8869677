-- uses: ranked_options
WITH offers AS (
    SELECT order_id, candidate_carrier AS carrier, bool_or(optimized_option_rank = 1) AS is_first,
           min(total_logistics_cost) AS cost
    FROM ranked_options GROUP BY ALL
), compared AS (
    SELECT *, (SELECT min(cost) FROM offers other WHERE other.order_id = o.order_id AND other.carrier <> o.carrier)
                  AS other_cost
    FROM offers o
)
SELECT carrier, count(*) AS served_orders, count(*) FILTER (is_first) AS first_choice_orders,
       count(*) FILTER (other_cost IS NULL) AS stranded_orders,
       coalesce(sum(other_cost - cost) FILTER (is_first), 0) AS extra_cost
FROM compared GROUP BY carrier
