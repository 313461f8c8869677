-- uses: current_orders clean_freight_rates
WITH bands AS (
    SELECT * FROM clean_freight_rates WHERE max_weight_quant >= min_weight_quant
), gaps AS (
    SELECT carrier, orig_port, dest_port, service_level, below.max_weight_quant AS gap_from,
           min(above.min_weight_quant) AS gap_to
    FROM bands below JOIN bands above USING (carrier, orig_port, dest_port, service_level)
    WHERE above.max_weight_quant > below.max_weight_quant
    GROUP BY ALL HAVING gap_to > gap_from
)
SELECT g.*, count(order_id) AS order_count, coalesce(sum(weight), 0) AS total_weight
FROM gaps g
LEFT JOIN current_orders o
  ON o.carrier = g.carrier AND o.orig_port = g.orig_port AND o.dest_port = g.dest_port
 AND o.service_level = g.service_level AND o.weight > g.gap_from AND o.weight < g.gap_to
GROUP BY ALL
