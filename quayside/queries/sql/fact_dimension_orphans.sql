-- uses: fact_order_shipment dimension_members
WITH fact_values AS (
    SELECT * FROM (SELECT CAST(COLUMNS(*) AS VARCHAR) FROM fact_order_shipment)
    UNPIVOT INCLUDE NULLS (value FOR fact_column IN (COLUMNS(* EXCLUDE (order_id))))
)
SELECT fact_column, keys.dimension_name, count(order_id) FILTER (value IS NULL) AS null_rows,
       count(value) FILTER (member_key IS NULL) AS orphan_rows,
       count(DISTINCT value) FILTER (member_key IS NULL) AS orphan_keys,
       min(value) FILTER (member_key IS NULL) AS first_orphan_key
FROM (
    VALUES ('date_key', 'dim_date'), ('customer', 'dim_customer'), ('product_id', 'dim_product'),
           ('plant_code', 'dim_plant'), ('orig_port', 'dim_port'), ('dest_port', 'dim_port'),
           ('carrier', 'dim_carrier'), ('service_level', 'dim_service_level')
) keys(fact_column, dimension_name)
LEFT JOIN fact_values USING (fact_column)
LEFT JOIN dimension_members m ON m.dimension_name = keys.dimension_name AND m.member_key = value
GROUP BY ALL
