-- uses: placements
WITH steps AS (
    SELECT source_file_path, 'bronze' AS step FROM order_list
    UNION ALL SELECT source_file_path, 'silver' FROM silver_orders
    UNION ALL SELECT source_file_path, 'complete' FROM complete_orders
    UNION ALL SELECT source_file_path, 'kept' FROM current_orders
    UNION ALL SELECT source_file_path, 'routable' FROM current_orders SEMI JOIN valid_shipping_options USING (order_id)
    UNION ALL SELECT source_file_path, 'assigned' FROM current_orders SEMI JOIN placements USING (order_id)
)
SELECT source_file_path, bronze AS bronze_rows, bronze - silver AS rejected_rows, silver - complete AS incomplete_rows,
       complete - kept AS superseded_rows, kept - routable AS no_option_rows, routable - assigned AS blocked_rows,
       assigned AS assigned_rows
FROM steps PIVOT (count(*) FOR step IN ('bronze', 'silver', 'complete', 'kept', 'routable', 'assigned'))
