-- uses: typed_freight_rates
SELECT * FROM typed_freight_rates WHERE COLUMNS(* EXCLUDE (carrier_type)) IS NOT NULL
