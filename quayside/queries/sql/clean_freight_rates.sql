-- uses: usable_freight_rates
SELECT DISTINCT * FROM usable_freight_rates
