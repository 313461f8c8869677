SELECT * REPLACE (@code(plant_code) AS plant_code, @number(cost_per_unit) AS cost_per_unit) FROM wh_costs
