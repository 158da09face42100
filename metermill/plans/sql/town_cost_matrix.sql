-- uses: enriched_units
SELECT town, row_number() OVER (ORDER BY sum(cost_units) DESC, town)::INT AS sort_position,
    sum(if(energy = 'electricite', cost_units, 0)) / 1000 AS electricity_cost,
    sum(if(energy = 'gaz', cost_units, 0)) / 1000 AS gas_cost,
    sum(if(energy = 'eau', cost_units, 0)) / 1000 AS water_cost,
    sum(cost_units) / 1000 AS total_cost
FROM enriched_units
WHERE recent
GROUP BY town
QUALIFY sort_position <= 15
