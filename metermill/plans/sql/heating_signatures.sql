-- uses: heating_hours
SELECT building_id, count(*) AS row_count,
    if(max(degrees) - min(degrees) < 0.001, NULL, regr_intercept(consumption, degrees))
        AS base_load,
    if(base_load IS NULL, NULL, regr_slope(consumption, degrees)) AS gas_per_degree,
    if(base_load IS NULL OR min(consumption) = max(consumption), NULL,
        pow(corr(consumption, degrees), 2)) AS r_squared
FROM heating_hours
GROUP BY building_id
