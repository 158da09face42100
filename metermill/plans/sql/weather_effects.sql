-- uses: feature_values
WITH cells AS (
    SELECT *, unnest(['temperature_c', 'radiation_wm2']) AS weather_variable
    FROM (
        SELECT *, unnest(['electricity', 'gas', 'water']) AS energy_variable
        FROM (SELECT unnest(['Hiver', 'Printemps', 'Ete', 'Automne', 'all']) AS season)
    )
), measured AS (
    SELECT coalesce(a.season, 'all') AS season, a.variable AS energy_variable,
        b.variable AS weather_variable, count(*) AS n,
        if(min(a.v) < max(a.v) AND min(b.v) < max(b.v), corr(a.v, b.v), NULL) AS correlation
    FROM feature_values a JOIN feature_values b USING (building_id, ts_hour)
    WHERE a.season IS NOT NULL AND b.variable IN ('temperature_c', 'radiation_wm2')
    GROUP BY a.variable, b.variable, ROLLUP (a.season)
)
SELECT season, energy_variable, weather_variable, coalesce(n, 0) AS pair_count, correlation
FROM cells LEFT JOIN measured USING (season, energy_variable, weather_variable)
