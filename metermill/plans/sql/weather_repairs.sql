-- uses: parsed_observations, usable_observations
WITH cells AS (
    SELECT column_name, v, count(v) OVER (PARTITION BY town, column_name) AS known_in_town
    FROM usable_observations UNPIVOT INCLUDE NULLS (
        v FOR column_name IN (temperature_c, humidity_pct, radiation_wm2, wind_kmh,
            precipitation_mm)
    )
), gaps AS (
    SELECT column_name, count(*) FILTER (v IS NULL AND known_in_town > 0) AS filled,
        count(*) FILTER (known_in_town = 0) AS left_null
    FROM (
        SELECT unnest(['temperature_c', 'humidity_pct', 'radiation_wm2', 'wind_kmh',
            'precipitation_mm'])
            AS column_name
    ) LEFT JOIN cells USING (column_name)
    GROUP BY column_name
)
SELECT 'dropped' AS repair, 'ts' AS column_name, count(*) - count(ts) AS row_count
FROM parsed_observations
UNION ALL
SELECT 'corrected', unnest(['temperature_c', 'humidity_pct', 'radiation_wm2']), unnest([
    count(*) FILTER (temperature_c NOT BETWEEN -40 AND 50),
    count(*) FILTER (humidity_pct NOT BETWEEN 0 AND 100), count(*) FILTER (radiation_wm2 < 0)
])
FROM parsed_observations
WHERE ts IS NOT NULL
UNION ALL
SELECT unnest(['filled', 'left_null']), column_name, unnest([filled, left_null]) FROM gaps
