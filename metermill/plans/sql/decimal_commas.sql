-- uses: number_texts
WITH measures AS (
    SELECT 'meter_readings' AS table_name, 'consumption' AS column_name
    UNION ALL
    SELECT 'weather_observations',
        unnest(['temperature_c', 'humidity_pct', 'radiation_wm2', 'wind_kmh', 'precipitation_mm'])
), cells AS (
    SELECT 'consumption' AS column_name, consumption AS text FROM meter_readings
    UNION ALL
    SELECT column_name, text FROM weather_observations UNPIVOT INCLUDE NULLS (
        text FOR column_name IN (temperature_c, humidity_pct, radiation_wm2, wind_kmh,
            precipitation_mm)
    )
)
SELECT table_name, column_name, count(*) FILTER (text LIKE '%,%') AS comma_rows,
    round_even(10000 * comma_rows / nullif(count(cells.column_name), 0), 0) / 100 AS comma_pct,
    count(number) FILTER (text LIKE '%,%') AS readable_rows
FROM measures LEFT JOIN cells USING (column_name) LEFT JOIN number_texts USING (text)
GROUP BY table_name, column_name
