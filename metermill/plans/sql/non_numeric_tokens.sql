SELECT column_name, token, count(*) AS row_count
FROM (
    SELECT 'consumption' AS column_name, consumption AS token FROM meter_readings
    UNION ALL
    SELECT 'temperature_c', temperature_c FROM weather_observations
)
WHERE NOT regexp_full_match(token, '-?[0-9]+[.,]?[0-9]*')
GROUP BY ALL
