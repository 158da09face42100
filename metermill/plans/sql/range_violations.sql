-- uses: parse_readings, parsed_observations
SELECT 'meter_readings' AS table_name, energy AS subject, count(consumption) AS numeric_rows,
    count(*) FILTER (consumption < 0) AS below_rows,
    count(*) FILTER (consumption > 15000) AS above_rows
FROM parse_readings
GROUP BY energy
UNION ALL
SELECT 'weather_observations', 'temperature_c', count(temperature_c),
    count(*) FILTER (temperature_c < -40), count(*) FILTER (temperature_c > 50)
FROM parsed_observations
UNION ALL
SELECT 'weather_observations', 'humidity_pct', count(humidity_pct),
    count(*) FILTER (humidity_pct < 0), count(*) FILTER (humidity_pct > 100)
FROM parsed_observations
UNION ALL
SELECT 'weather_observations', 'radiation_wm2', count(radiation_wm2),
    count(*) FILTER (radiation_wm2 < 0), 0
FROM parsed_observations
