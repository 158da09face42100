-- Every value of the raw and the clean weather as text, and a row of padding for each column.
-- uses: clean_weather
WITH stages AS (
    SELECT 'raw' AS stage, ['town', 'ts', 'temperature_c', 'humidity_pct', 'radiation_wm2',
        'wind_kmh', 'precipitation_mm'] AS column_names
    UNION ALL
    SELECT 'clean', ['town', 'ts_hour', 'temperature_c', 'humidity_pct', 'radiation_wm2',
        'wind_kmh', 'precipitation_mm', 'obs_date', 'obs_month', 'season', 'day_of_week']
), records AS (
    SELECT 'raw' AS stage,
        [town, ts, temperature_c, humidity_pct, radiation_wm2, wind_kmh, precipitation_mm] AS texts
    FROM weather_observations
    UNION ALL
    SELECT 'clean', [town, ts_hour::VARCHAR] || [
        (round(v, 6) + 0.0)::VARCHAR
        FOR v IN [temperature_c, humidity_pct, radiation_wm2, wind_kmh, precipitation_mm]
    ] || [obs_date::VARCHAR, obs_month::VARCHAR, season, day_of_week::VARCHAR]
    FROM clean_weather
    UNION ALL
    SELECT stage, NULL FROM stages
)
SELECT stage, texts IS NULL AS padding, unnest(column_names) AS column_name, unnest(texts) AS text
FROM stages JOIN records USING (stage)
