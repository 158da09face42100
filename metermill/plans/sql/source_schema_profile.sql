WITH layout AS (
    SELECT 'meter_readings' AS table_name, unnest(range(1, 6))::INT AS column_no,
        unnest(['building_id', 'ts', 'energy', 'consumption', 'unit']) AS column_name
    UNION ALL
    SELECT 'weather_observations', unnest(range(1, 8))::INT, unnest([
        'town', 'ts', 'temperature_c', 'humidity_pct', 'radiation_wm2', 'wind_kmh',
        'precipitation_mm'
    ])
), cells AS (
    SELECT 'meter_readings' AS table_name, unnest(range(1, 6))::INT AS column_no,
        unnest([building_id, ts, energy, consumption, unit]) AS text
    FROM meter_readings
    UNION ALL
    SELECT 'weather_observations', unnest(range(1, 8))::INT,
        unnest([town, ts, temperature_c, humidity_pct, radiation_wm2, wind_kmh, precipitation_mm])
    FROM weather_observations
), kinds AS (
    SELECT table_name, column_no, CASE
        WHEN coalesce(text, '') = '' THEN 'missing'
        WHEN regexp_full_match(text, '-?[0-9]+') THEN 'integer'
        WHEN regexp_full_match(text, '-?[0-9]+[.][0-9]+') THEN 'decimal'
        WHEN regexp_full_match(text, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}') THEN 'time'
        ELSE 'other'
    END AS kind
    FROM cells
)
SELECT table_name, column_name, column_no, count(kind) AS row_count,
    count(*) FILTER (kind = 'missing') AS missing_rows,
    count(*) FILTER (kind = 'integer') AS integer_rows,
    count(*) FILTER (kind = 'decimal') AS decimal_rows,
    count(*) FILTER (kind = 'time') AS iso_time_rows,
    count(*) FILTER (kind = 'other') AS other_rows,
    CASE
        WHEN bool_and(nullif(kind, 'missing') = 'integer') THEN 'bigint'
        WHEN bool_and(nullif(kind, 'missing') IN ('integer', 'decimal')) THEN 'double'
        WHEN bool_and(nullif(kind, 'missing') = 'time') THEN 'timestamp'
        ELSE 'string'
    END AS inferred_type
FROM layout LEFT JOIN kinds USING (table_name, column_no)
GROUP BY table_name, column_name, column_no
