-- uses: time_texts
WITH labelled AS (
    SELECT 'meter_readings' AS table_name, r.ts AS text, t.time_format AS parsed_as
    FROM meter_readings r LEFT JOIN time_texts t ON t.text = r.ts
    UNION ALL
    SELECT 'weather_observations', o.ts, t.time_format
    FROM weather_observations o LEFT JOIN time_texts t ON t.text = o.ts AND NOT t.padded
)
SELECT table_name, coalesce(parsed_as, if(text IS NULL, 'missing', 'unparsed')) AS time_format,
    count(*) AS row_count, count(DISTINCT text) AS distinct_texts
FROM labelled
GROUP BY ALL
