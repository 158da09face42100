-- uses: parse_readings, clean_readings, time_texts
WITH both_ways AS (
    SELECT 'default' AS way, building_id, ts, energy, consumption FROM clean_readings
    UNION ALL
    SELECT 'source', building_id, t.ts_as_metered, energy, min(consumption)
    FROM parse_readings JOIN time_texts t ON t.text = ts_text
    WHERE t.ts_as_metered IS NOT NULL AND consumption BETWEEN 0 AND 10000
    GROUP BY ALL
)
SELECT date_trunc('month', ts)::DATE AS month_start, energy,
    count(*) FILTER (way = 'default') AS default_rows,
    count(*) FILTER (way = 'source') AS source_rows,
    coalesce(fsum(consumption) FILTER (way = 'default'), 0) AS default_total,
    coalesce(fsum(consumption) FILTER (way = 'source'), 0) AS source_total
FROM both_ways
GROUP BY ALL
