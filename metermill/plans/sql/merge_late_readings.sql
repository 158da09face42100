-- uses: clean_readings, hourly_store, ingest_reading_csv, time_texts, number_texts
WITH together AS (
    SELECT building_id, ts, energy, consumption, unit FROM clean_readings
    UNION ALL
    SELECT building_id, t.ts, energy, n.number, unit
    FROM ingest_reading_csv late
    JOIN time_texts t ON t.text = late.ts
    JOIN number_texts n ON n.text = late.consumption
    WHERE line_status = 'ok' AND t.ts IS NOT NULL AND n.number BETWEEN 0 AND 10000
), preferred AS (
    SELECT *, replace(consumption::VARCHAR::DECIMAL(26, 20)::VARCHAR, '.', '')::HUGEINT AS scaled,
        1000000000000000000::HUGEINT AS hundredth
    FROM together
    QUALIFY row_number() OVER (PARTITION BY building_id, ts, energy ORDER BY consumption, unit) = 1
), merged AS (
    SELECT building_id, energy, unit, ts::DATE AS reading_date, hour(ts)::INT AS hour_of_day,
        ((2 * sum(scaled) + sum(hundredth)) // (2 * sum(hundredth))) / 100 AS new_consumption
    FROM preferred
    GROUP BY ALL
)
SELECT building_id, energy, unit, reading_date, hour_of_day,
    CASE
        WHEN consumption IS NULL THEN 'inserted'
        WHEN new_consumption IS NULL THEN 'deleted'
        ELSE 'updated'
    END AS change_type,
    consumption AS old_consumption, new_consumption
FROM hourly_store FULL JOIN merged USING (building_id, energy, unit, reading_date, hour_of_day)
WHERE consumption IS DISTINCT FROM new_consumption
