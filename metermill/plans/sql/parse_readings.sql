-- uses: time_texts, number_texts
SELECT r.building_id, r.energy, r.unit, r.ts AS ts_text, r.consumption AS consumption_text,
    t.ts, n.number AS consumption,
    CASE
        WHEN t.ts IS NULL THEN 'bad_timestamp'
        WHEN n.number IS NULL THEN 'non_numeric'
        WHEN n.number < 0 THEN 'negative'
        WHEN n.number > 10000 THEN 'outlier'
    END AS reject_reason
FROM meter_readings r
LEFT JOIN time_texts t ON t.text = r.ts
LEFT JOIN number_texts n ON n.text = r.consumption
