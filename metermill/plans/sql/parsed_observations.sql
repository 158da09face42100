-- Every station report with a typed time and measures.
-- uses: time_texts, number_texts
SELECT o.town, o.ts AS ts_text, t.ts,
    (SELECT number FROM number_texts WHERE text = o.temperature_c) AS temperature_c,
    (SELECT number FROM number_texts WHERE text = o.humidity_pct) AS humidity_pct,
    (SELECT number FROM number_texts WHERE text = o.radiation_wm2) AS radiation_wm2,
    (SELECT number FROM number_texts WHERE text = o.wind_kmh) AS wind_kmh,
    (SELECT number FROM number_texts WHERE text = o.precipitation_mm) AS precipitation_mm
FROM weather_observations o LEFT JOIN time_texts t ON t.text = o.ts AND NOT t.padded
