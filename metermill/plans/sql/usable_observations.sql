-- The reports that have a time, with the physical bounds applied.
-- uses: parsed_observations
SELECT town, ts, date_trunc('hour', ts) AS ts_hour,
    if(temperature_c BETWEEN -40 AND 50, temperature_c, NULL) AS temperature_c,
    CASE WHEN humidity_pct < 0 THEN 0 WHEN humidity_pct > 100 THEN 100 ELSE humidity_pct END
        AS humidity_pct,
    if(radiation_wm2 < 0, 0, radiation_wm2) AS radiation_wm2, wind_kmh, precipitation_mm
FROM parsed_observations
WHERE ts IS NOT NULL
