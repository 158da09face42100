-- uses: usable_observations
SELECT town, ts_hour, count(*) AS report_count, avg(temperature_c) AS temperature_c,
    avg(humidity_pct) AS humidity_pct, avg(radiation_wm2) AS radiation_wm2,
    avg(wind_kmh) AS wind_kmh, coalesce(sum(precipitation_mm), 0) AS precipitation_mm
FROM usable_observations
GROUP BY ALL
