-- uses: parsed_observations
SELECT if(town IN ('', 'NA', 'N/A', 'null'), NULL, town) AS town,
    if(ts_text IN ('', 'NA', 'N/A', 'null'), NULL, ts_text) AS ts_text,
    temperature_c, humidity_pct, radiation_wm2, wind_kmh, precipitation_mm
FROM parsed_observations
