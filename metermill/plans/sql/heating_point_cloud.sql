-- uses: enrich_readings
SELECT floor((temperature_c + 1e-9) * 2)::INT AS temperature_bin,
    floor(consumption / 10)::INT AS consumption_bin, temperature_bin / 2 AS temperature_low,
    consumption_bin * 10::DOUBLE AS consumption_low, count(*) AS row_count
FROM enrich_readings
WHERE energy = 'gaz' AND temperature_c IS NOT NULL
GROUP BY temperature_bin, consumption_bin
