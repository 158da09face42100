-- uses: enrich_readings
SELECT town, count(*) AS row_count, count(*) - count(temperature_c) AS missing_rows,
    round_even(10000 * missing_rows / nullif(row_count, 0), 0) / 100 AS missing_pct
FROM enrich_readings
GROUP BY ROLLUP (town)
