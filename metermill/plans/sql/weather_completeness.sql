-- uses: weather_cells
SELECT stage, column_name, count(*) - 1 AS row_count, row_count - count(present) AS missing_rows,
    round_even(10000 * count(present) / nullif(row_count, 0), 0) / 100 AS complete_pct,
    count(DISTINCT present) AS distinct_values
FROM (SELECT *, if(text IN ('', 'NA', 'N/A', 'null'), NULL, text) AS present FROM weather_cells)
GROUP BY stage, column_name
