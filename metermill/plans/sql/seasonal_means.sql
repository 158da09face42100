-- uses: enriched_units
SELECT season, count(*) AS row_count, round_even(sum(cents) / count(*), 0) / 100 AS mean_consumption
FROM enriched_units
WHERE season IS NOT NULL
GROUP BY ALL
