-- uses: enriched_units
SELECT reading_date, sum(cents) / 100 AS total_consumption
FROM enriched_units
WHERE recent
GROUP BY ALL
