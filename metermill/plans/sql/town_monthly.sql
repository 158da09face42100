-- uses: enriched_units
SELECT town, date_trunc('month', reading_date)::DATE AS month_start,
    sum(cents) / 100 AS total_consumption
FROM enriched_units
GROUP BY ALL
