-- uses: enriched_units
SELECT
    CASE
        WHEN cost_date IS NOT NULL THEN 'day'
        WHEN cost_month IS NOT NULL THEN 'month'
        WHEN cost_year IS NOT NULL THEN 'year'
        WHEN building_id IS NOT NULL THEN 'building'
        ELSE 'all'
    END AS grain,
    building_id, cost_year, cost_month, cost_date, sum(cost_units) / 1000 AS total_cost
FROM (
    SELECT building_id, year(reading_date)::INT AS cost_year,
        month(reading_date)::INT AS cost_month,
        reading_date AS cost_date, cost_units
    FROM enriched_units
)
GROUP BY ROLLUP (building_id, cost_year, cost_month, cost_date)
HAVING count(*) > 0
