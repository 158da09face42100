-- uses: enriched_units
SELECT building_id, energy, count(*) FILTER (idle) AS off_hours_rows,
    sum(if(idle, cents, 0)) / 100 AS off_hours_consumption,
    sum(if(idle, cost_units, 0)) / 1000 AS off_hours_cost,
    sum(if(idle, cents, 0)) / nullif(sum(cents), 0) AS off_hours_share,
    avg(cents) FILTER (idle) / nullif(avg(cents) FILTER (NOT idle), 0) AS off_to_on_ratio
FROM (
    SELECT *, hour_of_day < 6 OR hour_of_day > 22 OR isodow(reading_date) > 5 AS idle
    FROM enriched_units
)
GROUP BY ALL
