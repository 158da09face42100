-- uses: scaled_readings, hourly_store
WITH described AS (
    SELECT town, energy, unit, date_trunc('month', reading_date)::DATE AS month_start,
        count(DISTINCT building_id) AS building_count, count(*) AS reading_count,
        ((2 * sum(scaled) + sum(hundredth)) // (2 * sum(hundredth))) / 100 AS mean_consumption,
        min((2 * scaled + hundredth) // (2 * hundredth)) / 100 AS min_consumption,
        max((2 * scaled + hundredth) // (2 * hundredth)) / 100 AS max_consumption
    FROM scaled_readings LEFT JOIN buildings USING (building_id)
    GROUP BY ALL
), totals AS (
    SELECT town, energy, unit, date_trunc('month', reading_date)::DATE AS month_start,
        sum(round(consumption * 100)::BIGINT) / 100 AS total_consumption
    FROM hourly_store LEFT JOIN buildings USING (building_id)
    GROUP BY ALL
)
SELECT d.*, total_consumption
FROM described d JOIN totals t ON d.town IS NOT DISTINCT FROM t.town
    AND d.energy = t.energy AND d.unit = t.unit AND d.month_start = t.month_start
