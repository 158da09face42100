-- uses: scaled_readings
SELECT building_id, energy, unit, reading_year, reading_month, town, count(*) AS reading_count,
    ((2 * sum(scaled) + sum(hundredth)) // (2 * sum(hundredth))) / 100 AS mean_consumption,
    min((2 * scaled + hundredth) // (2 * hundredth)) / 100 AS min_consumption,
    max((2 * scaled + hundredth) // (2 * hundredth)) / 100 AS max_consumption
FROM scaled_readings LEFT JOIN buildings USING (building_id)
GROUP BY ALL
