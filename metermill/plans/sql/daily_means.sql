-- uses: scaled_readings
SELECT building_id, energy, unit, reading_date,
    ((2 * sum(scaled) + sum(hundredth)) // (2 * sum(hundredth))) / 100 AS mean_consumption
FROM scaled_readings
GROUP BY ALL
