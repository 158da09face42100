-- Gas hours with a temperature, and how far that lies below 18 degrees.
-- uses: enrich_readings
SELECT building_id, reading_date, consumption, greatest(18 - temperature_c, 0) AS degrees
FROM enrich_readings
WHERE energy = 'gaz' AND temperature_c IS NOT NULL
