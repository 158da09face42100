-- uses: parse_readings, clean_readings
WITH limits AS (
    SELECT building_id, energy, avg(consumption) + 3 * stddev_samp(consumption) AS alert_limit
    FROM clean_readings
    GROUP BY ALL
    HAVING count(DISTINCT consumption) > 1
)
SELECT DISTINCT building_id, energy, ts, consumption, alert_limit
FROM parse_readings JOIN limits USING (building_id, energy)
WHERE reject_reason IS NULL AND consumption > alert_limit
