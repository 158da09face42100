-- uses: parse_readings
SELECT building_id, ts, energy, count(*) AS copies, count(DISTINCT ts_text) AS spellings,
    min(consumption) AS min_consumption, max(consumption) AS max_consumption,
    min(consumption) <> max(consumption) AS conflicting
FROM parse_readings
WHERE reject_reason IS NULL
GROUP BY ALL
HAVING count(*) > 1
