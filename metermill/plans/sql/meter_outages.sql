-- uses: hourly_store
WITH hours AS (
    SELECT DISTINCT building_id, energy, reading_date::TIMESTAMP + to_hours(hour_of_day) AS ts_hour
    FROM hourly_store
)
SELECT building_id, energy,
    lag(ts_hour) OVER (PARTITION BY building_id, energy ORDER BY ts_hour) + INTERVAL 1 HOUR
        AS first_missing_hour,
    ts_hour - INTERVAL 1 HOUR AS last_missing_hour,
    date_diff('hour', first_missing_hour, ts_hour) AS missing_hours
FROM hours
QUALIFY missing_hours > 0
