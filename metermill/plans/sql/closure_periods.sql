-- uses: scored_readings
WITH low_hours AS (
    SELECT building_id, ts_hour, min(zscore) AS zscore,
        ts_hour - to_hours(row_number() OVER (PARTITION BY building_id ORDER BY ts_hour)) AS run
    FROM scored_readings
    WHERE zscore < -2
    GROUP BY building_id, ts_hour
)
SELECT building_id, min(ts_hour) AS first_hour, max(ts_hour) AS last_hour, count(*) AS hour_count,
    min(zscore) AS min_zscore
FROM low_hours
GROUP BY building_id, run
