-- uses: hourly_store, meter_outages
WITH measured AS (
    SELECT building_id, energy, reading_date::TIMESTAMP + to_hours(hour_of_day) AS ts_hour,
        avg(consumption) AS consumption
    FROM hourly_store
    GROUP BY ALL
), missing AS (
    SELECT *, unnest(generate_series(first_missing_hour, last_missing_hour, INTERVAL 1 HOUR)) AS gap
    FROM meter_outages SEMI JOIN buildings USING (building_id)
    WHERE missing_hours <= 168 AND energy IN ('electricite', 'gaz', 'eau')
), donors AS (
    SELECT building_id, energy, gap, 1 AS choice,
        gap + to_days(unnest([-28, -21, -14, -7, 7, 14, 21, 28])) AS ts_hour
    FROM missing
    UNION ALL
    SELECT building_id, energy, gap, 2, gap + to_days(unnest(range(-6, 7))::INT) FROM missing
    UNION ALL
    SELECT building_id, energy, gap, 3,
        unnest([first_missing_hour - INTERVAL 1 HOUR, last_missing_hour + INTERVAL 1 HOUR])
    FROM missing
)
SELECT *, 'measured' AS basis FROM measured
UNION ALL
SELECT building_id, energy, gap, avg(consumption), ['same_weekday', 'same_hour', 'gap_ends'][choice]
FROM donors JOIN measured USING (building_id, energy, ts_hour)
GROUP BY building_id, energy, gap, choice
QUALIFY choice = min(choice) OVER (PARTITION BY building_id, energy, gap)
