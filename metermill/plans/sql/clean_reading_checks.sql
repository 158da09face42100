-- uses: clean_readings
SELECT *, bad_rows = 0 AS passed
FROM (
    SELECT unnest(['time_present', 'consumption_present', 'not_negative', 'not_outlier',
        'unique_key'])
            AS check_name,
        count(*) AS row_count,
        unnest([
            count(*) - count(ts), count(*) - count(consumption), count(*) FILTER (consumption < 0),
            count(*) FILTER (consumption > 10000),
            count(*) - count(DISTINCT (building_id, ts, energy))
        ]) AS bad_rows
    FROM clean_readings
)
