-- uses: parse_readings, clean_readings, hourly_store
SELECT count(*) AS input_rows,
    count(*) FILTER (reject_reason = 'bad_timestamp') AS bad_timestamp_rows,
    count(*) FILTER (reject_reason = 'non_numeric') AS non_numeric_rows,
    count(*) FILTER (reject_reason = 'negative') AS negative_rows,
    count(*) FILTER (reject_reason = 'outlier') AS outlier_rows,
    count(*) - count(reject_reason) - (SELECT count(*) FROM clean_readings) AS duplicate_rows,
    count(*) - (SELECT count(*) FROM clean_readings) AS removed_rows,
    (SELECT count(*) FROM clean_readings) AS clean_rows,
    (SELECT count(*) FROM hourly_store) AS hourly_rows
FROM parse_readings
