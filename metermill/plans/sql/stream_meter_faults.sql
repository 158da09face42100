-- uses: parse_readings
SELECT building_id, energy, count(*) AS row_count,
    count(*) FILTER (reject_reason = 'bad_timestamp') AS bad_timestamp_rows,
    count(*) FILTER (reject_reason = 'non_numeric') AS non_numeric_rows,
    count(*) FILTER (reject_reason = 'negative') AS negative_rows,
    count(*) FILTER (reject_reason = 'outlier') AS outlier_rows,
    count(reject_reason) / count(*) AS fault_share,
    max(ts) FILTER (reject_reason IS NULL) AS last_valid_ts
FROM parse_readings
GROUP BY ALL
