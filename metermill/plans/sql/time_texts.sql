-- Every distinct time text, read by the first pattern that gives a real time.
-- uses: ingest_reading_csv
WITH texts AS (
    SELECT ts AS text FROM meter_readings
    UNION SELECT ts FROM weather_observations
    UNION SELECT ts FROM ingest_reading_csv
), trimmed AS (
    SELECT text, regexp_replace(text, '^[[:space:]]+|[[:space:]]+$', '', 'g') AS bare FROM texts
), shaped AS (
    SELECT text, bare FROM trimmed
    WHERE bare NOT LIKE '%0000%' AND regexp_full_match(
        bare, '(\d{4}-\d{1,2}-\d{1,2}|\d{1,2}/\d{1,2}/\d{4})[ T]\d{1,2}:\d{1,2}(:\d{1,2})?')
), attempts AS (
    SELECT text, text <> bare AS padded,
        try_strptime(bare, '%Y-%m-%d %H:%M:%S') AS iso,
        try_strptime(bare, '%d/%m/%Y %H:%M:%S') AS day_first_seconds,
        try_strptime(bare, '%d/%m/%Y %H:%M') AS day_first,
        try_strptime(bare, '%m/%d/%Y %H:%M:%S') AS month_first_seconds,
        try_strptime(bare, '%m/%d/%Y %H:%M') AS month_first,
        try_strptime(bare, '%Y-%m-%dT%H:%M:%S') AS iso_t
    FROM shaped
)
SELECT text, padded,
    coalesce(iso, day_first_seconds, day_first, month_first_seconds, month_first, iso_t) AS ts,
    coalesce(iso, month_first_seconds, day_first, iso_t) AS ts_as_metered,
    CASE
        WHEN iso IS NOT NULL THEN 'iso'
        WHEN day_first_seconds IS NOT NULL THEN 'day_first_seconds'
        WHEN day_first IS NOT NULL THEN 'day_first'
        WHEN month_first_seconds IS NOT NULL THEN 'month_first_seconds'
        WHEN month_first IS NOT NULL THEN 'month_first'
        WHEN iso_t IS NOT NULL THEN 'iso_t'
    END AS time_format
FROM attempts
