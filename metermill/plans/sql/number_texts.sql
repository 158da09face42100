-- Every distinct measure text that reads as a finite number, with that number.
-- uses: ingest_reading_csv
WITH texts AS (
    SELECT consumption AS text FROM meter_readings
    UNION
    SELECT consumption FROM ingest_reading_csv
    UNION
    SELECT unnest([temperature_c, humidity_pct, radiation_wm2, wind_kmh, precipitation_mm])
    FROM weather_observations
), pointed AS (
    SELECT text,
        replace(regexp_replace(text, '^[[:space:]]+|[[:space:]]+$', '', 'g'), ',', '.') AS bare
    FROM texts
)
SELECT text, try_cast(bare AS DOUBLE) AS number
FROM pointed
WHERE regexp_full_match(bare, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
    AND isfinite(try_cast(bare AS DOUBLE))
