-- uses: parse_readings
WITH numbers AS (
    SELECT energy, consumption,
        replace(consumption::VARCHAR::DECIMAL(32, 20)::VARCHAR, '.', '')::HUGEINT AS scaled
    FROM parse_readings
    WHERE consumption IS NOT NULL
), described AS (
    SELECT energy, count(*) AS n, stddev_samp(consumption) AS stddev, sum(scaled) AS total,
        list(scaled ORDER BY scaled) AS sorted
    FROM numbers
    GROUP BY energy
), rounded AS (
    SELECT *, [
        sign(x) * ((abs(x) + 500000000000000000) // 1000000000000000000) / 100
        FOR x IN [total // n, sorted[1], sorted[n],
            (sorted[(n + 1) // 2] + sorted[n // 2 + 1]) // 2]
    ] AS figures
    FROM described
)
SELECT energy, n AS row_count, figures[1] AS mean_consumption,
    round(stddev::DECIMAL(38, 12), 2)::DOUBLE AS stddev_consumption, figures[2] AS min_consumption,
    figures[3] AS max_consumption, figures[4] AS median_consumption
FROM rounded
