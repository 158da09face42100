-- Enriched rows with their z-score within the building and their rating gap.
-- uses: enriched_units
WITH sums AS (
    SELECT *, count(*) OVER building AS n, sum(cents) OVER building AS total,
        n * sum(cents * cents) OVER building - total * total AS scatter
    FROM enriched_units
    WINDOW building AS (PARTITION BY building_id)
)
SELECT *, total / (100 * n) AS building_mean,
    sqrt(scatter / nullif(n * (n - 1), 0)) / 100 AS building_stddev,
    round((consumption - building_mean) / nullif(building_stddev, 0), 12) AS zscore,
    (per_m2_units - 1000 * rating_value) / 1000 AS rating_gap
FROM sums
