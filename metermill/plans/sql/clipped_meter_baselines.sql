-- uses: hourly_store
WITH RECURSIVE kept AS (
    SELECT 0 AS pass, building_id, energy, consumption FROM hourly_store
    UNION ALL
    SELECT pass + 1, building_id, energy, consumption
    FROM kept
    WHERE pass < 10
    WINDOW meter AS (PARTITION BY building_id, energy)
    QUALIFY abs(consumption - avg(consumption) OVER meter)
        <= 3 * coalesce(stddev_samp(consumption) OVER meter, 0) + 1e-10
), passes AS (
    SELECT building_id, energy, pass, count(*) AS n, avg(consumption) AS mean,
        stddev_samp(consumption) AS stddev
    FROM kept
    GROUP BY ALL
)
SELECT building_id, energy, max(n) AS row_count, min(n) AS kept_rows,
    (count(DISTINCT n) - 1)::INT AS rounds_used, max(mean) FILTER (pass = 10) AS baseline_mean,
    max(stddev) FILTER (pass = 10) AS baseline_stddev
FROM passes
GROUP BY ALL
