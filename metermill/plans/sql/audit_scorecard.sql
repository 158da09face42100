-- uses: scored_readings
WITH scores AS (
    SELECT building_id, building_name, building_type, town,
        count(*) FILTER (abs(zscore) > 3) AS spike_count,
        sum(per_m2_units) / (1000 * count(per_m2)) AS mean_per_m2,
        sum(cost_units) / (1000 * count(*)) AS mean_cost,
        sum(per_m2_units - 1000 * rating_value) / (1000 * count(per_m2)) AS mean_rating_gap
    FROM scored_readings
    GROUP BY ALL
), flagged AS (
    SELECT *, spike_count > 5 AS many_spikes, coalesce(mean_rating_gap > 50, false) AS large_gap,
        coalesce(mean_per_m2 > quantile_cont(mean_per_m2, 0.9) OVER (), false) AS high_intensity
    FROM scores
)
SELECT *, CASE
    WHEN high_intensity AND many_spikes THEN 'high'
    WHEN high_intensity OR many_spikes OR large_gap THEN 'medium'
    ELSE 'low'
END AS priority
FROM flagged
