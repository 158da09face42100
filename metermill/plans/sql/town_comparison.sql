-- uses: enriched_units
SELECT town, count(DISTINCT building_id) AS building_count, sum(cost_units) / 1000 AS total_cost,
    sum(per_m2_units) / (1000 * count(per_m2)) AS mean_per_m2,
    rank() OVER (ORDER BY total_cost DESC) AS cost_rank,
    if(mean_per_m2 IS NULL, NULL, rank() OVER (ORDER BY mean_per_m2 DESC)) AS intensity_rank
FROM enriched_units
GROUP BY town
