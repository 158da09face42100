-- uses: enriched_units
WITH per_building AS (
    SELECT building_id, rating, area_m2 * greatest(
        avg(per_m2) - CASE rating WHEN 'A' THEN 50 WHEN 'B' THEN 90 ELSE 150 END, 0
    ) AS saving
    FROM enriched_units
    WHERE recent
    GROUP BY building_id, rating, area_m2
)
SELECT rating, count(building_id) AS building_count, sum(saving) AS savings
FROM (SELECT unnest(['A', 'B', 'C', 'D', 'E', 'F', 'G']) AS rating)
LEFT JOIN per_building USING (rating)
GROUP BY ALL
