-- uses: enriched_units
SELECT building_id, building_name, building_type, town, rating,
    sum(per_m2_units - 1000 * rating_value) / (1000 * count(per_m2)) AS mean_rating_gap,
    row_number() OVER (ORDER BY mean_rating_gap DESC, building_id) AS sort_position
FROM enriched_units
GROUP BY building_id, building_name, building_type, town, rating
HAVING mean_rating_gap > 50
