-- uses: enriched_units
SELECT row_number() OVER (ORDER BY mean_per_m2 DESC, building_id)::INT AS sort_position, *
FROM (
    SELECT building_id, building_name || ' (' || town || ')' AS building_label, building_type,
        sum(per_m2_units) / (1000 * count(per_m2)) AS mean_per_m2
    FROM enriched_units
    GROUP BY ALL
)
QUALIFY sort_position <= 10
