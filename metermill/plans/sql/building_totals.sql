-- uses: enriched_units
SELECT building_id, building_name, building_type, town, sum(cents) / 100 AS total_consumption
FROM enriched_units
GROUP BY ALL
