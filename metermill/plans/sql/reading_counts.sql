SELECT building_id, reading_count,
    row_number() OVER (ORDER BY reading_count DESC, building_id) AS sort_position,
    buildings.* EXCLUDE (building_id)
FROM (SELECT building_id, count(*) AS reading_count FROM meter_readings GROUP BY ALL)
LEFT JOIN buildings USING (building_id)
