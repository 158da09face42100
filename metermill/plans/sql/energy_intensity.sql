-- uses: hourly_store
SELECT building_id, energy, unit, reading_date, hour_of_day, consumption, building_type, town,
    area_m2, round(round(consumption * 1000) / area_m2) / 1000 AS intensity
FROM hourly_store JOIN buildings USING (building_id)
WHERE energy IN ('electricite', 'gaz') AND area_m2 <> 0
