-- uses: energy_intensity, peer_medians
SELECT building_id, energy, unit, reading_date, hour_of_day, building_type, town, consumption,
    intensity, median_intensity
FROM energy_intensity JOIN peer_medians USING (building_type)
WHERE intensity::DECIMAL(18, 3) > 3 * median_intensity::DECIMAL(18, 3)
