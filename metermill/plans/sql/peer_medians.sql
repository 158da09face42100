-- uses: energy_intensity
SELECT building_type, count(*) AS row_count,
    list(intensity ORDER BY intensity)[(count(*) + 1) // 2] AS median_intensity
FROM energy_intensity
GROUP BY building_type
