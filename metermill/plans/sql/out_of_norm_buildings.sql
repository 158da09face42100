-- uses: energy_intensity
WITH norms AS (
    SELECT building_type, energy, list(intensity ORDER BY intensity)[(count(*) + 1) // 2] AS norm
    FROM energy_intensity
    GROUP BY ALL
), meters AS (
    SELECT building_id, energy, norm, count(*) AS n,
        count(*) FILTER (intensity::DECIMAL(18, 3) > 3 * norm::DECIMAL(18, 3)) AS above,
        list(intensity ORDER BY intensity)[(count(*) + 1) // 2] AS own
    FROM energy_intensity JOIN norms USING (building_type, energy)
    GROUP BY ALL
)
SELECT building_id, building_name, building_type, town, sum(n)::BIGINT AS row_count,
    sum(above)::BIGINT AS above_rows,
    max(own) FILTER (energy = 'electricite') AS electricity_intensity,
    max(norm) FILTER (energy = 'electricite') AS electricity_median,
    max(own) FILTER (energy = 'gaz') AS gas_intensity,
    max(norm) FILTER (energy = 'gaz') AS gas_median,
    bool_or(own::DECIMAL(18, 3) > 3 * norm::DECIMAL(18, 3)) AS out_of_norm
FROM meters JOIN buildings USING (building_id)
GROUP BY ALL
