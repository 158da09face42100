-- uses: hourly_store, weather_cells
WITH checks AS (
    SELECT 'complete' AS check_name, 'clean_weather' AS dataset, column_name,
        count(*) - 1 AS row_count, count(*) FILTER (coalesce(text, '') = '') - 1 AS bad_rows
    FROM weather_cells
    WHERE stage = 'clean'
    GROUP BY column_name
    UNION ALL
    SELECT 'complete', 'hourly_store',
        unnest(['building_id', 'energy', 'unit', 'reading_date', 'hour_of_day', 'consumption']),
        count(*), count(*) - unnest([
            count(nullif(building_id, '')), count(nullif(energy, '')), count(nullif(unit, '')),
            count(reading_date), count(hour_of_day), count(consumption)
        ])
    FROM hourly_store
    UNION ALL
    SELECT 'known_building', 'hourly_store', 'building_id', count(*), count(*) - count(town)
    FROM hourly_store LEFT JOIN buildings USING (building_id)
)
SELECT *, bad_rows = 0 AS passed FROM checks
