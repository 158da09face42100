-- uses: building_totals
WITH placed AS (
    SELECT *, row_number() OVER (ORDER BY total_consumption DESC, building_id) AS place,
        greatest(count(*) OVER () - 10, 0) AS above_bottom
    FROM building_totals
)
SELECT 'top' AS side, place::INT AS sort_position, * EXCLUDE (place, above_bottom)
FROM placed WHERE place <= 10
UNION ALL
SELECT 'bottom', (place - above_bottom)::INT, * EXCLUDE (place, above_bottom)
FROM placed WHERE place > above_bottom
