-- uses: town_type_totals
SELECT row_number() OVER (ORDER BY total_consumption DESC, town, building_type, energy, unit)::INT
    AS sort_position, *
FROM town_type_totals
QUALIFY sort_position <= 10
