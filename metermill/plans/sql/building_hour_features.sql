-- uses: enriched_units
SELECT building_id, ts_hour, avg(cents) FILTER (energy = 'electricite') / 100 AS electricity,
    avg(cents) FILTER (energy = 'gaz') / 100 AS gas,
    avg(cents) FILTER (energy = 'eau') / 100 AS water,
    temperature_c, humidity_pct, radiation_wm2, wind_kmh, season, building_type, area_m2, occupants,
    year_built
FROM enriched_units
GROUP BY ALL
