-- uses: scored_readings
SELECT building_id, energy, unit, ts_hour, valid_from, consumption, building_mean, building_stddev,
    zscore
FROM scored_readings
WHERE abs(zscore) > 3
