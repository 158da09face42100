-- uses: enriched_units
SELECT building_id, energy, unit, ts_hour, valid_from, consumption,
    avg(cents) OVER meter / 100 AS meter_mean, stddev_samp(cents) OVER meter / 100 AS meter_stddev,
    round((consumption - meter_mean) / nullif(meter_stddev, 0), 12) AS zscore
FROM enriched_units
WINDOW meter AS (PARTITION BY building_id, energy)
QUALIFY abs(zscore) > 3
