-- The known values of the ten correlated variables, one per row.
-- uses: building_hour_features
UNPIVOT (
    SELECT building_id, ts_hour, season,
        COLUMNS(* EXCLUDE (building_id, ts_hour, season, building_type))::DOUBLE
    FROM building_hour_features
) ON COLUMNS(* EXCLUDE (building_id, ts_hour, season)) INTO NAME variable VALUE v
