"""Table schemas. Raw timestamps and measurements remain strings until an operator parses them."""

METER_READINGS_SCHEMA = (
    "building_id string, ts string, energy string, consumption string, unit string"
)

WEATHER_OBSERVATIONS_SCHEMA = """
    town string, ts string, temperature_c string, humidity_pct string, radiation_wm2 string,
    wind_kmh string, precipitation_mm string
"""

BUILDINGS_SCHEMA = """
    building_id string, building_name string, building_type string, town string, area_m2 int,
    year_built int, rating string, occupants int
"""

TARIFFS_SCHEMA = "valid_from date, valid_to date, energy string, unit_price double"

DELIVERED_LINES_SCHEMA = "file_name string, line_no bigint, line_text string"

CLEAN_WEATHER_SCHEMA = """
    town string, ts_hour timestamp_ntz, temperature_c double, humidity_pct double,
    radiation_wm2 double, wind_kmh double, precipitation_mm double, obs_date date, obs_month int,
    season string, day_of_week int
"""

ENRICHED_SCHEMA = """
    building_id string, energy string, unit string, ts_hour timestamp_ntz, reading_date date,
    hour_of_day int, consumption double, building_name string, building_type string, town string,
    area_m2 int, year_built int, rating string, occupants int, temperature_c double,
    humidity_pct double, radiation_wm2 double, wind_kmh double, precipitation_mm double,
    season string, day_of_week int, valid_from date, valid_to date, unit_price double, cost double,
    per_occupant double, per_m2 double, performance_index double, type_deviation double
"""

INPUT_SCHEMAS = {
    "meter_readings": METER_READINGS_SCHEMA,
    "weather_observations": WEATHER_OBSERVATIONS_SCHEMA,
    "buildings": BUILDINGS_SCHEMA,
    "tariffs": TARIFFS_SCHEMA,
    "late_csv_lines": DELIVERED_LINES_SCHEMA,
}
