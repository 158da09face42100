"""Domain constants and physical limits shared by all jobs."""

from typing import NamedTuple


class Bounds(NamedTuple):
    """An inclusive range of valid values."""

    low: float
    high: float = float("inf")


# Energy type codes used in meter data, and the column name for each in pivoted tables.
ELECTRICITY = "electricite"
GAS = "gaz"
WATER = "eau"
ENERGY_COLUMNS = {"electricity": ELECTRICITY, "gas": GAS, "water": WATER}

# Upper bound of each energy rating, in kWh per square metre.
RATING_SCALE = {"A": 50, "B": 90, "C": 150, "D": 230, "E": 330, "F": 450, "G": 600}

# Seasons of three months each, starting in December.
SEASONS = ("Hiver", "Printemps", "Ete", "Automne")

WEEKDAYS = (
    "monday",
    "tuesday",
    "wednesday",
    "thursday",
    "friday",
    "saturday",
    "sunday",
)
HOURS_PER_YEAR = 8760

# Strings treated as null in delivered files.
NULL_TOKENS = ("", "NA", "N/A", "null")

# Hourly consumption range accepted by cleaning, and the wider range accepted by the raw data audit.
VALID_CONSUMPTION = Bounds(0.0, 10_000.0)
PLAUSIBLE_CONSUMPTION = Bounds(0.0, 15_000.0)

# Weather measures that vary smoothly and can be interpolated; precipitation cannot.
CONTINUOUS_MEASURES = ("temperature_c", "humidity_pct", "radiation_wm2", "wind_kmh")
WEATHER_MEASURES = (*CONTINUOUS_MEASURES, "precipitation_mm")
WEATHER_BOUNDS = {
    "temperature_c": Bounds(-40.0, 50.0),
    "humidity_pct": Bounds(0.0, 100.0),
    "radiation_wm2": Bounds(0.0),
}

# Outdoor temperature below which a building is assumed to need heating.
HEATING_BASE_C = 18.0

# Identifying columns and numeric attribute columns of the buildings table.
BUILDING_IDENTITY_COLUMNS = ("building_id", "building_name", "building_type", "town")
BUILDING_ATTRIBUTE_COLUMNS = ("area_m2", "occupants", "year_built")


class DataQualityError(RuntimeError):
    """Raised when a table fails a data quality check that a job depends on."""
