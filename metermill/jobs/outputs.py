"""Paths and readers for the job outputs in an output directory."""

from functools import cached_property

from pyspark.sql import DataFrame

from metermill.jobs.enriched_table import EnrichedTable
from metermill.jobs.hourly_store import HourlyStore
from metermill.sources import schemas
from metermill.sources.csv_files import read_csv
from metermill.sources.storage import HadoopLocation


class OutputPaths:
    """The layout of an output directory. Each subdirectory is owned by a single job."""

    def __init__(self, folder: HadoopLocation):
        self.folder = folder
        self.raw_audit = folder / "raw_audit.csv"
        self.hourly_store = folder / "hourly_store"
        self.late_readings = folder / "late_readings.parquet"
        self.quarantined_lines = folder / "quarantined_lines.parquet"
        self.town_type_totals = folder / "town_type_totals.parquet"
        self.clean_weather = folder / "clean_weather.csv"
        self.enriched = folder / "enriched.parquet"
        self.enriched_csv = folder / "enriched.csv"
        self.quarantined_hours = folder / "quarantined_hours.parquet"
        self.summaries = folder / "summaries"
        self.correlation_matrix = folder / "correlation_matrix.csv"
        self.anomalies = folder / "anomalies.csv"
        self.charts = folder / "charts"
        self.dashboard = folder / "dashboard.parquet"
        self.forecast = folder / "forecast.parquet"
        self.completed_series = folder / "completed_series.parquet"
        self.restated_costs = folder / "restated_costs.parquet"


class StoredTables:
    """Outputs read by downstream jobs.

    Each table must be completely written. Its files are listed once, on first access.
    """

    def __init__(self, outputs: OutputPaths):
        self._outputs = outputs

    @cached_property
    def hourly(self) -> DataFrame:
        """The hourly table."""
        return HourlyStore(self._outputs.hourly_store).read()

    @cached_property
    def weather(self) -> DataFrame:
        """The cleaned weather table."""
        source = self._outputs.clean_weather.completed()
        return read_csv(source, schemas.CLEAN_WEATHER_SCHEMA)

    @cached_property
    def enriched(self) -> DataFrame:
        """The enriched table."""
        return EnrichedTable(self._outputs.enriched).read()
