"""Raw input tables in a data directory, each stored as ``NAME.parquet`` or ``NAME.csv``."""

from pyspark.sql import DataFrame, SparkSession

from metermill.session import tune_shuffle_partitions
from metermill.sources.csv_files import read_csv
from metermill.sources.parquet_files import read_parquet
from metermill.sources.schemas import INPUT_SCHEMAS
from metermill.sources.storage import HadoopLocation

_EXPORT_TABLES = ("meter_readings", "weather_observations")


class Inputs:
    """Lazy reader for the raw tables, each a single file or a directory of files.

    A CSV record that does not match its table's schema is an error. Set ``one_line_records`` only
    if no field in the two large exports contains a line break; it makes their files splittable.
    """

    def __init__(
        self, spark: SparkSession, data_dir: str, *, one_line_records: bool = False
    ):
        self.spark = spark
        self.one_line_records = one_line_records
        self.folder = HadoopLocation(spark, str(data_dir))

    def find(self, name: str) -> HadoopLocation | None:
        """Return a table's location, or None if it is missing. Parquet takes precedence over CSV."""
        candidates = (self.folder / f"{name}.{suffix}" for suffix in ("parquet", "csv"))
        return next((candidate for candidate in candidates if candidate.exists()), None)

    def table(self, name: str) -> DataFrame:
        """Read a table with its declared schema."""
        source = self._source(name)
        if source.suffix == "csv":
            splittable = self.one_line_records and name in _EXPORT_TABLES
            return read_csv(source, INPUT_SCHEMAS[name], one_line_records=splittable)
        return read_parquet(source, INPUT_SCHEMAS[name])

    def readings(self) -> DataFrame:
        """Read the meter export, by far the largest table, and tune shuffle partitions to its size."""
        readings_df = self.table("meter_readings")
        tune_shuffle_partitions(self.spark, self.export_bytes())
        return readings_df

    def export_bytes(self) -> int:
        """Return the total size of the meter export files in bytes."""
        return self._source("meter_readings").size()

    def observations(self) -> DataFrame:
        """Read the weather station observations."""
        return self.table("weather_observations")

    def buildings(self) -> DataFrame:
        """Read the buildings dimension table."""
        return self.table("buildings")

    def tariffs(self) -> DataFrame:
        """Read the tariff periods for each energy type."""
        return self.table("tariffs")

    def late_lines(self) -> DataFrame:
        """Read the raw lines of the CSV files that arrived after the meter export."""
        return self.table("late_csv_lines")

    def _source(self, name: str) -> HadoopLocation:
        source = self.find(name)
        if source is None:
            raise FileNotFoundError(
                f"{self.folder.path} has neither {name}.parquet nor {name}.csv"
            )
        return source
