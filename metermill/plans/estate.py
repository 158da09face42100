"""Access to the raw tables in a data directory and the tables derived from them."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession

from metermill.jobs.concurrency import run_concurrently
from metermill.jobs.enriched_table import EnrichedTable
from metermill.jobs.outputs import OutputPaths, StoredTables
from metermill.operators import enrichment, readings, summaries, weather
from metermill.operators.periods import RECENT_MONTHS
from metermill.session import apply_default_conf
from metermill.sources.inputs import Inputs
from metermill.sources.scratch import create_scratch_folder, materialize
from metermill.sources.storage import HadoopLocation

# Merging energy types needs about 700 bytes of task memory per hourly row. That is 50 times the
# shuffle size, which adaptive query execution (AQE) would use to choose the partition count.
_EXPORT_BYTES_PER_MERGE = 3 * 2**20


class DataStages(Inputs):
    """Pipeline stages derived from the raw tables. A plan computes only the stage it needs."""

    def __init__(
        self, spark: SparkSession, data_dir: str, *, one_line_records: bool = False
    ):
        super().__init__(
            apply_default_conf(spark), data_dir, one_line_records=one_line_records
        )

    @staticmethod
    def of(spark: SparkSession, data: DataInput) -> DataStages:
        """Create a ``DataStages`` for a data directory, or return ``data`` if it already is one."""
        return data if isinstance(data, DataStages) else DataStages(spark, data)

    def clean_readings(self) -> DataFrame:
        """Return valid, deduplicated readings."""
        return readings.clean_readings(self.readings())

    def hourly(self) -> DataFrame:
        """Return the hourly means that make up the hourly store."""
        return readings.clean_hourly_means(self.readings())

    def clean_weather(self) -> DataFrame:
        """Return one weather row per town and hour, with missing values filled."""
        return weather.clean_weather(self.observations())

    def staged_hourly_and_weather(self) -> tuple[DataFrame, DataFrame]:
        """Return the hourly and weather inputs to enrichment, materialized for cheap reuse."""
        # A meter's consecutive hours are similar, so sorted files and later shuffles compress well.
        hourly_df = self.hourly().sortWithinPartitions(
            "reading_date", *readings.METER_KEY, "hour_of_day"
        )
        steps = {
            "hourly": lambda: materialize(hourly_df, "hourly"),
            "weather": lambda: materialize(self.clean_weather(), "weather"),
        }
        return tuple(run_concurrently(self.spark, steps).values())

    def priced(self) -> DataFrame:
        """Return the enriched rows for a single pass that needs no weather columns."""
        return enrichment.price_readings(
            self.hourly(), self.buildings(), self.tariffs()
        )

    def totals(self) -> DataFrame:
        """Return enriched rows or their daily totals, for a single pass summing usage and cost."""
        return enrichment.price_meter_days(
            self.hourly(), self.buildings(), self.tariffs()
        )

    def recent_totals(self) -> DataFrame:
        """Return ``totals`` covering at least the most recent months."""
        return self.totals()

    def staged_priced(self) -> DataFrame:
        """Return the enriched rows for multiple passes that need no weather columns."""
        hourly_df = materialize(self.hourly(), "hourly")
        return enrichment.price_readings(hourly_df, self.buildings(), self.tariffs())

    def with_weather(self) -> DataFrame:
        """Return the enriched rows for a single pass that needs the weather columns."""
        return enrichment.join_weather(self._priced_by_town(), self.clean_weather())

    def enriched(self) -> DataFrame:
        """Return the enriched rows with all columns, suitable for multiple passes."""
        return self.enriched_and_priced()[0]

    def enriched_and_priced(self) -> tuple[DataFrame, DataFrame]:
        """Return ``enriched`` and the same rows for passes that need no weather columns."""
        hourly_df, weather_df = self.staged_hourly_and_weather()
        buildings_df = self.buildings()
        tariffs_df = self.tariffs()
        enriched_df = enrichment.enrich(hourly_df, buildings_df, weather_df, tariffs_df)
        return enriched_df, enrichment.price_readings(
            hourly_df, buildings_df, tariffs_df
        )

    def features(self) -> DataFrame:
        """Return one feature row per building and hour."""
        num_partitions = math.ceil(self.export_bytes() / _EXPORT_BYTES_PER_MERGE)
        priced_df = self._priced_by_town(
            max(num_partitions, self.spark.sparkContext.defaultParallelism)
        )
        return enrichment.build_building_hour_features(priced_df, self.clean_weather())

    def building_days(self) -> DataFrame:
        """Return one row per building and day."""
        return summaries.building_daily(self.totals())

    def intensities(self) -> DataFrame:
        """Return hourly electricity and gas consumption per square metre."""
        return enrichment.compute_energy_intensity(self.hourly(), self.buildings())

    def scratch_outputs(self) -> OutputPaths:
        """Create a temporary output directory that lasts for the lifetime of the application."""
        return OutputPaths(create_scratch_folder(self.spark, "outputs"))

    def _priced_by_town(self, num_partitions: int | None = None) -> DataFrame:
        """Return the ``priced`` rows, partitioned by town and day for the weather join.

        The data is shuffled as one narrow row per meter and day.
        """
        meter_days_df = readings.clean_hourly_means(self.readings(), by_day=True)
        with_town_df = enrichment.add_town(meter_days_df, self.buildings())
        repartitioned_df = enrichment.repartition_by_town_and_day(
            with_town_df, num_partitions
        )
        return enrichment.price_readings(
            repartitioned_df, self.buildings(), self.tariffs(), by_day=True
        )


class StoredDataStages(DataStages):
    """Pipeline stages that read the hourly, weather and enriched tables written by a batch run."""

    def __init__(self, spark: SparkSession, data_dir: str, output_dir: str):
        super().__init__(spark, data_dir)
        self._outputs = OutputPaths(HadoopLocation(spark, str(output_dir)))
        self._stored = StoredTables(self._outputs)

    def hourly(self) -> DataFrame:
        return self._stored.hourly

    def clean_weather(self) -> DataFrame:
        return self._stored.weather

    def staged_hourly_and_weather(self) -> tuple[DataFrame, DataFrame]:
        return self._stored.hourly, self._stored.weather

    def enriched(self) -> DataFrame:
        return self._stored.enriched

    priced = totals = staged_priced = with_weather = enriched

    def enriched_and_priced(self) -> tuple[DataFrame, DataFrame]:
        return self._stored.enriched, self._stored.enriched

    def recent_totals(self) -> DataFrame:
        return EnrichedTable(self._outputs.enriched).read_latest(RECENT_MONTHS)

    def features(self) -> DataFrame:
        return enrichment.build_building_hour_features(self._stored.enriched)


# The input to a plan: the path to a directory of raw tables, or a DataStages instance.
DataInput = str | DataStages
