"""Monitor streaming readings for meter faults and abnormal consumption."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamWriter

from metermill.operators.lookups import salted_join
from metermill.operators.periods import days_of, on_days
from metermill.operators.readings import METER_KEY, meter_faults, valid_readings
from metermill.sources.parquet_files import write_parquet
from metermill.sources.storage import HadoopLocation
from metermill.streaming.batch_log import BatchLog
from metermill.streaming.job import StreamingJob

_FAULTS_SCHEMA = """
    building_id string, energy string, row_count bigint, bad_timestamp_rows bigint,
    non_numeric_rows bigint, negative_rows bigint, outlier_rows bigint, fault_share double,
    last_valid_ts timestamp_ntz
"""
_ALERT_KEY = [*METER_KEY, "ts", "consumption"]
_ALERTS_SCHEMA = """
    building_id string, energy string, ts timestamp_ntz, consumption double, alert_limit double,
    reading_date date
"""


class MeterFaults(StreamingJob):
    """Maintains running counts of rejected rows per meter; each micro-batch writes only updated meters."""

    def __init__(self, folder: HadoopLocation):
        super().__init__(folder)
        self._log = BatchLog(
            folder / "faults",
            _FAULTS_SCHEMA,
            cluster_by="building_id",
            revises=METER_KEY,
        )

    def writer(self, raw: DataFrame) -> DataStreamWriter:
        return (
            meter_faults(raw)
            .writeStream.outputMode("update")
            .foreachBatch(self._log.write)
        )

    def result(self) -> DataFrame:
        return self._log.current()


class ThresholdAlerts(StreamingJob):
    """Appends one alert for each distinct reading above its meter's ``alert_limit``."""

    def __init__(self, folder: HadoopLocation, limits_df: DataFrame):
        super().__init__(folder)
        self._limits = limits_df
        self._alerts = BatchLog(
            folder / "alerts", _ALERTS_SCHEMA, cluster_by="reading_date"
        )

    def writer(self, raw: DataFrame) -> DataStreamWriter:
        return (
            valid_readings(raw).select(_ALERT_KEY).writeStream.foreachBatch(self.absorb)
        )

    def result(self) -> DataFrame:
        return self._alerts.current().drop("reading_date")

    def absorb(self, valid_df: DataFrame, batch_id: int) -> None:
        """Write the alerts for a micro-batch of valid readings, skipping those already raised.

        Readings are filtered by their limit first, so only those above it are shuffled for
        deduplication. The join runs as a batch query, so adaptive execution can split skewed keys.
        """
        over_limit_df = write_parquet(
            salted_join(valid_df, self._limits, METER_KEY, spread_by="ts")
            .filter(col("consumption") > col("alert_limit"))
            .distinct()
            .withColumn("reading_date", col("ts").cast("date")),
            self.folder / "last_batch",
        )
        existing_alerts_df = on_days(
            self._alerts.history(before=batch_id), days_of(over_limit_df)
        )
        self._alerts.write(
            over_limit_df.join(existing_alerts_df, _ALERT_KEY, "left_anti"), batch_id
        )
