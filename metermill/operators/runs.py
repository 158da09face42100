"""Gaps-and-islands operators: runs of consecutive hours and the gaps between them."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, dense_rank, lag

from metermill.functions.calendar import from_epoch_hour, to_epoch_hour
from metermill.operators.readings import METER_KEY


def find_consecutive_hour_runs(
    df: DataFrame, keys: Sequence[str], lowest: Sequence[str] = ()
) -> DataFrame:
    """Find maximal runs of consecutive hours per key, with the minimum of each ``lowest`` column."""
    key_window = Window.partitionBy(*keys).orderBy("first")
    run_start, run_end = F.min("first"), F.max("last")
    # Hours elapsed minus hours covered is constant within a run and increases at every gap.
    run_id = col("last") - F.sum(col("last") - col("first") + 1).over(key_window)
    return (
        _find_runs_within_days(df, keys, lowest)
        .withColumn("run", run_id)
        .groupBy(*keys, "run")
        .agg(
            from_epoch_hour(run_start).alias("first_hour"),
            from_epoch_hour(run_end).alias("last_hour"),
            (run_end - run_start + 1).alias("hour_count"),
            *(F.min(name).alias(f"min_{name}") for name in lowest),
        )
        .drop("run")
    )


def meter_outages(hourly_df: DataFrame) -> DataFrame:
    """Find the gaps of missing hours between each meter's first and last hour in ``hourly_df``."""
    previous_run_end = lag("last").over(Window.partitionBy(*METER_KEY).orderBy("first"))
    return (
        _find_runs_within_days(hourly_df, METER_KEY)
        .withColumn("last_heard", previous_run_end)
        .select(
            *METER_KEY,
            from_epoch_hour(col("last_heard") + 1).alias("first_missing_hour"),
            from_epoch_hour(col("first") - 1).alias("last_missing_hour"),
            (col("first") - col("last_heard") - 1).alias("missing_hours"),
        )
        .filter(col("missing_hours") > 0)
    )


def _find_runs_within_days(
    df: DataFrame, keys: Sequence[str], lowest: Sequence[str] = ()
) -> DataFrame:
    """Find runs of consecutive hours, split at midnight, as ``first`` and ``last`` epoch hours.

    This leaves at most twelve rows per key and day for the downstream per-key window, regardless
    of the input size.
    """
    day_keys = [*keys, "reading_date"]
    min_exprs = [F.min(name).alias(name) for name in lowest]
    epoch_hour = to_epoch_hour(col("reading_date"), col("hour_of_day"))
    rank_in_day = dense_rank().over(
        Window.partitionBy(*day_keys).orderBy("hour_of_day")
    )
    return (
        df.withColumn("run", col("hour_of_day") - rank_in_day)
        .groupBy(*day_keys, "run")
        .agg(
            F.min(epoch_hour).alias("first"),
            F.max(epoch_hour).alias("last"),
            *min_exprs,
        )
        .drop("reading_date", "run")
    )
