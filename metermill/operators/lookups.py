"""Join a large DataFrame to a lookup table that is usually, but not always, small.

The join keys (energy type, building type) have low cardinality, so shuffling the large side by
them would leave most of the cluster idle.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, explode, lit, pmod, sequence

from metermill.sources.scratch import materialize

MAX_BROADCAST_BYTES = 4 * 1024 * 1024


def broadcast_if_small(lookup: DataFrame, limit_factor: int = 1) -> DataFrame:
    """Add a broadcast hint if the estimated size is at most ``limit_factor * MAX_BROADCAST_BYTES``.

    Above that size the join shuffles both sides, and adaptive query execution handles skewed keys.
    """
    size_in_bytes = lookup._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return (
        broadcast(lookup)
        if int(str(size_in_bytes)) <= limit_factor * MAX_BROADCAST_BYTES
        else lookup
    )


def attach(rows: DataFrame, figures: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Left join per-group aggregates, materializing them eagerly so that their size is known."""
    return rows.join(
        broadcast_if_small(materialize(figures, "group-figures")), list(keys), "left"
    )


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    *,
    spread_by: str,
    num_salts: int = 8
) -> DataFrame:
    """Inner join on salted keys, for streams where adaptive query execution cannot handle skew.

    Each key's rows are spread over ``num_salts`` salt values by hashing the ``spread_by`` column.
    """
    salt_values = explode(sequence(lit(0), lit(num_salts - 1)))
    replicated_lookup = broadcast_if_small(lookup).withColumn("_lane", salt_values)
    salted_rows = rows.withColumn("_lane", pmod(F.hash(spread_by), lit(num_salts)))
    return salted_rows.join(replicated_lookup, [*keys, "_lane"]).drop("_lane")
