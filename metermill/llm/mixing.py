"""Mix data sources into a single training order according to a curriculum schedule.

Each source has a weight that varies over training. Its integral is the source's cumulative word
demand. A source's documents are shuffled, concatenated and repeated as needed to meet that demand,
and each copy is positioned where the cumulative demand reaches its midpoint. Sorting by position
gives a stream in which every interval has the scheduled source proportions.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    element_at,
    greatest,
    least,
    lit,
    posexplode,
    regexp_count,
    sequence,
    shiftright,
    size,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
)

from metermill.llm.tables import get_shuffle_partitions, stored, collect_sum
from metermill.operators.lookups import broadcast_if_small

_STRATA_PER_PARTITION = 8


def word_count(text: Column) -> Column:
    """Count the words in ``text``, splitting on ASCII whitespace. Null counts as 0."""
    return coalesce(regexp_count(text, lit(r"[^\x20\x09-\x0D]+")), lit(0)).cast("long")


def plan_mix(
    docs: DataFrame,
    schedules: DataFrame,
    *,
    budget_share: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
    carry: Sequence[str] = ("*",),
) -> DataFrame:
    """Compute how many times, and at which positions, each document appears in training.

    Args:
        docs: Documents with ``doc_id``, ``text`` and ``source``.
        schedules: One row per ``source``, with ``weights``: its non-negative weight at two or more
            evenly spaced points from the start to the end of training. All sources use the same
            points. Weights are normalized to shares at each point and interpolated linearly.
        budget_share: Total word budget, as a multiple of the word count of ``docs``.
        max_epochs: Maximum number of times a document may be sampled. Any shortfall in one source
            is redistributed among the others by weight.
        seed: Shuffle seed. The same seed and rows give the same plan regardless of partitioning.
        carry: Columns to keep, including ``doc_id`` and ``source``. Only these are shuffled.

    Returns:
        One row per input row, with ``document`` (the ``carry`` columns), ``size`` (word count), the
        source's ``source_size`` and ``target``, ``taken`` (words sampled from the document), and
        ``positions`` (training progress from 0 to 1 for each copy). Documents are never split, so
        a source deviates from its target by at most half a document.

    A null source is treated as a regular source, and a source without a schedule has target 0. Null
    and blank texts have size 0 and are never sampled. Duplicate rows and rows with a null id count
    as separate documents. Empty input gives an empty plan. There is no limit on text length, and
    extra columns are nested in ``document`` to avoid name collisions.
    """
    stratified = _assign_strata(docs, seed, carry)
    strata = stored(
        stratified.groupBy("source", "stratum").agg(F.sum("size").alias("words")),
        "strata",
    )
    sources = _allocate_word_targets(
        strata, _compute_source_shares(schedules), budget_share, max_epochs
    )

    # Offset each stratum by the preceding strata's total, so no task has to sort an entire source.
    stratum_offset = F.sum("words").over(
        Window.partitionBy("source").orderBy("stratum")
    ) - col("words")
    offsets = strata.select("source", "stratum", stratum_offset.alias("stratum_start"))
    lookup = stored(offsets.join(sources, "source"), "stratum-starts")
    stratum_window = Window.partitionBy("source", "stratum").orderBy("draw", "size")
    cumulative_size = F.sum("size").over(
        stratum_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    positioned = (
        stratified.withColumn("so_far", cumulative_size)
        .join(broadcast_if_small(lookup), ["source", "stratum"])
        .withColumn("middle", col("stratum_start") + col("so_far") - col("size") / 2)
        .withColumn("positions", _copy_positions(max_epochs))
    )
    sampled_words = (size("positions") * col("size")).alias("taken")
    return positioned.select(
        "document", "size", "source_size", "target", sampled_words, "positions"
    )


def build_training_order(plan: DataFrame) -> DataFrame:
    """Explode a plan into ``document``, ``epoch`` and ``position`` rows, sorted by position."""
    copies = plan.select("document", posexplode("positions").alias("epoch", "position"))
    return copies.orderBy("position", "document.source", "document.doc_id")


def _source_key() -> Column:
    # Wrapping the source in a struct makes the join key null-safe.
    return struct(col("source").cast("string").alias("name")).alias("source")


def _assign_strata(docs: DataFrame, seed: int, carry: Sequence[str]) -> DataFrame:
    """Assign each document a seeded hash (``draw``) and use its leading bits as the ``stratum``."""
    shuffle_key = xxhash64(lit(seed), "doc_id", "text")
    stratum_bits = (get_shuffle_partitions(docs) * _STRATA_PER_PARTITION).bit_length()
    return docs.select(
        struct(*carry).alias("document"),
        _source_key(),
        word_count(col("text")).alias("size"),
        shuffle_key.alias("draw"),
        shiftright(shuffle_key, 64 - stratum_bits).alias("stratum"),
    )


def _compute_source_shares(schedules: DataFrame) -> DataFrame:
    """Compute each source's ``shares`` and their integral (``demand``) at each schedule point."""
    weights = col("weights").cast("array<double>")
    point_stats = (
        schedules.select(posexplode(weights).alias("moment", "weight"))
        .groupBy("moment")
        .agg(F.sum("weight"), F.count("weight"), F.min("weight"))
        .collect()
    )
    if len(point_stats) == 1 or len({count for _, _, count, _ in point_stats}) > 1:
        raise ValueError(
            "All schedules must have the same number of weights, two or more."
        )
    if any(min_weight is None or min_weight < 0 for *_, min_weight in point_stats):
        raise ValueError("Weights must be 0 or more.")
    totals = [weight for _, weight, _, _ in sorted(point_stats)] or [0.0, 0.0]
    shares = [
        weights[i] / total if total else lit(0.0) for i, total in enumerate(totals)
    ]
    areas = [(left + right) / 2 for left, right in zip(shares, shares[1:])]
    demand = [
        reduce(lambda a, b: a + b, areas[:i], lit(0.0)) for i in range(len(shares))
    ]
    return schedules.select(
        _source_key(), array(*shares).alias("shares"), array(*demand).alias("demand")
    )


def _allocate_word_targets(
    strata: DataFrame, shares: DataFrame, budget_share: float, max_epochs: int
) -> DataFrame:
    """Allocate words by weight (water-filling) until the budget is met or all sources run out."""
    sizes = strata.groupBy("source").agg(F.sum("words").alias("source_size"))
    sources = stored(sizes.join(shares, "source", "left"), "sources")
    budget = budget_share * collect_sum(sources, col("source_size"))
    weight = coalesce(element_at("demand", -1), lit(0.0))
    capacity = (col("source_size") * max_epochs).cast("double")
    words_per_weight, n_exhausted = 0.0, -1
    while True:
        is_exhausted = weight * words_per_weight >= capacity
        agg_exprs = (
            count_if(is_exhausted),
            F.sum(when(is_exhausted, capacity).otherwise(0.0)),
            F.sum(when(~is_exhausted, weight)),
        )
        count, exhausted_words, active_weight = (
            sources.filter(weight > 0).agg(*agg_exprs).first()
        )
        if count <= n_exhausted or active_weight is None:
            return sources.withColumn(
                "target", least(weight * words_per_weight, capacity)
            )
        words_per_weight = (budget - exhausted_words) / active_weight
        n_exhausted = count


def _copy_positions(max_epochs: int) -> Column:
    """Return the position of each document copy whose midpoint is within its source's target."""
    epochs = sequence(lit(0), lit(max_epochs - 1))
    midpoints = transform(
        epochs, lambda epoch: col("middle") + epoch * col("source_size")
    )
    selected = F.filter(
        midpoints, lambda offset: (offset < col("target")) & (col("size") > 0)
    )
    return transform(
        selected, lambda offset: _invert_cumulative_demand(offset / col("target"))
    )


def _invert_cumulative_demand(fraction: Column) -> Column:
    """Return the position at which a source's piecewise quadratic demand reaches ``fraction``."""
    shares, demand = col("shares"), col("demand")
    target_demand = fraction * element_at(demand, -1)
    segment = size(F.filter(demand, lambda value: value < target_demand)) - 1
    remainder = target_demand - demand[segment]
    rate = shares[segment]
    slope = shares[segment + 1] - shares[segment]
    offset = (
        2
        * remainder
        / (rate + sqrt(greatest(rate * rate + 2 * slope * remainder, lit(0.0))))
    )
    return (segment + offset) / (size(shares) - 1)
