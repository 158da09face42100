"""Cluster buildings into peer groups by their daily electricity load shape."""

import math

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    broadcast,
    col,
    collect_list,
    count,
    count_distinct,
    lit,
    rint,
    sort_array,
    sqrt,
    struct,
    transform,
    zip_with,
)

from metermill.domain import ELECTRICITY
from metermill.functions.exact import CONSUMPTION
from metermill.operators.ordering import add_row_number_single_partition
from metermill.sources.scratch import materialize

HOURS = range(24)

_SHAPES_PER_TASK = 200_000
_MAX_STARTS = 20


def compute_load_shapes(hourly: DataFrame) -> DataFrame:
    """Compute each building's mean electricity use per hour of day, normalised to a mean of 1.

    Buildings that are missing an hour of the day or have no consumption are excluded.
    """
    # Rows are already aggregated per hour of day, so the collected list has at most 24 entries.
    hourly_means = sort_array(collect_list(struct("hour_of_day", "use")))["use"]
    mean_load = aggregate("uses", lit(0.0), lambda acc, x: acc + x) / len(HOURS)
    return (
        hourly.filter(col("energy") == ELECTRICITY)
        .groupBy("building_id", "hour_of_day")
        .agg(CONSUMPTION.mean().alias("use"))
        .groupBy("building_id")
        .agg(hourly_means.alias("uses"))
        .withColumn("level", mean_load)
        .filter((F.size("uses") == len(HOURS)) & (col("level") > 0))
        .select(
            "building_id", transform("uses", lambda x: x / col("level")).alias("shape")
        )
    )


def cluster_shapes(shapes: DataFrame, k: int = 5, num_starts: int = 3) -> DataFrame:
    """Assign shapes to ``k`` non-empty k-means clusters, or one per distinct shape if fewer.

    ``cluster_no`` is zero-based and ordered by each cluster's smallest building id. ``distance`` is
    the Euclidean distance to the centroid. The lowest-cost of ``num_starts`` seeded runs is used.
    """
    shapes = materialize(shapes, "shapes")
    labelled = _assign_clusters(shapes, k, num_starts)
    clusters = labelled.groupBy("label").agg(
        F.min("building_id").alias("first_id"),
        array(*(avg(col("shape")[hour]) for hour in HOURS)).alias("centre"),
    )
    squared_diffs = zip_with("shape", "centre", lambda x, mean: (x - mean) * (x - mean))
    distance = sqrt(aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x))
    # There are at most k clusters, so the single partition and the broadcast are safe.
    return labelled.join(
        broadcast(add_row_number_single_partition(clusters, ["first_id"], "place")),
        "label",
    ).select(
        "building_id",
        "shape",
        (col("place") - 1).alias("cluster_no"),
        distance.alias("distance"),
    )


def _assign_clusters(shapes: DataFrame, k: int, num_starts: int) -> DataFrame:
    # Round so that shapes differing only by floating-point error compare equal.
    rounded_shape = transform("shape", lambda x: rint(x * 1e10) / 1e10)
    row_count, distinct_count = shapes.agg(
        count("*"), count_distinct(rounded_shape)
    ).first()
    k = min(k, distinct_count)
    if k < 2:
        return shapes.withColumn("label", lit(0))

    # MLlib's initialisation depends on partitioning and row order, so make both deterministic.
    features = (
        shapes.repartition(math.ceil(row_count / _SHAPES_PER_TASK), "building_id")
        .sortWithinPartitions("building_id")
        .withColumn("features", array_to_vector(rounded_shape))
    )
    valid_models = []
    for seed in range(_MAX_STARTS):
        model = KMeans(
            k=k, seed=seed, initSteps=k, maxIter=100, predictionCol="label"
        ).fit(features)
        if sum(size > 0 for size in model.summary.clusterSizes) == k:
            valid_models.append(model)
        if len(valid_models) == num_starts:
            break
    if not valid_models:
        raise RuntimeError(
            f"k-means left a cluster empty in each of {_MAX_STARTS} starts"
        )
    best_model = min(valid_models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(features).drop("features")
