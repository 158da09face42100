"""Compute connected components of arbitrarily large graphs by iterative local contraction."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    min_by,
    when,
    xxhash64,
)

from metermill.llm.tables import stored
from metermill.operators.lookups import broadcast_if_small

# Stars and cliques contract fastest with fixed node priorities, while chains need reseeding.
_STEPS_PER_SEED = 4


def connected_components(edges: DataFrame) -> DataFrame:
    """Assign a component ``label`` to each ``node`` in ``edges`` (``left``, ``right``: longs).

    In each iteration, every node is relabelled to the node with the lowest random priority value
    among itself and its neighbours, and the resulting self-loops are dropped. Chains shrink by a
    constant factor per iteration, and converged components incur no further cost. Every iteration
    is materialized, and high-degree nodes only go through partial aggregations and joins that
    Spark can split to handle skew.
    """
    label_mappings: list[DataFrame] = []
    edges = stored(edges.select("left", "right").distinct(), "links")
    while not label_mappings or not edges.isEmpty():
        mapping = stored(
            _select_neighbour_labels(edges, len(label_mappings) // _STEPS_PER_SEED),
            "names",
        )
        label_mappings.append(mapping)
        relabelled = _relabel_nodes(
            _relabel_nodes(edges, "left", mapping), "right", mapping
        )
        endpoints = least("left", "right").alias("left"), greatest(
            "left", "right"
        ).alias("right")
        remaining_edges = relabelled.filter(col("left") != col("right")).select(
            *endpoints
        )
        edges = stored(remaining_edges.distinct(), "links")

    labels = label_mappings[0]
    for next_mapping in label_mappings[1:]:
        labels = _relabel_nodes(labels, "label", next_mapping)
    return stored(labels, "components")


def _select_neighbour_labels(edges: DataFrame, seed: int) -> DataFrame:
    def priority(column: str) -> Column:
        return xxhash64(lit(seed), column)

    best_endpoint = when(priority("left") < priority("right"), col("left")).otherwise(
        col("right")
    )
    candidates = edges.select(
        explode(array("left", "right")).alias("node"), best_endpoint.alias("label")
    )
    return candidates.groupBy("node").agg(
        min_by("label", priority("label")).alias("label")
    )


def _relabel_nodes(df: DataFrame, column: str, mapping: DataFrame) -> DataFrame:
    lookup = broadcast_if_small(mapping).toDF(column, "new_name")
    joined = df.join(lookup, column, "left")
    return joined.withColumn(column, coalesce("new_name", column)).select(df.columns)
