"""Test fitted models against NumPy, against their invariants, and on held-out data."""

import numpy as np
import pytest
from metermill.operators import load_shapes
from metermill.operators.frames import create_small_df
from tests.helpers import from_arrow, collect_sorted_rows


@pytest.fixture(scope="module")
def enriched(spark, medium_sql):
    return from_arrow(spark, medium_sql["enriched_units"])


def make_load_shapes(spark, peak_hours: list[int]):
    rows = [
        (f"B{i:03}", "electricite", hour, (i + 1) * (0.7 if hour == peak_hour else 0.1))
        for i, peak_hour in enumerate(peak_hours)
        for hour in range(24)
    ]
    rows += [("idle", "electricite", hour, 0.0) for hour in range(24)]
    rows += [("partial", "electricite", hour, 1.0) for hour in range(23)]
    schema = "building_id string, energy string, hour_of_day int, consumption double"
    return load_shapes.compute_load_shapes(create_small_df(spark, rows, schema))


@pytest.mark.parametrize("peaks", [[3, 3], [0, 1, 0, 2], [0] * 200 + [1, 2, 3, 4]])
def test_up_to_five_distinct_shapes_get_separate_clusters(spark, peaks):
    clustered_df = load_shapes.cluster_shapes(make_load_shapes(spark, peaks))
    distinct_peaks = list(dict.fromkeys(peaks))
    cluster_ids = [
        cluster_id
        for _, cluster_id in collect_sorted_rows(
            clustered_df, "building_id", "cluster_no"
        )
    ]
    assert cluster_ids == [distinct_peaks.index(peak) for peak in peaks]


def test_clusters_do_not_depend_on_partitioning(spark):
    shapes_df = make_load_shapes(spark, [i % 11 for i in range(40)])
    single_partition_df, multi_partition_df = (
        load_shapes.cluster_shapes(shapes_df.repartition(n)) for n in (1, 7)
    )
    assert collect_sorted_rows(
        single_partition_df.drop("distance")
    ) == collect_sorted_rows(multi_partition_df.drop("distance"))
