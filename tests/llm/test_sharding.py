"""Test jump consistent hashing against the published algorithm, plus slot assignment and shard writes."""

import random
import re
import zlib
from collections import Counter

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import col

from metermill.llm import queries, sharding
from metermill.sources.scratch import materialize
from tests.helpers import apply_column_function
from tests.llm.helpers import row_multiset


def jump_hash(key: int, n_shards: int) -> int:
    shard, next_shard = -1, 0
    while next_shard < n_shards:
        shard = next_shard
        key = (key * 2862933555777941757 + 1) % 2**64
        next_shard = int((shard + 1) * (2**31 / ((key >> 33) + 1)))
    return shard


@pytest.mark.parametrize("n_shards", [1, 40, 2**31 - 1])
def test_jump_hash_expression_matches_reference(spark, n_shards):
    rng = random.Random(0)
    keys = [
        0,
        -1,
        2**63 - 1,
        -(2**63),
        *(rng.randint(-(2**63), 2**63 - 1) for _ in range(500)),
    ]
    actual = apply_column_function(
        spark, lambda key: sharding.jump_hash(key, n_shards), keys, "long"
    )
    assert actual == [jump_hash(key, n_shards) for key in keys]


def test_shards_are_balanced_and_adding_one_moves_minimal_keys(spark):
    shard_cols = (sharding.shard_for_key(col("id"), n_shards) for n_shards in (10, 11))
    transition_counts = row_multiset(spark.range(55_000).select(*shard_cols))
    assert all(new in (old, 10) for old, new in transition_counts)
    assert [transition_counts[shard, shard] for shard in range(10)] == pytest.approx(
        [5000] * 10, rel=0.06
    )
    assert [transition_counts[shard, 10] for shard in range(10)] == pytest.approx(
        [500] * 10, rel=0.2
    )


def test_assigns_contiguous_slots_without_python_udfs(
    spark, corpus, corpus_dir, spread_out
):
    result_df = queries.jump_hash_shards(spark, corpus_dir)
    rows = result_df.collect()
    texts = [
        (doc["doc_id"], (doc["text"] or "").encode()) for doc in corpus["documents"]
    ]
    expected = Counter(
        (doc_id, len(text) + 16, zlib.crc32(text), "key") for doc_id, text in texts
    )
    assert Counter(row[:4] for row in rows) == expected
    for shard in range(40):
        slots = sorted(row.slot for row in rows if row.shard == shard)
        assert slots == list(range(len(slots)))
    assert len({(row.doc_id, row.shard) for row in rows}) == len(
        {row.doc_id for row in rows}
    )
    assert all(
        0 <= row.shard < 40 and row.grown_shard in (row.shard, 40) for row in rows
    )
    assert not re.search(
        "Python|Pandas|Arrow", result_df._jdf.queryExecution().toString()
    )


def test_large_shard_is_numbered_in_order_and_written_in_parallel(
    spark, tmp_path, spread_out
):
    df = spark.range(3000).selectExpr(
        "id AS doc_id", "map(1, 2) AS meta", "'old' AS slot"
    )
    sharded_df = sharding.assign_shards(df, 1, order=[-col("doc_id")])
    path = str(tmp_path / "shards")
    sharding.write_shards(sharded_df, path)
    assert row_multiset(
        spark.read.parquet(path).selectExpr("shard", "doc_id + slot")
    ) == {(0, 2999): 3000}
    assert len(list(tmp_path.glob("shards/shard=0/*.parquet"))) == 8
    with pytest.raises(AnalysisException, match="already exists"):
        sharding.write_shards(sharded_df, path)
    assert sharding.file_order_keys(df) == []


def test_skewed_duplicate_rows_are_numbered_in_parallel(spark, spread_out):
    sharded_df = sharding.assign_shards(
        materialize(spark.range(3000).selectExpr("7 AS doc_id")), 40
    )
    assert sorted(row.slot for row in sharded_df.collect()) == list(range(3000))
    assert len(sharded_df.inputFiles()) == 8
