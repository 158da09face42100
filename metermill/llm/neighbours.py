"""Approximate nearest neighbour search with an LSH Forest (Bawa, Condie and Ganesan, 2005).

Each tree hashes a vector to a bit string using random hyperplanes and is stored as a sorted array
of those hashes. A search starts at the longest prefix that any tree shares with the query, then
shortens the prefix one bit at a time across all trees. It stops once a vector closer than the
current k-th result is unlikely to have been missed, so it scans few candidates when neighbours are
well separated from the other vectors and more when they are not.

Vectors are hash-partitioned by id into shards of bounded size, which avoids skew from identical
vectors. Each shard has its own forest and is searched by every block of queries.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    coalesce,
    col,
    exists,
    forall,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    size,
    xxhash64,
    zeroifnull,
)

from metermill.llm import arrays
from metermill.llm.tables import (
    LARGE_ROW_WRITE_OPTIONS,
    stored,
    collect_sum,
    cross_join_query_blocks,
)
from metermill.llm.texts import single_row_batch

HASH_BITS = 48

_SHARD_SCHEMA = "ids binary, vectors binary, hashes binary, members binary"
_NEIGHBOUR_SCHEMA = "query_id long, vec_id long, distance double"
_HASH_BATCH_SIZE = 1024


class LSHForest(NamedTuple):
    """Materialized index shards and the parameters needed to hash queries consistently."""

    shards: DataFrame
    n_trees: int
    seed: int


def build_forest(
    vectors: DataFrame,
    path: str | None = None,
    *,
    n_trees: int = 64,
    shard_bytes: int = 2**23,
    seed: int = 0,
) -> LSHForest:
    """Index all (``vec_id``, ``embedding``) rows. No training or sampling is required.

    The index is written to a new table at ``path``, which ``read_forest`` can load, or to a scratch
    table if no path is given.

    Rows with a null id are dropped, as are vectors that are null, empty, all zero or contain a null
    or non-finite component. Duplicate ids are deduplicated to their lexicographically smallest
    vector. Other columns are ignored.
    """

    def build_shard(rows: pa.Table) -> pa.Table:
        hashes = rows["hashes"].combine_chunks().flatten().to_numpy()
        order = np.argsort(hashes)
        shard = single_row_batch(
            ids=rows["vec_id"].to_numpy().tobytes(),
            vectors=rows["vector"].combine_chunks().flatten().to_numpy().tobytes(),
            hashes=arrays.pack_sorted(hashes[order]),
            members=arrays.pack(order // n_trees),
        )
        return pa.table(shard)

    valid_vectors = _prepare_vectors(vectors)
    n_shards = max(
        1,
        math.ceil(
            collect_sum(valid_vectors, _estimate_row_bytes(n_trees)) / shard_bytes
        ),
    )
    shard_keys = {
        "dimensions": size("vector"),
        "part": pmod(xxhash64("vec_id"), lit(n_shards)),
    }
    grouped = (
        _with_hashes(valid_vectors, n_trees, seed)
        .withColumns(shard_keys)
        .groupBy(*shard_keys)
    )
    shards = grouped.applyInArrow(build_shard, _SHARD_SCHEMA).withColumn(
        "shard", monotonically_increasing_id()
    )
    if path is None:
        return LSHForest(stored(shards, "forest", large_rows=True), n_trees, seed)
    with_metadata = shards.withColumns({"n_trees": lit(n_trees), "seed": lit(seed)})
    with_metadata.write.options(**LARGE_ROW_WRITE_OPTIONS).parquet(
        path, mode="errorifexists"
    )
    return read_forest(vectors.sparkSession, path)


def read_forest(spark: SparkSession, path: str) -> LSHForest:
    """Load the index that ``build_forest`` wrote to ``path``."""
    shards = spark.read.parquet(path)
    # An empty index returns no results, so any hash parameters work as the fallback.
    n_trees, seed = shards.select("n_trees", "seed").first() or (1, 0)
    return LSHForest(shards.drop("n_trees", "seed"), n_trees, seed)


def nearest(
    forest: LSHForest,
    queries: DataFrame,
    k: int = 10,
    *,
    recall: float = 0.95,
    block_bytes: int = 2**20,
) -> DataFrame:
    """Find the top ``k`` neighbours per query as ``query_id``, ``rank``, ``vec_id``, ``distance``.

    Distances are exact Euclidean distances in double precision; ties go to the smaller id. Each
    true neighbour is found with probability at least ``recall``; ``recall=1`` gives an exact search.

    Queries have the same schema and validation as indexed rows. A query is compared only with
    vectors of the same dimension, excluding the one with its own id, and returns all candidates if
    there are fewer than ``k``. An empty index or query set gives an empty result.
    """

    def search_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard_row in (row for batch in batches for row in batch.to_struct_array()):
            shard = _Shard(shard_row)
            compatible_queries = (
                query for query in shard_row["queries"].values if shard.fits(query)
            )
            if results := [
                shard.search(query, k, recall) for query in compatible_queries
            ]:
                columns = [np.concatenate(column) for column in zip(*results)]
                yield pa.record_batch(columns, ["query_id", "vec_id", "distance"])

    hashed_queries = _with_hashes(
        _prepare_vectors(queries), forest.n_trees, forest.seed
    )
    row_bytes = _estimate_row_bytes(forest.n_trees)
    shard_queries = cross_join_query_blocks(
        forest.shards, "shard", hashed_queries, row_bytes, block_bytes
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy("distance", "vec_id")
    )
    ranked = shard_queries.mapInArrow(search_shards, _NEIGHBOUR_SCHEMA).withColumn(
        "rank", rank
    )
    return ranked.filter(col("rank") <= k).select(
        "query_id", "rank", "vec_id", "distance"
    )


def measure_recall(
    forest: LSHForest, queries: DataFrame, results: DataFrame, k: int = 10
) -> float:
    """Compute recall@k of ``results`` against an exact search."""
    join_keys = ["query_id", "vec_id"]
    hits = results.select(*join_keys, lit(1).alias("hit"))
    compared = nearest(forest, queries, k, recall=1).join(hits, join_keys, "left")
    return compared.agg(coalesce(avg(zeroifnull("hit")), lit(1.0))).first()[0]


class _Shard:
    """One shard's forest. Hashes are prefixed with the tree index, so all trees share one array."""

    def __init__(self, row: pa.StructScalar):
        self._ids = np.frombuffer(row["ids"].as_py(), np.int64)
        self._vectors = np.frombuffer(row["vectors"].as_py()).reshape(
            len(self._ids), -1
        )
        self._hashes = arrays.unpack_sorted(row["hashes"].as_py())
        self._members = arrays.unpack(row["members"].as_py())
        norms = np.linalg.norm(self._vectors, axis=1)
        self._norm_range = norms.min(), norms.max()

    def fits(self, query: pa.StructScalar) -> bool:
        return len(query["vector"]) == self._vectors.shape[1]

    def search(
        self, query: pa.StructScalar, k: int, recall: float
    ) -> tuple[np.ndarray, ...]:
        query_id = query["vec_id"].as_py()
        vector = query["vector"].values.to_numpy()
        hashes = query["hashes"].values.to_numpy()
        seen = self._ids == query_id
        ids = np.empty(0, np.int64)
        distances = np.empty(0)
        for depth, members in self._ascend(hashes):
            candidates = arrays.distinct(members[~seen[members]])
            seen[candidates] = True
            ids = np.append(ids, self._ids[candidates])
            distances = np.append(
                distances, np.linalg.norm(self._vectors[candidates] - vector, axis=1)
            )
            top_k = np.lexsort((ids, distances))[:k]
            ids, distances = ids[top_k], distances[top_k]
            if len(ids) == k:
                miss_probability = (
                    1 - self._bit_agreement(vector, distances[-1]) ** depth
                ) ** len(hashes)
                if miss_probability < 1 - recall:
                    break
        return np.full(len(ids), query_id), ids, distances

    def _ascend(self, hashes: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each prefix length, from the longest match to 0, and the row indices it adds."""
        low = high = np.searchsorted(self._hashes, hashes)
        adjacent_hashes = self._hashes.take([low - 1, low], mode="clip")
        for shift in range(
            int((adjacent_hashes ^ hashes).min()).bit_length(), HASH_BITS + 1
        ):
            prefix = hashes >> shift
            new_low, new_high = np.searchsorted(
                self._hashes, np.array([prefix, prefix + 1]) << shift
            )
            new_indices = arrays.concat_ranges(
                np.append(new_low, high), np.append(low - new_low, new_high - high)
            )
            yield HASH_BITS - shift, self._members[new_indices]
            low, high = new_low, new_high

    def _bit_agreement(self, vector: np.ndarray, radius: float) -> float:
        """Return the minimum per-bit collision probability for shard vectors within ``radius``."""
        norm = np.linalg.norm(vector)
        tangent_squared = norm**2 - radius**2
        worst_case_norm = np.clip(np.sqrt(max(tangent_squared, 0)), *self._norm_range)
        cosine = (tangent_squared + worst_case_norm**2) / (2 * norm * worst_case_norm)
        return 1 - np.arccos(np.clip(cosine, -1, 1)) / np.pi


def _estimate_row_bytes(n_trees: int) -> Column:
    return size("vector").cast("long") * 8 + n_trees * 8


def _prepare_vectors(vectors: DataFrame) -> DataFrame:
    vec_id = col("vec_id").cast("long")
    vector = col("embedding").cast("array<double>")
    is_finite = forall(vector, lambda value: F.abs(value) < math.inf)
    valid_vectors = vectors.filter(
        vec_id.isNotNull() & is_finite & exists(vector, lambda value: value != 0)
    )
    deduplicated = valid_vectors.groupBy(vec_id.alias("vec_id")).agg(
        F.min(vector).alias("vector")
    )
    return stored(deduplicated, "vectors")


def _with_hashes(vectors: DataFrame, n_trees: int, seed: int) -> DataFrame:
    def hash_vectors(batch: pa.Array) -> pa.Array:
        dims = batch.value_lengths().to_numpy()
        hashes = np.tile(np.arange(n_trees) << HASH_BITS, (len(batch), 1))
        for dim in np.unique(dims):
            hyperplanes = np.random.default_rng(seed).standard_normal(
                (dim, n_trees * HASH_BITS)
            )
            dim_indices = np.flatnonzero(dims == dim)
            for indices in np.array_split(
                dim_indices, math.ceil(len(dim_indices) / _HASH_BATCH_SIZE)
            ):
                sign_bits = (
                    batch.take(indices).flatten().to_numpy().reshape(-1, dim)
                    @ hyperplanes
                    > 0
                )
                packed = np.packbits(
                    sign_bits.reshape(len(indices), n_trees, HASH_BITS), axis=2
                )
                hashes[indices] |= packed @ (1 << np.arange(0, HASH_BITS, 8))
        return pa.ListArray.from_arrays(
            np.arange(len(batch) + 1) * n_trees, hashes.ravel()
        )

    return vectors.withColumn(
        "hashes", arrow_udf(hash_vectors, "array<long>")("vector")
    )
