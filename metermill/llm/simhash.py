"""Near-duplicate detection using 64-bit SimHash fingerprints.

When split into b blocks, two fingerprints that differ in at most k bits match in at least b - k
blocks. Distinct fingerprints are therefore self-joined on every combination of b - k blocks, and
candidate pairs are verified by Hamming distance (Manku, Jain and Das Sarma, 2007). No pair within
the distance threshold is missed.
"""

import math
from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    lit,
    pmod,
    posexplode,
    sequence,
    size,
    struct,
    to_json,
    transform,
    xxhash64,
)

from metermill.llm import arrays, texts
from metermill.llm.components import connected_components
from metermill.llm.tables import stored
from metermill.operators.lookups import broadcast_if_small
from metermill.operators.ordering import keep_first_per_key

BITS = 64
# Approximate cost of shuffling one row, measured in fingerprint comparisons.
_COMPARISONS_PER_ROW = 64
_COMPARISONS_PER_BATCH = 1_000_000
_SHINGLES_PER_BATCH = 2**15


def compute_fingerprint(text: bytes, shingle_words: int = 4, seed: int = 42) -> int:
    """Compute a signed 64-bit SimHash by bitwise majority vote over the shingles' XXH64 hashes.

    Words are split on ASCII whitespace, and only A-Z are lowercased. A text with fewer than
    ``shingle_words`` words forms a single shingle, and a text with no words has fingerprint 0.
    """
    words = text.lower().split()
    shifted = (words[offset:] for offset in range(min(shingle_words, len(words))))
    shingles = map(b" ".join, zip(*shifted))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(seed)), np.uint64)
    bit_counts = np.zeros(BITS, np.int64)
    for start in range(0, len(hashes), _SHINGLES_PER_BATCH):
        bits = np.unpackbits(hashes[start : start + _SHINGLES_PER_BATCH].view(np.uint8))
        bit_counts += bits.reshape(-1, BITS).sum(axis=0, dtype=np.uint16)
    return int(np.packbits(bit_counts > len(hashes) // 2).view(np.int64)[0])


def group_near_duplicates(
    docs: DataFrame,
    *,
    shingle_words: int = 4,
    max_distance: int = 4,
    tile_size: int = 512,
) -> DataFrame:
    """Return each row's ``doc`` key, ``fingerprint`` and group's canonical document (``first``).

    Groups are the connected components of fingerprints within Hamming distance ``max_distance``.
    The canonical document has the smallest id; null ids sort last, and the text hash breaks ties.
    Buckets with more than ``tile_size`` fingerprints are split into tiles and compared in parallel.

    Null and blank texts have fingerprint 0 and are grouped like any other. Duplicate rows each get
    an output row, and empty input gives an empty result. Long texts are not truncated, and other
    columns are ignored.
    """

    def fingerprint_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fingerprints = (
                compute_fingerprint(text.as_py(), shingle_words)
                for text in batch["text"]
            )
            yield pa.record_batch(
                {"doc": batch["doc"], "fingerprint": pa.array(fingerprints, pa.int64())}
            )

    keyed = docs.select(texts.document_key(), texts.text_bytes())
    fingerprinted = keyed.mapInArrow(
        fingerprint_batches,
        "doc struct<doc_id: long, text_hash: long>, fingerprint long",
    )
    fingerprinted = stored(fingerprinted, "fingerprints")
    distinct = stored(
        fingerprinted.groupBy("fingerprint").agg(_canonical_doc("doc")),
        "distinct-fingerprints",
    )
    labels = connected_components(
        find_spanning_edges(distinct, max_distance, tile_size)
    )
    labelled = distinct.join(
        broadcast_if_small(labels).toDF("fingerprint", "label"), "fingerprint"
    )
    canonical_by_label = stored(
        labelled.groupBy("label").agg(_canonical_doc("first")), "leaders"
    )
    canonical_by_node = labels.join(
        broadcast_if_small(canonical_by_label), "label"
    ).select(col("node").alias("fingerprint"), col("first").alias("leader"))
    canonical_docs = distinct.join(canonical_by_node, "fingerprint", "left").select(
        "fingerprint", coalesce("leader", "first").alias("first")
    )
    groups = fingerprinted.join(
        broadcast_if_small(stored(canonical_docs, "firsts")), "fingerprint"
    )
    return groups.select("doc", "fingerprint", "first")


def drop_near_duplicates(
    docs: DataFrame, *, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep exactly one row per near-duplicate group: the canonical document, with all columns."""
    groups = group_near_duplicates(
        docs, shingle_words=shingle_words, max_distance=max_distance
    )
    is_canonical = col("doc") == col("first")
    duplicate_keys = stored(
        groups.filter(~is_canonical).select("doc").distinct(), "near-duplicates"
    )
    keyed = docs.select(texts.document_key(), struct("*").alias("row"))
    deduplicated = keyed.join(broadcast_if_small(duplicate_keys), "doc", "left_anti")
    if (
        not groups.filter(is_canonical)
        .groupBy("doc")
        .count()
        .filter(col("count") > 1)
        .isEmpty()
    ):
        deduplicated = keep_first_per_key(deduplicated, ["doc"], [to_json("row")])
    return deduplicated.select("row.*")


def choose_block_masks(n_fingerprints: int, max_distance: int) -> list[int]:
    """Return bit masks such that any fingerprints within ``max_distance`` match under at least one.

    More blocks require more masks but give longer keys and smaller buckets. The block count with
    the lowest estimated cost is used: 5 masks for thousands of fingerprints, 70 for 100 billion.
    """
    if not 0 <= max_distance < BITS:
        raise ValueError(
            f"max_distance must be from 0 to {BITS - 1}, not {max_distance}"
        )

    def estimate_cost(n_blocks: int) -> float:
        bucket_size = n_fingerprints / 2 ** (BITS * (1 - max_distance / n_blocks))
        return math.comb(n_blocks, max_distance) * (_COMPARISONS_PER_ROW + bucket_size)

    n_blocks = min(range(max_distance + 1, BITS + 1), key=estimate_cost)
    blocks = [
        sum(1 << bit for bit in range(i, BITS, n_blocks)) for i in range(n_blocks)
    ]
    masks = [sum(subset) for subset in combinations(blocks, n_blocks - max_distance)]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def find_spanning_edges(
    distinct_fingerprints: DataFrame, max_distance: int, tile_size: int
) -> DataFrame:
    """Return (``left``, ``right``) edges with the same connected components as all close pairs.

    Each tile emits a spanning forest, so a dense cluster yields edges in proportion to its size.
    """
    masks = lit(choose_block_masks(distinct_fingerprints.count(), max_distance)).cast(
        "array<long>"
    )
    keys = transform(masks, lambda mask: mask.bitwiseAND(col("fingerprint")))
    bucket_cols = ["mask", "key"]
    keyed = distinct_fingerprints.select(
        "fingerprint", posexplode(keys).alias(*bucket_cols)
    )
    part_counts = keyed.groupBy(*bucket_cols).agg(
        ceil(count("*") / tile_size).alias("n_parts")
    )
    skewed_buckets = stored(part_counts.filter(col("n_parts") > 1), "crowded-buckets")
    parts = (
        keyed.join(broadcast_if_small(skewed_buckets), bucket_cols, "left")
        .fillna({"n_parts": 1})
        .groupBy(
            *bucket_cols,
            "n_parts",
            pmod(xxhash64("fingerprint"), "n_parts").alias("part"),
        )
        .agg(collect_list("fingerprint").alias("members"))
        .filter((size("members") > 1) | (col("n_parts") > 1))
    )
    part, members = col("part"), col("members")
    tile_column = explode(sequence(part, col("n_parts") - 1)).alias("column")
    tile_row = explode(sequence(lit(0), part)).alias("row")
    left_parts = parts.select(
        *bucket_cols, part.alias("row"), tile_column, members.alias("left")
    )
    right_parts = parts.select(
        *bucket_cols, tile_row, part.alias("column"), members.alias("right")
    )
    tiles = left_parts.join(right_parts, [*bucket_cols, "row", "column"]).select(
        "left", "right"
    )

    def verify_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for tile_slice in arrays.slice_by_size(
                np.multiply(*_tile_side_lengths(batch)), _COMPARISONS_PER_BATCH
            ):
                yield _build_spanning_forest(
                    *_find_close_pairs(batch[tile_slice], max_distance)
                )

    return tiles.mapInArrow(verify_candidates, "left long, right long")


def _canonical_doc(doc_col: str) -> Column:
    sort_key = struct(
        col(doc_col)["doc_id"].isNull().alias("nameless"), col(doc_col).alias("doc")
    )
    return F.min(sort_key)["doc"].alias("first")


def _tile_side_lengths(tiles: pa.RecordBatch) -> list[np.ndarray]:
    return [np.diff(tiles[side].offsets).astype(np.int64) for side in ("left", "right")]


def _find_close_pairs(
    tiles: pa.RecordBatch, max_distance: int
) -> tuple[np.ndarray, np.ndarray]:
    heights, widths = _tile_side_lengths(tiles)
    tile_indices = arrays.parent_indices(heights)
    right_indices = arrays.concat_ranges(
        arrays.lengths_to_offsets(widths)[tile_indices], widths[tile_indices]
    )
    left = np.repeat(tiles["left"].flatten().to_numpy(), widths[tile_indices])
    right = tiles["right"].flatten().to_numpy()[right_indices]
    distance = np.bitwise_count((left ^ right).view(np.uint64))
    is_close = (distance <= max_distance) & (distance > 0)
    return left[is_close], right[is_close]


def _build_spanning_forest(left: np.ndarray, right: np.ndarray) -> pa.RecordBatch:
    """Link each fingerprint to the smallest one in its connected component, using union-find."""
    nodes = np.unique(np.concatenate([left, right]))
    src = np.searchsorted(nodes, left)
    dst = np.searchsorted(nodes, right)
    root = np.arange(len(nodes))
    while len(src):
        np.minimum.at(root, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(root, root[root]):
            root = root[root]
        is_unmerged = root[src] != root[dst]
        src = root[src[is_unmerged]]
        dst = root[dst[is_unmerged]]
    is_child = nodes[root] != nodes
    return pa.record_batch({"left": nodes[root][is_child], "right": nodes[is_child]})
