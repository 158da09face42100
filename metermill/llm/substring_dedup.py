"""Exact substring deduplication across a corpus, using sharded suffix arrays.

A window is a substring of the minimum match length, and its anchor (minimizer) is its substring
with the smallest hash. Equal windows have equal anchors, so texts are split into overlapping chunks
with one anchor each, and the chunks are sharded by anchor. The per-shard suffix arrays then find
exactly the same repeats as a single suffix array over the whole corpus.

Three steps keep shards small without losing a match. Chunks whose anchor occurs only once in the
corpus are filtered out. Identical chunks are deduplicated and carry a copy count. Anchors that are
still skewed have their chunks split recursively with longer anchors, up to the window length.
"""

from collections.abc import Iterator, Sequence
from itertools import compress

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    lit,
    sort_array,
    struct,
)

from metermill.llm import arrays, suffix_arrays, texts
from metermill.llm.tables import merge_spans, stored, materialize_result
from metermill.operators.lookups import broadcast_if_small

# Texts are keyed by two longs: (id, text hash) for a document, (anchor, content hash) for a chunk.
_OWNER_KEY_COLUMNS = ["owner", "version"]
_VARIANT_KEY_COLUMNS = ["anchor", "content"]
_CHUNK_SCHEMA = """
    owner long, version long, start int, length int, anchor long, content long, copies long,
    recurs boolean
"""
_SAMPLE_SCHEMA = "owner long, version long, copies long, text binary, crowded boolean"
_SPAN_SCHEMA = "owner long, version long, start long, end long"

_WORD_BYTES = 8
_POSITION_BITS = 24
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_SEPARATOR = 1
_SLICE_BYTES = 2**22
_WINDOWS_AT_ONCE = 2**16
_WINDOWS_PER_CHUNK = 256


def repeated_spans(
    docs: DataFrame,
    *,
    min_bytes: int = 200,
    max_variants: int = 512,
    shard_bytes: int = 2**21,
) -> DataFrame:
    """Return the sorted, maximal byte ``spans`` (``start``, ``end``) of each ``doc`` with repeats.

    A byte is in a span if it belongs to a substring of ``min_bytes`` UTF-8 bytes that also occurs
    at another position, in the same text or another. Every occurrence is reported, including the
    first. An anchor with more than ``max_variants`` distinct chunks is split, and each suffix array
    covers about ``shard_bytes``; neither setting affects the result.

    Null, empty and short texts have no spans. Ids do not affect matching: duplicate rows match each
    other, and rows with a null id are treated like any other. Empty input gives an empty result.
    Texts are never truncated, and other columns are ignored.
    """
    if min_bytes < _WORD_BYTES:
        raise ValueError(f"min_bytes must be at least {_WORD_BYTES}, not {min_bytes}")

    def compute_spans() -> DataFrame:
        corpus = docs.select(texts.doc_id(), texts.text_hash(), texts.text_bytes())
        corpus = corpus.toDF(*_OWNER_KEY_COLUMNS, "text").withColumn(
            "copies", lit(1).cast("long")
        )
        spans_df = _find_repeated_spans(
            corpus, min_bytes, _anchor_lengths(min_bytes), max_variants, shard_bytes
        )
        sorted_spans = sort_array(collect_list(struct("start", "end"))).alias("spans")
        doc_key = struct(
            col("owner").alias("doc_id"), col("version").alias("text_hash")
        )
        doc_spans_df = (
            merge_spans(spans_df, _OWNER_KEY_COLUMNS)
            .groupBy(*_OWNER_KEY_COLUMNS)
            .agg(sorted_spans)
        )
        return doc_spans_df.select(doc_key.alias("doc"), "spans")

    return materialize_result(docs.sparkSession, compute_spans, "repeated-spans")


def remove_spans(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """Remove the spans from each text, returning ``doc_id``, ``n_bytes``, ``spans`` and ``kept``.

    ``kept`` holds the remaining bytes. It is binary because a span may end inside a multi-byte
    character. A null text is treated as empty.
    """

    def strip_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in texts.slice_text_batches(batches, _SLICE_BYTES):
            stripped = map(
                _strip_spans, batch["text"].to_pylist(), batch["spans"].to_pylist()
            )
            yield batch.drop_columns("text").append_column(
                "kept", pa.array(stripped, pa.binary())
            )

    keyed_df = docs.select(texts.document_key(), texts.text_bytes())
    joined_df = keyed_df.join(spans, "doc", "left").select(
        "doc.doc_id",
        F.length("text").cast("long").alias("n_bytes"),
        coalesce("spans", array()).alias("spans"),
        "text",
    )
    return joined_df.mapInArrow(
        strip_batches,
        "doc_id long, n_bytes long, spans array<struct<start: long, end: long>>, kept binary",
    )


def _strip_spans(text: bytes, spans: list[dict[str, int]]) -> bytes:
    starts = [0, *(span["end"] for span in spans)]
    ends = [*(span["start"] for span in spans), len(text)]
    return b"".join(text[start:end] for start, end in zip(starts, ends))


def _anchor_lengths(min_bytes: int) -> list[int]:
    """Return increasing anchor lengths up to the window length. Short anchors give fewer chunks."""
    lengths = [max(_WORD_BYTES, min(64, min_bytes // 3))]
    while lengths[-1] < min_bytes:
        lengths.append(min_bytes - (min_bytes - lengths[-1]) // 12)
    return lengths


def _find_repeated_spans(
    corpus: DataFrame,
    min_bytes: int,
    anchor_lengths: Sequence[int],
    max_variants: int,
    shard_bytes: int,
) -> DataFrame:
    """Return possibly overlapping spans covering all repeated windows, accounting for ``copies``."""

    def search_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in _group_into_shards(batches, shard_bytes):
            yield _find_repeats_in_shard(shard, min_bytes)

    anchor_bytes, *remaining_lengths = anchor_lengths
    chunks_df = materialize_result(
        corpus.sparkSession,
        lambda: _find_shared_chunks(corpus, min_bytes, anchor_bytes),
        "pieces",
    )
    samples_df = stored(
        _sample_distinct_chunks(corpus, chunks_df, max_variants), "samples"
    )
    needs_split = col("crowded") & lit(bool(remaining_lengths))
    partitioned_df = (
        samples_df.filter(~needs_split).drop("crowded").repartition("owner")
    )
    spans_df = partitioned_df.sortWithinPartitions(*_OWNER_KEY_COLUMNS).mapInArrow(
        search_shards, _SPAN_SCHEMA
    )
    skewed_df = samples_df.filter(needs_split).drop("crowded")
    if not skewed_df.isEmpty():
        # A re-split chunk can yield one span per window, so merge them before joining to its copies.
        overlapping_df = _find_repeated_spans(
            skewed_df, min_bytes, remaining_lengths, max_variants, shard_bytes
        )
        spans_df = spans_df.union(merge_spans(overlapping_df, _OWNER_KEY_COLUMNS))
    return chunks_df.join(
        spans_df.toDF(*_VARIANT_KEY_COLUMNS, "first", "stop"), _VARIANT_KEY_COLUMNS
    ).select(
        *_OWNER_KEY_COLUMNS,
        (col("start") + col("first")).alias("start"),
        (col("start") + col("stop")).alias("end"),
    )


def _find_shared_chunks(
    corpus: DataFrame, min_bytes: int, anchor_bytes: int
) -> DataFrame:
    """Return the locations of chunks whose anchor occurs more than once."""

    def chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in texts.slice_text_batches(batches, _SLICE_BYTES):
            if chunks := list(_split_into_chunks(batch, min_bytes, anchor_bytes)):
                yield pa.concat_batches(chunks)

    chunks_df = stored(corpus.mapInArrow(chunk_batches, _CHUNK_SCHEMA), "all-pieces")
    occurrences = F.sum(col("copies") + col("recurs").cast("long")).alias("occurrences")
    shared_anchors_df = (
        chunks_df.groupBy("anchor").agg(occurrences).filter(col("occurrences") > 1)
    )
    shared_anchors_df = stored(shared_anchors_df.select("anchor"), "shared-anchors")
    return chunks_df.drop("recurs").join(shared_anchors_df, "anchor", "left_semi")


def _sample_distinct_chunks(
    corpus: DataFrame, chunks_df: DataFrame, max_variants: int
) -> DataFrame:
    """Return each distinct chunk as a standalone text, extracted from an arbitrary occurrence."""

    def extract_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in texts.slice_text_batches(batches, _SLICE_BYTES):
            full_texts, requests = batch["text"].to_pylist(), batch["wanted"]
            anchor, content, copies, is_skewed, start, length = (
                requests.flatten().flatten()
            )
            locations = zip(
                requests.value_parent_indices().tolist(),
                start.tolist(),
                length.tolist(),
            )
            text = pa.array(
                (full_texts[row][pos : pos + size] for row, pos, size in locations),
                pa.binary(),
            )
            yield pa.record_batch(
                [anchor, content, copies, text, is_skewed],
                [*_OWNER_KEY_COLUMNS, "copies", "text", "crowded"],
            )

    location_aggs = (
        F.first(name).alias(name) for name in (*_OWNER_KEY_COLUMNS, "start", "length")
    )
    variants_df = chunks_df.groupBy(*_VARIANT_KEY_COLUMNS).agg(
        F.sum("copies").alias("copies"), *location_aggs
    )
    variants_df = stored(variants_df, "variants")
    skewed_anchors_df = stored(
        variants_df.groupBy("anchor").count().filter(col("count") > max_variants),
        "busy",
    )
    is_skewed = col("count").isNotNull().alias("crowded")
    request = struct(*_VARIANT_KEY_COLUMNS, "copies", is_skewed, "start", "length")
    join_key = struct(*_OWNER_KEY_COLUMNS).alias("key")
    flagged_df = variants_df.join(
        broadcast_if_small(skewed_anchors_df), "anchor", "left"
    )
    grouped_requests = flagged_df.select(join_key, request.alias("request")).groupBy(
        "key"
    )
    requests_df = grouped_requests.agg(collect_list("request").alias("wanted"))
    return (
        corpus.select(join_key, "text")
        .join(requests_df, "key")
        .mapInArrow(extract_chunks, _SAMPLE_SCHEMA)
    )


def _split_into_chunks(
    rows: pa.RecordBatch, min_bytes: int, anchor_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split texts into chunks of consecutive windows that share an anchor.

    ``recurs`` is true if the anchor occurs at more than one position within the chunk.
    """
    row_texts = rows["text"].to_pylist()
    buffer = b"".join(row_texts)
    offsets = arrays.lengths_to_offsets(np.fromiter(map(len, row_texts), np.int64))
    boundaries = np.concatenate([offsets, offsets - min_bytes + 1])
    for block_start in range(0, len(buffer) - min_bytes + 1, _WINDOWS_AT_ONCE):
        data = buffer[block_start : block_start + _WINDOWS_AT_ONCE + min_bytes - 1]
        hashes = _rolling_hashes(data, anchor_bytes)
        anchor_pos = _sliding_argmin(hashes, min_bytes - anchor_bytes + 1)
        pos_changes = np.flatnonzero(arrays.row_change_mask(anchor_pos))
        block_bounds = (
            boundaries[
                (boundaries >= block_start)
                & (boundaries < block_start + len(anchor_pos))
            ]
            - block_start
        )
        split_points = np.union1d(
            pos_changes[arrays.row_change_mask(hashes[anchor_pos[pos_changes]])],
            block_bounds,
        )
        n_chunks = -(
            -np.diff(split_points, append=len(anchor_pos)) // _WINDOWS_PER_CHUNK
        )
        first = (
            np.repeat(split_points, n_chunks)
            + arrays.concat_ranges(0, n_chunks) * _WINDOWS_PER_CHUNK
        )
        last = np.append(first[1:], len(anchor_pos)) - 1
        row_idx = np.searchsorted(offsets, block_start + first, "right") - 1
        within_text = block_start + last + min_bytes <= offsets[row_idx + 1]
        first, last, row_idx = (
            first[within_text],
            last[within_text],
            row_idx[within_text],
        )
        chunks = (
            data[a : b + min_bytes] for a, b in zip(first.tolist(), last.tolist())
        )
        content_hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, chunks), np.uint64)
        yield pa.record_batch(
            {
                "owner": rows["owner"].take(row_idx),
                "version": rows["version"].take(row_idx),
                "start": (block_start + first - offsets[row_idx]).astype(np.int32),
                "length": (last - first + min_bytes).astype(np.int32),
                "anchor": hashes[anchor_pos[first]],
                "content": content_hashes.view(np.int64),
                "copies": rows["copies"].take(row_idx),
                "recurs": anchor_pos[first] != anchor_pos[last],
            }
        )


def _rolling_hashes(data: bytes, length: int) -> np.ndarray:
    """Hash every substring of ``length`` bytes by repeatedly combining the hashes of its halves."""
    hashes = np.ndarray(len(data) - _WORD_BYTES + 1, np.uint64, data, strides=1).copy()
    covered = _WORD_BYTES
    while covered < length:
        step = min(covered, length - covered)
        mixed = hashes[:-step] * _HASH_MULTIPLIER
        mixed ^= mixed >> 29
        mixed += hashes[step:]
        hashes, covered = mixed, covered + step
    return (hashes * _HASH_MULTIPLIER).view(np.int64)


def _sliding_argmin(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the index of the leftmost minimum in each sliding window, comparing only high bits."""
    minima = hashes >> _POSITION_BITS << _POSITION_BITS | np.arange(len(hashes))
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        minima = np.minimum(minima[:-step], minima[step:])
        covered = covered + step
    return minima & (2**_POSITION_BITS - 1)


def _group_into_shards(
    batches: Iterator[pa.RecordBatch], shard_bytes: int
) -> Iterator[list[tuple]]:
    """Group sorted samples into shards without splitting an anchor across shards.

    Duplicate input rows emit the same sample more than once, so samples are deduplicated here.
    """
    shard, size = [], 0
    for batch in batches:
        for anchor, content, copies, text in zip(*batch.to_pydict().values()):
            if size >= shard_bytes and anchor != shard[-1][0]:
                yield shard
                shard, size = [], 0
            if not shard or (anchor, content) != shard[-1][:2]:
                shard.append((anchor, content, copies, text))
                size += len(text)
    if shard:
        yield shard


def _find_repeats_in_shard(shard: list[tuple], min_bytes: int) -> pa.RecordBatch:
    *metadata, chunks = zip(*shard)
    anchors, content_hashes, copies = map(np.array, metadata)
    sizes = np.fromiter(map(len, chunks), np.int64) + 1
    offsets = arrays.lengths_to_offsets(sizes)
    is_repeat = np.zeros(offsets[-1], bool)
    # A duplicated chunk repeats in full. Index it only if a unique chunk shares its anchor.
    is_duplicated = copies > 1
    if (needs_index := np.isin(anchors, anchors[~is_duplicated])).any():
        is_repeat[np.repeat(needs_index, sizes)] = _repeat_start_mask(
            [*compress(chunks, needs_index)], min_bytes
        )
    is_repeat[
        arrays.concat_ranges(
            offsets[:-1][is_duplicated], sizes[is_duplicated] - min_bytes
        )
    ] = True

    run_starts, run_ends = (
        np.flatnonzero(np.diff(is_repeat, prepend=False)).reshape(-1, 2).T
    )
    chunk_idx = np.searchsorted(offsets, run_starts, "right") - 1
    return pa.record_batch(
        {
            "owner": anchors[chunk_idx],
            "version": content_hashes[chunk_idx],
            "start": run_starts - offsets[chunk_idx],
            "end": run_ends - 1 + min_bytes - offsets[chunk_idx],
        }
    )


def _repeat_start_mask(chunks: list[bytes], min_bytes: int) -> np.ndarray:
    """Return a mask of repeated window starts over the chunks, each followed by a separator."""
    symbols = (
        np.frombuffer(b" ".join([*chunks, b""]), np.uint8).astype(np.int16)
        + _SEPARATOR
        + 1
    )
    symbols[np.cumsum([len(chunk) + 1 for chunk in chunks]) - 1] = _SEPARATOR
    symbols[-1] = 0
    predecessors = suffix_arrays.build_predecessor_array(
        suffix_arrays.build_suffix_array(symbols)
    )
    is_repeat = (
        suffix_arrays.build_permuted_lcp(symbols, predecessors, _SEPARATOR) >= min_bytes
    )
    is_repeat[predecessors[is_repeat]] = True
    return is_repeat
