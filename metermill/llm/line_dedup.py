"""Deduplicate boilerplate lines shared by many documents, keeping each in only one document.

Only line hashes are shuffled. They are range-partitioned and sorted by document and position, so
the document that keeps a line is scanned first and a very frequent line can span many partitions.
The result is one compressed bitmap per document, which can be stored instead of a second copy of
the corpus and applied at read time.
"""

import zlib
from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, collect_set, dense_rank, flatten, size

from metermill.llm import arrays, texts
from metermill.llm.tables import stored
from metermill.operators.lookups import broadcast_if_small
from metermill.sources.scratch import materialize_with_cleanup

_OCCURRENCE_SCHEMA = """
    doc struct<doc_id: long, text_hash: long>, n_lines long, line_numbers array<int>,
    hash_high long, hash_low long, settled boolean
"""
_LINE_KEY_COLUMNS = ["hash_high", "hash_low"]
_SLICE_BYTES = 2**23


def build_keep_bitmaps(
    docs: DataFrame, *, min_chars: int = 40, min_documents: int = 5
) -> DataFrame:
    """Return ``doc``, ``n_lines``, ``n_dropped`` and the ``keep`` bitmap per distinct document.

    Texts are split on line feeds. A line's deduplication key is the line with leading and trailing
    ASCII whitespace stripped and A to Z lower-cased; keys are compared by a 128-bit hash. A key of
    at least ``min_chars`` code points that occurs in at least ``min_documents`` documents is kept
    only in the document with the largest id, which retains all of its occurrences.

    A null or empty text counts as one empty line. Rows that share an id count as one document, as
    do all rows with a null id, which ranks below every other id. Empty input gives an empty result.
    Long texts are not truncated, and other columns are ignored.
    """

    def hash_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in texts.slice_text_batches(batches, _SLICE_BYTES):
            yield _extract_line_occurrences(batch, min_chars, min_documents)

    def encode_bitmaps(n_lines: pa.Array, dropped: pa.Array) -> pa.Array:
        return pa.array(
            map(encode_bitmap, n_lines.to_pylist(), dropped.to_pylist()), pa.binary()
        )

    def compute_bitmaps() -> DataFrame:
        keyed_docs = docs.select(texts.document_key(), texts.text_bytes())
        occurrences = stored(
            keyed_docs.mapInArrow(hash_lines, _OCCURRENCE_SCHEMA), "line-hashes"
        )
        duplicates = _find_duplicate_occurrences(
            occurrences.filter(~col("settled")), min_documents
        )
        dropped = flatten(collect_set("line_numbers")).alias("dropped")
        dropped_by_doc = (
            occurrences.filter("settled")
            .unionByName(duplicates)
            .groupBy("doc", "n_lines")
            .agg(dropped)
        )
        return dropped_by_doc.select(
            "doc",
            "n_lines",
            size("dropped").cast("long").alias("n_dropped"),
            arrow_udf(encode_bitmaps, "binary")("n_lines", "dropped").alias("keep"),
        )

    return materialize_with_cleanup(docs.sparkSession, compute_bitmaps, "keep-bitmaps")


def apply_bitmaps(docs: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``n_lines``, ``n_dropped`` and the deduplicated ``text`` for each row."""

    def filter_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in texts.slice_text_batches(batches, _SLICE_BYTES):
            original_texts = batch["text"].to_pylist()
            filtered_texts = map(
                _filter_lines, original_texts, batch["keep"].to_pylist()
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc"].field("doc_id"),
                    "n_lines": [text.count(b"\n") + 1 for text in original_texts],
                    "n_dropped": batch["n_dropped"].fill_null(0),
                    "text": pa.array(filtered_texts, pa.binary()),
                }
            )

    bitmaps_with_drops = (
        broadcast_if_small(bitmaps).filter(col("n_dropped") > 0).drop("n_lines")
    )
    joined = docs.select(texts.document_key(), texts.text_bytes()).join(
        bitmaps_with_drops, "doc", "left"
    )
    result = joined.mapInArrow(
        filter_batches, "doc_id long, n_lines long, n_dropped long, text binary"
    )
    return result.withColumn("text", col("text").cast("string"))


def encode_bitmap(n_lines: int, dropped: list[int]) -> bytes:
    """Encode a DEFLATE-compressed bitmap with one bit per line, set for the lines to keep."""
    keep_mask = np.ones(n_lines, bool)
    keep_mask[dropped] = False
    return zlib.compress(np.packbits(keep_mask).tobytes(), wbits=-9)


def decode_bitmap(n_lines: int, bitmap: bytes) -> np.ndarray:
    """Decode a bitmap into a boolean mask of the lines to keep."""
    packed = np.frombuffer(zlib.decompress(bitmap, wbits=-9), np.uint8)
    return np.unpackbits(packed, count=n_lines).astype(bool)


def _filter_lines(text: bytes, bitmap: bytes | None) -> bytes:
    if bitmap is None:
        return text
    lines = text.split(b"\n")
    return b"\n".join(compress(lines, decode_bitmap(len(lines), bitmap)))


def _extract_line_occurrences(
    batch: pa.RecordBatch, min_chars: int, min_documents: int
) -> pa.RecordBatch:
    """Return one row per line key and document, plus one placeholder row per document.

    Placeholders are marked ``settled`` and list no lines, so every document reaches the output.
    """
    n_lines = []
    doc_indices = []
    line_numbers = []
    digests = []
    for doc_idx, text in enumerate(batch["text"].to_pylist()):
        lines = text.lower().split(b"\n")
        line_numbers_by_key: dict[bytes, list[int]] = {}
        for line_number, key in enumerate(map(bytes.strip, lines)):
            if len(key) >= min_chars and len(key.decode(errors="replace")) >= min_chars:
                line_numbers_by_key.setdefault(key, []).append(line_number)
        n_lines.append(len(lines))
        doc_indices += [doc_idx] * len(line_numbers_by_key)
        line_numbers += line_numbers_by_key.values()
        digests += map(xxhash.xxh3_128_digest, line_numbers_by_key)

    hash_high, hash_low = np.frombuffer(b"".join(digests), np.int64).reshape(-1, 2).T
    is_duplicate = _local_duplicate_mask(
        hash_high, hash_low, _get_doc_ids(batch)[doc_indices], min_documents
    )
    placeholder_indices = np.arange(batch.num_rows)
    doc_idx = np.concatenate([np.array(doc_indices, np.int64), placeholder_indices])
    return pa.record_batch(
        {
            "doc": batch["doc"].take(doc_idx),
            "n_lines": np.array(n_lines)[doc_idx],
            "line_numbers": pa.array(
                line_numbers + [[]] * batch.num_rows, pa.list_(pa.int32())
            ),
            "hash_high": np.pad(hash_high, (0, batch.num_rows)),
            "hash_low": np.pad(hash_low, (0, batch.num_rows)),
            "settled": np.pad(is_duplicate, (0, batch.num_rows), constant_values=True),
        }
    )


def _local_duplicate_mask(
    hash_high: np.ndarray, hash_low: np.ndarray, doc_ids: np.ndarray, min_documents: int
) -> np.ndarray:
    """Flag occurrences ranked after the first ``min_documents`` documents per key in this slice.

    These are guaranteed to be dropped, and the preceding documents are enough to show globally that
    the key meets the threshold. Each slice therefore shuffles at most ``min_documents`` documents
    per key, however frequent the line is.
    """
    order = np.lexsort((~doc_ids, hash_low, hash_high))
    n_preceding = _count_preceding_documents(
        arrays.row_change_mask(hash_high[order], hash_low[order]), doc_ids[order]
    )
    is_duplicate = np.empty(len(order), bool)
    is_duplicate[order] = n_preceding >= max(min_documents, 1)
    return is_duplicate


def _get_doc_ids(batch: pa.RecordBatch) -> np.ndarray:
    return batch["doc"].field("doc_id").fill_null(np.iinfo(np.int64).min).to_numpy()


def _count_preceding_documents(
    is_new_key: np.ndarray, doc_ids: np.ndarray
) -> np.ndarray:
    """Count the other documents with the same key that precede each sorted occurrence."""
    documents_seen = np.cumsum(is_new_key | arrays.row_change_mask(doc_ids))
    return documents_seen - np.maximum.accumulate(documents_seen * is_new_key)


def _find_duplicate_occurrences(
    occurrences: DataFrame, min_documents: int
) -> DataFrame:
    """Return the line occurrences to drop.

    Range partitioning includes the document id, so a hot key is spread across tasks.
    """

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _scan_sorted_partition(batches, min_documents)

    doc_id_desc = col("doc.doc_id").desc_nulls_last()
    partitioned = occurrences.repartitionByRange(*_LINE_KEY_COLUMNS, doc_id_desc)
    sorted_occurrences = partitioned.sortWithinPartitions(
        *_LINE_KEY_COLUMNS, doc_id_desc, "line_numbers"
    )
    scanned = stored(
        sorted_occurrences.mapInArrow(scan_partition, _OCCURRENCE_SCHEMA), "later-lines"
    )
    key_window = Window.partitionBy(*_LINE_KEY_COLUMNS)
    boundary_duplicates = (
        scanned.filter(~col("settled"))
        .withColumn("place", dense_rank().over(key_window.orderBy(doc_id_desc)))
        .withColumn("n_documents", F.max("place").over(key_window))
        .filter((col("place") > 1) & (col("n_documents") >= min_documents))
    )
    return scanned.filter("settled").union(
        boundary_duplicates.select(occurrences.columns)
    )


def _scan_sorted_partition(
    batches: Iterator[pa.RecordBatch], min_documents: int
) -> Iterator[pa.RecordBatch]:
    """Yield a sorted partition's duplicates, marked ``settled``, and its unresolved boundary rows.

    The partition's first and last keys may continue in other partitions. For these two keys, the
    first ``min_documents`` documents are emitted with ``settled`` false, which is enough to resolve
    a key across any number of partitions.
    """
    pending, in_first_key = [], True
    for batch in batches:
        rows = pa.concat_batches([*pending, batch])
        is_new_key = arrays.row_change_mask(
            *(rows[column].to_numpy() for column in _LINE_KEY_COLUMNS)
        )
        key_idx = np.cumsum(is_new_key) - 1
        n_preceding = _count_preceding_documents(is_new_key, _get_doc_ids(rows))
        is_frequent = (
            np.maximum.reduceat(n_preceding, np.flatnonzero(is_new_key))[key_idx] + 1
            >= min_documents
        )
        is_last_key = key_idx == key_idx[-1]
        is_first_key = (key_idx == 0) & in_first_key & ~is_last_key
        is_duplicate = np.where(
            is_first_key | is_last_key,
            n_preceding >= max(min_documents, 1),
            is_frequent & (n_preceding > 0),
        )
        flagged = rows.drop_columns("settled").append_column(
            rows.field("settled"), pa.array(is_duplicate)
        )
        yield flagged.filter(is_duplicate | is_first_key)
        pending = [rows.filter(is_last_key & ~is_duplicate)]
        in_first_key = in_first_key and is_last_key.all()
    yield from pending
