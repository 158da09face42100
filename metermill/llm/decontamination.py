"""Find benchmark passages in training documents using a positional inverted index.

The index is partitioned by document. Each row is a segment holding the postings for a few
megabytes of text, so the posting list of a frequent term is distributed across all segments.
A stored index can be reused for any number of benchmarks. Phrase search generates candidates from
the rarest term, then filters them using the other terms' positions and offsets within the phrase.

Words are runs of ASCII letters, digits and any non-ASCII characters, with A to Z lower-cased.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_sort,
    arrays_zip,
    coalesce,
    col,
    collect_set,
    flatten,
    inline,
    length,
    lit,
    monotonically_increasing_id,
    struct,
)

from metermill.llm import arrays, texts
from metermill.llm.tables import (
    LARGE_ROW_WRITE_OPTIONS,
    merge_spans,
    stored,
    cross_join_query_blocks,
)
from metermill.operators.lookups import broadcast_if_small
from metermill.sources.scratch import materialize_with_cleanup

_DOC_KEY_TYPE = "struct<doc_id: long, text_hash: long>"
_SEGMENT_SCHEMA = f"docs array<{_DOC_KEY_TYPE}>, n_words array<long>, terms array<binary>, postings binary"
_MATCH_SCHEMA = f"doc {_DOC_KEY_TYPE}, item_id string, start long, end long"
_CANDIDATES_AT_ONCE = 500_000
_CHECKSUM_BASE = 1_000_003
_MISSING_WORD_ID = -1


class _PhraseWindows(NamedTuple):
    """Phrases from a block of benchmark items, encoded as rows of indices into ``vocabulary``."""

    item_ids: pa.Array
    vocabulary: pa.Array
    items: np.ndarray
    words: np.ndarray


def build_index(
    docs: DataFrame, path: str | None = None, segment_bytes: int = 2**22
) -> DataFrame:
    """Build a positional inverted index and write it to a new table at ``path`` or a scratch table.

    Each segment stores its ``docs``, their ``n_words`` and its distinct ``terms``. Its ``postings``
    are encoded as ``term_id * segment_word_count + position``, sorted ascending and compressed.
    """

    def build_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in texts.slice_text_batches(batches, segment_bytes):
            tokenized = texts.tokenize(
                batch["text"].to_pylist(), texts.PUNCTUATION_SPLIT_TABLE
            )
            num_tokens = len(tokenized.tokens)
            postings = arrays.pack_sorted(
                np.sort(tokenized.tokens * num_tokens + np.arange(num_tokens))
            )
            yield texts.single_row_batch(
                docs=batch["doc"],
                n_words=tokenized.per_text,
                terms=tokenized.vocabulary,
                postings=postings,
            )

    segments_df = docs.select(texts.document_key(), texts.text_bytes()).mapInArrow(
        build_segments, _SEGMENT_SCHEMA
    )
    index_df = segments_df.withColumn("segment", monotonically_increasing_id())
    if path is None:
        return stored(index_df, "postings", large_rows=True)
    index_df.write.options(**LARGE_ROW_WRITE_OPTIONS).parquet(
        path, mode="errorifexists"
    )
    return docs.sparkSession.read.parquet(path)


def find_matches(
    index_df: DataFrame,
    benchmark: DataFrame,
    *,
    window: int = 10,
    slop: int = 0,
    block_bytes: int = 2**20,
) -> DataFrame:
    """Return maximal word spans (``doc``, ``item_id``, ``start``, ``end``) matching benchmark items.

    Each sliding window of ``window`` words in a benchmark ``text`` is a phrase. A shorter item
    yields one phrase, and an item with null text or no words yields none. A match is anchored at
    the phrase's first word, and every other word must be within ``slop`` positions of its expected
    position in the same document. ``slop=0`` requires an exact match; larger values tolerate
    insertions, deletions and transpositions.
    """

    def search_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_block, windows = None, None
        for batch in batches:
            for row in batch.to_struct_array():
                if row["block"] != current_block:
                    current_block = row["block"]
                    windows = _build_phrase_windows(row["queries"].values, window)
                yield from _search_segment(row, windows, slop)

    items_df = benchmark.select(col("item_id").cast("string"), texts.text_bytes())
    segment_blocks_df = cross_join_query_blocks(
        index_df, "segment", items_df, length("text") + 32, block_bytes
    )
    return merge_spans(
        segment_blocks_df.mapInArrow(search_segments, _MATCH_SCHEMA), ["doc", "item_id"]
    )


def summarize_contamination(index_df: DataFrame, matches_df: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_hit`` and sorted ``item_ids`` for each indexed row.

    ``n_hit`` is the number of matched words. Null or empty text has zero words. Rows with a
    duplicate or null ID are each evaluated on their own text. Items with a null ID count toward
    ``n_hit`` but are omitted from ``item_ids``, which is deduplicated. An empty benchmark produces
    no matches, and an empty index produces an empty result. Text is indexed without truncation,
    and other columns are ignored.
    """
    merged_spans_df = merge_spans(
        matches_df, ["doc"], collect_set("item_id").alias("item_ids")
    )
    hits_df = merged_spans_df.groupBy("doc").agg(
        F.sum(col("end") - col("start")).alias("n_hit"),
        array_sort(array_distinct(flatten(collect_set("item_ids")))).alias("item_ids"),
    )
    indexed_docs_df = index_df.select(
        inline(arrays_zip(col("docs").alias("doc"), "n_words"))
    )
    return indexed_docs_df.join(hits_df, "doc", "left").select(
        "doc.doc_id",
        "n_words",
        coalesce("n_hit", lit(0)).alias("n_hit"),
        coalesce("item_ids", array()).alias("item_ids"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, *, window: int = 10, slop: int = 0
) -> DataFrame:
    """Return the rows of ``docs`` that contain no benchmark phrase, preserving all columns."""

    def find_contaminated_keys() -> DataFrame:
        matches_df = find_matches(
            build_index(docs), benchmark, window=window, slop=slop
        )
        return matches_df.select("doc").distinct()

    contaminated_df = broadcast_if_small(
        materialize_with_cleanup(
            docs.sparkSession, find_contaminated_keys, "contaminated"
        )
    )
    keyed_df = docs.select(texts.document_key(), struct("*").alias("row"))
    return keyed_df.join(contaminated_df, "doc", "left_anti").select("row.*")


def _build_phrase_windows(items: pa.StructArray, window_size: int) -> _PhraseWindows:
    tokenized = texts.tokenize(
        items.field("text").to_pylist(), texts.PUNCTUATION_SPLIT_TABLE
    )
    item_offsets = arrays.lengths_to_offsets(tokenized.per_text)
    phrase_counts = np.maximum(
        tokenized.per_text - window_size + 1, np.minimum(tokenized.per_text, 1)
    )
    item_idx = arrays.parent_indices(phrase_counts)
    positions = arrays.concat_ranges(item_offsets[:-1], phrase_counts)[
        :, None
    ] + np.arange(window_size)
    in_bounds = positions < item_offsets[item_idx + 1, None]
    phrases = np.where(
        in_bounds, tokenized.tokens[np.where(in_bounds, positions, 0)], _MISSING_WORD_ID
    )
    # Sort by checksum to deduplicate phrases within each item and avoid redundant lookups.
    rows = np.column_stack([item_idx, phrases])
    rows = rows[np.argsort(rows @ _CHECKSUM_BASE ** np.arange(window_size + 1))]
    distinct_rows = rows[arrays.row_change_mask(*rows.T)]
    return _PhraseWindows(
        items.field("item_id"),
        tokenized.vocabulary,
        distinct_rows[:, 0],
        distinct_rows[:, 1:],
    )


def _search_segment(
    segment: pa.StructScalar, windows: _PhraseWindows, slop: int
) -> Iterator[pa.RecordBatch]:
    doc_offsets = arrays.lengths_to_offsets(segment["n_words"].values.to_numpy())
    num_tokens = doc_offsets[-1]
    postings = np.append(
        arrays.unpack_sorted(segment["postings"].as_py()), np.iinfo(np.int64).max
    )
    term_ids = (
        pc.index_in(windows.vocabulary, segment["terms"].values)
        .fill_null(-1)
        .to_numpy()
    )
    term_bases = term_ids * num_tokens
    posting_starts = np.searchsorted(postings, term_bases)
    term_freqs = np.searchsorted(postings, term_bases + num_tokens) - posting_starts
    # Padding in short phrases (-1) indexes the appended sentinel, so it sorts as the most frequent term.
    phrase_term_freqs = np.append(term_freqs, num_tokens + 1)[windows.words]
    candidate_phrases = np.flatnonzero(phrase_term_freqs.min(axis=1) > 0)
    word_offsets = np.argsort(phrase_term_freqs[candidate_phrases], axis=1)
    words_by_freq = np.take_along_axis(
        windows.words[candidate_phrases], word_offsets, axis=1
    )

    slop_shifts = np.arange(-slop, slop + 1)
    for chunk in arrays.slice_by_size(
        term_freqs[words_by_freq[:, 0]] * len(slop_shifts), _CANDIDATES_AT_ONCE
    ):
        rarest_words = words_by_freq[chunk, 0]
        positions = (
            postings[
                arrays.concat_ranges(
                    posting_starts[rarest_words], term_freqs[rarest_words]
                )
            ]
            % num_tokens
        )
        phrase_idx = np.repeat(
            chunk.start + arrays.parent_indices(term_freqs[rarest_words]),
            len(slop_shifts),
        )
        doc_idx = np.repeat(
            np.searchsorted(doc_offsets, positions, "right") - 1, len(slop_shifts)
        )
        start = (positions[:, None] + slop_shifts).ravel() - word_offsets[phrase_idx, 0]
        for rank in range(words_by_freq.shape[1]):
            word_id = words_by_freq[phrase_idx, rank]
            offset = word_offsets[phrase_idx, rank]
            tolerance = np.where(offset == 0, 0, slop)
            low = term_bases[word_id] + np.maximum(
                start + offset - tolerance, doc_offsets[doc_idx]
            )
            high = term_bases[word_id] + np.minimum(
                start + offset + tolerance, doc_offsets[doc_idx + 1] - 1
            )
            is_match = (word_id == _MISSING_WORD_ID) | (
                postings[np.searchsorted(postings, low)] <= high
            )
            phrase_idx = phrase_idx[is_match]
            doc_idx = doc_idx[is_match]
            start = start[is_match]
        if len(start):
            end = np.minimum(
                start + (words_by_freq[phrase_idx] != _MISSING_WORD_ID).sum(axis=1),
                doc_offsets[doc_idx + 1],
            )
            item_idx, doc_idx, start, end = _merge_overlapping_matches(
                windows.items[candidate_phrases[phrase_idx]], doc_idx, start, end
            )
            yield pa.record_batch(
                {
                    "doc": segment["docs"].values.take(doc_idx),
                    "item_id": windows.item_ids.take(item_idx),
                    "start": start - doc_offsets[doc_idx],
                    "end": end - doc_offsets[doc_idx],
                }
            )


def _merge_overlapping_matches(
    item: np.ndarray, doc: np.ndarray, start: np.ndarray, end: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Merge overlapping matches before the shuffle. Assumes an item's phrases have equal length."""
    order = np.lexsort((start, item))
    item = item[order]
    doc = doc[order]
    start = start[order]
    end = end[order]
    group_starts = np.flatnonzero(
        arrays.row_change_mask(item, doc) | (start > np.roll(end, 1))
    )
    return (
        item[group_starts],
        doc[group_starts],
        start[group_starts],
        np.maximum.reduceat(end, group_starts),
    )
