"""Score documents with a stupid-backoff n-gram model of a whole corpus (Brants et al., 2007).

The model is fully distributed. For each order, documents are exploded into n-grams, which are
aggregated into a hash-partitioned count table. That table is joined to the n-grams being scored,
and the counts are then regrouped with their documents, where the per-word scores are summed.

Rows are packed to keep shuffles small. Each n-gram row holds the distinct hashes for one block of
documents and one hash bucket, so even the most frequent n-gram is shuffled only once per block.
Each count table row is one bucket. As the number of buckets grows, rows hold fewer hashes, down to
one row per n-gram as in the naive plan. The bucket of a very frequent n-gram still receives a row
from every block, so skewed buckets are salted (the ``lane`` column): each salt value is aggregated
separately and then joined to the bucket's totals.
"""

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    try_divide,
    xxhash64,
)

from metermill.llm import arrays, texts
from metermill.llm.tables import get_shuffle_partitions, stored, collect_sum
from metermill.operators.lookups import broadcast_if_small

_BLOCK_SCHEMA = (
    "doc_ids array<long>, n_words array<long>, vocabulary binary, tokens binary"
)
_NGRAM_SCHEMA = "bucket long, block long, hashes binary, counts binary"
_COUNT_TABLE_SCHEMA = "bucket long, hashes binary, counts binary"
_JOINED_COUNTS_SCHEMA = "bucket long, block long, counts binary"
_SCORE_SCHEMA = "doc_id long, n_words long, n_unknown long, log_score double"
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_BUCKETS_PER_PARTITION = 2
# With a million n-grams per bucket, this keeps the hash collision rate below one in 10^8.
_HASHES_PER_BUCKET = 2**48


def score_documents(
    docs: DataFrame,
    corpus: DataFrame | None = None,
    *,
    order: int = 3,
    backoff: float = 0.4,
    block_bytes: int = 2**22,
    bucket_words: int = 2**20,
    lane_rows: int = 2**21,
) -> DataFrame:
    """Score each row of ``docs`` with a stupid-backoff n-gram model.

    Returns ``doc_id``, ``n_words``, ``n_unknown``, ``log_score`` (base 10) and ``perplexity``.

    A word's score is the count of the longest known n-gram ending in it, divided by the count of
    that n-gram's context and multiplied by ``backoff`` for each context word dropped. An
    out-of-vocabulary word backs off once more, to the score of a word with count 1. N-grams never
    cross document boundaries. Words are runs of ASCII letters, digits and non-ASCII characters,
    with A to Z lower-cased.

    Counts come from all of ``corpus``. If it is omitted, they come from ``docs`` excluding the row
    being scored (leave-one-out), since a row would otherwise always match its own n-grams.
    Duplicate rows therefore contribute to each other's counts; ids, including nulls, are only
    passed through. A null or wordless text has score 0 and null perplexity, and empty input gives
    an empty result. Long texts are not truncated, and other columns are ignored.

    ``block_bytes``, ``bucket_words`` and ``lane_rows`` control how much data a task holds: the size
    of a block of texts, a count table bucket and a salted group of a skewed bucket, respectively.
    They do not affect the result.
    """
    if order < 1 or not 0 < backoff <= 1:
        raise ValueError("order must be at least 1, and backoff above 0 and at most 1")
    blocks = tokenize_into_blocks(docs, block_bytes)
    n_blocks = blocks.count()
    leave_one_out = corpus is None
    corpus_blocks = (
        blocks if leave_one_out else tokenize_into_blocks(corpus, block_bytes)
    )
    corpus_words = collect_sum(
        corpus_blocks.select(explode("n_words").alias("n")), col("n")
    )
    min_buckets = _BUCKETS_PER_PARTITION * get_shuffle_partitions(docs)
    n_buckets = max(min_buckets, math.ceil(corpus_words / bucket_words))

    def compute_ngram_counts(n: int) -> DataFrame:
        doc_ngrams = explode_ngrams(blocks, n, n_buckets)
        skewed_buckets = find_skewed_buckets(doc_ngrams, n_blocks, lane_rows)
        if leave_one_out:
            count_table = build_count_table(doc_ngrams, skewed_buckets)
        else:
            corpus_ngrams = explode_ngrams(corpus_blocks, n, n_buckets)
            count_table = build_count_table(
                corpus_ngrams,
                find_skewed_buckets(corpus_ngrams, corpus_blocks.count(), lane_rows),
            )
        joined = join_counts(doc_ngrams, count_table, skewed_buckets)
        return stored(joined, f"{n}-gram-counts").withColumn("n", lit(n))

    def score_group(block: pa.Table, counts: pa.Table) -> pa.Table:
        counts_by_order = [_unpack_ngram_counts(counts, n) for n in range(1, order + 1)]
        row = block.to_struct_array()[0]
        return _score_block(
            row, counts_by_order, n_buckets, corpus_words, backoff, leave_one_out
        )

    counts = reduce(
        DataFrame.unionByName, map(compute_ngram_counts, range(1, order + 1))
    )
    scores = (
        blocks.groupBy("block")
        .cogroup(counts.groupBy("block"))
        .applyInArrow(score_group, _SCORE_SCHEMA)
    )
    return scores.withColumn(
        "perplexity", F.pow(10, -try_divide("log_score", "n_words"))
    )


def tokenize_into_blocks(docs: DataFrame, block_bytes: int) -> DataFrame:
    """Tokenize the documents once and materialize one row per ``block`` of documents."""

    def encode_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in texts.slice_text_batches(batches, block_bytes):
            words = texts.tokenize(
                batch["text"].to_pylist(), texts.PUNCTUATION_SPLIT_TABLE
            )
            vocabulary = words.vocabulary.to_numpy(zero_copy_only=False)
            yield texts.single_row_batch(
                doc_ids=batch["doc_id"],
                n_words=words.per_text,
                vocabulary=b"".join(map(xxhash.xxh3_64_digest, vocabulary)),
                tokens=arrays.pack(words.tokens),
            )

    blocks = docs.select(texts.doc_id(), texts.text_bytes()).mapInArrow(
        encode_blocks, _BLOCK_SCHEMA
    )
    blocks_with_id = blocks.withColumn("block", monotonically_increasing_id())
    return stored(blocks_with_id, "word-blocks", large_rows=True)


def explode_ngrams(blocks: DataFrame, n: int, n_buckets: int) -> DataFrame:
    """Return the sorted n-gram ``hashes`` and their ``counts`` per ``bucket`` and ``block``."""

    def explode_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in (row for batch in batches for row in batch.to_struct_array()):
            ngrams = _hash_ngrams(*_decode_block_words(block), n, n_buckets)
            hashes, counts = np.unique(ngrams, return_counts=True)
            bucket_ids, local_hashes = np.divmod(hashes, _bucket_width(n_buckets))
            bucket_starts = np.flatnonzero(arrays.row_change_mask(bucket_ids))
            lengths = np.diff(bucket_starts, append=len(hashes))
            yield pa.record_batch(
                {
                    "bucket": bucket_ids[bucket_starts],
                    "block": pa.repeat(block["block"], len(bucket_starts)),
                    "hashes": _delta_encode(local_hashes, lengths),
                    "counts": arrays.pack_lists(counts, lengths),
                }
            )

    return blocks.mapInArrow(explode_blocks, _NGRAM_SCHEMA)


def find_skewed_buckets(
    ngrams: DataFrame, n_blocks: int, lane_rows: int
) -> DataFrame | None:
    """Return the salt count (``n_lanes``) for each ``bucket`` with more than ``lane_rows`` rows.

    A bucket has at most one row per block, so this returns None if there are too few blocks for
    any bucket to exceed the limit.
    """
    if n_blocks <= lane_rows:
        return None
    salt_counts = ngrams.groupBy("bucket").agg(
        ceil(count("*") / lane_rows).alias("n_lanes")
    )
    return stored(salt_counts.filter(col("n_lanes") > 1), "crowded-buckets")


def build_count_table(
    ngrams: DataFrame, skewed_buckets: DataFrame | None = None
) -> DataFrame:
    """Aggregate n-grams into one row per ``bucket`` with sorted ``hashes`` and total ``counts``."""

    def sum_counts(bucket: pa.Table) -> pa.Table:
        unique_hashes, inverse = np.unique(
            _delta_decode(bucket["hashes"])[0], return_inverse=True
        )
        totals = np.bincount(inverse, arrays.unpack_lists(bucket["counts"])[0]).astype(
            np.int64
        )
        lengths = np.array([len(unique_hashes)])
        return pa.table(
            {
                "bucket": bucket["bucket"][:1],
                "hashes": _delta_encode(unique_hashes, lengths),
                "counts": arrays.pack_lists(totals, lengths),
            }
        )

    if skewed_buckets is not None:
        ngrams = (
            _add_salt(ngrams, skewed_buckets)
            .groupBy("bucket", "lane")
            .applyInArrow(sum_counts, _COUNT_TABLE_SCHEMA)
        )
    return ngrams.groupBy("bucket").applyInArrow(sum_counts, _COUNT_TABLE_SCHEMA)


def join_counts(
    ngrams: DataFrame, count_table: DataFrame, skewed_buckets: DataFrame | None = None
) -> DataFrame:
    """Look up ``counts`` for each row of ``ngrams``, in hash order, using 0 for missing hashes."""

    def lookup_counts(queries: pa.Table, bucket: pa.Table) -> pa.Table:
        known_hashes = np.append(_delta_decode(bucket["hashes"])[0], _HASHES_PER_BUCKET)
        totals = np.append(arrays.unpack_lists(bucket["counts"])[0], 0)
        hashes, lengths = _delta_decode(queries["hashes"])
        idx = np.searchsorted(known_hashes, hashes)
        counts = arrays.pack_lists(
            np.where(known_hashes[idx] == hashes, totals[idx], 0), lengths
        )
        return queries.select(["bucket", "block"]).append_column("counts", counts)

    join_keys = ["bucket"]
    if skewed_buckets is not None:
        all_salts = explode(sequence(lit(0), col("n_lanes") - 1))
        count_table = _with_salt_count(count_table, skewed_buckets).withColumn(
            "lane", all_salts
        )
        ngrams = _add_salt(ngrams, skewed_buckets)
        join_keys = ["bucket", "lane"]
    return (
        ngrams.groupBy(*join_keys)
        .cogroup(count_table.groupBy(*join_keys))
        .applyInArrow(lookup_counts, _JOINED_COUNTS_SCHEMA)
    )


def _with_salt_count(df: DataFrame, skewed_buckets: DataFrame) -> DataFrame:
    return df.join(broadcast_if_small(skewed_buckets), "bucket", "left").fillna(
        {"n_lanes": 1}
    )


def _add_salt(ngrams: DataFrame, skewed_buckets: DataFrame) -> DataFrame:
    salt = pmod(xxhash64("block"), "n_lanes")
    return (
        _with_salt_count(ngrams, skewed_buckets)
        .withColumn("lane", salt)
        .drop("n_lanes")
    )


def _decode_block_words(block: pa.StructScalar) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of each word in a block and its position within its document."""
    vocabulary = np.frombuffer(block["vocabulary"].as_py(), np.uint64)
    positions = arrays.concat_ranges(0, block["n_words"].values.to_numpy())
    return vocabulary[arrays.unpack(block["tokens"].as_py())], positions


def _bucket_width(n_buckets: int) -> int:
    return min(_HASHES_PER_BUCKET, 2**63 // n_buckets)


def _hash_ngrams(
    words: np.ndarray, positions: np.ndarray, n: int, n_buckets: int
) -> np.ndarray:
    """Hash the n-gram ending at each word that has at least ``n - 1`` words of context."""
    hashes = words
    for lag in range(1, n):
        hashes = (hashes ^ hashes >> 29) * _HASH_MULTIPLIER + np.roll(words, lag)
    return (hashes[positions >= n - 1] % (n_buckets * _bucket_width(n_buckets))).view(
        np.int64
    )


def _delta_encode(hashes: np.ndarray, lengths: np.ndarray) -> pa.Array:
    deltas = np.diff(hashes, prepend=0)
    starts = arrays.lengths_to_offsets(lengths)[:-1]
    deltas[starts] = hashes[starts]
    return arrays.pack_lists(deltas, lengths)


def _delta_decode(packed: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    deltas, lengths = arrays.unpack_lists(packed)
    # The cumulative sum may overflow and wrap around, but its differences are still correct.
    cumsum = arrays.lengths_to_offsets(deltas)
    return (
        cumsum[1:]
        - np.repeat(cumsum[arrays.lengths_to_offsets(lengths)[:-1]], lengths),
        lengths,
    )


def _unpack_ngram_counts(counts: pa.Table, n: int) -> np.ndarray:
    """Return the counts of a block's distinct n-grams in hash order.

    Buckets are contiguous hash ranges, so sorting by bucket is sufficient.
    """
    rows = counts.filter(counts["n"].to_numpy() == n).sort_by("bucket")
    return arrays.unpack_lists(rows["counts"])[0]


def _score_block(
    block: pa.StructScalar,
    counts_by_order: list[np.ndarray],
    n_buckets: int,
    corpus_words: int,
    backoff: float,
    leave_one_out: bool,
) -> pa.Table:
    n_words = block["n_words"].values.to_numpy()
    doc_idx, (words, positions) = arrays.parent_indices(n_words), _decode_block_words(
        block
    )
    context_counts = np.maximum(corpus_words - leave_one_out * n_words[doc_idx], 1)
    scores = 1 / context_counts
    is_known = np.zeros(len(words), bool)
    for n, totals in enumerate(counts_by_order, start=1):
        has_context = positions >= n - 1
        _, ngram_idx = np.unique(
            _hash_ngrams(words, positions, n, n_buckets), return_inverse=True
        )
        counts = np.zeros(len(words), np.int64)
        counts[has_context] = totals[ngram_idx]
        if leave_one_out:
            ngram_doc_keys = ngram_idx * len(n_words) + doc_idx[has_context]
            _, key_idx, in_doc_counts = np.unique(
                ngram_doc_keys, return_inverse=True, return_counts=True
            )
            counts[has_context] -= in_doc_counts[key_idx]
        scores[has_context] *= backoff
        np.divide(counts, context_counts, out=scores, where=counts > 0)
        is_known |= counts > 0
        context_counts = np.roll(counts, 1)
    return pa.table(
        {
            "doc_id": block["doc_ids"].values,
            "n_words": n_words,
            "n_unknown": np.bincount(doc_idx[~is_known], minlength=len(n_words)),
            "log_score": np.bincount(doc_idx, np.log10(scores), len(n_words)).astype(
                np.float64
            ),
        }
    )
