"""Helpers for UTF-8 encoded text: Spark key columns, and batching and tokenization within tasks."""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, struct, xxhash64

from metermill.llm.arrays import slice_by_size

# Translation tables for ``tokenize``. Both lowercase A to Z. The second also maps non-alphanumeric
# ASCII characters to spaces, so that punctuation acts as a delimiter.
WHITESPACE_SPLIT_TABLE = bytes(range(256)).lower()
PUNCTUATION_SPLIT_TABLE = bytes(
    byte if byte > 0x7F or chr(byte).isalnum() else ord(" ")
    for byte in WHITESPACE_SPLIT_TABLE
)


def doc_id() -> Column:
    """Return the ``doc_id`` column cast to long."""
    return col("doc_id").cast("long").alias("doc_id")


def text_bytes() -> Column:
    """Return the ``text`` column as UTF-8 bytes, treating null as empty."""
    return coalesce(col("text").cast("binary"), lit(b"")).alias("text")


def text_hash() -> Column:
    """Return a hash of the text, used to distinguish rows with a duplicate or null ``doc_id``."""
    return xxhash64(text_bytes()).alias("text_hash")


def document_key() -> Column:
    """Return the ``doc`` struct of id and text hash, a join key that also matches null ids."""
    return struct(doc_id(), text_hash()).alias("doc")


def slice_text_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Slice batches to at most ``max_bytes`` of ``text`` each, or a single oversized row."""
    for batch in batches:
        for row_slice in slice_by_size(
            pc.binary_length(batch["text"]).to_numpy(), max_bytes
        ):
            yield batch[row_slice]


class TokenizedTexts(NamedTuple):
    """The tokens of several texts, concatenated in order and encoded as vocabulary indices."""

    vocabulary: pa.Array
    tokens: np.ndarray
    per_text: np.ndarray


def tokenize(texts: Iterable[bytes], translation_table: bytes) -> TokenizedTexts:
    """Apply ``translation_table`` to each text and split it on ASCII whitespace."""
    token_lists = pa.array(
        (text.translate(translation_table).split() for text in texts),
        pa.list_(pa.binary()),
    )
    encoded = token_lists.flatten().dictionary_encode()
    tokens = encoded.indices.to_numpy().astype(np.int64)
    return TokenizedTexts(
        encoded.dictionary,
        tokens,
        np.diff(token_lists.offsets.to_numpy()).astype(np.int64),
    )


def single_row_batch(**values: pa.Array | np.ndarray | bytes) -> pa.RecordBatch:
    """Build a single-row record batch. Array values become list columns."""

    def to_column(value: pa.Array | np.ndarray | bytes) -> pa.Array:
        if isinstance(value, bytes):
            return pa.array([value])
        return pa.ListArray.from_arrays([0, len(value)], value)

    return pa.record_batch({name: to_column(value) for name, value in values.items()})
