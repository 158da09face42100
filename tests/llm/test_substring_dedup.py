"""Test suffix arrays against naive sorting, and span removal against a sliding-window reference."""

import os
import random
import re
from collections import Counter
from itertools import compress

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from metermill.llm import queries, substring_dedup, suffix_arrays
from metermill.operators import lookups
from tests.llm.helpers import row_multiset, make_documents, sha256


def reference_substring_dedup(
    texts: list[bytes], width: int
) -> list[tuple[list[tuple[int, int]], bytes]]:
    """Return the removed spans and remaining bytes for each text."""
    window_counts = Counter(
        text[start : start + width]
        for text in texts
        for start in range(len(text) - width + 1)
    )
    results = []
    for text in texts:
        keep_mask = bytearray([1] * len(text))
        for start in range(len(text) - width + 1):
            if window_counts[text[start : start + width]] > 1:
                keep_mask[start : start + width] = bytes(width)
        spans = [match.span() for match in re.finditer(b"\0+", keep_mask)]
        results.append((spans, bytes(compress(text, keep_mask))))
    return results


@settings(database=None, deadline=None, derandomize=True)
@given(st.lists(st.integers(1, 4), max_size=60), st.integers(1, 5))
def test_suffix_array_and_lcp_match_reference(pattern, repeats):
    text = [*pattern * repeats, 0]
    symbols = np.array(text, np.int16)
    suffix_array = suffix_arrays.build_suffix_array(symbols)
    assert suffix_array.tolist() == sorted(
        range(len(text)), key=lambda start: text[start:]
    )
    predecessors = suffix_arrays.build_predecessor_array(suffix_array)
    expected_lcp = [
        len(os.path.commonprefix([text[a:-1], text[b:]]))
        for a, b in enumerate(predecessors)
    ]
    assert (
        suffix_arrays.build_permuted_lcp(symbols, predecessors, 0).tolist()
        == expected_lcp
    )


def test_deduplicated_digests_match_reference(spark, corpus, corpus_dir):
    texts = [(doc["text"] or "").encode() for doc in corpus["documents"]]
    expected = Counter(
        (
            doc["doc_id"],
            len(text),
            len(text) - len(deduped),
            len(spans),
            sha256(deduped),
        )
        for doc, text, (spans, deduped) in zip(
            corpus["documents"], texts, reference_substring_dedup(texts, 200)
        )
    )
    assert row_multiset(queries.deduplicated_substrings(spark, corpus_dir)) == expected
    assert {(199, 0), (200, 200), (202, 202)} <= {row[1:3] for row in expected}


def test_splitting_skewed_anchors_preserves_all_repeated_spans(spark, monkeypatch):
    monkeypatch.setattr(lookups, "MAX_BROADCAST_BYTES", 0)
    monkeypatch.setattr(substring_dedup, "_WINDOWS_AT_ONCE", 500)
    # Build synthetic texts from a few short fragments so they share substrings of every length in every context.
    rng = random.Random(4)
    fragments = ["".join(rng.choices("abc", k=rng.randint(3, 14))) for _ in range(9)]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 30))) for _ in range(120)]
    docs_df = make_documents(spark, texts)
    spans_df = substring_dedup.repeated_spans(
        docs_df, min_bytes=36, max_variants=2, shard_bytes=600
    )
    rows = sorted(substring_dedup.remove_spans(docs_df, spans_df).collect())
    expected = reference_substring_dedup([text.encode() for text in texts], 36)
    assert [(row.spans, row.kept) for row in rows] == expected
    assert sum(len(spans) > 1 for spans, _ in expected) > 10


def test_splitting_anchor_does_not_inflate_span_count_for_exact_duplicates(spark):
    # Synthetic text with many exact duplicates and many near-duplicates that differ by one byte.
    text = bytes(random.Random(7).choices(range(97, 123), k=150))
    texts = [text] * 40 + [
        text[:offset] + b"#" + text[offset + 1 :] for offset in range(0, 150, 5)
    ]
    corpus_df = spark.createDataFrame(
        [(doc_id, 0, body, 1) for doc_id, body in enumerate(texts)],
        "owner long, version long, text binary, copies long",
    )

    def count_exact_duplicate_spans(anchor_lengths: list[int]) -> int:
        spans_df = substring_dedup._find_repeated_spans(
            corpus_df, 36, anchor_lengths, 2, 600
        )
        return spans_df.filter("owner < 40").count()

    assert count_exact_duplicate_spans([12, 36]) == count_exact_duplicate_spans([12])
