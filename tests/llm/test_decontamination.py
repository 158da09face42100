"""Test phrase and proximity search against a brute-force scan. All texts are synthetic."""

import random
from collections import Counter

import pytest

from metermill.llm import decontamination, queries, tables
from tests.llm.helpers import (
    row_multiset,
    make_documents,
    ngrams,
    tokenize_alphanumeric,
    sha256,
)


def find_matched_positions(text, items, window=10, slop=0) -> dict:
    """Map each matching benchmark item ID to the word positions in ``text`` that its phrases cover."""
    words = tokenize_alphanumeric(text)
    positions_by_item = {}
    for item_id, item_text in items:
        item_words = tokenize_alphanumeric(item_text)
        for phrase in (
            set(ngrams(item_words, min(window, len(item_words)))) if item_words else ()
        ):
            for start in (pos for pos, word in enumerate(words) if word == phrase[0]):
                expected_positions = enumerate(phrase, start)
                if all(
                    word in words[max(pos - slop, 0) : pos + slop + 1]
                    for pos, word in expected_positions
                ):
                    covered = range(start, min(start + len(phrase), len(words)))
                    positions_by_item.setdefault(item_id, set()).update(covered)
    return positions_by_item


def test_contamination_matches_brute_force_scan(spark, corpus, corpus_dir):
    items = [(item["item_id"], item["text"]) for item in corpus["benchmark"]]
    expected = Counter()
    for doc in corpus["documents"]:
        positions_by_item = find_matched_positions(doc["text"], items)
        n_words = len(tokenize_alphanumeric(doc["text"]))
        n_matched = len(set().union(*positions_by_item.values()))
        item_ids = sorted(
            str(item_id) for item_id in positions_by_item if item_id is not None
        )
        expected[
            doc["doc_id"],
            n_words,
            n_matched,
            len(item_ids),
            sha256(",".join(item_ids)),
            n_matched > 0,
        ] += 1
    assert row_multiset(queries.benchmark_contamination(spark, corpus_dir)) == expected
    assert sha256("10,100,2,9") in {row[4] for row in expected}


@pytest.mark.parametrize("slop", [0, 2])
def test_finds_matches_in_persisted_multi_segment_index_without_broadcast(
    spark, tmp_path, spread_out, monkeypatch, slop
):
    monkeypatch.setattr(tables, "MAX_BROADCAST_QUERY_BYTES", 0)
    monkeypatch.setattr(decontamination, "_CANDIDATES_AT_ONCE", 20)
    rng = random.Random(slop)
    texts = [" ".join(rng.choices("aabcdefg", k=rng.randint(0, 60))) for _ in range(50)]
    items = [" ".join(rng.choices("abcdefgh", k=rng.randint(2, 9))) for _ in range(12)]
    index_df = decontamination.build_index(
        make_documents(spark, texts), str(tmp_path / "index"), 150
    )
    benchmark_df = make_documents(spark, items).toDF("item_id", "text")
    matches_df = decontamination.find_matches(
        index_df, benchmark_df, window=4, slop=slop, block_bytes=200
    )
    actual = [{} for _ in texts]
    for doc, item_id, start, end in matches_df.collect():
        covered = actual[doc.doc_id].setdefault(int(item_id), set())
        assert covered.isdisjoint(range(start - 1, end + 1))
        covered.update(range(start, end))
    assert actual == [
        find_matched_positions(text, enumerate(items), 4, slop) for text in texts
    ]
    assert index_df.count() > 16 and any(actual)


def test_empty_benchmark_drops_no_documents(spark, docs, empty_corpus_dir):
    benchmark_df = queries.table(spark, empty_corpus_dir, "benchmark")
    assert row_multiset(
        decontamination.drop_contaminated(docs, benchmark_df)
    ) == row_multiset(docs)
