"""Test rank-order n-gram profiles against a pure-Python reference and on held-out documents."""

import re
import zlib
from collections import Counter

import pytest
from pyspark.sql.functions import avg, col

from metermill.llm import language_id, queries
from tests.llm.helpers import row_multiset, make_documents


def count_ngrams(text: str | None) -> Counter:
    letters = "".join(
        char if char.isalpha() else " " for char in f" {(text or '').lower()} "
    )
    normalized = re.sub(" +", " ", letters)
    grams = (
        normalized[i : i + n] for n in (1, 2, 3) for i in range(len(normalized) - n + 1)
    )
    return Counter(gram for gram in grams if gram != " " and " " not in gram[1:-1])


def ranked(counts: Counter, profile_size: int) -> dict[str, int]:
    sorted_grams = sorted(counts, key=lambda gram: (-counts[gram], len(gram), gram))
    return {gram: rank for rank, gram in enumerate(sorted_grams[:profile_size])}


def is_held_out(doc_id: int | None) -> bool:
    return doc_id is not None and zlib.crc32(str(doc_id).encode()) % 3 == 1


def test_predictions_match_reference_out_of_place_distance(spark, corpus, corpus_dir):
    counts_by_lang = {}
    for doc in corpus["documents"]:
        if doc["lang"] and not is_held_out(doc["doc_id"]):
            counts_by_lang.setdefault(doc["lang"], Counter()).update(
                count_ngrams(doc["text"])
            )
    profiles = {lang: ranked(counts, 1000) for lang, counts in counts_by_lang.items()}
    max_penalty = max(300, *map(len, profiles.values()))

    def predict(text: str | None) -> tuple[str, float]:
        if not (doc_ranks := ranked(count_ngrams(text), 300)):
            return "und", 0.0
        distance, lang = min(
            (
                sum(
                    abs(ranks[gram] - doc_ranks[gram]) if gram in ranks else max_penalty
                    for gram in doc_ranks
                ),
                lang,
            )
            for lang, ranks in profiles.items()
        )
        return lang, 1 - distance / (max_penalty * len(doc_ranks))

    assert row_multiset(queries.document_languages(spark, corpus_dir)) == Counter(
        (doc["doc_id"], is_held_out(doc["doc_id"]), *predict(doc["text"]))
        for doc in corpus["documents"]
    )


def test_held_out_accuracy_exceeds_threshold(spark, medium_dir):
    labels_df = queries.table(spark, medium_dir, "documents").select("doc_id", "lang")
    held_out_df = (
        queries.document_languages(spark, medium_dir)
        .filter("held_out")
        .join(labels_df, "doc_id")
    )
    assert (
        held_out_df.agg(avg((col("lang") == col("lang_pred")).cast("int"))).first()[0]
        > 0.98
    )


def test_detection_uses_full_text_of_long_documents(spark, docs):
    mostly_cc = "kalo mitu " * 30_000 + "даны просто " * 60_000
    input_df = make_documents(spark, [mostly_cc, "你好", "42"])
    profiles = language_id.learn_profiles(docs)
    assert (
        input_df.select(language_id.detect_language(profiles, 20)["lang"]).first()[0]
        == "cc"
    )
    assert row_multiset(
        language_id.filter_by_language_score(input_df, profiles).select("doc_id")
    ) == {(0,): 1}


def test_language_is_undetermined_without_training_labels(docs):
    profiles = language_id.learn_profiles(docs.filter("lang IS NULL"))
    assert set(row_multiset(docs.select(language_id.detect_language(profiles)))) == {
        (("und", 0.0),)
    }


def test_raises_when_max_languages_exceeded(docs):
    with pytest.raises(ValueError, match="more than 2 languages"):
        language_id.learn_profiles(docs, max_languages=2)
