"""Language identification by rank-order profiles (Cavnar and Trenkle, 1994).

A profile lists the most frequent character n-grams, of one to three characters, by rank. A text is
assigned the language whose profile has the smallest out-of-place distance to its own. Texts are
lower-cased, and each run of characters other than letters and combining marks is collapsed to a
single space, which may begin or end an n-gram.
"""

import sys
import unicodedata
from collections import defaultdict
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    desc,
    row_number,
    sort_array,
    struct,
)

from metermill.llm import texts

UNDETERMINED = "und"

# N-grams per language, most frequent first. Each n-gram's code points are packed into one integer.
Profiles = dict[str, list[int]]

_OTHER, _MARK, _LETTER = range(3)
_CODE_POINT_BITS = 21
_SPACE = ord(" ")
_SLICE_BYTES = 2**21
_CHARACTERS_PER_CHUNK = 2**18


def learn_profiles(
    docs: DataFrame, size: int = 1000, max_languages: int = 1000
) -> Profiles:
    """Return the ``size`` most frequent n-grams for each ``lang``, counted over all of its texts.

    Rows with a null ``lang`` or no letters are ignored, duplicate rows are counted each time, and
    ties are broken by the smaller n-gram. All profiles are sent to every task, so a ``ValueError``
    is raised if there are more than ``max_languages`` languages.
    """
    char_classes = _build_character_class_table()

    def count_by_language(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in texts.slice_text_batches(batches, _SLICE_BYTES):
            texts_by_lang = defaultdict(list)
            for lang, text in zip(batch["lang"].to_pylist(), batch["text"].to_pylist()):
                texts_by_lang[lang].append(text)
            for lang, lang_texts in texts_by_lang.items():
                ngrams, counts = _count_ngrams(b" ".join(lang_texts), char_classes)
                langs = pa.repeat(lang, len(ngrams))
                yield pa.record_batch({"lang": langs, "gram": ngrams, "n": counts})

    labelled = docs.select(col("lang").cast("string"), texts.text_bytes()).dropna(
        subset="lang"
    )
    partial_counts = labelled.mapInArrow(
        count_by_language, "lang string, gram long, n long"
    )
    rank = row_number().over(Window.partitionBy("lang").orderBy(desc("n"), "gram"))
    ranked = (
        partial_counts.groupBy("lang", "gram")
        .agg(F.sum("n").alias("n"))
        .withColumn("rank", rank)
    )
    ngrams_by_rank = sort_array(collect_list(struct("rank", "gram")))["gram"]
    profiles = ranked.filter(col("rank") <= size).groupBy("lang").agg(ngrams_by_rank)
    profile_rows = profiles.orderBy("lang").limit(max_languages + 1).collect()
    if len(profile_rows) > max_languages:
        raise ValueError(f"The column lang holds more than {max_languages} languages.")
    return dict(profile_rows)


def detect_language(profiles: Profiles, document_size: int = 300) -> Column:
    """Return a struct column with the predicted ``lang`` of the ``text`` column and its ``score``.

    The ``document_size`` most frequent n-grams of the full text are compared with each profile. An
    n-gram missing from a profile incurs a penalty equal to the length of the longest profile. The
    score is ``1 - distance / maximum distance``: 1 for identical ranks and 0 for no shared n-grams.
    Ties are broken by language name. The result is ``und`` with score 0 if the text is null or has
    no letters, or if there are no profiles. No other column is used, so duplicate texts get the
    same prediction.
    """
    char_classes = _build_character_class_table()

    def identify(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        rank_table = _RankTable(profiles, document_size)
        for batch in batches:
            predictions = [
                rank_table.nearest(*_count_ngrams(text.as_py(), char_classes))
                for text in batch
            ]
            yield pa.array(
                predictions, pa.struct({"lang": pa.string(), "score": pa.float64()})
            )

    # Mark the UDF nondeterministic so Spark does not inline it into a filter and evaluate it twice.
    identify_udf = arrow_udf(identify, "lang string, score double").asNondeterministic()
    return identify_udf(texts.text_bytes())


def filter_by_language_score(
    docs: DataFrame, profiles: Profiles, min_score: float = 0.2
) -> DataFrame:
    """Keep rows with a detected language scoring at least ``min_score``, preserving all columns."""
    scored_docs = docs.select(
        struct("*").alias("row"), detect_language(profiles).alias("verdict")
    )
    is_confident = (col("verdict.lang") != UNDETERMINED) & (
        col("verdict.score") >= min_score
    )
    return scored_docs.filter(is_confident).select("row.*")


class _RankTable:
    """Lookup table of each profiled n-gram's rank per language, with -1 where it is missing."""

    def __init__(self, profiles: Profiles, document_size: int):
        self._languages = sorted(profiles)
        self._document_size = document_size
        self._penalty = max([document_size, *map(len, profiles.values())])
        # The last row is a sentinel for n-grams that are not in any profile.
        self._grams = np.unique(
            np.concatenate([*profiles.values(), [np.iinfo(np.int64).max]])
        )
        rank_dtype = np.min_scalar_type(-self._penalty)
        self._ranks = np.full((len(self._grams), len(profiles)), -1, rank_dtype)
        for column, lang in enumerate(self._languages):
            rows = np.searchsorted(self._grams, profiles[lang])
            self._ranks[rows, column] = np.arange(len(rows))

    def nearest(self, ngrams: np.ndarray, counts: np.ndarray) -> tuple[str, float]:
        if not len(ngrams) or not self._languages:
            return UNDETERMINED, 0.0
        doc_profile = ngrams[np.argsort(-counts, kind="stable")[: self._document_size]]
        rows = np.searchsorted(self._grams, doc_profile)
        ranks = self._ranks[np.where(self._grams[rows] == doc_profile, rows, -1)]
        rank_diffs = np.abs(ranks - np.arange(len(doc_profile))[:, None])
        distances = np.where(ranks < 0, self._penalty, rank_diffs).sum(axis=0)
        best_idx = distances.argmin()
        return self._languages[best_idx], 1 - distances[best_idx] / (
            self._penalty * len(doc_profile)
        )


@cache
def _build_character_class_table() -> np.ndarray:
    class_by_category = {"L": _LETTER, "M": _MARK}
    categories = map(unicodedata.category, map(chr, range(sys.maxunicode + 1)))
    return np.fromiter(
        (class_by_category.get(category[0], _OTHER) for category in categories),
        np.uint8,
    )


def _count_ngrams(
    text: bytes, char_classes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct n-grams of a text in ascending order, and their counts."""
    padded = f" {text.decode(errors='replace').lower()} "
    code_points = np.frombuffer(padded.encode("utf-32-le"), np.uint32)
    text_classes = char_classes.take(code_points)
    if text_classes.max() != _LETTER:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    in_word = text_classes != _OTHER
    keep_mask = np.concatenate([[True], in_word[1:] | in_word[:-1]])
    return _count_ngrams_chunked(
        np.where(in_word, code_points, _SPACE)[keep_mask], 0, keep_mask.sum()
    )


def _count_ngrams_chunked(
    code_points: np.ndarray, start: int, stop: int
) -> tuple[np.ndarray, np.ndarray]:
    """Count the n-grams that begin in ``[start, stop)``, working in chunks to bound memory use."""
    size = stop - start
    if size > _CHARACTERS_PER_CHUNK:
        middle = start + size // 2
        halves = _count_ngrams_chunked(
            code_points, start, middle
        ), _count_ngrams_chunked(code_points, middle, stop)
        all_ngrams, counts = map(np.concatenate, zip(*halves))
        ngrams, inverse = np.unique(all_ngrams, return_inverse=True)
        return ngrams, np.bincount(inverse, counts).astype(np.int64)
    chars = code_points[start : stop + 2].astype(np.int64)
    bigrams = chars[:-1] << _CODE_POINT_BITS | chars[1:]
    trigrams = (bigrams[:-1] << _CODE_POINT_BITS | chars[2:])[chars[1:-1] != _SPACE]
    unigrams = chars[:size][chars[:size] != _SPACE]
    return np.unique(
        np.concatenate([unigrams, bigrams[:size], trigrams]), return_counts=True
    )
