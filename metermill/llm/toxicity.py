"""Multi-label toxicity classification with a chain of linear classifiers (Read et al., 2009).

Each classifier takes the text features and the predicted probabilities of the preceding categories.
Training uses out-of-fold predictions for those probabilities, so their weights reflect how reliable
they are on unseen texts. Features are binary indicators for lowercased words and stems (word
prefixes) anywhere in the text. A single insult is therefore not diluted in a long text, and a stem
seen with several suffixes generalises to new ones.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import product
from operator import add
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    broadcast,
    col,
    collect_list,
    desc,
    inline,
    lit,
    pmod,
    posexplode,
    row_number,
    sort_array,
    struct,
    try_divide,
    when,
    xxhash64,
)

from metermill.llm import arrays, logistic, texts
from metermill.llm.tables import stored
from metermill.sources.scratch import scratch_scope

_STEM_LENGTHS = range(3, 9)
_MAX_WORD_LENGTH = 64
_MIN_TEXTS_PER_FEATURE = 3
_SLICE_BYTES = 2**21
_NO_FOLD = -1


class ClassifierChain(NamedTuple):
    """A trained chain. Column j of ``weights`` and ``links`` holds the coefficients for category j.

    ``weights`` has one row per feature, and ``links`` has one row per preceding category.
    """

    categories: list[str]
    features: list[str]
    intercepts: np.ndarray
    weights: np.ndarray
    links: np.ndarray


def train_chain(
    docs: DataFrame,
    labels: DataFrame,
    categories: Sequence[str],
    *,
    max_examples: int = 20_000,
    max_features: int = 1_000,
    n_folds: int = 3,
    penalty: float = 0.3,
) -> ClassifierChain:
    """Fit a classifier chain to the binary ``categories`` columns of ``labels``, in that order.

    Spark samples at most ``max_examples`` labelled documents by id hash, and selects the top
    ``max_features`` features per category and fold. Only this bounded matrix is collected to the
    driver. ``penalty`` is the L1 regularisation strength.

    Null ids and labels without a matching document are ignored; a null label is ignored for its
    category only. Duplicate ids count as one example, which is positive if any of its labels is. A
    category with no positive examples always gets probability 0.
    """
    with scratch_scope():
        examples_df = _sample_examples(docs, labels, categories, max_examples, n_folds)
        top_features = _select_top_features(
            examples_df, len(categories), n_folds, max_features
        )
        features = sorted(
            {feature for names in top_features.values() for feature in names}
        )
        folds, targets, feature_rows = _collect_matrix(
            examples_df, features, len(categories)
        )

    feature_index = {feature: i for i, feature in enumerate(features)}
    n_categories = len(categories)
    intercepts = np.zeros(n_categories)
    links = np.zeros((n_categories, n_categories))
    weights = np.zeros((len(features), n_categories))
    chain_columns: list[logistic.SparseColumn] = []
    for category, target in enumerate(targets.T):
        out_of_fold = np.zeros(len(folds))
        for fold in range(_NO_FOLD, n_folds):
            candidates = {
                name: feature_rows[feature_index[name]]
                for name in top_features.get((category, fold), [])
            }
            selected = [
                feature_index[name] for name in _deduplicate_features(candidates)
            ]
            columns = [
                (feature_rows[i], np.ones(len(feature_rows[i]))) for i in selected
            ] + chain_columns
            held_out = folds == fold
            intercept, coefs = logistic.fit(
                columns, np.where(held_out, np.nan, target), penalty
            )
            margin = logistic.compute_margins(columns, intercept, coefs, len(folds))
            out_of_fold[held_out] = logistic.sigmoid(margin[held_out])
            if fold == _NO_FOLD:
                intercepts[category] = intercept
                weights[selected, category], links[:category, category] = np.split(
                    coefs, [len(selected)]
                )
        chain_columns.append((np.arange(len(folds)), out_of_fold))
    return ClassifierChain(list(categories), features, intercepts, weights, links)


def predict_probabilities(chain: ClassifierChain) -> Column:
    """Return a struct of per-category probabilities for the untruncated ``text`` column.

    A null or empty text is scored like any text with no known features. No other column is used, so
    duplicate texts get the same probabilities.
    """

    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        active_idx = np.flatnonzero(chain.weights.any(axis=1))
        features = pa.array(chain.features, pa.string()).take(active_idx)
        record_batches = (
            pa.record_batch({"text": text_array}) for text_array in batches
        )
        for batch in texts.slice_text_batches(record_batches, _SLICE_BYTES):
            _, text_idx, feature_idx = _extract_features(batch["text"], features)
            margin = np.tile(chain.intercepts, (batch.num_rows, 1))
            np.add.at(margin, text_idx, chain.weights[active_idx[feature_idx]])
            probs = np.zeros_like(margin)
            for category, link_weights in enumerate(chain.links.T):
                probs[:, category] = logistic.sigmoid(
                    margin[:, category] + probs @ link_weights
                )
            yield pa.StructArray.from_arrays(list(probs.T), chain.categories)

    schema = ", ".join(f"`{category}` double" for category in chain.categories)
    # Mark the UDF nondeterministic so that Spark never inlines it into a filter and runs it twice.
    return arrow_udf(predict, schema).asNondeterministic()(texts.text_bytes())


def _deduplicate_features(feature_rows: dict[str, np.ndarray]) -> list[str]:
    """Keep only the most specific of any features that occur in exactly the same examples.

    Such features are perfectly collinear, and weight on a needlessly short stem would cause false
    positives on harmless words that share a prefix with an insult.
    """
    features_by_rows = defaultdict(list)
    for feature, rows in feature_rows.items():
        features_by_rows[rows.tobytes()].append(feature)
    return [
        max(names, key=lambda name: len(name.rstrip("-")))
        for names in features_by_rows.values()
    ]


def _extract_features(
    column: pa.Array, features: pa.Array | None = None
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the features and the text and feature indices of each distinct (text, feature) pair.

    If ``features`` is not given, all features that occur in ``column`` are used.
    """
    lowercased = (
        text.decode(errors="replace").lower().encode() for text in column.to_pylist()
    )
    tokenized = texts.tokenize(lowercased, texts.PUNCTUATION_SPLIT_TABLE)
    forms = _expand_word_stems(tokenized.vocabulary.view(pa.string()))
    features = forms.unique().drop_null() if features is None else features
    word_features = (
        pc.index_in(forms, features)
        .fill_null(-1)
        .to_numpy()
        .reshape(forms.num_chunks, -1)
    )
    has_feature = (word_features >= 0).any(axis=0)[tokenized.tokens]
    feature_idx = word_features[:, tokenized.tokens[has_feature]]
    pair_keys = (
        arrays.parent_indices(tokenized.per_text)[has_feature] * len(features)
        + feature_idx
    )
    return features, *np.divmod(
        arrays.distinct(pair_keys[feature_idx >= 0]), len(features)
    )


def _expand_word_stems(words: pa.Array) -> pa.ChunkedArray:
    """Return a chunk of words, then one of ``stem-`` per stem length (null if a word is too short)."""
    lengths = pc.utf8_length(words)
    forms = [pc.utf8_slice_codeunits(words, 0, _MAX_WORD_LENGTH)]
    for stem_length in _STEM_LENGTHS:
        stems = pc.binary_join_element_wise(
            pc.utf8_slice_codeunits(words, 0, stem_length), "-", ""
        )
        forms.append(pc.if_else(pc.greater(lengths, stem_length), stems, None))
    return pa.chunked_array(forms)


def _sample_examples(
    docs: DataFrame,
    labels: DataFrame,
    categories: Sequence[str],
    limit: int,
    n_folds: int,
) -> DataFrame:
    """Sample at most ``limit`` texts with their ``targets``. Identical texts share a ``fold``."""
    targets = array(
        *(F.max(col(name).cast("boolean")).cast("double") for name in categories)
    )
    targets_df = labels.groupBy(texts.doc_id()).agg(targets.alias("targets"))
    matched_df = targets_df.join(docs.select(texts.doc_id()), "doc_id", "left_semi")
    sampled_df = matched_df.orderBy(xxhash64("doc_id")).limit(limit)
    joined_df = docs.select(texts.doc_id(), texts.text_bytes()).join(
        broadcast(sampled_df), "doc_id"
    )
    deduped_df = joined_df.groupBy("doc_id", "targets").agg(F.max("text").alias("text"))
    return stored(
        deduped_df.withColumn("fold", pmod(xxhash64("text"), lit(n_folds))), "examples"
    )


def _select_top_features(
    examples_df: DataFrame, n_categories: int, n_folds: int, limit: int
) -> dict[tuple[int, int], list[str]]:
    """Return the top features per category and held-out fold, by descending chi-square score."""
    cells = list(product(range(n_categories), range(n_folds), (0, 1)))
    count_cols = {cell: "n_{}_{}_{}".format(*cell) for cell in cells}

    def count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in texts.slice_text_batches(batches, _SLICE_BYTES):
            features, text_idx, feature_idx = _extract_features(batch["text"])
            folds = batch["fold"].to_numpy()
            targets = _lists_to_matrix(batch["targets"], n_categories)
            counts = {}
            for (category, fold, value), name in count_cols.items():
                in_cell = (folds == fold) & (targets[:, category] == value)
                counts[name] = np.bincount(
                    feature_idx[in_cell[text_idx]], minlength=len(features)
                )
            yield pa.record_batch({"feature": features, **counts})

    labels_df = examples_df.select(
        "fold", posexplode("targets").alias("category", "value")
    )
    label_counts = labels_df.groupBy("category", "fold", "value").count().collect()
    cell_sizes = {tuple(cell): size for *cell, size in label_counts}

    def score_features(category: int, held_out_fold: int) -> Column:
        train_folds = [fold for fold in range(n_folds) if fold != held_out_fold]
        class_cells = [
            [(category, fold, value) for fold in train_folds] for value in (0, 1)
        ]
        n_neg, n_pos = (
            sum(cell_sizes.get(cell, 0) for cell in group) for group in class_cells
        )
        neg, pos = (
            reduce(add, (col(count_cols[cell]) for cell in group), lit(0.0))
            for group in class_cells
        )
        chi2 = try_divide(
            (pos * n_neg - neg * n_pos) ** 2, (pos + neg) * (n_pos + n_neg - pos - neg)
        )
        score = when(pos + neg >= _MIN_TEXTS_PER_FEATURE, chi2).alias("score")
        return struct(
            lit(category).alias("category"), lit(held_out_fold).alias("fold"), score
        )

    schema = ", ".join(
        ["feature string", *(f"{name} long" for name in count_cols.values())]
    )
    sums = (F.sum(name).alias(name) for name in count_cols.values())
    counts_df = (
        examples_df.mapInArrow(count_features, schema).groupBy("feature").agg(*sums)
    )
    model_keys = product(range(n_categories), range(_NO_FOLD, n_folds))
    scores_df = counts_df.select(
        "feature", inline(array(*(score_features(*key) for key in model_keys)))
    )
    rank_window = Window.partitionBy("category", "fold").orderBy(
        desc("score"), "feature"
    )
    ranked_df = scores_df.filter(col("score") > 0).withColumn(
        "rank", row_number().over(rank_window)
    )
    sorted_features = sort_array(collect_list(struct("rank", "feature")))["feature"]
    top_features_df = (
        ranked_df.filter(col("rank") <= limit)
        .groupBy("category", "fold")
        .agg(sorted_features)
    )
    return {
        (category, fold): features
        for category, fold, features in top_features_df.collect()
    }


def _collect_matrix(
    examples_df: DataFrame, features: list[str], n_categories: int
) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Collect the folds, the targets and, per feature, the indices of the examples containing it."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in texts.slice_text_batches(batches, _SLICE_BYTES):
            _, text_idx, feature_idx = _extract_features(
                batch["text"], pa.array(features, pa.string())
            )
            offsets = np.searchsorted(text_idx, np.arange(batch.num_rows + 1))
            feature_lists = pa.ListArray.from_arrays(
                offsets, feature_idx.astype(np.int32)
            )
            yield batch.drop_columns("text").append_column("present", feature_lists)

    schema = "doc_id long, targets array<double>, fold long, present array<int>"
    table = examples_df.mapInArrow(encode, schema).toArrow().sort_by("doc_id")
    feature_lists = table["present"].combine_chunks()
    feature_idx = feature_lists.flatten().to_numpy()
    example_idx = feature_lists.value_parent_indices().to_numpy()
    ends = np.cumsum(np.bincount(feature_idx, minlength=len(features)))
    feature_rows = np.split(example_idx[np.argsort(feature_idx, kind="stable")], ends)
    targets = _lists_to_matrix(table["targets"].combine_chunks(), n_categories)
    return table["fold"].to_numpy(), targets, feature_rows


def _lists_to_matrix(lists: pa.Array, width: int) -> np.ndarray:
    return lists.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)
