"""Test the toxicity classifier chain on held-out documents. All insults and threats are synthetic."""

import random

import numpy as np
import pytest

from metermill.llm import logistic, queries, toxicity
from metermill.operators.frames import create_small_df
from tests.llm.awkward_corpus import is_toxic, generate_text
from tests.llm.helpers import row_multiset, make_documents


def test_flags_labelled_and_unlabelled_toxic_documents(spark, corpus, corpus_dir):
    rows = queries.toxicity_scores(spark, corpus_dir).collect()
    expected = [(doc["doc_id"], is_toxic(doc["text"])) for doc in corpus["documents"]]
    assert sorted((row[:2] for row in rows), key=str) == sorted(expected, key=str)
    assert all(0 <= prob <= 1 for row in rows for prob in row[2:])


def test_downstream_classifiers_use_upstream_predictions(spark):
    rng, texts, labels = random.Random(3), [], []
    for doc_id in range(900):
        is_insult = rng.random() < 0.3
        is_threat = rng.random() < 0.3
        toxic_words = [
            rng.choice(["blorf", "Snarg"]) + generate_text(rng, 1)
        ] * is_insult + ["zap"] * is_threat
        texts.append(" ".join([generate_text(rng, 40), *toxic_words]))
        labels.append(
            (
                doc_id,
                is_insult,
                None if doc_id < 50 else is_threat,
                is_insult and is_threat,
            )
        )
    schema = "doc_id long, insult boolean, threat boolean, severe boolean"
    train_labels_df = create_small_df(spark, labels[:700], schema)
    docs_df = make_documents(
        spark,
        [
            *texts,
            generate_text(rng, 50_000),
            generate_text(rng, 50_000) + " SNARGIEST!",
        ],
    )
    chain = toxicity.train_chain(
        docs_df,
        train_labels_df,
        train_labels_df.columns[1:],
        max_examples=500,
        max_features=4,
    )
    assert chain.links[:2, 2].max() > 1 and not np.tril(chain.links).any()

    scored_rows = sorted(
        docs_df.select("doc_id", toxicity.predict_probabilities(chain)).collect()
    )
    predictions = [
        (doc_id, *(prob > 0.5 for prob in probs)) for doc_id, probs in scored_rows
    ]
    assert predictions[700:900] == labels[700:]
    assert predictions[900:] == [(900, False, False, False), (901, True, False, False)]


def test_downstream_classifier_is_trained_on_out_of_fold_predictions(
    spark, monkeypatch
):
    fit_calls, original_fit = [], logistic.fit
    monkeypatch.setattr(
        logistic, "fit", lambda *args: fit_calls.append(args) or original_fit(*args)
    )
    # Identical texts share a fold, so the model for that fold never sees the insult.
    docs_df = make_documents(spark, ["blorf"] * 20 + [f"word{i}" for i in range(200)])
    labels_df = docs_df.selectExpr(
        "doc_id", "doc_id < 20 AS insult", "doc_id < 20 AS toxic"
    )
    chain = toxicity.train_chain(docs_df, labels_df, ["insult", "toxic"])
    _, upstream_probs = fit_calls[-1][0][-1]
    assert len(upstream_probs) == 220 and upstream_probs[:20].max() == 0
    assert logistic.sigmoid(chain.intercepts[0] + chain.weights[:, 0].sum()) > 0.8


def test_benign_words_sharing_a_prefix_with_an_insult_are_not_flagged(spark):
    docs_df = make_documents(
        spark, [f"w{n} blorfing" if n < 40 else f"w{n}" for n in range(300)]
    )
    chain = toxicity.train_chain(
        docs_df, docs_df.selectExpr("doc_id", "doc_id < 40 AS toxic"), ["toxic"]
    )
    holdout_df = make_documents(spark, ["blorfing", "blossom blorb", "tree"])
    probs = dict(
        holdout_df.select(
            "doc_id", toxicity.predict_probabilities(chain)["toxic"]
        ).collect()
    )
    assert probs[0] > 0.5 > probs[1] == probs[2]


def test_predicts_zero_toxicity_without_labels(spark, docs, empty_corpus_dir):
    chain = toxicity.train_chain(
        docs, queries.table(spark, empty_corpus_dir, "labels"), ["toxic"]
    )
    assert set(
        row_multiset(docs.select(toxicity.predict_probabilities(chain)["toxic"]))
    ) == {(0.0,)}


def test_solver_converges_to_known_optimum():
    target = np.array([1.0] * 80 + [0.0] * 20 + [1.0] * 10 + [0.0] * 90 + [np.nan] * 50)
    columns = [
        (np.r_[0:100, 200:250], np.ones(150)),
        (np.arange(0, 200, 2), np.ones(100)),
    ]
    intercept, weights = logistic.fit(columns, target, penalty=0.5)
    probs = logistic.sigmoid(np.array([intercept + weights[0], intercept]))
    assert probs == pytest.approx([(80 - 5) / 100, (10 + 5) / 100], abs=0.01)
    assert weights[1] == 0
