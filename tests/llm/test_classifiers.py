"""Tests for the toxicity and quality classifiers, evaluated on held-out rows."""

import random

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from firsttry.llm import jobs
from firsttry.llm.corpus import binary_labels, in_fold, read_table
from firsttry.llm.cotraining import CoTraining, build_view_features
from firsttry.llm.linear import sigmoid
from firsttry.llm.toxicity import THRESHOLD, fit_toxicity, risk_gradients
from firsttry.operators.frames import create_local_df
from tests.llm.support import (
    make_documents,
    make_edge_case_documents,
    make_edge_case_texts,
    random_text,
)

# Synthetic placeholders for real insults.
INSULTS = ["zorkface", "zorkbrain", "zorkling", "plonx", "wuzzle"]


def append_insults(text: str, seed: int) -> str:
    return " ".join([text, *random.Random(seed).choices(INSULTS, k=3)]) + "!"


@pytest.fixture(scope="module")
def toxicity(spark):
    """Fit a model on a corpus where a fifth of the texts are toxic, but only a third of those are labelled."""
    texts = {
        n: append_insults(random_text(40, n), n) if n % 5 == 0 else random_text(40, n)
        for n in range(600)
    }
    positive_ids = spark.range(0, 600, 15).withColumnRenamed("id", "doc_id")
    return fit_toxicity(make_documents(spark, texts), positive_ids, prior=0.2)


@pytest.mark.parametrize("toxic_margin, is_negative", [(-1.0, False), (6.0, True)])
def test_risk_gradients_match_finite_differences_with_non_negative_correction(
    toxic_margin, is_negative
):
    is_toxic = np.arange(12) < 4
    margins = np.random.default_rng(0).normal(size=12) + np.where(
        is_toxic, toxic_margin, -2
    )

    def risk(values: np.ndarray) -> float:
        toxic_mean = sigmoid(values[is_toxic]).mean()
        unlabelled_mean = sigmoid(values[~is_toxic]).mean()
        clean_risk = unlabelled_mean - 0.3 * toxic_mean
        assert (clean_risk < 0) == is_negative
        return -clean_risk if is_negative else 0.3 * (1 - toxic_mean) + clean_risk

    expected = [
        (risk(margins + delta) - risk(margins)) / 1e-7 for delta in np.eye(12) * 1e-7
    ]
    assert risk_gradients(margins, is_toxic, ~is_toxic, 0.3) == pytest.approx(
        expected, abs=1e-7
    )


def test_detects_toxicity_in_unseen_texts_including_at_end_of_long_text(
    spark, toxicity
):
    texts = {n: random_text(20_000 if n < 2 else 40, 1000 + n) for n in range(100)}
    texts |= {n: append_insults(texts[n], n) for n in range(0, 100, 2)}
    scores = dict(toxicity.score(make_documents(spark, texts)).collect())
    assert {n for n in texts if scores[n] >= THRESHOLD} == set(range(0, 100, 2))


def test_toxicity_filter_preserves_edge_case_rows_and_columns(spark, toxicity):
    docs = make_edge_case_documents(spark)
    toxic_docs = make_documents(spark, {9: append_insults("you", 0)})
    clean_docs = toxicity.keep_clean(
        docs.unionByName(toxic_docs, allowMissingColumns=True)
    )
    assert clean_docs.collect() == docs.collect()


@pytest.mark.parametrize("n_rows", [0, len(make_edge_case_texts())])
def test_toxicity_scores_are_near_zero_without_positive_examples(spark, n_rows):
    docs = make_edge_case_documents(spark).limit(n_rows)
    scores = fit_toxicity(docs, docs.limit(0), prior=0.0).score(docs).collect()
    assert len(scores) == n_rows and all(0 < row.score < 0.01 for row in scores)


def test_detects_toxicity_in_held_out_documents_without_label_leakage(
    spark, sample_tables
):
    labels = read_table(spark, sample_tables, "labels")
    result = jobs.score_toxicity(spark, sample_tables)
    rows = result.where("held_out").join(labels, "doc_id").toPandas()
    flagged_rate = rows.groupby("toxic").predicted.mean()
    assert flagged_rate[0] < 0.02 and flagged_rate[1] > 0.7

    flipped_label = when(in_fold(*jobs.LABEL_HOLD_OUT), 1 - col("toxic")).otherwise(
        col("toxic")
    )
    docs = read_table(spark, sample_tables, "documents").select("doc_id", "text")
    retrained_scores = jobs.train_toxicity_model(
        docs, labels.withColumn("toxic", flipped_label)
    ).score(docs)
    assert sorted(retrained_scores.collect()) == sorted(
        result["doc_id", "score"].collect()
    )


def test_binary_labels_drops_invalid_rows_and_resolves_conflicts_as_positive(spark):
    rows = [(1, 0), (1, 1), (2, None), (3, 7), (None, 1), (4, 0), (4, 0)]
    labels = binary_labels(
        create_local_df(spark, rows, "doc_id long, toxic int"), "toxic"
    )
    assert sorted(labels.collect()) == [(1, 1), (4, 0)]


def test_metadata_pseudo_labels_improve_content_view_on_unlabelled_spam(spark):
    # Synthetic spam from one source: labelled rows are upper case, the rest are full of numbers.
    texts = {n: random_text(60, n) for n in range(900)}
    for n in range(0, 900, 3):
        texts[n] = texts[n].upper() if n < 300 else texts[n].replace(" ", " 42 ", 20)
    source = when(col("doc_id") % 3 == 0, "farm").otherwise("press")
    features = build_view_features(
        make_documents(spark, texts).withColumn("source", source)
    )
    labels = spark.range(300).selectExpr("id AS doc_id", "int(id % 3 > 0) AS label")
    accuracy = {}
    for rounds in (0, 2):
        model = CoTraining(rounds=rounds, per_round=300, confidence=0.8).fit(
            features, labels
        )
        rows = model.score(features).where("doc_id >= 300").toPandas()
        accuracy[rounds] = ((rows.content_score >= 0.5) == (rows.doc_id % 3 > 0)).mean()
    assert min(model.n_pseudo_labels.values()) > 0
    assert accuracy[0] < 0.8 and accuracy[2] > 0.95


@pytest.mark.parametrize("n_rows", [0, len(make_edge_case_texts())])
def test_edge_case_rows_get_neutral_quality_score_without_labels(spark, n_rows):
    features = build_view_features(make_edge_case_documents(spark).limit(n_rows))
    model = CoTraining(rounds=1).fit(
        features, create_local_df(spark, [], "doc_id long, label int")
    )
    assert [row.score for row in model.score(features).collect()] == [0.5] * n_rows


def test_predicts_quality_of_held_out_documents(spark, sample_tables):
    result = jobs.score_quality(spark, sample_tables).where("held_out")
    rows = result.join(read_table(spark, sample_tables, "labels"), "doc_id").toPandas()
    retention_rate = rows.groupby("quality").kept.mean()
    assert retention_rate[0] < 0.15 and retention_rate[1] > 0.98
    assert rows.score.mean() == pytest.approx(rows.quality.mean(), abs=0.03)
