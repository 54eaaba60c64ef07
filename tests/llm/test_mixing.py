"""Tests for domain posteriors and for fitting sampling rates to token targets."""

from collections import Counter

import numpy as np
import pytest

from firsttry.llm import jobs, mixing
from firsttry.operators.frames import create_local_df
from tests.llm.support import (
    make_documents,
    make_edge_case_documents,
    make_edge_case_texts,
    random_text,
)

DOMAINS = ["code", "news", "web"]
RNG = np.random.default_rng(0)
POSTERIORS = RNG.dirichlet([0.1, 0.2, 0.5], 300)
TOKENS = RNG.integers(0, 900, 300)


@pytest.fixture(scope="module")
def memberships(spark):
    rows = list(zip(range(300), TOKENS.tolist(), POSTERIORS.tolist()))
    df = create_local_df(
        spark, rows, "doc_id long, n_tokens long, posterior array<double>"
    )
    return mixing.DomainMemberships(DOMAINS, df)


def collect_rates(result) -> np.ndarray:
    return result.toArrow().sort_by("doc_id")["rate"].to_numpy()


def test_mixed_text_gets_soft_posterior_and_empty_text_gets_prior(spark):
    text_a = random_text(3000, 0, "abc", 20)
    text_x = random_text(3000, 0, "xyz", 20)
    examples = [
        (text_a, "a"),
        (text_x, "x"),
        (text_x, "x"),
        (text_x, None),
        (None, "mute"),
    ]
    mixed_text = " ".join(
        [*sorted(set(text_a.split()))[:10], *sorted(set(text_x.split()))[:10]]
    )
    docs = make_documents(
        spark, enumerate([random_text(50, 1, "abc", 20), mixed_text, None])
    )
    labelled_df = create_local_df(spark, examples, "text string, domain string")
    domains, posteriors_df = mixing.classify_domains(docs, labelled_df)
    pure_row, mixed_row, empty_row = sorted(posteriors_df.collect())
    assert domains == ["a", "x"] and (pure_row.n_tokens, empty_row.n_tokens) == (50, 0)
    assert pure_row.posterior[0] > 0.999 and 0.1 < mixed_row.posterior[0] < 0.9
    assert empty_row.posterior == pytest.approx([1 / 3, 2 / 3])


def test_expected_token_counts_match_feasible_targets(memberships):
    rates = collect_rates(
        mixing.fit_rates(memberships, dict.fromkeys(DOMAINS, 30_000.0))
    )
    assert rates.min() >= 0 and (rates * TOKENS) @ POSTERIORS == pytest.approx(
        30_000, rel=1e-3
    )


def test_infeasible_targets_yield_bounded_least_squares_solution(memberships):
    targets = np.array([0, 50_000, 20_000])
    available = TOKENS @ POSTERIORS
    rates = collect_rates(
        mixing.fit_rates(memberships, {"news": 50_000, "web": 20_000}, max_rate=1.0)
    )
    reference_rates = np.zeros(300)
    for _ in range(20_000):
        residuals = (reference_rates * TOKENS @ POSTERIORS - targets) / available
        reference_rates = np.clip(reference_rates - POSTERIORS @ residuals, 0, 1)
    losses = [
        ((x * TOKENS @ POSTERIORS - targets) ** 2 / available).sum()
        for x in (rates, reference_rates)
    ]
    assert (rates.min(), rates.max()) == (0, 1) and losses[0] == pytest.approx(
        losses[1], rel=0.01
    )


def test_rejects_target_for_unknown_domain(memberships):
    with pytest.raises(ValueError, match="poetry"):
        mixing.fit_rates(memberships, {"poetry": 1.0})


def test_sampled_copy_counts_are_unbiased(spark):
    rates = spark.range(20_000).selectExpr("id AS doc_id", "2.3D AS rate")
    copy_counts = mixing.with_copy_counts(rates).toPandas().n_copies
    assert set(copy_counts) == {2, 3} and copy_counts.mean() == pytest.approx(
        2.3, abs=0.015
    )


def test_upsamples_edge_case_rows_and_preserves_columns(spark):
    docs = make_edge_case_documents(spark)
    resampled = mixing.resample(
        docs, jobs.compute_balanced_mix(docs, token_share=2.0)[1]
    )
    assert resampled.columns == docs.columns
    assert Counter(map(tuple, resampled["doc_id", "text"].collect())) == Counter(
        make_edge_case_texts() * 2
    )


@pytest.mark.parametrize("texts", [{}, {1: "no domain", 2: None}])
def test_resample_keeps_each_document_once_without_domains(spark, texts):
    docs = make_documents(spark, texts, lang=None)
    assert (
        dict(
            mixing.resample(docs, jobs.compute_balanced_mix(docs)[1])[
                "doc_id", "text"
            ].collect()
        )
        == texts
    )


def test_job_weights_languages_by_square_root_of_token_count(spark, sample_tables):
    docs = spark.read.parquet(f"{sample_tables}/documents.parquet")
    rows = (
        jobs.mix_domains(spark, sample_tables)
        .join(docs["doc_id", "lang"], "doc_id")
        .toPandas()
    )
    tokens_before = rows.groupby("lang").n_tokens.sum()
    tokens_after = (rows.rate * rows.n_tokens).groupby(rows.lang).sum()
    assert len(rows) == docs.count()
    expected = tokens_before**0.5 / sum(tokens_before**0.5) * sum(tokens_before)
    assert list(tokens_after) == pytest.approx(list(expected), rel=0.05)
