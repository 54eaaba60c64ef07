"""Tests for the Katz back-off language model."""

import zlib
from pathlib import Path
from urllib.parse import urlparse

import pyarrow as pa
import pytest

from firsttry.llm import jobs
from firsttry.llm.katz import fit_katz, good_turing
from tests.llm import brute_force
from tests.llm.support import (
    make_documents,
    make_edge_case_documents,
    make_edge_case_texts,
    random_text,
    run_sql,
    load_sample_table,
    load_sample_texts,
)
from tests.support import assert_same_rows

CORPUS = [random_text(seed % 40, seed, n_types=25) for seed in range(120)] + [
    "Only ever this way"
] * 9


def test_good_turing_total_discount_equals_singleton_mass():
    count_of_counts = {1: 1000, 2: 300, 3: 140, 4: 80, 5: 52, 6: 36}
    discounted = good_turing(count_of_counts)
    assert all(0 < discounted[r] < r for r in range(1, 6))
    assert sum(
        (r - discounted[r]) * count_of_counts[r] for r in range(1, 6)
    ) == pytest.approx(1000)
    assert good_turing(count_of_counts, min_count=2) == [0, 0, *discounted[2:]]
    assert good_turing({2: 5}) == [0, 0.5, 1.5, 2.5, 3.5, 4.5]


@pytest.mark.parametrize(
    "order, min_count, block_bytes", [(1, 1, 10**6), (3, 2, 4000), (4, 1, 10**6)]
)
def test_scores_match_normalised_reference_model(spark, order, min_count, block_bytes):
    reference = brute_force.KatzBackoffModel(CORPUS, order, min_count, good_turing)
    vocabulary = [*reference.after[()], "unknown"]
    for context in [ngram for ngram in reference.counts if len(ngram) < order][::7]:
        assert sum(
            reference.chance(context, word) for word in vocabulary
        ) == pytest.approx(1)
    texts = CORPUS + [
        f"{random_text(9, -n, n_types=30)} ONLY ever this" for n in range(30)
    ]
    model = fit_katz(
        make_documents(spark, enumerate(CORPUS)), order, min_count, block_bytes
    )
    rows = sorted(
        model.score(make_documents(spark, enumerate(texts)), block_bytes).collect()
    )
    assert [row.score for row in rows] == pytest.approx(
        list(map(reference.score, texts))
    )


@pytest.mark.parametrize("options, min_count", [({}, 1), ({"min_count": 2}, 2)])
def test_handles_edge_case_rows(spark, options, min_count):
    ids, texts = zip(*make_edge_case_texts())
    reference = brute_force.KatzBackoffModel(texts, 3, min_count, good_turing)
    rows = (
        fit_katz(make_edge_case_documents(spark), **options)
        .score(make_edge_case_documents(spark))
        .collect()
    )
    assert len(rows) == len(ids)
    expected = dict(zip(ids, map(reference.score, texts)))
    assert {row.doc_id: row.score for row in rows} == pytest.approx(expected)


def test_model_table_is_compact_and_groups_by_shard_without_shuffle(spark):
    texts = [random_text(500, seed, n_types=5000) for seed in range(200)]
    table = fit_katz(make_documents(spark, enumerate(texts)), block_bytes=200_000).table
    shard_sizes = (
        table.selectExpr("shard", "size(key) AS n_keys").groupBy("shard").sum("n_keys")
    )
    assert "Exchange" not in shard_sizes._jdf.queryExecution().executedPlan().toString()
    n_keys = sum(size for _, size in shard_sizes.collect())
    assert (
        n_keys == len(brute_force.KatzBackoffModel(texts, 3, 1, good_turing).counts) - 1
    )
    assert (
        sum(Path(urlparse(uri).path).stat().st_size for uri in table.inputFiles())
        < 10 * n_keys
    )


def test_singleton_ngrams_share_one_stored_count(spark):
    texts = [random_text(500, seed, n_types=5000) for seed in range(20)]
    table = fit_katz(make_documents(spark, enumerate(texts))).table
    n_keys, n_counts = table.selectExpr("sum(size(key))", "sum(size(count))").first()
    assert (
        n_keys == len(brute_force.KatzBackoffModel(texts, 3, 1, good_turing).counts) - 1
    )
    assert n_counts < n_keys / 5


def test_handles_empty_input(spark):
    model = fit_katz(make_documents(spark, {}))
    assert model.score(make_documents(spark, {})).collect() == []
    assert model.score(make_documents(spark, {1: "new words"})).collect() == [
        (1, 3, 0, 0.0, 0.0)
    ]


def test_job_baseline_matches_sql_and_model_outperforms_it_on_held_out_texts(
    spark, small_tables
):
    result = jobs.score_with_language_model(spark, small_tables).toArrow()
    held_out_ids = [
        i for i in load_sample_texts(small_tables) if zlib.crc32(b"%d" % i) % 7 == 2
    ]
    tables = {"documents": load_sample_table(small_tables, "documents")}
    expected = run_sql(
        "unigram_scores", held_out_ids=pa.table({"doc_id": held_out_ids}), **tables
    )
    assert_same_rows(result.drop("score"), expected)
    held_out_rows = result.filter(result["held_out"]).to_pandas()
    assert 0 > held_out_rows.score.sum() > held_out_rows.base_score.sum()


def test_job_does_not_prune_singleton_ngrams(spark, small_tables):
    texts = load_sample_texts(small_tables)
    rows = jobs.score_with_language_model(spark, small_tables).collect()
    train_texts = [texts[row.doc_id] for row in rows if not row.held_out]
    reference = brute_force.KatzBackoffModel(train_texts, 3, 1, good_turing)
    expected = {doc_id: reference.score(text) for doc_id, text in texts.items()}
    assert {row.doc_id: row.score for row in rows} == pytest.approx(expected)
