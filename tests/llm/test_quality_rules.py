"""Tests for text quality metrics and the rule cascade."""

import random
import re

import pytest
from pyspark.sql.functions import col, raise_error, when, xxhash64

from firsttry.llm import jobs
from firsttry.llm.quality_rules import apply_rules, order_rules, plan_cascade
from tests.llm import brute_force
from tests.llm.support import (
    make_documents,
    make_edge_case_documents,
    make_edge_case_texts,
    random_text,
    run_sql,
    load_sample_table,
)
from tests.support import assert_same_rows, physical_plan

WORDS = random_text(80, 0).split()

# Synthetic, deliberately corrupted texts, keyed by the single rule that each one violates.
LOW_QUALITY_TEXTS = {
    "base": "too short",
    "word_length": " ".join(word * 5 for word in WORDS),
    "symbols": " ".join(f"{word}$" for word in WORDS),
    "repeated_lines": " ".join(WORDS) + "\nmenu" * 6,
    "few_distinct_words": " ".join(random.Random(0).choices(WORDS[:12], k=80)),
    "capitals": " ".join(WORDS).upper(),
    "exclamations": "!! ".join(WORDS),
    "numbers": " ".join(map(str, range(100, 180))),
    "bullet_lines": "\n".join(f"- {word}" for word in WORDS),
    "trailing_ellipses": "...\n".join(WORDS),
    None: " ".join(WORDS),
}


def test_each_rule_rejects_matching_low_quality_text(spark):
    rows = apply_rules(
        make_documents(spark, enumerate(LOW_QUALITY_TEXTS.values()))
    ).collect()
    assert [(row.rejected_by, row.kept) for row in rows] == [
        (name, not name) for name in LOW_QUALITY_TEXTS
    ]


def test_metrics_match_brute_force_including_edge_case_rows(spark):
    rng = random.Random(0)
    fuzz_rows = [
        (9, "".join(rng.choices("ab#é  \n\r\x0c\x85", k=n))) for n in range(150)
    ]
    docs = make_edge_case_documents(spark).unionByName(
        make_documents(spark, fuzz_rows), allowMissingColumns=True
    )
    expected = [
        (doc_id, *brute_force.compute_quality_metrics(text))
        for doc_id, text in make_edge_case_texts() + fuzz_rows
    ]
    assert [row[:6] for row in apply_rules(docs).collect()] == expected
    assert apply_rules(make_documents(spark, {})).collect() == []


def test_orders_rules_by_marginal_rejections_per_unit_cost():
    cost_seconds = {"slow": 10.0, "twin": 1.5, "quick": 1.0, "idle": 0.1}
    rejection_patterns = [([1, 1, 1, 0], 40), ([1, 0, 0, 0], 30), ([0, 0, 0, 0], 30)]
    ordered = [
        (rule.name, rule.rejected_share)
        for rule in order_rules(cost_seconds, rejection_patterns)
    ]
    assert ordered == [("quick", 0.4), ("slow", 0.5), ("idle", 0), ("twin", 0)]


def test_cascade_short_circuits_after_first_rejection(spark):
    docs = make_documents(
        spark, {doc_id: random_text(60 + doc_id, doc_id) for doc_id in range(20)}
    )
    sampled_ids = [row.doc_id for row in docs.orderBy(xxhash64("doc_id")).take(5)]
    raise_if_unsampled = when(
        ~col("doc_id").isin(sampled_ids), raise_error("evaluated")
    ).otherwise(False)
    rules = {"trap": raise_if_unsampled, "all": col("n_words") > 0}
    assert [rule.name for rule in plan_cascade(docs, rules, 5)] == ["all", "trap"]
    assert {row.rejected_by for row in apply_rules(docs, rules, 5).collect()} == {"all"}


def test_job_matches_sql_and_quality_labels(spark, sample_tables):
    result = jobs.apply_quality_rules(spark, sample_tables)
    assert not re.search("Exchange|Python|Arrow", physical_plan(result))
    actual = result.toArrow()
    expected = run_sql(
        "text_measures", documents=load_sample_table(sample_tables, "documents")
    )
    assert_same_rows(actual.drop("kept"), expected)
    labelled = actual.join(
        load_sample_table(sample_tables, "labels"), "doc_id", join_type="inner"
    )
    labelled = labelled.to_pandas().query("not base_failed")
    assert (labelled.kept == labelled.quality).mean() == pytest.approx(1, abs=0.01)
