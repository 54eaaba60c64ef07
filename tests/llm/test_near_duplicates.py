"""Tests for BagMinHash, connected components and near-duplicate clustering."""

import random
from collections import Counter

import numpy as np
import pytest

from firsttry.llm import jobs
from firsttry.llm.bag_minhash import compute_signatures
from firsttry.llm.links import connected_components
from firsttry.llm.near_duplicates import NearDuplicateDetector
from firsttry.llm.scratch import ScratchSpace
from firsttry.llm.words import TermBags
from firsttry.operators.frames import create_local_df
from tests.llm import brute_force
from tests.llm.support import (
    make_documents,
    make_edge_case_documents,
    random_text,
    load_sample_texts,
)


@pytest.mark.parametrize(
    "n_terms, heaviest", [(1, 9), (5, 1000), (400, 3), (30, 10**9)]
)
def test_signature_match_rate_estimates_weighted_jaccard(n_terms, heaviest):
    weights = np.random.default_rng(1).integers(1, heaviest, (2, n_terms))
    n_pairs, n_slots = 100, 128
    text_ids = np.arange(2 * n_pairs).repeat(n_terms)
    terms = (text_ids // 2 * n_terms + np.tile(np.arange(n_terms), 2 * n_pairs)).astype(
        np.uint64
    )
    signatures = compute_signatures(
        TermBags(text_ids, terms, np.tile(weights.ravel(), n_pairs)),
        2 * n_pairs,
        n_slots,
    )
    match_rates = (signatures[::2] == signatures[1::2]).mean(axis=1)
    jaccard = weights.min(axis=0).sum() / weights.max(axis=0).sum()
    expected_std = np.sqrt(jaccard * (1 - jaccard) / n_slots)
    assert match_rates.mean() == pytest.approx(
        jaccard, abs=4 * expected_std / np.sqrt(n_pairs)
    )
    assert match_rates.std() == pytest.approx(expected_std, rel=0.3)


def test_long_chain_and_large_star_each_form_one_component(spark):
    chain = random.Random(0).sample(range(200), 200)
    edges = [*zip(chain, chain[1:]), *((999, leaf) for leaf in range(500, 900)), (7, 7)]
    with ScratchSpace(spark) as scratch:
        edges_df = create_local_df(spark, edges, "doc_id long, other_id long")
        components = dict(connected_components(edges_df, scratch).collect())
    assert components == dict.fromkeys(range(1, 200), 0) | dict.fromkeys(
        [*range(501, 900), 999], 500
    )


def test_clusters_match_brute_force_near_threshold_and_in_hot_buckets(
    spark, as_if_large
):
    rng = random.Random(0)
    base_words = random_text(100, 0).split()
    passage = random_text(50, 1)
    texts = [" ".join(base_words)] * 60
    for variant in range(60):
        edit_positions = rng.sample(range(100), rng.randint(1, 4))
        texts.append(
            " ".join(
                f"new{variant}" if i in edit_positions else word
                for i, word in enumerate(base_words)
            )
        )
    texts += [
        f"{passage} {random_text(rng.randint(3, 25), seed)}" for seed in range(10, 70)
    ]
    source_words = random_text(200, 2).split()
    texts += [" ".join(source_words[start : start + 94]) for start in range(0, 100, 10)]
    texts += ["spam and eggs " * n_repeats for n_repeats in (20, 23, 60)]
    texts = dict(zip(rng.sample(range(1000), len(texts)), texts))
    result = NearDuplicateDetector(tile_shingles=8192).classes(
        make_documents(spark, texts)
    )
    assert dict(
        result["doc_id", "class_id"].collect()
    ) == brute_force.cluster_near_duplicates(texts)


def test_deduplicates_edge_case_rows_to_one_per_cluster(spark):
    docs = make_edge_case_documents(spark)
    deduplicated = NearDuplicateDetector().deduplicate(docs)
    assert deduplicated.columns == docs.columns
    assert Counter(row.doc_id for row in deduplicated.collect()) == Counter(
        [-(2**63), 1, 4, 5, 6, 7, None]
    )


def test_identical_rows_are_collapsed_before_tile_verification(spark):
    class TileSizeLimitedDetector(NearDuplicateDetector):
        def _verify_tile(self, tile):
            if len(tile) > 4:
                raise MemoryError(f"Two texts made a tile of {len(tile)} rows.")
            return super()._verify_tile(tile)

    text = random_text(80, 0)
    docs = make_documents(spark, [(1, text)] * 3000 + [(2, f"{text} more")])
    assert sorted(TileSizeLimitedDetector().classes(docs).collect()) == [
        (1, 3000, 1),
        (2, 1, 1),
    ]


def test_handles_empty_input(spark):
    assert (
        NearDuplicateDetector().deduplicate(make_documents(spark, {})).collect() == []
    )


def test_job_matches_brute_force(spark, sample_tables):
    rows = jobs.find_near_duplicates(spark, sample_tables).collect()
    expected = brute_force.cluster_near_duplicates(load_sample_texts(sample_tables))
    assert {row.doc_id: row.class_id for row in rows} == expected
    assert {row.doc_id for row in rows if row.kept} == set(expected.values())
