"""Tests for SimHash fingerprints and neighbor search within a Hamming radius."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit

from firsttry.llm import jobs, simhash
from firsttry.llm.words import GOLDEN_GAMMA, mix, shingle_bags
from firsttry.operators.frames import create_local_df
from tests.llm import brute_force
from tests.llm.support import (
    make_documents,
    make_edge_case_documents,
    make_edge_case_texts,
    random_text,
    load_sample_texts,
)

FINGERPRINT_SCHEMA = "doc_id long, fingerprint struct<high: long, low: long>"


def test_fingerprint_bits_match_weighted_term_votes_for_edge_case_rows(spark):
    rows = simhash.compute_fingerprints(make_edge_case_documents(spark)).collect()
    for row, (doc_id, text) in zip(rows, make_edge_case_texts(), strict=True):
        bags = shingle_bags(pa.array([text or ""]), 2)
        term_counts = brute_force.count_shingles(text, 2)
        assert sorted(bags.count) == sorted(
            count for term, count in term_counts.items() if term
        )
        hashes = np.column_stack([mix(bags.term), mix(bags.term + GOLDEN_GAMMA)])
        signs = 2.0 * np.unpackbits(hashes.view(np.uint8), axis=1) - 1
        votes = np.rint(16 * (1 + np.log(bags.count))) @ signs
        assert row == (doc_id, tuple(np.packbits(votes > 0).view(np.int64)))


def test_similarity_decreases_as_more_text_is_replaced(spark):
    base_words = random_text(1000, 0).split()
    other_words = random_text(1000, 1).split()
    docs = make_documents(
        spark,
        {n: " ".join(other_words[:n] + base_words[n:]) for n in (0, 20, 500, 1000)},
    )
    fingerprints = (
        simhash.fingerprint(text)
        for text in (col("text"), lit(" ".join(base_words).upper()))
    )
    same, near, half, unrelated = np.ravel(
        docs.select(simhash.hamming_similarity(*fingerprints)).collect()
    )
    assert same == 1 > near > 0.88 > half > 0.6 > unrelated > 0.38


@pytest.mark.parametrize("radius, key_blocks, tile", [(6, 2, 1024), (3, 1, 16)])
def test_hamming_neighbor_search_matches_brute_force(
    spark, as_if_large, radius, key_blocks, tile
):
    rng = random.Random(0)
    centres = [rng.getrandbits(128) for _ in range(3)]
    fingerprints = [
        rng.choice(centres)
        ^ sum(1 << bit for bit in rng.sample(range(128), rng.randint(0, 8)))
        for _ in range(240)
    ]
    halves = np.array(
        [divmod(fingerprint, 1 << 64) for fingerprint in fingerprints], np.uint64
    ).view(np.int64)
    rows = [*enumerate(map(tuple, halves.tolist())), (None, tuple(halves[0].tolist()))]
    result = simhash.find_hamming_neighbors(
        create_local_df(spark, rows, FINGERPRINT_SCHEMA), radius, key_blocks, tile
    )
    pairs = combinations(range(240), 2)
    edges = [
        (a, b)
        for a, b in pairs
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= radius
    ]
    neighbor_counts = np.bincount(np.ravel(edges), minlength=240)
    clusters = brute_force.classes(range(240), edges)
    expected = {
        doc_id: (neighbor_counts[doc_id], cluster_id)
        for doc_id, cluster_id in clusters.items()
    }
    actual = {row.doc_id: (row.n_near, row.class_id) for row in result.collect()}
    assert actual == expected | {None: (None, None)}


def test_handles_empty_input(spark):
    assert (
        simhash.find_hamming_neighbors(
            simhash.compute_fingerprints(make_documents(spark, {}))
        ).collect()
        == []
    )


def test_job_clusters_exact_duplicates_but_not_unrelated_texts(spark, small_tables):
    texts = load_sample_texts(small_tables)
    result = jobs.find_similar_fingerprints(spark, small_tables)
    clusters = dict(result["doc_id", "class_id"].collect())
    assert (
        len({(texts[i], clusters[i]) for i in texts})
        == len(set(texts.values()))
        < len(texts)
    )
    bags = {
        doc_id: brute_force.count_shingles(text, 2) for doc_id, text in texts.items()
    }
    assert all(
        brute_force.weighted_jaccard(bags[a], bags[b]) > 0.8
        for a, b in clusters.items()
    )
