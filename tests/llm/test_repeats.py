"""Tests for merging Burrows-Wheeler transforms (BWTs) and removing repeated passages."""

import os
import random

import pyarrow as pa
import pytest

from firsttry.llm import bwt, jobs
from firsttry.llm.batches import to_byte_buffer
from firsttry.llm.pieces import split_segments
from firsttry.llm.repeats import remove_repeats, with_deduplicated_text
from tests.llm import brute_force
from tests.llm.support import (
    make_documents,
    make_edge_case_documents,
    make_edge_case_texts,
    random_text,
    run_sql,
    load_sample_table,
)
from tests.support import assert_same_rows


def random_strings(rng: random.Random, count: int, max_length: int) -> list[str]:
    return [
        "".join(rng.choices("ab", k=rng.randint(0, max_length))) for _ in range(count)
    ]


def collect_spans_and_bytes(result) -> dict:
    return {
        row.doc_id: (list(map(tuple, row.spans)), row.kept) for row in result.collect()
    }


@pytest.mark.parametrize("seed", range(30))
def test_merged_bwts_yield_sorted_suffixes_and_lcp_array(seed):
    rng = random.Random(seed)
    shards = [
        random_strings(rng, rng.randint(1, 5), 25) for _ in range(rng.randint(1, 4))
    ]
    strings = sum(shards, [])
    depth = rng.randint(1, 12)
    merged = bwt.merge_bwts(
        [bwt.compute_bwt(*to_byte_buffer(pa.array(shard))) for shard in shards], depth
    )
    suffixes = list(zip(merged.string.tolist(), merged.length.tolist()))
    assert sorted(suffixes) == [
        (i, n) for i, x in enumerate(strings) for n in range(len(x) + 1)
    ]
    prefixes = [strings[i][len(strings[i]) - n :][:depth] for i, n in suffixes]
    assert prefixes == sorted(prefixes)
    expected_lcp = [
        len(os.path.commonprefix(pair)) for pair in zip(["", *prefixes], prefixes)
    ]
    assert merged.common.tolist() == expected_lcp


@pytest.mark.parametrize("anchor_bytes", [1, 4, 9, 12])
def test_segments_cover_each_window_once_and_equal_windows_share_anchor(anchor_bytes):
    texts = random_strings(random.Random(0), 80, 200)
    anchor_by_window = {}
    positions = []
    segments = split_segments(*to_byte_buffer(pa.array(texts)), 12, anchor_bytes)
    for text_index, start, count, anchor, _ in zip(*segments):
        for offset in range(start, start + count):
            positions.append((text_index, offset))
            assert (
                anchor_by_window.setdefault(
                    texts[text_index][offset : offset + 12], anchor
                )
                == anchor
            )
    assert positions == [
        (i, offset) for i, text in enumerate(texts) for offset in range(len(text) - 11)
    ]


@pytest.mark.parametrize("bucket_pieces", [2048, 8])
def test_remove_repeats_matches_brute_force_including_skewed_anchors(
    spark, as_if_large, bucket_pieces
):
    shared_line = "a line that a third of them share"
    texts = random_strings(random.Random(1), 30, 300) + ["ab" * 90, "é" * 40]
    texts += [
        f"{random_text(1, seed, 'xy')}{shared_line[:12]}{random_text(1, -seed, 'xy')}"
        for seed in range(150)
    ]
    texts = dict(enumerate(texts + [f"{n} {shared_line} {n}" for n in range(90)]))
    result = remove_repeats(
        make_documents(spark, texts).repartition(3), 14, bucket_pieces
    )
    assert collect_spans_and_bytes(result) == brute_force.remove_repeated_spans(
        texts, 14
    )


def test_handles_edge_case_rows(spark):
    result = remove_repeats(make_edge_case_documents(spark))
    texts = dict(make_edge_case_texts())
    expected_null_id = {None: ([], texts.pop(None).encode())}
    assert result.count() == len(make_edge_case_texts())
    assert (
        collect_spans_and_bytes(result)
        == brute_force.remove_repeated_spans(texts, 100) | expected_null_id
    )


def test_deduplicated_text_preserves_columns_and_utf8_boundaries(spark):
    passage = random_text(30, 0)
    docs = make_documents(
        spark, {1: f"é{passage}é", 2: f"one ĩ{passage}è two", 3: None}
    )
    docs = docs.unionByName(
        make_edge_case_documents(spark).limit(0), allowMissingColumns=True
    )
    result = with_deduplicated_text(docs)
    assert result.columns == docs.columns
    assert dict(result["doc_id", "text"].collect()) == {
        1: f"é{passage}é",
        2: "one  two",
        3: None,
    }


def test_handles_empty_input(spark):
    assert remove_repeats(make_documents(spark, {})).collect() == []


def test_job_matches_sql(spark, small_tables):
    docs = load_sample_table(small_tables, "documents")
    expected = run_sql("remove_repeated_passages", documents=docs)
    assert_same_rows(
        jobs.remove_repeated_passages(spark, small_tables).toArrow(), expected
    )
