"""Tests for tokenization, sharded key lists and hash lookups."""

import os

import numpy as np
import pyarrow as pa
import pytest

from firsttry.llm.ngrams import tokenize
from firsttry.llm.shards import (
    split_by_mask,
    group_by_shard,
    flatten_entries,
    find_hashes,
)
from firsttry.llm.words import split_words
from firsttry.session import MEMORY_REUSE_ENV, worker_defaults
from tests.llm.support import make_edge_case_texts

HASHES = np.random.default_rng(0).integers(-(2**63), 2**63, 5000)


@pytest.mark.parametrize(
    "table", [[], [7], [-(2**63), 2**63 - 1, 0, 1, 2], HASHES[:4000]]
)
def test_find_hashes_handles_any_key_distribution(table):
    table = np.array(table, np.int64)
    keys = np.concatenate([HASHES, table, [-(2**63), 2**63 - 1, 0, 3]])
    indices, is_found = find_hashes(table, keys)
    assert is_found.tolist() == np.isin(keys, table).tolist()
    assert table[indices[is_found]].tolist() == keys[is_found].tolist()


@pytest.mark.parametrize("n_keys", [0, 1, 5000])
def test_shared_values_are_stored_once_and_round_trip_for_every_key(n_keys):
    keys = np.sort(HASHES[:n_keys])
    counts = np.where(keys % 10 == 0, 2 + keys % 7, 1)
    columns = split_by_mask(
        counts == 1, lambda *arrays: group_by_shard(arrays[0], 4, *arrays), keys, counts
    )
    table = pa.table(columns, ["shard", "key", "count"])
    assert sum(map(len, table["count"].to_pylist())) <= np.count_nonzero(counts > 1) + 4
    assert sorted(zip(*flatten_entries(table, "key", "count"))) == list(
        zip(keys, counts)
    )


def test_null_lists_flatten_to_zeros():
    table = pa.table(
        {"key": [[1, 2], [], [3, 4], [5, 6]], "x": [None, None, [0.5], [1.0, 2.0]]}
    )
    assert flatten_entries(table, "key", "x")[1].tolist() == [0, 0, 0.5, 0.5, 1, 2]


def test_tokenize_returns_lowercased_word_hashes_per_text():
    texts = [text or "" for _, text in make_edge_case_texts()] + ["Two Words"]
    batches = tokenize(pa.chunked_array([texts[:3], texts[3:]]))
    actual = [
        x[1:-1].tolist()
        for batch in batches
        for x in np.split(batch.hashes, batch.offsets[1:-1])
    ]
    lowercased = (pa.array([text.encode().lower()]) for text in texts)
    assert actual == [split_words(text).hashes().tolist() for text in lowercased]


def test_worker_env_vars_are_scoped_to_context_manager(spark):
    def get_worker_env() -> dict:
        names = list(MEMORY_REUSE_ENV)
        single_partition_rdd = spark.sparkContext.parallelize([0], 1)
        return single_partition_rdd.map(
            lambda _: {name: os.environ.get(name) for name in names}
        ).collect()[0]

    original_env = get_worker_env()
    with worker_defaults(spark, MEMORY_REUSE_ENV):
        assert get_worker_env() == MEMORY_REUSE_ENV
    assert get_worker_env() == original_env
