"""Test batched refinement of impure leaves using raw feature values."""

import pyarrow as pa

from firsttry.models.binning import N_FEATURES
from firsttry.models.trees.refinement import _grow_subtrees


def test_leaves_in_same_batch_are_refined_independently():
    low, high = [0.0] * N_FEATURES, [1.0] * N_FEATURES
    train_columns = {"node": [5, 4, 5, 4, 6], "features": [low, low, high, high, low]}
    train_table = pa.table(
        train_columns | {"weight": [2, 1, 1, 3, 9], "ones": [2, 0, 0, 3, 4]}
    )
    query_columns = {
        "node": [5, 4, 4],
        "leaf": [50, 40, 41],
        "features": [low, low, high],
    }
    predictions = _grow_subtrees(train_table, pa.table(query_columns)).to_pydict()
    assert dict(zip(predictions["leaf"], predictions["value"])) == {
        50: 1.0,
        40: 0.0,
        41: 1.0,
    }
