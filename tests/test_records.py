"""Test conversion between NumPy structured arrays and Arrow list columns."""

import numpy as np
import pyarrow as pa
import pytest

from firsttry.models.records import (
    from_list_table,
    list_table_schema,
    make_records,
    to_list_batch,
)

RECORD_DTYPE = np.dtype([("row_id", "i8"), ("is_new", "?"), ("bins", "u1", 3)])


def make_sequential_records(count: int) -> np.ndarray:
    ids = np.arange(count)
    return make_records(
        RECORD_DTYPE,
        row_id=ids - 2**62,
        is_new=ids % 2,
        bins=ids[:, None] + [0, 128, 250],
    )


@pytest.mark.parametrize("count", [0, 1, 500])
def test_records_round_trip_through_spark_in_group_order(spark, count):
    records = make_sequential_records(count)
    groups = np.arange(count) % 7
    list_table = pa.Table.from_batches([to_list_batch(groups, records)])
    result = (
        spark.createDataFrame(list_table, list_table_schema(RECORD_DTYPE))
        .orderBy("group")
        .toArrow()
    )
    assert np.array_equal(
        from_list_table(result, RECORD_DTYPE), records[groups.argsort(kind="stable")]
    )


def test_record_fields_are_queryable_in_spark(spark):
    list_table = pa.Table.from_batches(
        [to_list_batch(np.array([9, 4, 9]), make_sequential_records(3))]
    )
    df = spark.createDataFrame(list_table).selectExpr(
        "group", "size(row_id)", "is_new", "hex(bins)"
    )
    assert df.collect() == [
        (4, 1, [True], "0181FB"),
        (9, 2, [False, False], "0080FA0282FC"),
    ]
