"""Test persisted tables under replayed, out-of-order and interrupted updates."""

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import lit, raise_error

from firsttry.operators.frames import create_local_df
from firsttry.plans.updates import (
    extend_code_books,
    merge_log_updates,
    refresh_correct_rates,
)
from firsttry.sources import keyed_table
from firsttry.sources.keyed_table import KeyedTable
from tests.awkward_rows import make_edge_case_tables
from tests.support import assert_matches_sql, get_file_mtimes, write_tables

SCHEMA = "key string, value int"


@pytest.fixture(scope="module")
def halves(tmp_path_factory):
    """Return two input directories with the same logs and half of the updates each, out of order."""
    tables = make_edge_case_tables()
    batches = tables["log_updates"][:70], tables["log_updates"][70:]
    return [
        write_tables(tmp_path_factory.mktemp("half"), **tables | {"log_updates": batch})
        for batch in batches
    ]


def test_keyed_table_reads_latest_rows_across_snapshots(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(keyed_table, "SNAPSHOT_INTERVAL", 2)
    table = KeyedTable(spark, str(tmp_path), ["key"])
    expected_states = [{}]
    for upserts in (
        {"a": 1, None: 1},
        {"b": 2, None: 2},
        {"a": None},
        {None: 4},
        {},
        {"b": 6},
    ):
        table.commit(create_local_df(spark, list(upserts.items()), SCHEMA))
        expected_states.append(expected_states[-1] | upserts)
    assert [
        dict(table.read(version).collect()) for version in table.versions()
    ] == expected_states[1:]
    assert table.read().count() == 3


def test_failed_or_replayed_commit_leaves_table_unchanged(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["key"])
    df = create_local_df(spark, [("a", 1)], SCHEMA)
    table.commit(df)
    mtimes_before = get_file_mtimes(tmp_path)
    with pytest.raises(PySparkException):
        table.commit(df.withColumn("value", raise_error(lit("stopped")).cast("int")))
    table.commit(df.withColumn("value", lit(2)), version=0)
    assert get_file_mtimes(tmp_path) == mtimes_before
    assert table.read().collect() == [("a", 1)]


@pytest.mark.parametrize("job", [merge_log_updates, refresh_correct_rates])
def test_updates_are_incremental_and_idempotent(
    spark, job, halves, awkward_folder, tmp_path
):
    for input_dir in halves:
        result = job(spark, input_dir, str(tmp_path))
    assert_matches_sql(job, result, awkward_folder)
    mtimes_before = get_file_mtimes(tmp_path)
    job(spark, awkward_folder, str(tmp_path))
    assert get_file_mtimes(tmp_path) == mtimes_before


def test_refresh_recovers_from_failure_between_table_commits(
    spark, halves, awkward_folder, tmp_path, monkeypatch
):
    original_commit = KeyedTable.commit

    def fail_on_rates_update(table, rows, version=None):
        if table.path.endswith("/rates") and version:
            raise InterruptedError
        original_commit(table, rows, version)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(KeyedTable, "commit", fail_on_rates_update)
        refresh_correct_rates(spark, halves[0], str(tmp_path))
    result = refresh_correct_rates(spark, halves[1], str(tmp_path))
    assert_matches_sql(refresh_correct_rates, result, awkward_folder)


def test_existing_codes_are_stable_across_updates(spark, tmp_path):
    def extend_student_codes(*student_ids: str) -> dict:
        updates = [
            {"delivery_id": 1, "row_id": 1, "student_id": name} for name in student_ids
        ]
        tables = {
            "train_log": [{"row_id": 1, "student_id": "m"}],
            "log_updates": updates,
        }
        input_dir = write_tables(tmp_path / "".join(student_ids), **tables)
        codes_df = extend_code_books(spark, input_dir, str(tmp_path / "out"))
        return dict(
            codes_df.where("key_name = 'student_id'")
            .select("key_value", "code")
            .collect()
        )

    assert extend_student_codes("z", "m") == {"m": 0, "z": 1}
    assert extend_student_codes("a", "z") == {"m": 0, "z": 1, "a": 2}
    assert extend_student_codes("a") == {"m": 0, "z": 1, "a": 2}
