"""Test the TSV reader and writer, and the jobs that ingest or export TSV files."""

import re

import pytest
from pyspark.errors import PySparkException

from firsttry.plans import quality
from firsttry.plans.ingest import ingest_log_files
from firsttry.plans.quality import validate_logs
from firsttry.plans.runs import fill_labels_from_scores
from firsttry.schema import LOG_FIELDS, SCORE_FIELDS
from firsttry.sources.lines import read_lines
from firsttry.sources.tables import load_table
from firsttry.sources.tsv import read_tsv, write_tsv
from tests.awkward_rows import make_edge_case_tables, make_log_files
from tests.support import (
    assert_same_rows,
    get_file_mtimes,
    physical_plan,
    read_text_rows,
)


def write_text_files(directory, files: dict[str, list[str]]) -> str:
    for name, lines in files.items():
        (directory / name).parent.mkdir(parents=True, exist_ok=True)
        (directory / name).write_bytes("".join(f"{line}\n" for line in lines).encode())
    return str(directory)


def test_written_tsv_is_readable_by_other_parsers(spark, awkward_folder, tmp_path):
    log_df = load_table(spark, awkward_folder, "test_log").orderBy("row_id")
    write_tsv(log_df, str(tmp_path / "log"), LOG_FIELDS)
    written_rows = read_text_rows(tmp_path / "log")
    assert list(written_rows[0]) == [field.heading for field in LOG_FIELDS]
    expected = [row["step_name"] or "" for row in make_edge_case_tables()["test_log"]]
    assert [row["Step Name"] for row in written_rows] == expected


def test_resolves_columns_by_header_in_spreadsheet_export(spark, tmp_path):
    lines = ["\ufeffSCORE\tnote\trow_id\tRun\r", "0.5\tx\t1.0\tlate run\r", "\t\t2\t\r"]
    input_dir = write_text_files(tmp_path, {"scores.csv": lines})
    rows = read_tsv(spark, input_dir, SCORE_FIELDS).collect()
    assert rows == [(1, "late run", 0.5), (2, None, None)]


def test_generates_missing_row_ids_across_splits_of_unquoted_file(
    spark, tmp_path, configure
):
    configure({"spark.sql.files.maxPartitionBytes": 300})
    input_dir = write_text_files(
        tmp_path, {"runs.tsv": ["Run", *(f'"{n}' for n in range(1, 501))]}
    )
    df = read_tsv(spark, input_dir, SCORE_FIELDS, quoted=False).drop("score")
    assert sorted(df.collect()) == [(n, f'"{n}') for n in range(1, 501)]


def test_large_quoted_file_is_read_in_multiple_partitions(spark, tmp_path, configure):
    configure({"spark.sql.files.maxPartitionBytes": 300})
    lines = ["Row\tRun", *(f'{n}\t"a\t""b"""' for n in range(200))]
    write_text_files(tmp_path, {"runs.tsv": lines})
    df = read_tsv(spark, str(tmp_path / "runs.tsv"), SCORE_FIELDS).drop("score")
    assert df.rdd.getNumPartitions() > 5
    assert sorted(df.collect()) == [(n, 'a\t"b"') for n in range(200)]


def test_multiline_field_can_span_input_splits(spark, tmp_path, configure):
    configure({"spark.sql.files.maxPartitionBytes": 100})
    runs = ["plain", "a\n\nRun\n" * 60, '"\n"', "\r\n", "last"]
    lines = ["Run", *('"' + run.replace('"', '""') + '"' for run in runs)]
    df = read_tsv(spark, write_text_files(tmp_path, {"runs.tsv": lines}), SCORE_FIELDS)
    assert sorted(df.drop("score").collect()) == list(enumerate(runs, start=1))


def test_multiline_field_does_not_force_sort_of_other_rows(spark, tmp_path):
    lines = ["Row\tRun", '0\t"two', 'lines"', *(f"{n}\tplain" for n in range(1, 50))]
    df = read_tsv(spark, write_text_files(tmp_path, {"runs.tsv": lines}), SCORE_FIELDS)
    df = df.drop("score")
    assert not re.search(r"Sort \[.*line_no", physical_plan(df))
    assert sorted(df.collect()) == [
        (0, "two\nlines"),
        *((n, "plain") for n in range(1, 50)),
    ]


def test_unclosed_quote_stops_at_end_of_file(spark, tmp_path):
    files = {
        "a.tsv": ["Run", '"x', "y"],
        "b.tsv": ["Run", "z", '"v', 'w"'],
        "c.tsv": ["Run", '"u'],
    }
    df = read_tsv(spark, write_text_files(tmp_path, files), SCORE_FIELDS).drop("score")
    assert sorted(df.collect()) == [(1, '"x\ny'), (2, "z"), (3, "v\nw"), (4, '"u')]


def test_quote_inside_unquoted_field_is_literal(spark, tmp_path):
    lines = ["Row\tRun\tScore", '1\t5" nail\t', '2\t"a\t"\t1', '3\t""\t']
    df = read_tsv(spark, write_text_files(tmp_path, {"runs.tsv": lines}), SCORE_FIELDS)
    assert df.collect() == [(1, '5" nail', None), (2, "a\t", 1.0), (3, "", None)]


def test_rejects_wrong_field_count_and_mismatched_headers(spark, tmp_path):
    input_dir = write_text_files(tmp_path, {"a.tsv": ["Row\tRun", "1\tx", "2"]})
    with pytest.raises(PySparkException, match="does not have 2 fields: 2"):
        read_tsv(spark, input_dir, SCORE_FIELDS).select("row_id").collect()
    write_text_files(tmp_path, {"b.tsv": ["Run\tRow"]})
    with pytest.raises(ValueError, match="same header"):
        read_tsv(spark, input_dir, SCORE_FIELDS)


def test_unparseable_value_raises(spark, tmp_path):
    input_dir = write_text_files(tmp_path, {"scores.tsv": ["Row\tScore", "1\thigh"]})
    with pytest.raises(
        PySparkException, match="Not a valid double under 'Score': high"
    ):
        read_tsv(spark, input_dir, SCORE_FIELDS).drop("run_name").collect()


def test_existing_output_is_never_overwritten(spark, awkward_folder, tmp_path):
    (tmp_path / "precious.txt").write_text("keep")
    with pytest.raises(FileExistsError):
        write_tsv(
            load_table(spark, awkward_folder, "test_log"), str(tmp_path), LOG_FIELDS
        )
    assert [path.name for path in tmp_path.iterdir()] == ["precious.txt"]


def test_lines_are_numbered_across_input_splits(
    spark, tmp_path, configure, as_if_large
):
    configure({"spark.sql.files.maxPartitionBytes": 200})
    files = {
        "a b/1+%.tsv": [f"line {n}\r" * (n % 3) for n in range(300)],
        "short.tsv": ["only"],
    }
    lines_df = read_lines(spark, write_text_files(tmp_path / "in box", files))
    expected = [
        (name, n, line) for name in files for n, line in enumerate(files[name], start=1)
    ]
    assert sorted(lines_df.collect()) == expected


def test_incremental_ingest_appends_only_new_lines(spark, awkward_folder, tmp_path):
    files = make_log_files()
    output_dir = tmp_path / "out"
    initial_files = {name: lines[:3] for name, lines in list(files.items())[:5]}
    input_paths = {"log_lines": write_text_files(tmp_path / "inbox", initial_files)}
    ingest_log_files(spark, input_paths, str(output_dir))
    write_text_files(tmp_path / "inbox", files)
    result = ingest_log_files(spark, input_paths, str(output_dir))
    expected_df = ingest_log_files(spark, awkward_folder).where(
        "file_name != 'no_first_line.tsv'"
    )
    assert_same_rows(result.toArrow(), expected_df.toArrow())

    quarantined_rows = spark.read.parquet(f"{output_dir}/*/table=quarantine").collect()
    assert all(
        row.line == files[row.file_name][row.line_no - 1] for row in quarantined_rows
    )
    log_df = load_table(spark, {"train_log": f"{output_dir}/*/table=log"}, "train_log")
    assert len(quarantined_rows) + log_df.count() == result.count()

    mtimes_before = get_file_mtimes(output_dir)
    ingest_log_files(spark, input_paths, str(output_dir))
    assert get_file_mtimes(output_dir) == mtimes_before


def test_completed_logs_are_partitioned_by_run(
    spark, awkward_folder, tmp_path, as_if_large
):
    result = fill_labels_from_scores(spark, awkward_folder, str(tmp_path))
    assert len(list((tmp_path / "completed").glob("run=*"))) == 5
    expected = result.where("run_name = 'A'").orderBy("row_id").collect()
    written_rows = read_text_rows(tmp_path / "completed" / "run=A")
    assert list(written_rows[0]) == [field.heading for field in LOG_FIELDS]
    assert [
        (row["Row"], row["Correct First Attempt"] or "None") for row in written_rows
    ] == [(str(row.row_id), str(row.correct_first_attempt)) for row in expected]


def test_validation_shuffles_full_rows_only_for_duplicates(
    spark, awkward_folder, monkeypatch
):
    published_dfs = []
    monkeypatch.setattr(
        quality, "publish_table", lambda df, _: published_dfs.append(df) or df
    )
    validate_logs(spark, awkward_folder)
    (shuffle_subplan,) = physical_plan(published_dfs[0]).split(
        "Exchange hashpartitioning"
    )[1:]
    assert "Inner" in shuffle_subplan and "LeftOuter" not in shuffle_subplan


def test_validation_report_counts_match_written_rows(spark, awkward_folder, tmp_path):
    report_df = validate_logs(spark, awkward_folder, str(tmp_path)).where(
        "fault = 'bad_hierarchy'"
    )
    written_rows = spark.read.parquet(str(tmp_path / "faulty_rows")).collect()
    flagged_rows = [row for row in written_rows if "bad_hierarchy" in row.faults]
    assert all("," not in (row.problem_hierarchy or "") for row in flagged_rows)
    assert sum(row.n_copies for row in flagged_rows) == sum(
        row.n_rows for row in report_df.collect()
    )
