"""Tests for the command-line interface and the shared working directory."""

import os
import subprocess
import sys
from pathlib import Path
from unittest import mock

import pytest

import firsttry
from firsttry.cli import parse_arguments, run
from firsttry.jobs import JOBS
from firsttry.models.catalog import settings_table
from firsttry.models.trees.forest import Forest
from firsttry.workspace import (
    CHECKPOINT_SETTING,
    RollingTable,
    resolve_output_folder,
    shared_folder,
)
from tests.support import read_text_rows


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        parse_arguments(["--help"])
    help_text = capsys.readouterr().out
    assert all(name in help_text for name in JOBS)


def test_job_reads_text_files_and_writes_to_output_folder(spark, tmp_path):
    header = "Row\tAnon Student Id\tProblem Hierarchy\tCorrect First Attempt\t"
    header += (
        "Problem Name\tProblem View\tStep Name\tKC(Default)\tOpportunity(Default)\n"
    )
    empty_fields = "\t" * 5
    (tmp_path / "a.txt").write_text(
        f'{header}1\t"s\tU, S\t1{empty_fields}\n2\t"s\tU, S\t0{empty_fields}\n'
    )
    (tmp_path / "b.txt").write_text(f"{header}1\tnew\tU, S\t{empty_fields}\n")
    command = (
        f"build_feature_tables --train-log {tmp_path}/a.txt --test-log {tmp_path}/b.txt --unquoted "
        f"--output {tmp_path}/out --result {tmp_path}/result"
    )
    run(spark, parse_arguments(command.split()))
    (row,) = read_text_rows(tmp_path / "out/features/feature_test.tsv")
    assert (row["Anon Student Id"], row["Personal Rate"]) == ("1", "0.5")
    assert spark.read.parquet(f"{tmp_path}/result").count() == 3


def test_export_applies_saved_forest_settings_and_overrides(
    spark, small_tables, tmp_path
):
    settings_table(spark, Forest(n_trees=50, max_depth=1)).write.parquet(
        f"{tmp_path}/settings"
    )
    command = f"complete_test_labels --data {small_tables} --output {tmp_path}/out"
    options = ["--settings", f"{tmp_path}/settings", "--forest", '{"n_trees": 1}']
    result = run(spark, parse_arguments([*command.split(), *options]))
    assert result.select("prediction").dropna().distinct().count() == 2


def test_executors_can_import_package_without_installation(small_tables, tmp_path):
    root = str(Path(firsttry.__file__).parents[1])
    script = (
        f"import sys; sys.path.append({root!r}); from firsttry.cli import main; main()"
    )
    command = [
        sys.executable,
        "-c",
        script,
        "predict_logistic_regression",
        "--data",
        small_tables,
    ]
    environment = {
        name: value for name, value in os.environ.items() if name != "PYTHONPATH"
    }
    process = subprocess.run(
        command,
        cwd=tmp_path,
        env=environment,
        capture_output=True,
        text=True,
        timeout=600,
    )
    assert process.returncode == 0, process.stderr
    assert "probability" in process.stdout


def test_output_folder_defaults_to_session_checkpoint_dir(spark):
    assert resolve_output_folder(spark, None, "job").startswith(
        spark.conf.get(CHECKPOINT_SETTING)
    )


def test_cluster_without_shared_folder_raises():
    cluster_session = mock.Mock(
        **{"conf.get.return_value": None, "sparkContext.master": "yarn"}
    )
    cluster_session.sparkContext.getCheckpointDir.return_value = None
    with pytest.raises(ValueError, match=CHECKPOINT_SETTING):
        shared_folder(cluster_session)


def test_rolling_table_keeps_only_latest_state(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("firsttry.workspace.shared_folder", lambda _: str(tmp_path))
    table = RollingTable(spark)
    state_df = spark.range(3)
    for _ in range(3):
        state_df = table.replace(state_df.selectExpr("id + 1 AS id"))
    assert sorted(state_df.collect()) == [(3,), (4,), (5,)]
    assert len(list(tmp_path.glob("*/*"))) == 1
