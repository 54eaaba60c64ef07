"""Tests that compare sketches and fitted statistics with exact results."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import spark_partition_id

from firsttry.models import crossed_effects
from firsttry.plans.effects import student_problem_effects
from firsttry.plans.practice import component_learning_curves, component_practice_slopes
from firsttry.plans.runs import bootstrap_run_errors
from firsttry.plans.sketches import (
    approx_distinct_keys,
    approx_frequent_steps,
    approx_problem_quantiles,
)
from firsttry.schema import LABEL, LOG_FIELDS
from firsttry.settings import BROADCAST_BYTES
from tests.brute_force import chance, fit_penalized_logistic
from tests.support import run_sql


def generate_log(spark, n_rows: int, **expressions: str):
    """Build a log DataFrame from SQL expressions over ``id``; unspecified columns are null."""
    columns = (
        f"CAST({expressions.get(f.name, 'NULL')} AS {f.type}) {f.name}"
        for f in LOG_FIELDS
    )
    return spark.range(n_rows, numPartitions=6).selectExpr(*columns)


def test_distinct_counts_are_exact_at_low_cardinality(spark, awkward_folder):
    sql = """
        SELECT grouping(unit) = 1, unit, count(*), count(DISTINCT student_id),
            count(DISTINCT problem_name), count(DISTINCT step_name)
        FROM (
            SELECT *, string_split(problem_hierarchy, ',')[1] AS unit
            FROM (FROM train_log UNION ALL FROM test_log)
        )
        GROUP BY ROLLUP (unit)
    """
    expected = {tuple(row.values()) for row in run_sql(sql, awkward_folder).to_pylist()}
    assert set(approx_distinct_keys(spark, awkward_folder).collect()) == expected


def test_large_distinct_counts_are_within_tolerance_and_ignore_duplicates(spark):
    log_df = generate_log(spark, 200_000, problem_hierarchy="id % 2", step_name="id")
    baseline, with_duplicates = (
        approx_distinct_keys(
            spark, {"train_log": train_df, "test_log": test_df}
        ).collect()
        for train_df, test_df in (
            (log_df.coalesce(1), log_df.limit(0)),
            (log_df, log_df.repartition(7)),
        )
    )
    assert all(row.n_steps == pytest.approx(row.n_rows, rel=0.05) for row in baseline)
    assert sorted(row.n_steps for row in baseline) == sorted(
        row.n_steps for row in with_duplicates
    )


def test_frequent_steps_are_found_among_many_rare_steps(spark):
    step_name = """CASE WHEN id % 3 = 0 THEN 'hot' WHEN id % 600 IN (1, 2, 4) THEN ''
        WHEN id % 780 IN (5, 7, 8) THEN 'too rare' ELSE CAST(id AS STRING) END"""
    log_df = generate_log(spark, 300_000, step_name=step_name)
    result = approx_frequent_steps(spark, {"train_log": log_df})
    rows_by_step = {row.step_name: row for row in result.collect()}
    assert rows_by_step.keys() == {"hot", ""}
    assert (rows_by_step["hot"].n_rows, rows_by_step[""].n_rows) == pytest.approx(
        (100_000, 1500), abs=300
    )
    assert rows_by_step["hot"].n_total == 300_000


def test_quantile_rank_error_is_within_half_a_percent(spark):
    duration_expr = "IF(id < 90000, id * 7919 % 90000, DOUBLE('NaN'))"
    log_df = generate_log(
        spark, 99_000, problem_name="'P'", correct_step_duration_sec=duration_expr
    )
    result = (
        approx_problem_quantiles(spark, {"train_log": log_df}).orderBy("pct").collect()
    )
    assert [row.pct for row in result] == [25, 50, 75, 90, 99]
    assert all(row.n_durations == 90_000 for row in result)
    assert all(
        row.duration_sec == pytest.approx(900 * row.pct, abs=450) for row in result
    )


def test_bootstrap_errors_match_delta_method(spark, sample_tables):
    sql = f"""
        SELECT run_name, count(*) AS n_pairs, sqrt(avg(error)) AS rmse,
            stddev_pop(error) / sqrt(count(*)) / (2 * rmse) AS rmse_se
        FROM (
            SELECT DISTINCT run_name, row_id, pow(score - {LABEL}, 2) AS error
            FROM model_scores JOIN test_log USING (row_id)
            WHERE isfinite(score) AND {LABEL} IN (0, 1)
        )
        GROUP BY run_name ORDER BY run_name
    """
    expected = run_sql(sql, sample_tables).to_pydict()
    result = (
        bootstrap_run_errors(spark, sample_tables)
        .orderBy("run_name")
        .toArrow()
        .to_pydict()
    )
    assert result["n_pairs"] == expected["n_pairs"]
    assert result["rmse"] == pytest.approx(expected["rmse"])
    assert result["rmse_se"] == pytest.approx(expected["rmse_se"], rel=0.25)


def assert_slopes_minimize_the_loss(spark, tables):
    curves = component_learning_curves(spark, tables).toPandas()
    fitted = component_practice_slopes(spark, tables).collect()
    assert {row.component for row in fitted} == set(curves.component)
    for row in fitted:
        component_curve = curves[curves.component == row.component]
        pairs = component_curve.loc[
            component_curve.index.repeat(component_curve.n_pairs)
        ]
        design = np.column_stack([np.ones(len(pairs)), np.log(pairs.opportunity)])
        intercept, slope = fit_penalized_logistic(
            design, pairs.correct_rate.to_numpy(), np.ones(2)
        )
        assert row[1:] == pytest.approx(
            (len(pairs), chance(intercept), 2**slope), rel=1e-8
        )


def test_practice_slopes_on_edge_case_rows(spark, awkward_folder):
    assert_slopes_minimize_the_loss(spark, awkward_folder)


def test_practice_slopes_with_more_opportunities_than_points(spark):
    columns = {
        "kc_default": "'add'",
        "opportunity_default": "id + 1",
        LABEL: "id * id % 7 < 3",
    }
    assert_slopes_minimize_the_loss(
        spark, {"train_log": generate_log(spark, 120_000, **columns)}
    )


@pytest.mark.parametrize("broadcast_bytes", [BROADCAST_BYTES.default, 0])
def test_effects_minimize_penalized_loss(
    spark, awkward_folder, configure, broadcast_bytes
):
    configure({BROADCAST_BYTES: broadcast_bytes})
    sql = f"SELECT student_id, problem_name, {LABEL} FROM train_log WHERE {LABEL} IN (0, 1)"
    rows = run_sql(sql, awkward_folder).to_pandas().dropna()
    labels = rows.pop(LABEL).to_numpy()
    design = pd.get_dummies(rows, prefix_sep="=").astype(float)
    global_log_odds = np.log((labels.sum() + 1) / ((1 - labels).sum() + 1))
    penalties = np.ones(design.shape[1])
    effects = fit_penalized_logistic(
        design.to_numpy(), labels, penalties, global_log_odds
    )
    result = student_problem_effects(spark, awkward_folder).collect()
    rows_by_key = {f"{row.key_name}={row.key_value}": row for row in result}
    assert {
        name: row.n_rows for name, row in rows_by_key.items()
    } == design.sum().to_dict()
    assert [rows_by_key[name].odds_factor for name in design] == pytest.approx(
        np.exp(effects), rel=1e-7
    )


def test_iteration_shuffles_about_one_partial_sum_per_effect(
    spark, as_if_large, monkeypatch
):
    def count_partial_sums(effects):
        for effect_key in crossed_effects.EFFECT_KEYS:
            key_partitions_df = effects._pairs[effect_key].select(
                effect_key, spark_partition_id()
            )
            partial_sum_counts.append(key_partitions_df.distinct().count())
        return effects.as_table()

    partial_sum_counts = []
    monkeypatch.setattr(crossed_effects, "_converge", count_partial_sums)
    columns = {
        "student_id": "id % 60",
        "problem_name": "id div 60",
        LABEL: "id % 7 % 2",
    }
    student_problem_effects(spark, {"train_log": generate_log(spark, 3600, **columns)})
    assert len(partial_sum_counts) == 2 and all(
        60 <= n < 70 for n in partial_sum_counts
    )


@pytest.mark.parametrize(
    "job",
    [
        approx_frequent_steps,
        approx_problem_quantiles,
        bootstrap_run_errors,
        component_practice_slopes,
        student_problem_effects,
    ],
)
def test_empty_tables_return_no_estimates(spark, job, empty_folder):
    assert job(spark, empty_folder).collect() == []


def test_empty_logs_return_zero_grand_total(spark, empty_folder):
    assert approx_distinct_keys(spark, empty_folder).collect() == [
        (True, None, 0, 0, 0, 0)
    ]
