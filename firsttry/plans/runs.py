"""Evaluate and ensemble the test log scores produced by external model runs."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    explode,
    floor,
    greatest,
    isnan,
    least,
    lit,
    rank,
    sequence,
    sqrt,
    stddev_samp,
    try_divide,
    url_encode,
    when,
    xxhash64,
)

from firsttry.functions.numeric import (
    to_binary_label,
    is_finite,
    is_labelled,
    rmse,
    squared_error,
)
from firsttry.functions.sampling import poisson_count
from firsttry.operators.keys import unpivot_keys, build_key_lookup
from firsttry.operators.lookup import join_lookup_tables
from firsttry.operators.ordering import with_group_position, running_totals
from firsttry.schema import LABEL, LOG_FIELDS
from firsttry.sources.tables import TableSources, load_table
from firsttry.sources.tsv import write_tsv
from firsttry.workspace import checkpointed, resolve_output_folder

__all__ = [
    "run_leaderboard",
    "run_ranking_quality",
    "run_calibration",
    "threshold_sweep",
    "cold_start_errors",
    "bootstrap_run_errors",
    "blend_run_scores",
    "fill_labels_from_scores",
]

SEEN_FLAG_BY_KEY = {
    "student_id": "student_seen",
    "problem_name": "problem_seen",
    "step_name": "step_seen",
}
THRESHOLD_PERCENTS = range(5, 100, 5)
CALIBRATION_BINS = 10
BOOTSTRAP_SAMPLES = 100


def get_valid_scores(model_scores: DataFrame) -> DataFrame:
    """Return the rows with a finite score, with exact duplicates removed."""
    return model_scores.where(is_finite("score")).distinct()


def join_scores_with_labels(
    model_scores: DataFrame, test_log: DataFrame, *kept: str | Column
) -> DataFrame:
    """Join each valid ``score`` to its row's known ``label``. Supports streaming DataFrames."""
    labels = test_log.where(is_labelled()).select(
        "row_id", col(LABEL).alias("label"), *kept
    )
    return get_valid_scores(model_scores).join(labels, "row_id")


def _load_labelled_scores(spark: SparkSession, tables: TableSources) -> DataFrame:
    return join_scores_with_labels(
        load_table(spark, tables, "model_scores"), load_table(spark, tables, "test_log")
    )


def _score_rmse() -> Column:
    return rmse(col("score"), col("label")).alias("rmse")


def run_leaderboard(spark: SparkSession, tables: TableSources) -> DataFrame:
    """Rank the runs by RMSE on the labelled test rows.

    ``hard_rmse`` is the RMSE after thresholding scores at 0.5, and ``n_unscored`` counts the
    labelled rows that a run did not score. A run with no valid scores has a null ``place``.
    """
    scores = load_table(spark, tables, "model_scores")
    test_log = load_table(spark, tables, "test_log")
    errors = (
        join_scores_with_labels(scores, test_log)
        .groupBy("run_name")
        .agg(
            count("*").alias("n_pairs"),
            _score_rmse(),
            rmse(to_binary_label(col("score")), col("label")).alias("hard_rmse"),
        )
    )
    run_rank_window = Window.orderBy(F.round("rmse", 9))
    errors = errors.withColumn("place", rank().over(run_rank_window))
    n_labelled = test_log.agg(count_if(is_labelled())).scalar()
    return (
        scores.select("run_name")
        .distinct()
        .join(errors, "run_name", "left")
        .fillna(0, ["n_pairs"])
        .withColumn("n_unscored", n_labelled - col("n_pairs"))
        .select("run_name", "n_pairs", "n_unscored", "rmse", "hard_rmse", "place")
    )


def run_ranking_quality(spark: SparkSession, tables: TableSources) -> DataFrame:
    """Compute each run's exact AUC: the probability that a correct attempt outranks a wrong one.

    Unlike RMSE, AUC ignores calibration, so it distinguishes a miscalibrated run from one with no
    predictive power. Ties count as half. Pairs are counted with running totals to avoid a self-join.
    """
    positives = col("ones")
    negatives = col("zeros")
    label_counts = (
        _load_labelled_scores(spark, tables)
        .groupBy("run_name", "score")
        .agg(F.sum("label").alias("ones"), F.sum(1 - col("label")).alias("zeros"))
    )
    u_statistic = F.sum(positives * (col("zeros_before") + negatives / 2))
    return (
        running_totals(label_counts, ["run_name"], ["score"], {"zeros": negatives})
        .groupBy("run_name")
        .agg(
            F.sum(positives).alias("n_correct"),
            F.sum(negatives).alias("n_wrong"),
            try_divide(
                try_divide(u_statistic, F.sum(positives)), F.sum(negatives)
            ).alias("auc"),
        )
    )


def run_calibration(spark: SparkSession, tables: TableSources) -> DataFrame:
    """Compare each run's mean score with the correct-first-attempt rate in each of ten score bins."""
    scaled_score = col("score") * CALIBRATION_BINS
    score_bin = floor(least(greatest(scaled_score, lit(0)), lit(CALIBRATION_BINS - 1)))
    pairs_per_run = F.sum("n_pairs").over(Window.partitionBy("run_name"))
    return (
        _load_labelled_scores(spark, tables)
        .groupBy("run_name", score_bin.cast("int").alias("score_bin"))
        .agg(
            count("*").alias("n_pairs"),
            avg("score").alias("mean_score"),
            avg("label").alias("mean_label"),
        )
        .withColumn("pair_share", col("n_pairs") / pairs_per_run)
        .select(
            "run_name", "score_bin", "n_pairs", "pair_share", "mean_score", "mean_label"
        )
    )


def threshold_sweep(spark: SparkSession, tables: TableSources) -> DataFrame:
    """Compute each run's confusion matrix and RMSE at thresholds from 5% to 95%.

    Score-label pairs are pre-aggregated by the highest threshold they meet, so the sweep itself
    processes at most 40 rows per run.
    """
    thresholds_met = [
        when(col("score") >= percent / 100, percent) for percent in THRESHOLD_PERCENTS
    ]
    predicted_positive = col("reached") >= col("threshold_pct")
    is_positive = col("label") == 1

    def count_pairs(condition: Column) -> Column:
        return F.sum(when(condition, col("count")).otherwise(0))

    return (
        _load_labelled_scores(spark, tables)
        .groupBy(
            "run_name", "label", greatest(lit(0), *thresholds_met).alias("reached")
        )
        .count()
        .withColumn("threshold_pct", explode(lit(list(THRESHOLD_PERCENTS))))
        .groupBy("run_name", "threshold_pct")
        .agg(
            count_pairs(predicted_positive & is_positive).alias("true_ones"),
            count_pairs(predicted_positive & ~is_positive).alias("false_ones"),
            count_pairs(~predicted_positive & ~is_positive).alias("true_zeros"),
            count_pairs(~predicted_positive & is_positive).alias("false_zeros"),
            sqrt(count_pairs(predicted_positive != is_positive) / F.sum("count")).alias(
                "rmse"
            ),
        )
    )


def cold_start_errors(spark: SparkSession, tables: TableSources) -> DataFrame:
    """Break down each run's error by whether the student, problem and step were seen in training."""
    train_keys = checkpointed(
        unpivot_keys(
            load_table(spark, tables, "train_log"), SEEN_FLAG_BY_KEY
        ).distinct()
    )
    flag_cols = list(SEEN_FLAG_BY_KEY.values())
    flagged_test_log = join_lookup_tables(
        load_table(spark, tables, "test_log").where(is_labelled()),
        {
            key: build_key_lookup(train_keys, key, lit(True).alias(flag))
            for key, flag in SEEN_FLAG_BY_KEY.items()
        },
    ).fillna(False, flag_cols)
    return (
        join_scores_with_labels(
            load_table(spark, tables, "model_scores"), flagged_test_log, *flag_cols
        )
        .groupBy("run_name", *flag_cols)
        .agg(
            count("*").alias("n_pairs"),
            avg("label").alias("mean_label"),
            avg("score").alias("mean_score"),
            _score_rmse(),
        )
    )


def bootstrap_run_errors(
    spark: SparkSession, tables: TableSources, seed: int = 0
) -> DataFrame:
    """Estimate the standard error of each run's RMSE, to distinguish real differences from noise.

    Uses a Poisson bootstrap with row weights derived from a hash of ``row_id``. All runs are thus
    evaluated on the same samples, and only partial aggregates per run and sample are shuffled.
    """
    sq_error = squared_error(col("score"), col("label"))
    weight = col("draws")
    sample_errors = (
        _load_labelled_scores(spark, tables)
        .withColumn("sample", explode(sequence(lit(1), lit(BOOTSTRAP_SAMPLES))))
        .withColumn("hash", xxhash64("row_id", "sample", lit(seed)))
        .withColumn("draws", poisson_count(col("hash")))
        .groupBy("run_name", "sample")
        .agg(
            count("*").alias("n_pairs"),
            _score_rmse(),
            sqrt(try_divide(F.sum(weight * sq_error), F.sum(weight))).alias(
                "sample_rmse"
            ),
        )
    )
    return sample_errors.groupBy("run_name").agg(
        F.max("n_pairs").alias("n_pairs"),
        F.max("rmse").alias("rmse"),
        coalesce(stddev_samp("sample_rmse"), lit(0.0)).alias("rmse_se"),
    )


def blend_run_scores(spark: SparkSession, tables: TableSources) -> DataFrame:
    """Ensemble all runs into a mean score and a majority vote for each test row.

    Known labels are preserved. Missing labels are filled by the vote, with ties resolved to 1.
    """
    blended_scores = (
        get_valid_scores(load_table(spark, tables, "model_scores"))
        .groupBy("row_id")
        .agg(
            count("*").alias("n_runs"),
            avg("score").alias("mean_score"),
            avg(to_binary_label(col("score"))).alias("vote_share"),
        )
    )
    return (
        load_table(spark, tables, "test_log")
        .join(blended_scores, "row_id", "left")
        .fillna(0, ["n_runs"])
        .select(
            *blended_scores.columns,
            coalesce(LABEL, to_binary_label(col("vote_share"))).alias(LABEL),
        )
    )


def fill_labels_from_scores(
    spark: SparkSession, tables: TableSources, output: str | None = None
) -> DataFrame:
    """Fill missing test labels from each run's scores, thresholded at 0.5, keeping known labels.

    Each run's completed log is written in ``row_id`` order to ``<output>/completed/run=<name>``,
    with the name URL-encoded. ``origin`` marks a label as known, predicted or still missing.
    """
    scores = load_table(spark, tables, "model_scores")
    runs = checkpointed(
        with_group_position(scores.select("run_name").distinct(), [], ["run_name"])
    )
    run_positions = F.slice(sequence(lit(0), lit(n_runs := runs.count())), 1, n_runs)
    replicated_log = load_table(spark, tables, "test_log").withColumn(
        "position", explode(run_positions)
    )
    origin = (
        when(col(LABEL).isNotNull(), "known")
        .when(col("score").isNotNull(), "predicted")
        .otherwise("missing")
    )
    label_or_score = coalesce(col(LABEL).cast("double"), "score")
    completed_log = checkpointed(
        join_lookup_tables(replicated_log, {"position": runs.drop("group_size")})
        .join(scores.where(~isnan("score")).distinct(), ["run_name", "row_id"], "left")
        .withColumns(
            {
                "origin": origin,
                "filled": label_or_score,
                LABEL: to_binary_label(label_or_score),
            }
        )
    )
    write_tsv(
        completed_log.withColumn("run", url_encode("run_name")).orderBy(
            "run", "row_id"
        ),
        f"{resolve_output_folder(spark, output, 'filled-labels')}/completed",
        LOG_FIELDS,
        partition_by=["run"],
    )
    return completed_log.select("run_name", "row_id", "origin", "filled", LABEL)
