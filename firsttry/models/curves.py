"""Univariate logistic regression fitted per group, for groups of any size."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exp, greatest, lit, log1p

from firsttry.models.logistic import MAX_EVALUATIONS, STEP_TOLERANCE
from firsttry.operators.lookup import choose_join_strategies
from firsttry.workspace import RollingTable, checkpointed


def fit_curves(counts: DataFrame, key: str) -> DataFrame:
    """Fit log-odds = a + b * x per ``key``, returning its total ``trials``, ``a`` and ``b``.

    ``counts`` must have columns ``x``, ``trials`` and ``successes``. Both coefficients have a unit
    L2 penalty. Each pass takes a Newton step for all groups, computed from six sums per group. A
    step that increases its group's loss is halved.
    """
    counts, state_table = checkpointed(counts), RollingTable(counts.sparkSession)
    initial_columns = {name: lit(0.0) for name in ("a", "b", "step_a", "step_b")}
    state = (
        counts.select(key)
        .distinct()
        .withColumns(initial_columns | {"least": lit(float("inf"))})
    )
    state = state_table.replace(state)
    lookup = choose_join_strategies(counts, {key: state})[key]
    for _ in range(MAX_EVALUATIONS):
        state = state_table.replace(
            _newton_step(lookup.join(counts, state.drop("trials")), key)
        )
        max_step = state.selectExpr("max(greatest(abs(step_a), abs(step_b)))").first()[
            0
        ]
        if (max_step or 0.0) < STEP_TOLERANCE:
            return state.selectExpr(key, "trials", "a - step_a AS a", "b - step_b AS b")
    raise ArithmeticError(f"The curves did not converge in {MAX_EVALUATIONS} passes.")


def _newton_step(df: DataFrame, key: str) -> DataFrame:
    a = col("a") - col("step_a")
    b = col("b") - col("step_b")
    x = col("x")
    trials = col("trials")
    successes = col("successes")
    log_odds = a + b * x
    probability = 1 / (1 + exp(-log_odds))
    softplus = greatest(log_odds, lit(0.0)) + log1p(exp(-F.abs(log_odds)))
    error = trials * probability - successes
    curvature = trials * probability * (1 - probability)
    aggregates = df.groupBy(key, "a", "b", "step_a", "step_b", "least").agg(
        F.sum(trials).alias("trials"),
        (F.sum(trials * softplus - successes * log_odds) + (a * a + b * b) / 2).alias(
            "loss"
        ),
        (F.sum(error) + a).alias("g_a"),
        (F.sum(error * x) + b).alias("g_b"),
        (F.sum(curvature) + 1).alias("h_aa"),
        F.sum(curvature * x).alias("h_ab"),
        (F.sum(curvature * x * x) + 1).alias("h_bb"),
    )
    return aggregates.withColumn(
        "taken", col("loss") <= col("least") * (1 + 1e-12)
    ).selectExpr(
        key,
        "trials",
        "if(taken, a - step_a, a) AS a",
        "if(taken, b - step_b, b) AS b",
        "if(taken, (h_bb * g_a - h_ab * g_b) / (h_aa * h_bb - h_ab * h_ab), step_a / 2) AS step_a",
        "if(taken, (h_aa * g_b - h_ab * g_a) / (h_aa * h_bb - h_ab * h_ab), step_b / 2) AS step_b",
        "if(taken, loss, least) AS least",
    )
