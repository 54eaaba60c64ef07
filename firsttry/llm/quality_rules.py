"""Text quality rules, applied as a cascade that short-circuits on the first rejection.

Each rule's cost and selectivity are estimated on a sample. The rules are then ordered by rejection
rate per unit cost and combined into one ``CASE`` expression. The order affects runtime and which
rule is reported, but never whether a text is kept. Rules are evaluated with built-in Spark
functions and need no shuffle.
"""

import time
from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    arrays_zip,
    col,
    explode,
    flatten,
    get,
    greatest,
    inline,
    length,
    lit,
    regexp_count,
    sequence,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    when,
)

from firsttry.llm.corpus import WORD_PATTERN, sample_rows, select_texts, extract_words
from firsttry.llm.scratch import ScratchSpace

METRIC_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
SAMPLE_DOCS = 2000

_CLOCK_NOISE_SECONDS = 1e-3


class RuleEstimate(NamedTuple):
    """A rule's runtime on the sample and its rejection rate among texts that pass earlier rules."""

    name: str
    seconds: float
    rejected_share: float


def default_rules() -> dict[str, Column]:
    """Return language-agnostic rejection rules over ``text``, ``words`` and ``METRIC_COLUMNS``."""
    n_words = col("n_words")
    word_chars = col("word_chars")
    n_lines = size(_non_blank_lines(col("text")))
    return {
        "word_length": ~word_chars.between(2 * n_words, 15 * n_words),
        "symbols": col("n_symbols") > 0.2 * n_words,
        "repeated_lines": (col("n_dup_lines") > 2)
        & (col("n_dup_lines") > 0.5 * n_lines),
        "few_distinct_words": size(array_distinct("words")) < 2 * sqrt(n_words),
        "capitals": _count_matches(r"\p{Lu}{2,}") > 0.4 * n_words,
        "exclamations": _count_matches(r"[!?]{2,}") > 0.2 * n_words,
        "numbers": _count_matches(r"[0-9]+") > 0.6 * n_words,
        "bullet_lines": _count_matches(r"(?m)^[ \t]*+[-*•‣◦] ") > 0.9 * n_lines,
        "trailing_ellipses": _count_matches(r"(?m)(\.\.\.|…)$")
        > greatest(0.3 * n_lines, lit(2)),
    }


def apply_rules(
    docs: DataFrame,
    rules: Mapping[str, Column] | None = None,
    sample_size: int = SAMPLE_DOCS,
) -> DataFrame:
    """Evaluate the quality rules on each row.

    Returns ``doc_id``, ``METRIC_COLUMNS``, ``base_failed``, ``kept`` and ``rejected_by``.

    The base check runs first and rejects texts that are too short (including null and empty ones)
    or consist mostly of repeated phrases. Rows are evaluated independently, including duplicates
    and rows with a null id. A rule that evaluates to null does not reject the row. The rule order
    is estimated from at most ``sample_size`` documents.
    """
    rules = default_rules() if rules is None else rules
    cascade = when(col("base_failed"), "base")
    for rule in plan_cascade(docs, rules, sample_size):
        cascade = cascade.when(rules[rule.name], rule.name)
    evaluated = compute_metrics(docs).withColumn("rejected_by", cascade)
    is_kept = col("rejected_by").isNull().alias("kept")
    return evaluated.select(
        "doc_id", *METRIC_COLUMNS, "base_failed", is_kept, "rejected_by"
    )


def compute_metrics(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``text``, ``words``, ``METRIC_COLUMNS`` and ``base_failed`` for each row."""
    # A generator is evaluated once, whereas Spark could inline an alias into every downstream filter.
    tokenized = select_texts(docs).withColumn(
        "words", explode(array(extract_words(col("text"))))
    )
    metric_exprs = (
        size("words"),
        length(array_join("words", "")),
        _count_matches("[#*$%&|<>]"),
        _let(
            _non_blank_lines(col("text")),
            lambda lines: size(lines) - size(array_distinct(lines)),
        ),
        _count_repeated_phrase_words(col("words")),
    )
    metrics = struct(
        *(
            expr.cast("long").alias(name)
            for name, expr in zip(METRIC_COLUMNS, metric_exprs)
        )
    )
    is_repetitive = 100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * col("n_words")
    with_metrics = tokenized.select("*", inline(array(metrics)))
    return with_metrics.withColumn(
        "base_failed", (col("n_words") < MIN_WORDS) | is_repetitive
    )


def plan_cascade(
    docs: DataFrame, rules: Mapping[str, Column], sample_size: int = SAMPLE_DOCS
) -> list[RuleEstimate]:
    """Profile the rules on sampled texts that pass the base check and choose an evaluation order."""
    if not rules:
        return []
    with ScratchSpace(docs.sparkSession) as scratch:
        sample = compute_metrics(
            scratch.store(sample_rows(select_texts(docs), sample_size))
        )
        sample = scratch.store(sample.where(~col("base_failed")).repartition(1))
        outcomes = array(*(rule.eqNullSafe(True) for rule in rules.values()))
        outcome_counts = [
            tuple(row) for row in sample.groupBy(outcomes).count().collect()
        ]
        baseline_seconds = min(_time_rule(sample, col("n_words") > 0) for _ in range(2))
        costs = {
            name: max(_time_rule(sample, rule) - baseline_seconds, _CLOCK_NOISE_SECONDS)
            for name, rule in rules.items()
        }
    return order_rules(costs, outcome_counts)


def order_rules(
    costs: Mapping[str, float], outcome_counts: Sequence[tuple[Sequence[bool], int]]
) -> list[RuleEstimate]:
    """Order rules greedily by the fraction of remaining texts they reject per second.

    ``costs`` gives each rule's runtime in seconds. ``outcome_counts`` gives the number of texts for
    each combination of rule outcomes. Ties go to the cheaper rule.
    """
    remaining, ordered = dict(enumerate(costs)), []
    while remaining:
        total = max(sum(count for _, count in outcome_counts), 1)
        reject_rate = {
            i: sum(count for rejected, count in outcome_counts if rejected[i]) / total
            for i in remaining
        }
        best = max(
            remaining,
            key=lambda i: (reject_rate[i] / costs[remaining[i]], -costs[remaining[i]]),
        )
        name = remaining.pop(best)
        ordered.append(RuleEstimate(name, costs[name], reject_rate[best]))
        outcome_counts = [
            (rejected, count)
            for rejected, count in outcome_counts
            if not rejected[best]
        ]
    return ordered


def _time_rule(sample: DataFrame, rule: Column) -> float:
    start_time = time.perf_counter()
    sample.select(rule).write.format("noop").mode("append").save()
    return time.perf_counter() - start_time


def _count_matches(pattern: str) -> Column:
    return regexp_count("text", lit(pattern))


def _non_blank_lines(text: Column) -> Column:
    return F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once however often ``body`` references it."""
    return transform(array(value), body)[0]


def _count_repeated_phrase_words(words: Column) -> Column:
    """Count the words covered by repeated trigrams. Sorting makes duplicate trigrams adjacent."""
    n_trigrams = size(words) - 2
    trigrams = arrays_zip(
        *(
            F.slice(words, start, n_trigrams).alias(name)
            for start, name in enumerate("abc", 1)
        ),
        sequence(lit(1), n_trigrams).alias("place"),
    )

    def is_equal(left: Column, right: Column) -> Column:
        return (
            (left["c"] == right["c"])
            & (left["b"] == right["b"])
            & (left["a"] == right["a"])
        )

    def count_covered_words(sorted_trigrams: Column) -> Column:
        repeated = F.filter(
            sorted_trigrams,
            lambda x, i: is_equal(x, get(sorted_trigrams, i - 1))
            | is_equal(x, get(sorted_trigrams, i + 1)),
        )
        positions = transform(repeated, lambda x: sequence(x["place"], x["place"] + 2))
        return size(array_distinct(flatten(positions)))

    return when(
        n_trigrams > 1, _let(sort_array(trigrams), count_covered_words)
    ).otherwise(0)
