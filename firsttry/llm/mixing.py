"""Resample a corpus to target domain weights using soft domain assignments.

A naive Bayes classifier trained on a labelled table gives each document a posterior over the
domains. Projected gradient descent then fits a sampling rate per document so that each domain's
expected token count meets its target. Everything runs in built-in Spark functions; only one sum
per domain is collected to the driver at each step.
"""

import math
import warnings
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_repeat,
    broadcast,
    coalesce,
    col,
    count,
    exp,
    explode,
    explode_outer,
    floor,
    greatest,
    least,
    lit,
    log,
    pmod,
    shiftrightunsigned,
    sqrt,
    transform,
    when,
    xxhash64,
)

from firsttry.llm.corpus import (
    join_decisions,
    select_texts,
    sanitize_text,
    extract_words,
)
from firsttry.llm.scratch import ScratchSpace, compact_partitions, materialize

# Together these limit the broadcast classifier to 32 MB.
WORD_BUCKETS = 1 << 16
MAX_DOMAINS = 64

_SMOOTHING = 0.1
_STEPS_PER_TABLE = 8


class DomainMemberships(NamedTuple):
    """``rows`` has ``doc_id``, ``n_tokens`` and a ``posterior`` array ordered like ``domains``."""

    domains: list[str]
    rows: DataFrame

    def tokens(self) -> dict[str, float]:
        """Return the expected token count of each domain."""
        return dict(
            zip(self.domains, _token_totals(self.rows, len(self.domains), lit(1.0)))
        )


def classify_domains(docs: DataFrame, labelled: DataFrame) -> DomainMemberships:
    """Train a domain classifier on ``labelled`` (``text``, ``domain``) and apply it to ``docs``.

    Tokens are words. The log-likelihood is divided by the square root of the token count, which
    keeps posteriors soft when the evidence is mixed. A null or empty text gets the prior: each
    domain's share of the labelled words. Rows with the same id, including a null id, are treated as
    one document. Labelled rows with no domain or no words are ignored; if none remain, the result
    has no domains.
    """
    words = labelled.where(col("domain").isNotNull()).select(
        col("domain").cast("string"),
        explode(extract_words(sanitize_text())).alias("word"),
    )
    with ScratchSpace(docs.sparkSession) as scratch:
        counts = scratch.summary(
            words.groupBy("domain", _word_bucket().alias("bucket")).count()
        )
        totals = counts.groupBy("domain").sum("count").limit(MAX_DOMAINS + 1).collect()
        if len(totals) > MAX_DOMAINS:
            raise ValueError(f"There may be at most {MAX_DOMAINS} domains.")
        totals = dict(sorted(totals))
        log_likelihoods = broadcast(_log_likelihoods(counts, totals))
        tokens = select_texts(docs).select(
            "doc_id", explode_outer(extract_words(col("text"))).alias("word")
        )
        doc_log_likelihoods = (
            tokens.withColumn("bucket", when(col("word").isNotNull(), _word_bucket()))
            .join(log_likelihoods, "bucket", "left")
            .groupBy("doc_id")
            .agg(
                count("word").alias("n_tokens"),
                *(
                    F.sum(f"domain_{i}").alias(f"domain_{i}")
                    for i in range(len(totals))
                ),
            )
        )
        posteriors = _posteriors(doc_log_likelihoods, list(totals.values()))
        return DomainMemberships(
            list(totals), materialize(compact_partitions(posteriors))
        )


def fit_rates(
    memberships: DomainMemberships,
    targets: Mapping[str, float],
    max_rate: float = math.inf,
    tolerance: float = 1e-4,
    max_steps: int = 200,
) -> DataFrame:
    """Add each document's sampling ``rate``, between 0 and ``max_rate``.

    The rates minimise the sum over domains of (expected - target tokens)^2 / available tokens.
    They are initialised uniformly. Each step subtracts the per-token gradient and clips the result;
    with this scaling, a step size of one never overshoots. Stops when no domain's total changes by
    more than ``tolerance`` times its available tokens, and warns if ``max_steps`` is reached first.
    Missing targets default to zero, and infeasible targets are approximated as closely as possible.
    """
    domains, df = memberships
    if invalid_targets := [
        name for name, tokens in targets.items() if name not in domains or tokens < 0
    ]:
        raise ValueError(
            f"These targets are negative or name no known domain: {invalid_targets}"
        )
    target_tokens = [targets.get(domain, 0.0) for domain in domains]
    available = [max(tokens, 1e-9) for tokens in memberships.tokens().values()]
    initial_rate = min(
        sum(target_tokens) / sum(available) if domains else 1.0, max_rate
    )
    df, expected = df.withColumn("rate", lit(float(initial_rate))), [
        initial_rate * x for x in available
    ]
    with ScratchSpace(df.sparkSession) as scratch:
        for step in range(1, max_steps + 1):
            residuals = [
                (total - target) / size
                for total, target, size in zip(expected, target_tokens, available)
            ]
            new_rate = col("rate") - sum(
                col("posterior")[i] * x for i, x in enumerate(residuals)
            )
            df = df.withColumn(
                "rate", least(greatest(new_rate, lit(0.0)), lit(max_rate))
            )
            if step % _STEPS_PER_TABLE == 0:
                df = scratch.store(df)
            previous, expected = expected, _token_totals(df, len(domains), col("rate"))
            if all(
                abs(a - b) <= tolerance * n
                for a, b, n in zip(previous, expected, available)
            ):
                break
        else:
            warnings.warn(
                f"The rates still moved after {max_steps} steps.", stacklevel=2
            )
        return materialize(df)


def with_copy_counts(rates: DataFrame, seed: int = 0) -> DataFrame:
    """Add ``n_copies`` by unbiased stochastic rounding of ``rate``, using a hash of the id."""
    uniform = shiftrightunsigned(xxhash64("doc_id", lit(seed)), 11) / 2.0**53
    return rates.withColumn("n_copies", floor(col("rate") + uniform))


def resample(docs: DataFrame, rates: DataFrame, seed: int = 0) -> DataFrame:
    """Repeat each row of ``docs`` by the copy count sampled for its id, preserving all columns."""
    joined = join_decisions(
        docs, with_copy_counts(rates, seed).select("doc_id", "n_copies")
    )
    copies = explode(array_repeat(lit(0), col("n_copies").cast("int")))
    return joined.select("row", copies).select("row.*")


def _word_bucket() -> Column:
    return pmod(xxhash64("word"), lit(WORD_BUCKETS))


def _log_likelihoods(counts: DataFrame, totals: Mapping[str, int]) -> DataFrame:
    """Compute each word bucket's log-probability per domain, smoothed with the overall frequency."""
    overall_prob = F.sum("count") / max(sum(totals.values()), 1)
    columns = []
    for i, (domain, total) in enumerate(totals.items()):
        domain_prob = (
            F.sum(when(col("domain") == domain, col("count")).otherwise(0)) / total
        )
        columns.append(
            log((1 - _SMOOTHING) * domain_prob + _SMOOTHING * overall_prob).alias(
                f"domain_{i}"
            )
        )
    return counts.groupBy("bucket").agg(overall_prob.alias("overall"), *columns)


def _posteriors(doc_log_likelihoods: DataFrame, totals: Sequence[int]) -> DataFrame:
    scale = sqrt(greatest("n_tokens", lit(1)))
    logits = [
        math.log(total) + coalesce(f"domain_{i}", lit(0.0)) / scale
        for i, total in enumerate(totals)
    ]
    return (
        doc_log_likelihoods.withColumn("logits", array(*logits).cast("array<double>"))
        .withColumn("odds", transform("logits", lambda x: exp(x - array_max("logits"))))
        .withColumn("all_odds", aggregate("odds", lit(0.0), lambda acc, x: acc + x))
        .withColumn("posterior", transform("odds", lambda x: x / col("all_odds")))
        .select("doc_id", "n_tokens", "posterior")
    )


def _token_totals(df: DataFrame, n_domains: int, rate: Column) -> list[float]:
    sums = [
        F.sum(rate * col("n_tokens") * col("posterior")[i]) for i in range(n_domains)
    ]
    return [total or 0.0 for total in df.agg(*sums).first()] if sums else []
