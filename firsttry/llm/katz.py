"""A Katz back-off language model (Katz 1987), stored in a table partitioned by key range.

An n-gram seen r times has probability r* / c(context), where r* is its Good-Turing discounted
count. A word not seen after the context backs off to its lower-order probability, multiplied by
the context's back-off weight. That weight is the probability mass reserved by discounting, divided
by the lower-order mass of the unseen words, so each context's probabilities sum to exactly one.
The mass reserved from unigrams goes to the unknown token, which represents all out-of-vocabulary
words.

The full model is never loaded into a single task. Each block of texts looks up the n-grams it
needs (see ``shards``) and evaluates the back-off recursion for each token.

A corpus has roughly as many distinct n-grams as tokens, so the table stores only the key, count
and weight of each. Other inputs to the weights are recomputed from the texts in multiple passes.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, octet_length, pmod, posexplode, xxhash64

from firsttry.llm.batches import (
    with_non_null_elements,
    map_groups,
    lengths_to_offsets,
    range_indices,
)
from firsttry.llm.ngrams import (
    SMALL_BATCH_CONF,
    Continuations,
    FrequentNgrams,
    NgramPartition,
    Tokens,
    count_ngrams,
    map_continuations,
    tokenize,
)
from firsttry.llm.scratch import ScratchSpace, materialize
from firsttry.llm.shards import (
    LookupFn,
    ShardedTable,
    split_by_mask,
    group_by_shard,
    flatten_entries,
    map_with_lookups,
    paged,
    sum_by_key,
)
from firsttry.operators.frames import union_all
from firsttry.session import MEMORY_REUSE_ENV, session_defaults, worker_defaults

ORDER = 3
MIN_COUNT = 1
MAX_DISCOUNTED_COUNT = 5
BLOCK_BYTES = 1 << 22

# Compute weights and scores in multiple passes to bound the size of the shuffle files.
_BACKOFF_PASSES = 4
_SCORING_PASSES = 4

# An n-gram is frequent if its count reaches both the block size and the corpus size divided by
# these values. This limits task skew from the other n-grams and bounds the number of frequent ones.
_BLOCK_BYTES_PER_COUNT = 1 << 6
_CORPUS_BYTES_PER_COUNT = 1 << 20

_COUNTS_SCHEMA = "shard long, key array<long>, count array<long>"
_SUMS_SCHEMA = f"{_COUNTS_SCHEMA}, kept array<double>, covered array<double>"
_TABLE_SCHEMA = f"{_COUNTS_SCHEMA}, weight array<double>"
_STORED_SCHEMA = f"{_TABLE_SCHEMA}, n int, spectrum array<long>, total long"
_SCORES_SCHEMA = (
    "doc_id long, n_tokens long, n_known long, base_score double, score double"
)


class KatzStatistics(NamedTuple):
    """Model statistics sent to every task. ``discounted[n, r]`` is r* for order n and small r."""

    discounted: np.ndarray
    n_tokens: int
    n_words: int
    kept_by_words: float

    def kept(self, n: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
        """Return the discounted counts for n-grams of order ``n``."""
        width = self.discounted.shape[1]
        discounts = np.arange(width) - self.discounted
        return counts - discounts.take(n * width + np.minimum(counts, width - 1))

    def keys_of_texts(self, block: pa.Table) -> np.ndarray:
        """Return the n-gram keys that ``score_texts`` looks up for this block."""
        return self._keys(list(tokenize(block["text"])))

    def score_texts(self, block: pa.Table, lookup: LookupFn) -> list:
        """Score a block of texts, returning columns that match ``_SCORES_SCHEMA``."""
        token_chunks = list(tokenize(block["text"]))
        order = len(self.discounted) - 1
        indices, counts, weights = lookup(self._keys(token_chunks))
        split_points = lengths_to_offsets(
            [len(tokens.hashes) for tokens in token_chunks]
        )[1:-1]
        scores = (
            self._scores(
                tokens.offsets,
                counts.take(chunk_indices),
                weights.take(chunk_indices[:-1]),
            )
            for tokens, chunk_indices in zip(
                token_chunks, np.hsplit(indices.reshape(order, -1), split_points)
            )
        )
        return [block["doc_id"], *map(np.concatenate, zip(*scores))]

    def context_sums(self, ngrams: Continuations, n: int, n_shards: int) -> list:
        """Aggregate n-grams by context, returning partial sums that match ``_SUMS_SCHEMA``."""
        discounted = self.kept(n, ngrams.count) * (ngrams.suffix_count > 0)
        lower_order_mass = (
            self.kept(n - 1, ngrams.suffix_count)
            / _context_denominator(ngrams.middle_count)
            * (discounted > 0)
        )
        sums = _, counts, discounted, _ = sum_by_key(
            ngrams.context, ngrams.count, discounted, lower_order_mass
        )
        is_singleton = (counts == 1) & (discounted > 0)
        return split_by_mask(
            is_singleton,
            lambda keys, *values: group_by_shard(keys, n_shards, keys, *values),
            *sums,
        )

    def _keys(self, token_chunks: list[Tokens]) -> np.ndarray:
        """Return all unigram keys, followed by all bigram keys, and so on."""
        order = len(self.discounted) - 1
        offsets = lengths_to_offsets([len(x.hashes) for x in token_chunks])
        keys = np.empty((order, offsets[-1]), np.int64)
        for tokens, chunk_keys in zip(token_chunks, np.hsplit(keys, offsets[1:-1])):
            np.stack([ngrams.key for ngrams in tokens.grams(order)], out=chunk_keys)
        return keys.ravel()

    def _scores(
        self, offsets: np.ndarray, counts: np.ndarray, weights: np.ndarray
    ) -> list:
        """Compute token probabilities from the lowest order up and sum their logs per text.

        Row n - 1 of ``counts`` and ``weights`` describes the n-gram ending at each token.
        """
        starts, lengths = offsets[:-1], np.diff(offsets)
        positions = range_indices(0, lengths)
        denominator = _context_denominator(self.n_tokens)
        prob = 1 - self.kept_by_words / denominator
        for n, raw_count in enumerate(counts, 1):
            count = raw_count * (positions >= max(n - 1, 1))
            prob = np.where(count > 0, self.kept(n, count) / denominator, prob)
            if n == 1:
                is_known, base_prob = count > 0, (count + 1) / (
                    self.n_tokens + self.n_words + 1
                )
            if n < len(counts):
                denominator = _context_denominator(np.roll(raw_count, 1))
                weight = np.roll(weights[n - 1], 1)
                prob *= np.where((positions >= n) & (weight > 0), weight, 1)
        base_prob[starts] = prob[starts] = 1
        sums = (
            np.add.reduceat(x, starts)
            for x in (is_known, np.log10(base_prob), np.log10(prob))
        )
        return [lengths - 1, *sums]


@dataclass(frozen=True)
class KatzModel:
    """A fitted model whose ``table`` holds each n-gram's ``key``, ``count`` and back-off ``weight``.

    Highest-order n-grams are never contexts, so their weight arrays are null. Singleton n-grams
    are stored in separate rows that record the count only once; ``shards.flatten_entries``
    expands it.
    """

    table: DataFrame
    n_shards: int
    statistics: KatzStatistics

    def score(self, docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
        """Return ``doc_id``, ``n_tokens``, ``n_known``, ``base_score`` and ``score`` for each row.

        ``score`` is the text's log10 probability, and ``base_score`` is the same under an add-one
        smoothed unigram model. A null or empty text is scored as just the end token. Duplicate rows
        and rows with a null id are also scored. ``block_bytes`` controls task size and does not
        affect the result.
        """
        spark = docs.sparkSession
        texts = _select_raw_texts(docs)
        n_blocks = _total_bytes(texts) // block_bytes + 1
        blocks = texts.withColumn(
            "block", pmod(xxhash64("doc_id", "text"), lit(n_blocks))
        )
        n_passes = min(_SCORING_PASSES, n_blocks)
        callbacks = self.statistics.keys_of_texts, self.statistics.score_texts
        with (
            session_defaults(spark, SMALL_BATCH_CONF),
            worker_defaults(spark, MEMORY_REUSE_ENV),
        ):
            return union_all(
                materialize(
                    map_with_lookups(
                        batch, self.table, self.n_shards, *callbacks, _SCORES_SCHEMA
                    )
                )
                for batch in (
                    blocks.where(col("block") % n_passes == i) for i in range(n_passes)
                )
            )


def fit_katz(
    docs: DataFrame,
    order: int = ORDER,
    min_count: int = MIN_COUNT,
    block_bytes: int = BLOCK_BYTES,
) -> KatzModel:
    """Fit a Katz model on all n-grams up to ``order`` in ``docs``, including duplicate rows.

    All n-grams are retained by default. With a higher ``min_count``, rarer n-grams of order two or
    more are pruned and all their mass goes to the back-off. If ``docs`` is empty, every word is
    unknown and has probability one. ``block_bytes`` controls task size and does not affect the
    result.
    """
    if not 1 <= min_count <= MAX_DISCOUNTED_COUNT + 1:
        raise ValueError(f"min_count must be from 1 to {MAX_DISCOUNTED_COUNT + 1}.")
    spark = docs.sparkSession
    texts = _select_raw_texts(docs)
    n_bytes = _total_bytes(texts)
    n_shards = n_bytes // (2 * block_bytes) + 1
    frequent_threshold = max(
        block_bytes // _BLOCK_BYTES_PER_COUNT, n_bytes // _CORPUS_BYTES_PER_COUNT
    )

    def add_contexts(n: int, statistics: KatzStatistics) -> None:
        n_partitions = min(_BACKOFF_PASSES, n_shards) if n > 2 else 1
        sum_contexts = partial(statistics.context_sums, n=n, n_shards=n_shards)
        compute_weights = partial(
            _compute_backoff_weights, min_count=min_count if n > 2 else 1
        )
        for partition in (
            NgramPartition(n, i, n_partitions) for i in range(n_partitions)
        ):
            sums = map_continuations(
                texts,
                partition,
                frequent_ngrams,
                n_shards // n_partitions,
                sum_contexts,
                _SUMS_SCHEMA,
            )
            table.add(
                map_groups(
                    sums,
                    ["shard"],
                    compute_weights,
                    with_non_null_elements(_TABLE_SCHEMA),
                )
            )

    with (
        session_defaults(spark, SMALL_BATCH_CONF),
        worker_defaults(spark, MEMORY_REUSE_ENV),
        ScratchSpace(spark) as scratch,
        ShardedTable(spark, _STORED_SCHEMA, n_shards) as table,
    ):
        counts = []
        if order > 1:
            counts = [
                scratch.store(
                    count_ngrams(
                        texts, range(1, order), order, frequent_threshold, n_shards
                    )
                )
            ]
            statistics = _compute_statistics(counts, order, min_count)
            frequent_ngrams = _collect_frequent_ngrams(counts[0], statistics.n_tokens)
        # Bigrams have no middle words to partition by, so their pass runs while the table is empty.
        for n in range(2, order):
            add_contexts(n, statistics)
        top_order_min_count = min_count if order > 1 else 1
        table.add(
            count_ngrams(
                texts, range(order, order + 1), order, top_order_min_count, n_shards
            )
        )
        statistics = _compute_statistics([*counts, table.read()], order, min_count)
        if order > 1:
            add_contexts(order, statistics)
        return KatzModel(
            table.read().drop("n", "spectrum", "total"), n_shards, statistics
        )


def good_turing(n_grams: Mapping[int, int], min_count: int = 1) -> list[float]:
    """Return the discounted count r* for each small count r, given the count-of-counts ``n_grams``.

    Counts above ``MAX_DISCOUNTED_COUNT`` are not discounted. Duplicated or insufficient data can
    push an estimate outside (0, r), in which case an absolute discount of 0.5 is used instead.
    """
    n_singletons = n_grams.get(1, 0)
    k = MAX_DISCOUNTED_COUNT
    cutoff_correction = (
        (k + 1) * n_grams.get(k + 1, 0) / n_singletons if n_singletons else 1
    )
    discounted = [0.0] * min_count
    for r in range(min_count, k + 1):
        estimate = 0.0
        if cutoff_correction < 1 and n_grams.get(r):
            estimate = (
                (r + 1) * n_grams.get(r + 1, 0) / n_grams[r] - r * cutoff_correction
            ) / (1 - cutoff_correction)
        discounted.append(estimate if 0 < estimate < r else r - 0.5)
    return discounted


def _context_denominator(counts: np.ndarray | int) -> np.ndarray:
    """Return the denominator for probabilities conditioned on contexts with these counts.

    A frequent context might have no discounted continuations, so its count is incremented by one
    to reserve mass for unseen words.
    """
    return np.maximum(counts + (counts > MAX_DISCOUNTED_COUNT), 1)


def _select_raw_texts(docs: DataFrame) -> DataFrame:
    """Select ids and texts, skipping UTF-8 validation on each pass as the model works on bytes."""
    return docs.selectExpr(
        "bigint(doc_id) AS doc_id", "coalesce(string(text), '') AS text"
    )


def _total_bytes(texts: DataFrame) -> int:
    """Return the total text size in bytes, including an allowance for boundary tokens."""
    return texts.agg(F.sum(octet_length("text") + 12)).first()[0] or 0


def _compute_statistics(
    tables: list[DataFrame], order: int, min_count: int
) -> KatzStatistics:
    counts = union_all(table.select("n", "spectrum", "total") for table in tables)
    spectrum_rows = counts.select("n", posexplode("spectrum").alias("r", "n_grams"))
    spectra = {n: {} for n in range(order + 1)}
    for n, r, n_grams in spectrum_rows.groupBy("n", "r").sum("n_grams").collect():
        spectra[n][r] = n_grams
    discounted = [
        [*good_turing(spectrum, min_count if n > 1 else 1), MAX_DISCOUNTED_COUNT + 1]
        for n, spectrum in spectra.items()
    ]
    n_tokens = counts.where(col("n") == 1).agg(F.sum("total")).first()[0] or 0
    total_discount = sum(
        (r - r_star) * spectra[1].get(r, 0) for r, r_star in enumerate(discounted[1])
    )
    return KatzStatistics(
        np.array(discounted),
        n_tokens,
        sum(spectra[1].values()),
        n_tokens - total_discount,
    )


def _collect_frequent_ngrams(ngram_counts: DataFrame, n_tokens: int) -> FrequentNgrams:
    """Collect ``ngram_counts`` to the driver and add the empty n-gram that precedes every token."""
    keys, counts = flatten_entries(
        ngram_counts.select("key", "count").toArrow(), "key", "count"
    )
    return FrequentNgrams(*sum_by_key(np.append(keys, 0), np.append(counts, n_tokens)))


def _compute_backoff_weights(lists: pa.Table, min_count: int) -> list:
    sums = sum_by_key(*flatten_entries(lists, "key", "count", "kept", "covered"))
    keys, counts, discounted, lower_order_mass = (
        column[sums[1] >= min_count] for column in sums
    )
    weights = (1 - discounted / _context_denominator(counts)) / (1 - lower_order_mass)
    return split_by_mask(counts == 1, partial(paged, lists), keys, counts, weights)
