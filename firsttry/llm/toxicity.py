"""A toxicity classifier trained with positive-unlabelled (PU) learning.

No document is assumed to be clean. The risk on clean text is estimated as the risk on unlabelled
text minus the class prior times the risk on confirmed toxic text. The estimate is constrained to
be non-negative, since a negative value indicates overfitting (Kiryo et al. 2017).
"""

import math
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, desc, lit

from firsttry.llm.batches import (
    to_byte_buffer,
    flatten_lists,
    list_array,
    map_text_chunks,
)
from firsttry.llm.corpus import join_decisions, sample_ids, select_texts
from firsttry.llm.linear import sigmoid
from firsttry.llm.scratch import ScratchSpace, materialize
from firsttry.llm.words import (
    TermBags,
    count_terms,
    uint64_windows,
    find_words,
    mix,
    shingle_bags,
)

THRESHOLD = 0.7
MAX_TOXIC_DOCS = 10_000
MAX_UNLABELLED_DOCS = 40_000
MAX_TERMS = 4096

_STEM_BYTES = (4, 5, 6)
_IS_LETTER = np.array([byte >= 0x80 or chr(byte).isalnum() for byte in range(256)])
# Minimum log-likelihood ratio, in nats, for a term to be selected as a feature. The ratio compares
# "occurs only in toxic texts" against "occurs at the same rate in all texts".
_MIN_EVIDENCE = 5.0
# Fixed intercept: the log-odds of a text with no selected terms. If it were learned, the saturating
# sigmoid loss could leave gradient descent stuck predicting that everything is clean.
_BASE_MARGIN = -5.0
_INITIAL_WEIGHT = 3.0


class _TermMatrix(NamedTuple):
    """A sparse document-term matrix in coordinate (COO) format."""

    n_texts: int
    text: np.ndarray
    column: np.ndarray
    value: np.ndarray

    def margins(self, weights: np.ndarray) -> np.ndarray:
        products = self.value * weights[self.column]
        return _BASE_MARGIN + np.bincount(self.text, products, self.n_texts)


@dataclass(frozen=True)
class ToxicityModel:
    """A linear model with sorted word and stem hashes, and a weight on each one's log2(1 + count)."""

    terms: np.ndarray
    weights: np.ndarray

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id`` and a toxicity ``score`` between 0 and 1 for each row.

        The score depends only on the row's full text, so identical texts get identical scores.
        Null and empty texts are scored as having no known terms.
        """

        def score_chunk(chunk: pa.RecordBatch) -> list:
            margins = _build_term_matrix(chunk["text"], self.terms).margins(
                self.weights
            )
            return [chunk["doc_id"], sigmoid(margins)]

        return map_text_chunks(
            select_texts(docs), score_chunk, "doc_id long, score double"
        )

    def keep_clean(self, docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
        """Drop all rows of any ``doc_id`` that has a text scoring at or above ``threshold``."""
        toxic_ids = self.score(docs).where(col("score") >= threshold)
        toxic_ids = materialize(
            toxic_ids.select("doc_id", lit(True).alias("toxic")).distinct()
        )
        return (
            join_decisions(docs, toxic_ids).where(col("toxic").isNull()).select("row.*")
        )


def fit_toxicity(
    docs: DataFrame,
    toxic_ids: DataFrame,
    prior: float,
    max_toxic_docs: int = MAX_TOXIC_DOCS,
    max_unlabelled_docs: int = MAX_UNLABELLED_DOCS,
    max_terms: int = MAX_TERMS,
) -> ToxicityModel:
    """Fit a model with the documents in ``toxic_ids`` as positives and all ``docs`` as unlabelled.

    ``prior`` is the fraction of all documents that are toxic. The ``max_*`` parameters cap the
    sample sizes and the number of features. Sampling is by a hash of ``doc_id``, and rows with a
    null ID are ignored. With no toxic examples or a zero prior, every text scores near zero.
    """
    texts = select_texts(docs)
    positive_ids = texts.select("doc_id").join(
        toxic_ids.select("doc_id"), "doc_id", "semi"
    )
    labels = sample_ids(positive_ids, max_toxic_docs).withColumn("toxic", lit(1))
    unlabelled = sample_ids(texts, max_unlabelled_docs).withColumn("unlabelled", lit(1))
    labels = labels.join(unlabelled, "doc_id", "full").fillna(0)
    with ScratchSpace(docs.sparkSession) as scratch:
        sample = scratch.store(texts.join(broadcast(labels), "doc_id"))
        terms = _select_discriminative_terms(sample, prior, max_terms, scratch)
        examples, is_toxic, is_unlabelled = _collect_examples(sample, terms)
    return ToxicityModel(
        terms, _descend(examples, is_toxic, is_unlabelled, prior, len(terms))
    )


def risk_gradients(
    margins: np.ndarray, is_toxic: np.ndarray, is_unlabelled: np.ndarray, prior: float
) -> np.ndarray:
    """Return the gradient of the non-negative PU risk (sigmoid loss) with respect to each margin.

    If the estimated risk on clean text is negative, return the gradient of its negation instead,
    so that a descent step pushes it back up.
    """
    probs = sigmoid(margins)
    toxic_weights = prior * is_toxic / max(is_toxic.sum(), 1)
    clean_weights = is_unlabelled / max(is_unlabelled.sum(), 1) - toxic_weights
    return (
        probs
        * (1 - probs)
        * (
            clean_weights - toxic_weights
            if clean_weights @ probs >= 0
            else -clean_weights
        )
    )


def _term_bags(texts: pa.Array) -> TermBags:
    """Count the words and stems (fixed-length prefixes) in each text."""
    data, offsets = to_byte_buffer(pc.utf8_lower(texts))
    words = find_words(data, offsets, _IS_LETTER[data])
    text_indices = [words.text]
    hashes = [words.hashes()]
    prefixes = uint64_windows(data)[words.start]
    for stem_bytes in _STEM_BYTES:
        long_words = np.flatnonzero(words.length > stem_bytes)
        text_indices.append(words.text[long_words])
        hashes.append(mix(prefixes[long_words] << 64 - 8 * stem_bytes))
    return count_terms(np.concatenate(text_indices), np.concatenate(hashes))


def _build_term_matrix(texts: pa.Array, terms: np.ndarray) -> _TermMatrix:
    bags = _term_bags(texts)
    columns = (
        pc.index_in(bags.term.view(np.int64), pa.array(terms)).fill_null(-1).to_numpy()
    )
    in_vocab = np.flatnonzero(columns >= 0)
    return _TermMatrix(
        len(texts),
        bags.text[in_vocab],
        columns[in_vocab],
        np.log2(1 + bags.count[in_vocab]),
    )


def _select_discriminative_terms(
    sample: DataFrame, prior: float, max_terms: int, scratch: ScratchSpace
) -> np.ndarray:
    """Select the terms most significantly overrepresented in toxic texts.

    Near-duplicate texts are grouped by MinHash and counted only once.
    """

    def compute_minhash(chunk: pa.RecordBatch) -> list:
        bags = shingle_bags(chunk["text"], 3)
        min_hashes = np.zeros(len(chunk), np.int64)
        np.minimum.at(min_hashes, bags.text, mix(bags.term).view(np.int64))
        return [chunk["doc_id"], chunk["toxic"], chunk["unlabelled"], min_hashes]

    def count_doc_frequencies(chunk: pa.RecordBatch) -> list:
        bags = _term_bags(chunk["text"])
        terms, inverse = np.unique(bags.term.view(np.int64), return_inverse=True)
        labels = (chunk[name].to_numpy()[bags.text] for name in ("toxic", "unlabelled"))
        return [
            terms,
            *(
                np.bincount(inverse, label, len(terms)).astype(np.int32)
                for label in labels
            ),
        ]

    label_schema = "toxic int, unlabelled int"
    deduped = map_text_chunks(
        sample, compute_minhash, f"doc_id long, {label_schema}, family long"
    ).groupBy("family")
    deduped = deduped.agg(
        *(F.max(x).alias(x) for x in ("doc_id", "toxic", "unlabelled"))
    )
    deduped = scratch.summary(deduped)
    n_toxic, n_unlabelled = deduped.agg(F.sum("toxic"), F.sum("unlabelled")).first()
    if not (n_toxic and n_unlabelled and prior):
        return np.zeros(0, np.int64)
    deduped_texts = sample.select("doc_id", "text").join(broadcast(deduped), "doc_id")
    counts = map_text_chunks(
        deduped_texts, count_doc_frequencies, f"term long, {label_schema}", 1 << 21
    ).groupBy("term")
    # Model both counts as Poisson. The ratio of their means is the sample size ratio under the
    # null hypothesis, and 1 / prior times that if the term occurs only in toxic texts.
    size_ratio = n_toxic / n_unlabelled
    toxic_count = F.sum("toxic")
    total_count = F.sum("toxic") + F.sum("unlabelled")
    evidence = toxic_count * -math.log(prior) - total_count * math.log(
        (1 + size_ratio / prior) / (1 + size_ratio)
    )
    significant_terms = counts.agg(evidence.alias("evidence")).where(
        col("evidence") >= _MIN_EVIDENCE
    )
    top_terms = (
        significant_terms.orderBy(desc("evidence"), "term").limit(max_terms).toArrow()
    )
    return np.sort(top_terms["term"].to_numpy())


def _collect_examples(sample: DataFrame, terms: np.ndarray) -> tuple:
    def featurize(chunk: pa.RecordBatch) -> list:
        examples = _build_term_matrix(chunk["text"], terms)
        offsets = np.searchsorted(examples.text, np.arange(len(chunk) + 1))
        list_columns = [
            list_array(examples.column, offsets),
            list_array(examples.value, offsets),
        ]
        return [chunk["doc_id"], chunk["toxic"], chunk["unlabelled"], *list_columns]

    schema = (
        "doc_id long, toxic int, unlabelled int, column array<int>, value array<double>"
    )
    rows = map_text_chunks(sample, featurize, schema).toArrow().sort_by("doc_id")
    text_indices = np.repeat(
        np.arange(len(rows)), pc.list_value_length(rows["column"]).to_numpy()
    )
    examples = _TermMatrix(
        len(rows),
        text_indices,
        flatten_lists(rows["column"]),
        flatten_lists(rows["value"]),
    )
    return examples, rows["toxic"].to_numpy(), rows["unlabelled"].to_numpy()


def _descend(
    examples: _TermMatrix,
    is_toxic: np.ndarray,
    is_unlabelled: np.ndarray,
    prior: float,
    n_terms: int,
    n_steps: int = 500,
    learning_rate: float = 1.0,
) -> np.ndarray:
    """Run gradient descent with momentum, keeping weights non-negative so terms only add toxicity."""
    weights = np.full(n_terms, _INITIAL_WEIGHT)
    velocity = np.zeros(n_terms)
    for _ in range(n_steps):
        margin_grads = risk_gradients(
            examples.margins(weights), is_toxic, is_unlabelled, prior
        )
        gradient = np.bincount(
            examples.column, examples.value * margin_grads[examples.text], n_terms
        )
        velocity = 0.9 * velocity + gradient / prior
        weights = np.maximum(weights - learning_rate * velocity, 0)
    return weights
