"""A quality classifier that is co-trained on two views of a document (Blum and Mitchell 1998).

The content view uses text features: byte-class bigram frequencies and repetition ratios. The
metadata view uses only what a crawl index records for a page: source, language, reported and
stored sizes, and line and word counts. In each round, each view scores all unlabelled documents
and passes its most confident predictions to the other view as pseudo-labels. Finally, each view is
calibrated on held-out labelled rows, and the two are combined.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    coalesce,
    col,
    desc,
    greatest,
    length,
    lit,
    pmod,
    tanh,
    xxhash64,
    zip_with,
)

from firsttry.llm.batches import (
    to_byte_buffer,
    flatten_lists,
    map_text_chunks,
    matrix_to_list_array,
)
from firsttry.llm.corpus import sample_rows, sanitize_text
from firsttry.llm.linear import fit_logistic, compute_margins
from firsttry.llm.scratch import ScratchSpace, materialize
from firsttry.llm.words import GOLDEN_GAMMA, WordSpans, count_terms, mix, split_words
from firsttry.operators.frames import create_local_df, union_all

VIEWS = ("content", "metadata")

# Byte classes used by the content view. Non-ASCII bytes form one additional class.
_BYTE_CLASSES = (
    bytes(range(128)),
    b"abcdefghijklmnopqrstuvwxyz",
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    b"0123456789",
    b" \t\r\n",
    b".,;:'\"()-",
    b"!?",
)
_N_BYTE_CLASSES = len(_BYTE_CLASSES) + 1
# Calibration fits very few parameters, so a high sample weight (weaker regularization) is safe.
_CALIBRATION_WEIGHT = 10.0
_CATEGORY_SLOTS = {"source": 32, "lang": 8}
_VIEW_DIMENSIONS = {
    "content": _N_BYTE_CLASSES**2 + 3,
    "metadata": sum(_CATEGORY_SLOTS.values()) + 11,
}


class QualityModel(NamedTuple):
    """Calibrated weights for each view, and the weights that combine the views' log-odds."""

    views: dict[str, np.ndarray]
    combination: np.ndarray
    n_pseudo_labels: dict[str, int]

    def score(self, features: DataFrame) -> DataFrame:
        """Return ``doc_id``, each view's positive-class probability and the combined ``score``."""
        margins_df = features.select(
            "doc_id", *(_margin(v, self.views[v]).alias(v) for v in VIEWS)
        )
        *view_weights, bias = self.combination.tolist()
        combined = (
            sum(weight * col(view) for weight, view in zip(view_weights, VIEWS)) + bias
        )
        view_scores = [_chance(col(view)).alias(f"{view}_score") for view in VIEWS]
        return margins_df.select(
            "doc_id", *view_scores, _chance(combined).alias("score")
        )


def build_view_features(docs: DataFrame) -> DataFrame:
    """Materialize ``doc_id`` and both feature views for each row of ``docs``, keeping duplicates.

    Null text is treated as empty, a null ``source`` or ``lang`` as a separate category, and a null
    ``n_chars`` defaults to the text length.
    """
    bucket_cols = [
        pmod(F.hash(col(name).cast("string")), lit(n_buckets)).alias(name)
        for name, n_buckets in _CATEGORY_SLOTS.items()
    ]
    n_chars = greatest(coalesce("n_chars", length(sanitize_text())), lit(0)).alias(
        "n_chars"
    )
    input_df = docs.select(
        col("doc_id").cast("long"), sanitize_text().alias("text"), n_chars, *bucket_cols
    )
    schema = "doc_id long, content array<float>, metadata array<float>"
    return materialize(map_text_chunks(input_df, _extract_views, schema))


@dataclass(frozen=True)
class CoTraining:
    """Co-trains both views on at most ``max_labelled`` labelled rows, sampled by id hash.

    In each of ``rounds`` rounds, each view pseudo-labels at most ``per_round`` documents, in the
    class proportions of the training labels. Only predictions with a probability of at least
    ``confidence`` qualify, and ties are broken by the smaller id. Pseudo-labels have a sample
    weight of ``pseudo_weight``; true labels have a weight of 1.
    """

    max_labelled: int = 20_000
    rounds: int = 3
    per_round: int = 2_000
    confidence: float = 0.95
    pseudo_weight: float = 0.2

    def fit(self, features: DataFrame, labels: DataFrame) -> QualityModel:
        """Fit on ``build_view_features`` output and a binary ``label`` for a subset of its ids.

        Without labels, every score is 0.5. Rows with a null id are excluded from training.
        """
        spark = features.sparkSession
        matched_labels = labels.join(features.select("doc_id"), "doc_id", "semi")
        sample = features.join(
            broadcast(sample_rows(matched_labels, self.max_labelled)), "doc_id"
        )
        sample = (
            sample.orderBy(xxhash64("doc_id"), *VIEWS)
            .limit(self.max_labelled)
            .toArrow()
        )
        calibration = sample[: len(sample) // 4]
        training = sample[len(sample) // 4 :]
        positive_rate = float(np.mean(training["label"])) if len(training) else 0.5

        train_sets = {view: [training] for view in VIEWS}
        with ScratchSpace(spark) as scratch:
            unlabelled_df = features.where(col("doc_id").isNotNull()).join(
                labels, "doc_id", "anti"
            )
            unlabelled_df = scratch.store(unlabelled_df)
            for _ in range(self.rounds):
                weights = {view: self._train(view, train_sets[view]) for view in VIEWS}
                pseudo_labels = self._surest(
                    unlabelled_df, weights, positive_rate
                ).toArrow()
                for teacher, student in zip(VIEWS, reversed(VIEWS)):
                    train_sets[student].append(
                        pseudo_labels.filter(
                            pseudo_labels["teacher"].to_numpy() == teacher
                        )
                    )
                selected_ids = create_local_df(
                    spark, list(zip(pseudo_labels["doc_id"].to_pylist())), "doc_id long"
                )
                unlabelled_df = unlabelled_df.join(
                    broadcast(selected_ids), "doc_id", "anti"
                )

        y_true = calibration["label"].to_numpy()
        view_weights = {
            v: _calibrate_weights(self._train(v, train_sets[v]), v, calibration)
            for v in VIEWS
        }
        margins = np.column_stack(
            [
                compute_margins(_feature_matrix(calibration, v), view_weights[v])
                for v in VIEWS
            ]
        )
        n_pseudo_labels = {view: sum(map(len, train_sets[view][1:])) for view in VIEWS}
        return QualityModel(
            view_weights,
            fit_logistic(margins, y_true, _CALIBRATION_WEIGHT),
            n_pseudo_labels,
        )

    def _train(self, view: str, train_sets: list[pa.Table]) -> np.ndarray:
        features = np.concatenate(
            [_feature_matrix(table, view) for table in train_sets]
        )
        labels = np.concatenate([table["label"].to_numpy() for table in train_sets])
        sample_weights = np.where(
            np.arange(len(labels)) < len(train_sets[0]), 1.0, self.pseudo_weight
        )
        return fit_logistic(features, labels, sample_weights)

    def _surest(
        self, unlabelled_df: DataFrame, weights: dict, positive_rate: float
    ) -> DataFrame:
        min_margin = np.log(self.confidence / (1 - self.confidence))
        return union_all(
            unlabelled_df.withColumn("sureness", sign * _margin(view, weights[view]))
            .where(col("sureness") >= min_margin)
            .orderBy(desc("sureness"), "doc_id")
            .limit(round(class_prior * self.per_round))
            .withColumns({"label": lit(label), "teacher": lit(view)})
            for view in VIEWS
            for label, sign, class_prior in (
                (1, 1, positive_rate),
                (0, -1, 1 - positive_rate),
            )
        )


def _calibrate_weights(
    weights: np.ndarray, view: str, calibration: pa.Table
) -> np.ndarray:
    """Return the weights after Platt scaling on the ``calibration`` set."""
    margins = compute_margins(_feature_matrix(calibration, view), weights)
    scale, shift = fit_logistic(
        margins[:, None], calibration["label"].to_numpy(), _CALIBRATION_WEIGHT
    )
    return np.append(scale * weights[:-1], scale * weights[-1] + shift)


def _feature_matrix(table: pa.Table, view: str) -> np.ndarray:
    return (
        flatten_lists(table[view])
        .reshape(-1, _VIEW_DIMENSIONS[view])
        .astype(np.float64)
    )


def _margin(view: str, weights: np.ndarray) -> Column:
    products = zip_with(view, lit(weights[:-1]), lambda x, weight: x * weight)
    return aggregate(products, lit(float(weights[-1])), lambda acc, x: acc + x)


def _chance(margin: Column) -> Column:
    return 0.5 + 0.5 * tanh(0.5 * margin)


def _extract_views(chunk: pa.RecordBatch) -> list:
    words = split_words(chunk["text"])
    n_words = np.bincount(words.text, minlength=len(chunk))
    content = np.column_stack(
        [
            _byte_class_bigram_features(chunk["text"]),
            _repetition_features(words, n_words),
        ]
    )
    views = (content, _metadata_features(chunk, n_words))
    return [
        chunk["doc_id"],
        *(matrix_to_list_array(view.astype(np.float32)) for view in views),
    ]


def _byte_class_bigram_features(texts: pa.Array) -> np.ndarray:
    """Return the square roots of each text's relative byte-class bigram frequencies."""
    byte_to_class = np.zeros(256, np.uint8)
    for class_id, members in enumerate(_BYTE_CLASSES, 1):
        byte_to_class[list(members)] = class_id
    data, offsets = to_byte_buffer(texts)
    classes = byte_to_class[data]
    lengths = np.diff(offsets)
    prev_classes = np.append(np.uint8(0), classes)
    prev_classes[offsets] = byte_to_class[ord(" ")]
    bins = np.repeat(np.arange(len(texts)) * _N_BYTE_CLASSES**2, lengths) + (
        prev_classes[:-1] * _N_BYTE_CLASSES + classes
    )
    counts = np.bincount(bins, minlength=len(texts) * _N_BYTE_CLASSES**2).reshape(
        len(texts), -1
    )
    return np.sqrt(counts / np.maximum(lengths, 1)[:, None])


def _repetition_features(words: WordSpans, n_words: np.ndarray) -> np.ndarray:
    """Return the rates of duplicate unigrams, duplicate bigrams and consecutive repeated words."""
    hashes = words.hashes()
    second_idx = np.flatnonzero(words.text[1:] == words.text[:-1]) + 1
    bigrams = count_terms(
        words.text[second_idx],
        mix(hashes[second_idx - 1] * GOLDEN_GAMMA + hashes[second_idx]),
    )
    unigrams = count_terms(words.text, hashes)
    duplicate_counts = [
        np.bincount(terms.text, terms.count - 1, len(n_words))
        for terms in (unigrams, bigrams)
    ]
    adjacent_repeats = np.bincount(
        words.text[second_idx],
        hashes[second_idx] == hashes[second_idx - 1],
        len(n_words),
    )
    return (
        np.column_stack([*duplicate_counts, adjacent_repeats])
        / np.maximum(n_words, 1)[:, None]
    )


def _metadata_features(chunk: pa.RecordBatch, n_words: np.ndarray) -> np.ndarray:
    encoded_texts = [text.as_py() for text in chunk["text"].cast(pa.binary())]
    sizes = [
        (len(x), len(pa.compress(x, "snappy")), x.count(b"\n")) for x in encoded_texts
    ]
    n_bytes, n_compressed_bytes, n_lines = np.log1p(np.array(sizes).T)
    n_chars = np.log1p(chunk["n_chars"].to_numpy())
    n_words = np.log1p(n_words)
    ratios = [
        n_compressed_bytes - n_bytes,
        n_bytes - n_chars,
        n_chars - n_words,
        n_words - n_lines,
        n_chars,
    ]
    one_hot = [
        np.eye(n_buckets)[chunk[name].to_numpy()]
        for name, n_buckets in _CATEGORY_SLOTS.items()
    ]
    return np.column_stack([*one_hot, *ratios, *np.square(ratios), ratios[0] * n_chars])
