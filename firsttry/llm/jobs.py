"""Jobs that run each operator with its production settings on the tables in a data directory.

The directory contains ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id,
quality, toxic) for a subset of them, and ``pages`` (page_id, url, html), as ``<name>.parquet``.
"""

import math
import os
import warnings

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    avg,
    col,
    length,
    lit,
    map_from_arrays,
    octet_length,
    sha2,
    to_json,
)

from firsttry.llm import bpe, mixing, quality_rules, repeats, simhash, toxicity
from firsttry.llm.corpus import binary_labels, in_fold, read_table, sample_rows
from firsttry.llm.cotraining import CoTraining, build_view_features
from firsttry.llm.html.extraction import extract_text, fit_extractor
from firsttry.llm.katz import fit_katz
from firsttry.llm.near_duplicates import NearDuplicateDetector
from firsttry.llm.scratch import materialize

TOKENIZER_FILE = "word_bpe_49k.json"
MAX_DOMAIN_EXAMPLES = 20_000

# (held-out fold, number of folds) for each kind of model.
LABEL_HOLD_OUT = (1, 3)
TEXT_HOLD_OUT = (2, 7)


def mix_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-document sampling rates that balance the corpus across domains.

    ``posterior`` maps each domain to its probability, and ``n_copies`` is the sampled copy count.
    """
    domains, rates = compute_balanced_mix(read_table(spark, data_dir, "documents"))
    posterior = map_from_arrays(lit(domains).cast("array<string>"), "posterior")
    return mixing.with_copy_counts(rates).withColumn("posterior", to_json(posterior))


def extract_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main content, removing boilerplate such as menus, ads and comments."""
    pages = read_table(spark, data_dir, "pages")
    texts = extract_text(pages, fit_extractor(pages))
    return texts.withColumn("n_chars", length("text").cast("long"))


def apply_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quality metrics for each document and flag whether it passes all rules."""
    return quality_rules.apply_rules(read_table(spark, data_dir, "documents")).drop(
        "rejected_by"
    )


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity. ``held_out`` documents are excluded from training."""
    docs = read_table(spark, data_dir, "documents")
    scores = train_toxicity_model(docs, read_table(spark, data_dir, "labels")).score(
        docs
    )
    predicted = (col("score") >= toxicity.THRESHOLD).cast("int").alias("predicted")
    return scores.select(
        "doc_id", in_fold(*LABEL_HOLD_OUT).alias("held_out"), "score", predicted
    )


def remove_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove previously seen passages of at least 100 bytes and report per-document statistics."""
    return repeats.remove_repeats(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - octet_length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def encode_and_decode(
    spark: SparkSession, data_dir: str, tokenizer: str | None = None
) -> DataFrame:
    """Round-trip each document through BPE; return the token count and hashes of ids and text."""
    vocabulary = load_vocabulary(tokenizer)
    encoded = bpe.encode(read_table(spark, data_dir, "documents"), vocabulary)
    return bpe.decode(encoded, vocabulary).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2("text", 256).alias("decoded_sha256"),
    )


def find_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster exact and near duplicates, marking the minimum id of each cluster as ``kept``."""
    clusters = NearDuplicateDetector().classes(read_table(spark, data_dir, "documents"))
    return clusters.selectExpr("doc_id", "class_id", "doc_id = class_id AS kept")


def score_with_language_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log10 probability under a model fit without ``held_out`` rows."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold(*TEXT_HOLD_OUT)
    model = fit_katz(docs.where(~held_out))
    return model.score(docs).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.statistics.n_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def find_similar_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's SimHash and find all neighbors within a small Hamming distance."""
    fingerprints = materialize(
        simhash.compute_fingerprints(read_table(spark, data_dir, "documents"))
    )
    return simhash.find_hamming_neighbors(fingerprints)


def score_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality. Labels of ``held_out`` documents are not used in training."""
    features = build_view_features(read_table(spark, data_dir, "documents"))
    held_out = in_fold(*LABEL_HOLD_OUT)
    labels = binary_labels(
        read_table(spark, data_dir, "labels").where(~held_out), "quality"
    )
    scores = CoTraining().fit(features, labels).score(features)
    return scores.withColumns({"held_out": held_out, "kept": col("score") >= 0.5})


def train_toxicity_model(docs: DataFrame, labels: DataFrame) -> toxicity.ToxicityModel:
    """Train on documents outside the held-out fold. Non-toxic labels only affect the prior."""
    is_train = ~in_fold(*LABEL_HOLD_OUT)
    labels = binary_labels(labels.where(is_train), "toxic")
    prior = labels.agg(avg("label")).first()[0] or 0.0
    return toxicity.fit_toxicity(
        docs.where(is_train), labels.where(col("label") == 1), prior
    )


def compute_balanced_mix(
    docs: DataFrame,
    domain_col: str = "lang",
    exponent: float = 0.5,
    token_share: float = 1.0,
    max_rate: float = math.inf,
    max_examples: int = MAX_DOMAIN_EXAMPLES,
) -> tuple[list[str], DataFrame]:
    """Return the domains and sampling rates that weight each domain by ``size ** exponent``.

    The classifier is trained on at most ``max_examples`` documents, labelled by ``domain_col``.
    The token budget is ``token_share`` of the corpus, reduced if needed so that every domain can
    meet its target without exceeding ``max_rate``. Warns if a low-resource domain reduces the
    budget by more than half.
    """
    labelled = docs.select("doc_id", "text", col(domain_col).alias("domain")).dropna(
        subset="domain"
    )
    memberships = mixing.classify_domains(docs, sample_rows(labelled, max_examples))
    sizes = memberships.tokens()
    scale = (
        token_share
        * sum(sizes.values())
        / (sum(x**exponent for x in sizes.values()) or 1)
    )
    targets = {name: scale * size**exponent for name, size in sizes.items()}
    max_shares = {
        name: max_rate * sizes[name] / target
        for name, target in targets.items()
        if target
    }
    if (feasible_share := min(max_shares.values(), default=1.0)) < 0.5:
        limiting_domain = min(max_shares, key=max_shares.get)
        warnings.warn(
            f"Domain {limiting_domain!r} limits the mix to {feasible_share:.0%} of its aim.",
            stacklevel=2,
        )
    targets = {
        name: target * min(feasible_share, 1.0) for name, target in targets.items()
    }
    return memberships.domains, mixing.fit_rates(memberships, targets, max_rate)


def load_vocabulary(path: str | None = None) -> bpe.Vocabulary:
    """Load the vocabulary from ``path``, defaulting to ``TOKENIZER_FILE`` in ``$TOKENIZER_DIR``."""
    return bpe.Vocabulary(
        path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )
