"""Training data pipeline: filter, deduplicate, mix and tokenize raw documents.

Each stage takes the session, the previous stage's output and the input table directory.
All stages except the last preserve the input columns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, size

from firsttry.llm import bpe, jobs, mixing, repeats
from firsttry.llm.corpus import read_table
from firsttry.llm.near_duplicates import NearDuplicateDetector
from firsttry.llm.scratch import materialize
from firsttry.workspace import resolve_output_folder

# Only downsample large domains: upsampling would reintroduce duplicates after deduplication.
MIX_MAX_RATE = 1.0


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier on the ``labels`` table and drop the documents it flags."""
    return jobs.train_toxicity_model(
        docs, read_table(spark, sf_dir, "labels")
    ).keep_clean(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document per cluster of exact and near duplicates."""
    return NearDuplicateDetector().deduplicate(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove previously seen passages from each text and recompute ``n_chars``."""
    return repeats.with_deduplicated_text(docs).withColumn(
        "n_chars", length("text").cast("long")
    )


def mix_to_targets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample so that each domain's share is proportional to the square root of its size."""
    _, rates = jobs.compute_balanced_mix(docs, max_rate=MIX_MAX_RATE)
    return mixing.resample(docs, rates)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents, returning ``doc_id``, token ``ids`` and ``n_tokens``."""
    encoded = bpe.encode(docs, jobs.load_vocabulary())
    return encoded.withColumn("n_tokens", size("ids").cast("long"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_dedup", drop_near_duplicates),
    ("suffix_dedup", cut_repeated_passages),
    ("mixing", mix_to_targets),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, writing each to ``<output>/<stage>``."""
    output_dir = resolve_output_folder(spark, output, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), f"{output_dir}/{name}")
    return docs
