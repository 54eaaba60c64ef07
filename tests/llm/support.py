"""Small test corpora. All text is synthetic."""

import random
from importlib import resources

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from firsttry.operators.frames import create_local_df

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
CONFLICTING_COLUMN_NAMES = (
    "row version start count cut score toxic label class_id stays_once n_copies rate domain "
    "bucket words n_words block a.b"
).split()


def random_text(
    n_words: int, seed: int, alphabet: str = "abcdefghij", n_types: int = 2000
) -> str:
    """Sample random words from a vocabulary that depends only on ``alphabet`` and ``n_types``."""
    rng = random.Random(alphabet)
    vocabulary = [
        "".join(rng.choices(alphabet, k=rng.randint(3, 8))) for _ in range(n_types)
    ]
    return " ".join(random.Random(seed).choices(vocabulary, k=n_words))


def make_documents(spark: SparkSession, texts, lang: str | None = "xx") -> DataFrame:
    """Create a documents DataFrame from ``(doc_id, text)`` pairs or a dict."""
    pairs = texts.items() if isinstance(texts, dict) else texts
    rows = [
        (doc_id, text, lang, "web", text and len(text) or None)
        for doc_id, text in pairs
    ]
    return create_local_df(spark, rows, DOCUMENT_SCHEMA)


def make_edge_case_texts() -> list[tuple[int | None, str | None]]:
    """Return null, empty, blank, non-ASCII and very long texts with extreme, null and duplicate IDs."""
    return [
        (-(2**63), random_text(60, 1)),
        (1, None),
        (2, ""),
        (3, " \t\r\n"),
        (4, "Ünḯcode \x00 漢字 😀\x0bend"),
        (5, random_text(40_000, 2)),
        (6, "x" * 30_000),
        (7, random_text(70, 3)),
        (7, random_text(70, 3)),
        (None, random_text(80, 4)),
        (2**63 - 1, random_text(60, 1)),
    ]


def make_edge_case_documents(spark: SparkSession) -> DataFrame:
    """Create documents from ``make_edge_case_texts``, adding null metadata and conflicting columns."""
    docs_df = make_documents(spark, make_edge_case_texts())
    cols_with_nulls = {
        name: when(col("doc_id") != 4, col(name)) for name in ("lang", "source")
    }
    return docs_df.withColumns(
        cols_with_nulls | dict.fromkeys(CONFLICTING_COLUMN_NAMES, lit("extra"))
    )


def load_sample_table(folder: str, name: str) -> pa.Table:
    return pq.read_table(f"{folder}/{name}.parquet")


def load_sample_texts(folder: str) -> dict[int, str]:
    return {
        row["doc_id"]: row["text"]
        for row in load_sample_table(folder, "documents").to_pylist()
    }


def run_sql(name: str, **tables: pa.Table) -> pa.Table:
    """Run one of the package's SQL files in DuckDB and return the result."""
    with duckdb.connect() as connection:
        for view_name, table in tables.items():
            connection.register(view_name, table)
        statement = (
            resources.files("firsttry.llm") / "sql" / f"{name}.sql"
        ).read_text()
        return pa.table(connection.sql(statement).arrow())
