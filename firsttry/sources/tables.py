"""Resolve and load a job's input tables.

Every job takes its inputs as ``tables``, which is either

* a folder containing ``<name>.parquet`` or ``<name>.tsv`` (each a file or a folder), or
* a mapping from table names to paths or DataFrames.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from firsttry.operators.frames import union_splits
from firsttry.schema import SPLITS, TABLES
from firsttry.settings import BATCH_BYTES
from firsttry.sources.folders import exists, find_first_data_file, is_file
from firsttry.sources.lines import read_lines
from firsttry.sources.tsv import read_tsv

TableSources = str | Mapping[str, str | DataFrame]


def load_table(spark: SparkSession, tables: TableSources, name: str) -> DataFrame:
    """Load table ``name`` and select the columns defined for it in ``schema.TABLES``."""
    source = _resolve_source(spark, tables, name)
    df = source if isinstance(source, DataFrame) else read_table(spark, source, name)
    return df.select(*(field.name for field in TABLES[name]))


def load_logs(spark: SparkSession, tables: TableSources) -> DataFrame:
    """Load the union of the training and test logs, with a ``split`` column."""
    return union_splits(
        *(load_table(spark, tables, f"{split}_log") for split in SPLITS)
    )


def load_feature_tables(spark: SparkSession, tables: TableSources) -> DataFrame:
    """Load the union of the training and test feature tables, with a ``split`` column."""
    return union_splits(
        *(load_table(spark, tables, f"feature_{split}") for split in SPLITS)
    )


def read_table(
    spark: SparkSession, path: str, name: str, quoted: bool = True
) -> DataFrame:
    """Read table ``name`` from Parquet, TSV or raw text files."""
    if is_parquet(spark, path):
        return spark.read.parquet(path)
    if name == "log_lines":
        return read_lines(spark, path)
    return read_tsv(spark, path, TABLES[name], quoted)


def is_parquet(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` or its first data file has a ``.parquet`` extension."""
    return path.endswith(".parquet") or (
        find_first_data_file(spark, path) or ""
    ).endswith(".parquet")


def stream_table(spark: SparkSession, tables: TableSources, name: str) -> DataFrame:
    """Read Parquet table ``name`` as a stream of existing and newly arriving files."""
    source = _resolve_source(spark, tables, name)
    if isinstance(source, DataFrame):
        return source
    if is_file(spark, source):
        # The file stream source requires a folder or a glob, so wrap the file name in a glob.
        folder, separator, file_name = source.rpartition("/")
        source = f"{folder}{separator}{{{file_name}}}"
    schema = ", ".join(f"{field.name} {field.type}" for field in TABLES[name])
    # The default maxFileAge would skip new files with a modification time more than a week old.
    options = {"maxBytesPerTrigger": BATCH_BYTES.value(spark), "maxFileAge": "36500d"}
    return spark.readStream.schema(schema).options(**options).parquet(source)


def find_table_path(spark: SparkSession, folder: str, name: str) -> str | None:
    """Return the path of table ``name`` in ``folder``, or ``None`` if it is not found."""
    candidate_paths = (
        f"{folder}/{name}{suffix}" for suffix in (".parquet", ".tsv", "")
    )
    return next((path for path in candidate_paths if exists(spark, path)), None)


def _resolve_source(
    spark: SparkSession, tables: TableSources, name: str
) -> str | DataFrame:
    source = (
        tables.get(name)
        if isinstance(tables, Mapping)
        else find_table_path(spark, tables, name)
    )
    if source is None:
        raise FileNotFoundError(
            f"This job needs the table {name}, which is not among its inputs."
        )
    return source if isinstance(source, DataFrame) else str(source)
