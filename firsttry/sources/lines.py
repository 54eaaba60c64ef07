"""Read text files as numbered lines, in parallel even within a single large file."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    lit,
    monotonically_increasing_id,
    regexp_replace,
    replace,
    substr,
    url_decode,
)

from firsttry.operators.lookup import join_lookup_tables
from firsttry.operators.ordering import running_totals
from firsttry.sources.folders import absolute_path, is_file
from firsttry.workspace import checkpointed


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read all files under ``path`` as ``file_name`` (relative), ``line_no`` (1-based) and ``line``.

    Lines are split on line feeds only. Carriage returns and empty lines are preserved.
    """
    folder = absolute_path(spark, path)
    if is_file(spark, path):
        folder = folder.rpartition("/")[0]
    raw_lines = spark.read.text(path, lineSep="\n", recursiveFileLookup=True)
    path_without_scheme = regexp_replace("file_path", r"\A[^/]*(//[^/]*)?", "")
    encoded_name = substr(path_without_scheme, lit(len(folder.rstrip("/")) + 2))
    file_name = url_decode(replace(encoded_name, lit("+"), lit("%2B")))
    return with_line_numbers(raw_lines, per_file=True).select(
        file_name.alias("file_name"), "line_no", col("value").alias("line")
    )


def with_line_numbers(scan: DataFrame, per_file: bool) -> DataFrame:
    """Add ``file_path`` and ``line_no`` to a file scan, numbering lines per file or globally.

    Rows are counted per input split, so only the counts are sorted rather than the full data.
    """
    rows = checkpointed(
        scan.select(
            "*",
            col("_metadata.file_path").alias("file_path"),
            col("_metadata.file_block_start").alias("_offset"),
            monotonically_increasing_id().alias("_serial"),
        )
    ).withColumn("_split", concat_ws("@", "file_path", "_offset"))
    split_stats = rows.groupBy("_split", "file_path", "_offset").agg(
        count("*").alias("n_lines"), F.min("_serial").alias("first_serial")
    )
    partition_cols, order_cols = (
        (["file_path"], ["_offset"]) if per_file else ([], ["file_path", "_offset"])
    )
    line_offsets = running_totals(
        split_stats, partition_cols, order_cols, {"lines": col("n_lines")}
    ).select("_split", (col("lines_before") + 1 - col("first_serial")).alias("_shift"))
    return join_lookup_tables(rows, {"_split": line_offsets}).select(
        *scan.columns, "file_path", (col("_serial") + col("_shift")).alias("line_no")
    )
