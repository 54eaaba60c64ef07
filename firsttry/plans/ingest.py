"""Ingestion, schema inference and export for text log files."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_position,
    array_remove,
    coalesce,
    col,
    count,
    count_if,
    get,
    isnull,
    lit,
    nullif,
    posexplode,
    size,
    split,
    transform,
    when,
)

from firsttry.functions.numeric import is_labelled
from firsttry.functions.parsing import (
    DECIMAL_PATTERN,
    INTEGER_PATTERN,
    ascii_lower,
    strip_bom_and_cr,
    parse_field,
)
from firsttry.operators.lookup import join_lookup_tables
from firsttry.schema import LOG_COLUMNS, LOG_FIELDS
from firsttry.sources.folders import list_child_names, publish_table
from firsttry.sources.tables import TableSources, load_table
from firsttry.sources.tsv import read_tsv, write_tsv
from firsttry.workspace import checkpointed, resolve_output_folder

__all__ = ["ingest_log_files", "infer_file_schemas", "log_text_roundtrip"]

LINE_KEY = ["file_name", "line_no"]

# Ordered from narrowest to widest; a column is assigned the widest type among its values.
INFERRED_TYPES = ["empty", "integer", "decimal", "text"]


def ingest_log_files(
    spark: SparkSession, tables: TableSources, output: str | None = None
) -> DataFrame:
    """Parse raw log files into typed rows using each file's header, quarantining invalid lines.

    ``log_lines`` is a table of numbered lines or a directory of text files. Each load adds a partition
    ``<output>/load=<n>``, in which ``table=log`` holds the valid rows and ``table=quarantine`` holds
    the rejected lines with their raw text. Previously ingested lines are skipped, so the job can be
    rerun incrementally as files arrive. Downstream jobs can read ``<output>/*/table=log`` as a log;
    note that row IDs restart in each file. Returns every stored line with its status and, if the
    status is ``ok``, its parsed values.
    """
    output_dir = resolve_output_folder(spark, output, "ingest")
    lines = load_table(spark, tables, "log_lines")
    new_lines_df = lines.where(col("line_no") != 1)
    n_loads = sum(
        name.startswith("load=") for name in list_child_names(spark, output_dir)
    )
    if n_loads:
        ingested_keys_df = spark.read.schema(lines.select(LINE_KEY).schema).parquet(
            output_dir
        )
        new_lines_df = checkpointed(
            new_lines_df.join(ingested_keys_df, LINE_KEY, "left_anti")
        )
    parsed_df = parse_lines(new_lines_df, _extract_headers(lines))
    if not n_loads or not new_lines_df.isEmpty():
        target_table = when(col("status") == "ok", "log").otherwise("quarantine")
        publish_table(
            parsed_df.withColumn("table", target_table),
            f"{output_dir}/load={n_loads}",
            "table",
        )
    return (
        spark.read.schema(parsed_df.schema)
        .parquet(output_dir)
        .drop("line", "load", "table")
    )


def parse_lines(lines: DataFrame, headers_df: DataFrame) -> DataFrame:
    """Parse data lines using their file's ``header`` and assign each a ``status``.

    The status is ``no_header`` if the first line has no Row column, ``field_count`` if the line and
    the header have different field counts, ``bad_value`` if Row is empty or a field fails to parse,
    and ``ok`` otherwise. Valid lines get the typed log columns; invalid ones keep their raw ``line``.
    """
    expected_headings = lit([field.heading.lower() for field in LOG_FIELDS])
    field_indices = transform(
        expected_headings, lambda heading: array_position("headings", heading) - 1
    )
    layouts_df = headers_df.withColumn(
        "headings", split(ascii_lower(col("header")), "\t")
    ).select(
        "file_name", size("headings").alias("n_headings"), field_indices.alias("places")
    )
    raw_values = transform(
        "places", lambda index: nullif(get("fields", index.cast("int")), lit(""))
    )
    parsed_columns = {
        f.name: parse_field(get("texts", i), f.type) for i, f in enumerate(LOG_FIELDS)
    }
    is_ok = col("status") == "ok"
    return (
        join_lookup_tables(lines, {"file_name": layouts_df})
        .withColumn("fields", split(strip_bom_and_cr(col("line")), "\t"))
        .withColumn("texts", raw_values)
        .withColumns(parsed_columns)
        .withColumn("status", _parse_status())
        .select(
            *LINE_KEY,
            "status",
            when(~is_ok, col("line")).alias("line"),
            *(when(is_ok, col(name)).alias(name) for name in LOG_COLUMNS),
        )
    )


def _parse_status() -> Column:
    n_parsed = size(array_remove(array(*map(isnull, LOG_COLUMNS)), True))
    has_parse_error = n_parsed < size(array_compact("texts"))
    return (
        when(coalesce(get("places", 0), lit(-1)) < 0, "no_header")
        .when(size("fields") != col("n_headings"), "field_count")
        .when(has_parse_error | isnull("row_id") | ~is_labelled(), "bad_value")
        .otherwise("ok")
    )


def _extract_headers(lines: DataFrame) -> DataFrame:
    first_lines_df = lines.where(col("line_no") == 1)
    return checkpointed(
        first_lines_df.select(
            "file_name", strip_bom_and_cr(col("line")).alias("header")
        )
    )


def infer_file_schemas(spark: SparkSession, tables: TableSources) -> DataFrame:
    """List each text file's columns with their empty-value counts and inferred types.

    The first line is always treated as the header. Repeated headers and lines with a different
    field count are ignored.
    """
    lines = load_table(spark, tables, "log_lines")
    headers_df = _extract_headers(lines)
    cleaned_line = strip_bom_and_cr(col("line"))
    headings = split("header", "\t")
    value = col("value")
    type_index = (
        when(value == "", 0)
        .when(value.rlike(INTEGER_PATTERN), 1)
        .when(value.rlike(DECIMAL_PATTERN), 2)
        .otherwise(3)
    )
    header_lookup_df = headers_df.withColumn("n_headings", size(headings))
    column_stats_df = (
        join_lookup_tables(lines, {"file_name": header_lookup_df})
        .withColumn("fields", split(cleaned_line, "\t"))
        .where((cleaned_line != col("header")) & (size("fields") == col("n_headings")))
        .select("file_name", posexplode("fields").alias("position", "value"))
        .groupBy("file_name", "position")
        .agg(
            count("*").alias("n_lines"),
            count_if(value == "").alias("n_empty"),
            F.max(type_index).alias("width"),
        )
    )
    return (
        headers_df.select(
            "file_name", posexplode(headings).alias("position", "heading")
        )
        .join(column_stats_df, ["file_name", "position"], "left")
        .fillna(0, ["n_lines", "n_empty", "width"])
        .select(
            "file_name",
            (col("position") + 1).alias("column_no"),
            "heading",
            "n_lines",
            "n_empty",
            get(lit(INFERRED_TYPES), "width").alias("inferred_type"),
        )
    )


def log_text_roundtrip(
    spark: SparkSession, tables: TableSources, output: str | None = None
) -> DataFrame:
    """Export the training log to ``<output>/train_log.tsv`` and read it back.

    The round trip is lossless, except that empty strings are written as empty fields and read
    back as null.
    """
    path = f"{resolve_output_folder(spark, output, 'log-text')}/train_log.tsv"
    write_tsv(
        load_table(spark, tables, "train_log").replace("", None), path, LOG_FIELDS
    )
    return read_tsv(spark, path, LOG_FIELDS)
