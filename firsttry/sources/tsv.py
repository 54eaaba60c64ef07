"""Read and write tab-separated UTF-8 files with a header line.

An empty field is null. Strings that are empty or contain a tab, quote or line break are quoted,
with embedded quotes doubled, as spreadsheets and pandas expect. Timestamps are in UTC.

Spark's CSV reader either splits records at quoted line breaks or reads each file in a single task.
Files are therefore read line by line, which parallelizes at any size, and lines are merged where a
quoted field is still open.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_max,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    explode,
    inline_outer,
    left,
    length,
    lit,
    min_by,
    monotonically_increasing_id,
    octet_length,
    raise_error,
    regexp_extract_all,
    regexp_replace,
    replace,
    sequence,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from firsttry.operators.lookup import join_lookup_tables
from firsttry.operators.ordering import with_group_position
from firsttry.schema import Field
from firsttry.sources.folders import publishing
from firsttry.sources.lines import with_line_numbers
from firsttry.workspace import checkpointed

_CSV_OPTIONS = {
    "sep": "\t",
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

_OPEN_QUOTE_PATTERN = r'"(?:[^"]++|"")*+'
_FIELD_PATTERN = rf'(?>{_OPEN_QUOTE_PATTERN}"(?=\t)|[^\t]*+)'
_UNCLOSED_QUOTE_PATTERN = (
    rf"\A(?:(?!{_OPEN_QUOTE_PATTERN}\z){_FIELD_PATTERN}\t)*+{_OPEN_QUOTE_PATTERN}\z"
)


def write_tsv(
    df: DataFrame, path: str, fields: Sequence[Field], partition_by: Sequence[str] = ()
) -> None:
    """Write ``fields`` of ``df`` to a new folder of TSV files, each with a header line.

    Sort order is preserved if the files are read in file name order.
    """
    output_df = df.select(
        *partition_by, *(col(f.name).alias(f.heading) for f in fields)
    )
    writer = output_df.write.partitionBy(*partition_by).options(
        **_CSV_OPTIONS, timeZone="UTC", timestampFormat="yyyy-MM-dd HH:mm:ss.SSSSSS"
    )
    with publishing(df.sparkSession, path) as staging_path:
        writer.csv(staging_path)


def read_tsv(
    spark: SparkSession, path: str, fields: Sequence[Field], quoted: bool = True
) -> DataFrame:
    """Read a TSV file, or a folder of files with the same header, using ``fields`` as the schema.

    Columns are matched by heading or field name, ignoring order and case. If ``row_id`` is missing,
    rows are numbered in file order. A job fails if it uses any other missing column, or encounters
    an unparsable value or a row with the wrong field count. Use ``ingest_log_files`` for files that
    may be malformed.

    A quoted field may span lines. Pass ``quoted=False`` for raw exports, in which a quote is an
    ordinary character.
    """
    lines_df = spark.read.text(path, lineSep="\n")
    header, has_multiline_rows = _inspect_files(lines_df, path, quoted)
    headings = [heading.strip('\ufeff\r"').lower() for heading in header.split("\t")]
    index_by_heading = {
        heading: index for index, heading in reversed(list(enumerate(headings)))
    }
    has_row_ids = bool(index_by_heading.keys() & {"row", "row_id"})

    is_data_row = ~col("value").isin(header, "", "\r")
    if has_multiline_rows:
        rows_df = _merge_multiline_rows(lines_df).where(is_data_row)
        if not has_row_ids:
            rows_df = with_group_position(rows_df, [], ["line_no"]).withColumn(
                "line_no", col("position") + 1
            )
    else:
        rows_df = (
            lines_df.where(is_data_row)
            if has_row_ids
            else with_line_numbers(lines_df.where(is_data_row), False)
        )

    parsed_cols = [size("split").alias("n_fields")]
    missing_cols = {}
    for field in fields:
        if (
            index := index_by_heading.get(
                field.heading.lower(), index_by_heading.get(field.name)
            )
        ) is not None:
            parsed_cols.append(
                _cast_field(col("split")[index], field).alias(field.name)
            )
        elif field.name == "row_id":
            missing_cols["row_id"] = col("line_no")
        else:
            missing_col_error = raise_error(
                f"{path} has no column headed '{field.heading}'."
            )
            missing_cols[field.name] = missing_col_error.cast(field.type)

    error_message = concat(
        lit(f"A row of {path} does not have {len(headings)} fields: "), "value"
    )
    validated_row = when(size("split") == len(headings), array(struct(*parsed_cols)))
    # A generator is evaluated once, whereas an alias would be inlined into every downstream filter.
    return (
        rows_df.withColumn(
            "split", explode(array(_split_fields(header.endswith("\r"), quoted)))
        )
        .select("*", inline_outer(validated_row.otherwise(raise_error(error_message))))
        .withColumns(missing_cols)
        .select(*(field.name for field in fields))
    )


def _inspect_files(lines_df: DataFrame, path: str, quoted: bool) -> tuple[str, bool]:
    """Return the header shared by all files and whether any quoted field spans multiple lines."""
    line = col("value")
    in_first_split = col("_metadata.file_block_start") == 0
    has_open_quote = (
        line.contains('"') & line.rlike(_UNCLOSED_QUOTE_PATTERN) & lit(quoted)
    )
    line_order = when(in_first_split & (line != ""), monotonically_increasing_id())
    # collect_set makes Spark use hash aggregation; otherwise it would sort every line.
    any_open_quote = array_max(collect_set("is_open"))
    files_df = (
        lines_df.select(
            "_metadata.file_path",
            line,
            line_order.alias("order"),
            has_open_quote.alias("is_open"),
        )
        .groupBy("file_path")
        .agg(min_by(line, "order").alias("header"), any_open_quote.alias("is_open"))
    )
    header_rows = files_df.dropna().groupBy("header").agg(F.max("is_open")).take(2)
    if len(header_rows) > 1:
        raise ValueError(f"The files of {path} do not all have the same header.")
    return tuple(header_rows[0]) if header_rows else ("row", False)


def _merge_multiline_rows(lines_df: DataFrame) -> DataFrame:
    """Merge lines into one ``value`` per row, with the ``line_no`` of the row's first line.

    A line continues the previous one if an odd number of quotes precedes it. Only lines that belong
    to multiline rows are grouped.
    """
    lines_df = with_line_numbers(lines_df, per_file=False)
    tagged_df = join_lookup_tables(
        lines_df["value", "line_no"], {"line_no": _find_multiline_row_lines(lines_df)}
    )
    is_single_line = col("first_line").isNull()
    sorted_lines = sort_array(collect_list(struct("line_no", "value")))
    merged_text = array_join(sorted_lines["value"], "\n").alias("value")
    merged_df = tagged_df.where(~is_single_line).groupBy("first_line").agg(merged_text)
    return tagged_df.where(is_single_line)["value", "line_no"].union(
        merged_df["value", "first_line"]
    )


def _find_multiline_row_lines(lines_df: DataFrame) -> DataFrame:
    """Map the ``line_no`` of each line in a multiline row to that row's ``first_line``.

    Lines with an odd quote count alternately open and close multiline rows, so only their line
    numbers need sorting. The end of a file closes any row that is still open.
    """
    quote_count = octet_length("value") - octet_length(replace("value", lit('"')))
    odd_quotes_df = lines_df.where(quote_count % 2 == 1).select(
        "file_path", "line_no", lit(False).alias("is_end")
    )
    file_ends_df = lines_df.groupBy("file_path").agg(F.max("line_no"), lit(True))
    boundaries_df = with_group_position(
        checkpointed(odd_quotes_df.union(file_ends_df)),
        ["file_path"],
        ["line_no", "is_end"],
    )
    return checkpointed(
        boundaries_df.groupBy("file_path", shiftright("position", 1))
        .agg(F.min("line_no").alias("first_line"), F.max("line_no").alias("last_line"))
        .where(col("first_line") < col("last_line"))
        .select(
            explode(sequence("first_line", "last_line")).alias("line_no"), "first_line"
        )
    )


def _split_fields(is_crlf: bool, quoted: bool) -> Column:
    """Split a row into unquoted fields. A quoted empty string is represented as null."""

    def unquote(cell: Column) -> Column:
        unescaped = replace(cell.substr(lit(2), length(cell) - 2), lit('""'), lit('"'))
        is_quoted = cell.startswith('"') & cell.endswith('"') & (cell != '"')
        return when(~is_quoted, cell).when(cell != '""', unescaped)

    row = regexp_replace("value", r"\r\z", "") if is_crlf else col("value")
    cells = regexp_extract_all(concat(row, lit("\t")), lit(rf"({_FIELD_PATTERN})\t"))
    has_quotes = lit(quoted) & row.contains('"')
    return when(has_quotes, transform(cells, unquote)).otherwise(split(row, "\t"))


def _cast_field(cell: Column, field: Field) -> Column:
    """Cast a cell from ``_split_fields`` to the type of ``field``; invalid values fail the job."""
    if field.type == "string":
        return when(cell.isNull(), "").when(cell != "", cell)
    if field.type == "timestamp":
        normalized = concat(cell, lit("Z"))
    elif field.type == "double":
        normalized = cell
    else:
        # pandas writes integer columns that contain nulls as floats (1.0, 2.0, ...).
        normalized = when(cell.endswith(".0"), left(cell, length(cell) - 2)).otherwise(
            cell
        )
    error_message = concat(
        lit(f"Not a valid {field.type} under '{field.heading}': "), cell
    )
    return coalesce(
        normalized.try_cast(field.type), when(cell != "", raise_error(error_message))
    )
