"""Incrementally update stored tables as late-arriving and corrected log rows are delivered.

Each job initializes its table in ``output`` on the first run. Every run then writes only the
changed rows in one atomic commit, so jobs are idempotent and safe to interrupt.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, desc, lit, when

from firsttry.operators.frames import join_null_safe, union_all
from firsttry.operators.keys import (
    KEY_COLUMNS,
    count_keys,
    unpivot_keys,
    observed_rate,
    with_codes,
    with_rates,
)
from firsttry.operators.ordering import top_n_per_group
from firsttry.schema import LABEL, NAME_KEYS, RATE_COLUMN_BY_KEY
from firsttry.sources.keyed_table import KeyedTable
from firsttry.sources.tables import TableSources, load_logs, load_table
from firsttry.workspace import checkpointed, resolve_output_folder

__all__ = ["merge_log_updates", "refresh_correct_rates", "extend_code_books"]


def merge_log_updates(
    spark: SparkSession, tables: TableSources, output: str | None = None
) -> DataFrame:
    """Upsert late-arriving and corrected rows into the training log stored at ``<output>/log``.

    For each ``row_id``, the record with the highest ``delivery_id`` is retained. ``origin``
    indicates whether a row was ``kept``, ``replaced`` or ``added``.
    """
    log_table = KeyedTable(
        spark, f"{resolve_output_folder(spark, output, 'merged-log')}/log", ["row_id"]
    )
    _initialize_log(log_table, load_table(spark, tables, "train_log"))
    upsert_deliveries(log_table, load_table(spark, tables, "log_updates"))
    return log_table.read()


def _initialize_log(log_table: KeyedTable, train_log: DataFrame) -> None:
    if not log_table.versions():
        initial_metadata = {
            "origin": lit("kept"),
            "delivery_id": lit(None).cast("bigint"),
        }
        log_table.commit(
            train_log.dropDuplicates(["row_id"]).withColumns(initial_metadata)
        )


def upsert_deliveries(log_table: KeyedTable, log_updates: DataFrame) -> None:
    """Upsert the latest delivery of each row, unless the stored row is at least as recent."""
    stored_rows = log_table.read()
    # Semi-join first so that Spark can scan the log without shuffling it when there are few updates.
    matched_rows = stored_rows.join(
        log_updates.select("row_id").distinct(), "row_id", "left_semi"
    )
    previous_state = matched_rows.select(
        "row_id",
        col("origin").alias("old_origin"),
        col("delivery_id").alias("old_delivery"),
    )
    in_initial_load = col("old_origin").isin("kept", "replaced")
    changes = (
        top_n_per_group(log_updates, ["row_id"], [desc("delivery_id")], 1)
        .join(previous_state, "row_id", "left")
        .where(
            col("old_delivery").isNull() | (col("old_delivery") < col("delivery_id"))
        )
        .withColumn("origin", when(in_initial_load, "replaced").otherwise("added"))
    )
    _commit_if_not_empty(log_table, changes.select(*stored_rows.columns))


def _commit_if_not_empty(table: KeyedTable, changes: DataFrame) -> None:
    changes = checkpointed(changes)
    if not changes.isEmpty():
        table.commit(changes)


def refresh_correct_rates(
    spark: SparkSession, tables: TableSources, output: str | None = None
) -> DataFrame:
    """Incrementally refresh the stored correct rates without re-aggregating the whole log.

    ``<output>/rates`` stores each key's counts and observed rate. The fallback rate depends on all
    keys, so it is computed on read. ``<output>/counted_rows`` stores the keys and label each row
    was counted under, so that a corrected row can be retracted from its old keys. The two tables
    share version numbers; if a run stops between their commits, the next run catches up.
    """
    folder = resolve_output_folder(spark, output, "rates")
    rows_table = KeyedTable(spark, f"{folder}/counted_rows", ["row_id"])
    counts_table = KeyedTable(spark, f"{folder}/rates", KEY_COLUMNS)
    _initialize_log(
        rows_table,
        load_table(spark, tables, "train_log").select(
            "row_id", LABEL, *RATE_COLUMN_BY_KEY
        ),
    )
    upsert_deliveries(rows_table, load_table(spark, tables, "log_updates"))
    for version in sorted(set(rows_table.versions()) - set(counts_table.versions())):
        updated_counts = _compute_updated_counts(rows_table, counts_table, version)
        counts_table.commit(
            updated_counts.withColumn("own_rate", observed_rate()), version
        )
    current_counts = checkpointed(counts_table.read().where(col("n_rows") > 0))
    return with_rates(current_counts).drop("own_rate", "is_fallback")


def _compute_updated_counts(
    rows: KeyedTable, counts_table: KeyedTable, version: int
) -> DataFrame:
    """Compute the updated counts for the keys affected by one version of ``rows``."""
    upserted_rows = rows.changes(version)
    if version == 0:
        return count_keys(upserted_rows).select(
            *KEY_COLUMNS, col("n_rows").alias("n_rows_before"), "n_rows", "n_correct"
        )
    replaced_rows = rows.read(as_of=version - 1).join(
        upserted_rows, "row_id", "left_semi"
    )
    signed_counts = union_all(
        count_keys(df).withColumn("sign", lit(sign))
        for df, sign in ((upserted_rows, 1), (replaced_rows, -1))
    )
    count_deltas = signed_counts.groupBy(*KEY_COLUMNS).agg(
        F.sum(col("sign") * col("n_rows")).alias("more_rows"),
        F.sum(col("sign") * col("n_correct")).alias("more_correct"),
    )
    return (
        join_null_safe(count_deltas, counts_table.read(), KEY_COLUMNS, "left")
        .fillna(0)
        .select(
            *KEY_COLUMNS,
            "n_rows_before",
            (col("n_rows") + col("more_rows")).alias("n_rows"),
            (col("n_correct") + col("more_correct")).alias("n_correct"),
        )
    )


def extend_code_books(
    spark: SparkSession, tables: TableSources, output: str | None = None
) -> DataFrame:
    """Assign the next available codes to new students, problems and steps.

    Codes stored in ``<output>/code_books`` never change, so trained models stay valid.
    """
    code_books = KeyedTable(
        spark,
        f"{resolve_output_folder(spark, output, 'code-books')}/code_books",
        KEY_COLUMNS,
    )
    if not code_books.versions():
        initial_keys = unpivot_keys(load_logs(spark, tables), NAME_KEYS).distinct()
        code_books.commit(with_codes(initial_keys.withColumn("is_new", lit(False))))
    stored_codes = code_books.read()
    incoming_keys = unpivot_keys(
        load_table(spark, tables, "log_updates"), NAME_KEYS
    ).distinct()
    new_keys = join_null_safe(
        incoming_keys, stored_codes, KEY_COLUMNS, "left_anti"
    ).withColumn("is_new", lit(True))
    code_offsets = broadcast(stored_codes.groupBy("key_name").count())
    new_codes = (
        with_codes(new_keys)
        .join(code_offsets, "key_name", "left")
        .withColumn("code", col("code") + coalesce("count", lit(0)))
    )
    _commit_if_not_empty(code_books, new_codes.select(*stored_codes.columns))
    return code_books.read()
