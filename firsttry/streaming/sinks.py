"""Sinks that write a stream to a table with exactly-once semantics."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from firsttry.session import session_defaults
from firsttry.sources.folders import list_child_names, exists, publish_table
from firsttry.sources.keyed_table import KeyedTable

# State grows with the input, so store it on disk in RocksDB rather than on the heap.
STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def upsert_stream(
    aggregated_df: DataFrame, keys: Sequence[str], folder: str
) -> DataFrame:
    """Upsert a streaming aggregation into ``<folder>/table`` by ``keys`` and return the table."""
    table = KeyedTable(aggregated_df.sparkSession, f"{folder}/table", keys)

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id in table.versions():
            _replay_batch(batch_df)
        else:
            table.commit(batch_df, batch_id)

    _run_available_now(
        table.spark,
        aggregated_df.writeStream.outputMode("update").foreachBatch(upsert_batch),
        folder,
    )
    return table.read() if table.versions() else _empty_batch(aggregated_df)


def append_stream(
    stream_df: DataFrame,
    folder: str,
    transform: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Append each transformed micro-batch to ``<folder>/table`` as a partition and return the table."""
    spark = stream_df.sparkSession
    table_path = f"{folder}/table"

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        if exists(spark, partition_path := f"{table_path}/batch={batch_id}"):
            _replay_batch(batch_df)
        else:
            publish_table(transform(batch_df), partition_path)

    _run_available_now(spark, stream_df.writeStream.foreachBatch(append_batch), folder)
    if not any(
        name.startswith("batch=") for name in list_child_names(spark, table_path)
    ):
        return transform(_empty_batch(stream_df))
    return spark.read.parquet(table_path).drop("batch")


def _replay_batch(batch_df: DataFrame) -> None:
    """Replay a batch already written before a restart, only to update the state store."""
    batch_df.write.format("noop").mode("append").save()


def _run_available_now(
    spark: SparkSession, writer: DataStreamWriter, folder: str
) -> None:
    """Run a streaming query until all currently available input is processed."""
    writer = writer.option("checkpointLocation", f"{folder}/checkpoint").trigger(
        availableNow=True
    )
    shuffle_settings = {
        "spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism)
    }
    with session_defaults(spark, STATE_STORE_SETTINGS | shuffle_settings):
        query = writer.start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


def _empty_batch(stream_df: DataFrame) -> DataFrame:
    """Return an empty batch DataFrame with the schema of ``stream_df``."""
    return stream_df.sparkSession.createDataFrame([], stream_df.schema)
