"""File and folder utilities for any Hadoop-compatible file system.

Output is published atomically and never overwritten: it is written to a staging folder and then
renamed. As with streaming checkpoints, this requires a file system with atomic renames.
"""

import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import xxhash64


def _get_fs_and_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a single file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.isFile(hadoop_path)


def list_child_names(spark: SparkSession, path: str) -> list[str]:
    """Return the names of a folder's entries, or an empty list if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return []
    return [status.getPath().getName() for status in fs.listStatus(hadoop_path)]


def find_first_data_file(spark: SparkSession, path: str) -> str | None:
    """Return the name of one data file under ``path``, if any. ``path`` may be a glob pattern."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not (matches := fs.globStatus(hadoop_path)):
        raise FileNotFoundError(path)
    files = fs.listFiles(matches[0].getPath(), True)
    while files.hasNext():
        name = files.next().getPath().getName()
        if not name.startswith(("_", ".")):
            return name
    return None


def absolute_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as a URL-encoded absolute path, without scheme or authority."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().getRawPath()


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified form of ``path``, including its file system scheme."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def write_file(spark: SparkSession, path: str, content: bytes) -> str:
    """Write a small new file and return its fully qualified URI."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    with closing(fs.create(hadoop_path, False)) as stream:
        stream.write(content)
    return fs.makeQualified(hadoop_path).toUri().toString()


def delete_folder(spark: SparkSession, path: str) -> None:
    """Recursively delete a folder if it exists. Use only on folders this run named and created."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.delete(hadoop_path, True)


@contextmanager
def publishing(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a staging path to write to, and atomically rename it to ``path`` on success."""
    fs, target = _get_fs_and_path(spark, path)
    if fs.exists(target):
        raise FileExistsError(f"{path} exists already; choose another output folder.")
    staging_path = f"{fs.makeQualified(target).getParent()}/_staging-{uuid.uuid4().hex}"
    _, staging = _get_fs_and_path(spark, staging_path)
    try:
        yield staging_path
        if fs.exists(target) or not fs.rename(staging, target):
            raise FileExistsError(f"Another job wrote {path} in the meantime.")
    finally:
        delete_folder(spark, staging_path)


def ensure_inputs_unchanged(folder: str, *inputs: DataFrame) -> None:
    """Record a fingerprint of a resumable job's inputs in ``folder``, or verify the existing one.

    Raises ``FileExistsError`` on a mismatch, so a job cannot resume from results of different data.
    """
    spark = inputs[0].sparkSession
    row_hash = xxhash64("*").cast("decimal(20)")
    marker = "_inputs" + "".join(
        f"_{df.agg(F.sum(row_hash)).first()[0]}" for df in inputs
    )
    existing_markers = [
        name for name in list_child_names(spark, folder) if name.startswith("_inputs")
    ]
    if not existing_markers:
        write_file(spark, f"{folder}/{marker}", b"")
    elif existing_markers != [marker]:
        raise FileExistsError(
            f"{folder} holds work on other inputs; choose another output folder."
        )


def publish_table(df: DataFrame, path: str, *partition_by: str) -> DataFrame:
    """Atomically write ``df`` as a new Parquet table and return a DataFrame that reads it back."""
    spark = df.sparkSession
    with publishing(spark, path) as staging_path:
        df.write.partitionBy(*partition_by).parquet(staging_path)
    return spark.read.schema(df.schema).parquet(path).select(*df.columns)
