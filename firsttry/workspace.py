"""Shared storage for intermediate results that must survive executor loss."""

import atexit
import io
import shutil
import tempfile
import threading
import uuid
import weakref
import zipfile
from importlib import resources
from importlib.resources.abc import Traversable

from pyspark.sql import DataFrame, SparkSession

from firsttry.sources.folders import delete_folder, write_file

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_setup_lock = threading.RLock()
_contexts_with_package = weakref.WeakSet()


def shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``.

    Only a local session may leave the setting out. It then gets a temporary folder that lasts as
    long as the process.
    """
    sc = spark.sparkContext
    with _setup_lock:
        folder = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
        if not folder:
            if not sc.master.startswith("local"):
                raise ValueError(
                    f"Set {CHECKPOINT_SETTING} to a folder that all executors share."
                )
            folder = tempfile.mkdtemp(prefix="firsttry-")
            atexit.register(shutil.rmtree, folder, ignore_errors=True)
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def resolve_output_folder(
    spark: SparkSession, output: str | None, job_name: str
) -> str:
    """Return ``output`` if provided, otherwise a unique path in the shared folder."""
    if output:
        return str(output).rstrip("/")
    return f"{shared_folder(spark)}/{job_name}-{uuid.uuid4().hex}"


def checkpointed(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared folder, truncating the lineage."""
    shared_folder(rows.sparkSession)
    return rows.checkpoint()


class RollingTable:
    """The state of an iterative algorithm, stored as a Parquet table in the shared folder.

    Unlike repeated checkpointing, this keeps only the latest version, and the optimizer sees its
    actual size rather than an estimate that grows with every join.
    """

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._folder = resolve_output_folder(spark, None, "state")
        self._version = 0

    def replace(self, rows: DataFrame) -> DataFrame:
        """Write ``rows``, which may depend on the previous version, then delete that version."""
        previous_path, self._version = (
            f"{self._folder}/{self._version}",
            self._version + 1,
        )
        rows.write.parquet(path := f"{self._folder}/{self._version}")
        delete_folder(self._spark, previous_path)
        return self._spark.read.schema(rows.schema).parquet(path)

    def discard(self) -> None:
        """Delete all files written by this table."""
        delete_folder(self._spark, self._folder)


def ship_package(spark: SparkSession) -> None:
    """Distribute this package to the executors as a zip file, so they need not have it installed."""
    with _setup_lock:
        if spark.sparkContext in _contexts_with_package:
            return
        zip_buffer = io.BytesIO()
        with zipfile.ZipFile(zip_buffer, "w") as archive:
            _add_modules(archive, resources.files(__package__), __package__)
        zip_path = f"{resolve_output_folder(spark, None, __package__)}.zip"
        spark.sparkContext.addPyFile(write_file(spark, zip_path, zip_buffer.getvalue()))
        _contexts_with_package.add(spark.sparkContext)


def _add_modules(archive: zipfile.ZipFile, folder: Traversable, prefix: str) -> None:
    for entry in folder.iterdir():
        if entry.is_dir():
            _add_modules(archive, entry, f"{prefix}/{entry.name}")
        elif entry.name.endswith(".py"):
            archive.writestr(f"{prefix}/{entry.name}", entry.read_bytes())
