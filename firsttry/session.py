"""SparkSession creation and recommended configuration."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# For large shuffles that are read once: delete their files without waiting for garbage collection.
SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

# For rows that each hold a block: small batches let Python process one while Spark sends the next.
SMALL_ARROW_BATCH_SETTINGS = {"spark.sql.execution.arrow.maxBytesPerBatch": "1m"}

# For Python workers that allocate multi-megabyte arrays for each group. NumPy and Arrow then share
# a heap that reuses freed memory, instead of incurring page faults for every new array.
MEMORY_REUSE_ENV = {
    "ARROW_DEFAULT_MEMORY_POOL": "system",
    "MALLOC_MMAP_THRESHOLD_": str(32 << 20),
    "MALLOC_TRIM_THRESHOLD_": str(256 << 20),
}

RECOMMENDED_SETTINGS = {
    # Clean up checkpoints and shuffle files once they are no longer referenced.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.cleaner.periodicGC.interval": "5min",
    # Recording a Python call site for every column expression triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def build_session(
    app_name: str, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. ``settings`` override the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    return builder.config(map=RECOMMENDED_SETTINGS | (settings or {})).getOrCreate()


@contextmanager
def session_defaults(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Temporarily apply any of ``settings`` that are not already set on the session.

    Session config is shared across threads, so enter this context before starting any that use it.
    """
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    try:
        for key in unset_keys:
            spark.conf.set(key, settings[key])
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


@contextmanager
def worker_defaults(spark: SparkSession, variables: dict[str, str]) -> Iterator[None]:
    """Set default worker environment variables for Python UDFs defined in this context."""
    worker_env = spark.sparkContext.environment
    unset_keys = variables.keys() - worker_env.keys()
    try:
        worker_env.update({key: variables[key] for key in unset_keys})
        yield
    finally:
        for key in unset_keys:
            worker_env.pop(key, None)
