"""Size limits that can be tuned per cluster with ``--conf``.

They control how work is partitioned and do not affect results unless noted.
"""

from typing import NamedTuple

from pyspark.sql import SparkSession


class IntSetting(NamedTuple):
    """An integer Spark config key and its default value."""

    name: str
    default: int

    def value(self, spark: SparkSession) -> int:
        """Return the value configured for this session, or the default."""
        return int(spark.conf.get(self.name, str(self.default)))


# Maximum size of a lookup table that is broadcast rather than shuffled.
BROADCAST_BYTES = IntSetting("spark.firsttry.broadcastBytes", 64 << 20)

# Maximum training rows packed into one block of arrays. The neural network averages one model
# replica per block, so this affects the fitted model.
BLOCK_ROWS = IntSetting("spark.firsttry.blockRows", 1 << 17)

# Maximum number of partitions whose partial sums are combined in a single merge.
MERGE_FAN_IN = IntSetting("spark.firsttry.mergeFanIn", 64)

# Bins per feature (up to 256) used to choose tree split thresholds. Affects the fitted models.
TREE_BINS = IntSetting("spark.firsttry.treeBins", 256)

# A tree node with at most this many rows is sent to a single task, which builds its subtree.
# Each row takes 14 bytes in the shuffle and about 130 bytes while the subtree is built.
BRANCH_ROWS = IntSetting("spark.firsttry.branchRows", 1 << 20)

# Maximum number of tree nodes whose histograms are aggregated in one pass over the training rows.
OPEN_NODES = IntSetting("spark.firsttry.openNodes", 1 << 18)

# Maximum sampled rows, per core, shuffled by a batch of trees that are trained together.
WAVE_ROWS = IntSetting("spark.firsttry.waveRows", 1 << 24)

# Maximum cells in the nearest-neighbor index that every task holds in memory (about 50 MB).
DIRECTORY_CELLS = IntSetting("spark.firsttry.directoryCells", 1 << 16)

# Target training rows per index cell. This and DIRECTORY_CELLS affect approximate search results.
CELL_ROWS = IntSetting("spark.firsttry.cellRows", 1 << 12)

# Groups with more rows than this are salted before being passed to Python workers.
GROUP_ROWS = IntSetting("spark.firsttry.groupRows", 1 << 18)

# Maximum input size of a streaming micro-batch.
BATCH_BYTES = IntSetting("spark.firsttry.batchBytes", 8 << 30)

# Maximum number of models fitted concurrently in a model comparison or hyperparameter search.
CONCURRENT_FITS = IntSetting("spark.firsttry.concurrentFits", 4)
