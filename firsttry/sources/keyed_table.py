"""Merge-on-read upserts on plain Parquet.

Each commit adds a ``version=<n>`` folder containing only the changed rows, and reads return the
latest row for each key. Commits are atomic and never modify earlier versions, so the table stays
readable if a job is interrupted.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc, lit

from firsttry.operators.frames import join_null_safe, union_all
from firsttry.operators.ordering import top_n_per_group
from firsttry.sources.folders import list_child_names, publish_table

# Number of commits between full snapshots, which limit how many versions a read has to merge.
SNAPSHOT_INTERVAL = 16


@dataclass(frozen=True)
class KeyedTable:
    """A versioned table with primary key ``keys``. Supports only one writer at a time."""

    spark: SparkSession
    path: str
    keys: Sequence[str]

    def versions(self) -> list[int]:
        """Return the committed versions, oldest first."""
        return self._versions_in(self.path)

    def commit(self, rows: DataFrame, version: int | None = None) -> None:
        """Upsert ``rows`` as the given version, or as the next version by default.

        ``rows`` must have unique keys. Committing an existing version is a no-op.
        """
        versions = self.versions()
        if version is None:
            version = max(versions, default=-1) + 1
        if version in versions:
            return
        publish_table(rows, f"{self.path}/version={version}")
        if versions and len(versions) % SNAPSHOT_INTERVAL == 0:
            publish_table(self.read(), f"{self._snapshots}/version={version}")

    def changes(self, version: int) -> DataFrame:
        """Return the rows upserted in ``version``."""
        return self.spark.read.parquet(f"{self.path}/version={version}")

    def read(self, as_of: int | None = None) -> DataFrame:
        """Read the table at its latest version, or as of version ``as_of``."""
        versions = [v for v in self.versions() if as_of is None or v <= as_of]
        if not versions:
            raise FileNotFoundError(f"Nothing has been committed to {self.path}.")
        snapshots = [v for v in self._versions_in(self._snapshots) if v <= versions[-1]]
        base_folder, base_version = (
            (self._snapshots, snapshots[-1]) if snapshots else (self.path, versions[0])
        )
        base = self.spark.read.parquet(f"{base_folder}/version={base_version}")
        deltas = [
            self.changes(v).withColumn("_version", lit(v))
            for v in versions
            if v > base_version
        ]
        if not deltas:
            return base
        changed_rows = union_all(deltas)
        unchanged_rows = join_null_safe(
            base, changed_rows.select(*self.keys), self.keys, "left_anti"
        )
        if len(deltas) > 1:
            changed_rows = top_n_per_group(
                changed_rows, self.keys, [desc("_version")], 1
            )
        return unchanged_rows.unionByName(changed_rows.select(*base.columns))

    @property
    def _snapshots(self) -> str:
        return f"{self.path}/_snapshots"

    def _versions_in(self, folder: str) -> list[int]:
        names = list_child_names(self.spark, folder)
        return sorted(
            int(n.removeprefix("version=")) for n in names if n.startswith("version=")
        )
