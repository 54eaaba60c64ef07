"""Salted cogroup that splits skewed groups so that each fits in a single task."""

from pyspark.sql import DataFrame, GroupedData, PandasCogroupedOps
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)


def cogroup_in_tiles(
    left: DataFrame,
    right: DataFrame,
    salt_counts_df: DataFrame | None,
    left_id: str,
    right_id: str,
) -> PandasCogroupedOps:
    """Cogroup two DataFrames on their ``group`` column, splitting oversized groups into tiles.

    ``salt_counts_df`` lists the oversized groups with the number of salt buckets for each side
    (``left_parts`` and ``right_parts``). Rows are bucketed by a hash of ``left_id`` or ``right_id``,
    and every left bucket is paired with every right bucket of its group. ``salt_counts_df`` is
    broadcast, so the caller must ensure that the number of groups is bounded.
    """
    if salt_counts_df is None:
        return left.groupBy("group").cogroup(right.groupBy("group"))

    def group_by_tile(
        df: DataFrame, this_side: str, other_side: str, id_column: str
    ) -> GroupedData:
        n_buckets, n_other_buckets = (
            coalesce(f"{side}_parts", lit(1)) for side in (this_side, other_side)
        )
        other_bucket_ids = sequence(lit(0), n_other_buckets.cast("int") - 1)
        return (
            df.join(broadcast(salt_counts_df), "group", "left")
            .withColumn(
                f"{this_side}_part", pmod(xxhash64(id_column), n_buckets).cast("int")
            )
            .withColumn(f"{other_side}_part", explode(other_bucket_ids))
            .drop("left_parts", "right_parts")
            .groupBy("group", "left_part", "right_part")
        )

    return group_by_tile(left, "left", "right", left_id).cogroup(
        group_by_tile(right, "right", "left", right_id)
    )
