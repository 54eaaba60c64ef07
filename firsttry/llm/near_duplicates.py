"""Near-duplicate clustering using BagMinHash LSH and exact weighted Jaccard verification.

Documents whose signatures match in a band share a bucket. A single bucket can hold a third of the
corpus, so candidate pairs are never materialized. They are resolved in two passes:

1. Compare each member with the bucket's minimum id. This merges most groups of near duplicates.
2. In buckets that still span several clusters, prune members that share too few shingles with all
   other clusters combined to match any of them. This eliminates buckets caused only by a common
   passage. Remaining members outside the largest cluster are then compared, in tiles, with all
   remaining members.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    first,
    greatest,
    lit,
    min_by,
    struct,
    try_divide,
)
from xxhash import xxh3_128_digest

from firsttry.llm.bag_minhash import compute_signatures
from firsttry.llm.batches import (
    chunk_slices,
    find_sorted,
    map_groups,
    map_text_chunks,
    matrix_to_list_array,
    range_indices,
    run_starts,
)
from firsttry.llm.corpus import join_decisions, select_texts
from firsttry.llm.links import (
    TILE_KEYS,
    connected_components,
    assign_tiles,
    label_tile_components,
    with_class_ids,
)
from firsttry.llm.scratch import ScratchSpace, compact_partitions, materialize
from firsttry.llm.words import GOLDEN_GAMMA, mix, shingle_bags
from firsttry.operators.lookup import join_lookup_tables

# Minimum load per text, in shingles, so that the number of texts per tile is also bounded.
_MIN_LOAD = 512
_MATRIX_CELLS = 1 << 22


@dataclass(frozen=True)
class NearDuplicateDetector:
    """Links documents whose weighted Jaccard similarity is at least ``similarity``.

    Similarity is computed on multisets of lower-cased word shingles. With the default bands, the
    false negative rate at the threshold is three in a million. Pairs below the threshold are never
    linked directly. ``tile_shingles`` controls task size and does not affect the result.
    """

    similarity: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    band_slots: int = 5
    tile_shingles: int = 1 << 18

    def classes(self, docs: DataFrame) -> DataFrame:
        """Return one row per ``doc_id`` with ``n_rows`` and ``class_id``, its cluster's minimum id.

        Clustering is transitive. A text shorter than one shingle matches only the same words, and
        all null and blank texts form one cluster. Rows with the same id belong to the same cluster:
        a row may be duplicated any number of times, but the distinct texts of one id must fit in a
        single task. Rows with a null id are excluded.
        """
        texts = select_texts(docs).where(col("doc_id").isNotNull())
        with ScratchSpace(docs.sparkSession) as scratch:
            schema = "doc_id long, digest binary, size long, buckets array<long>"
            signatures = scratch.store(map_text_chunks(texts, self._sign, schema))
            canonical_docs = signatures.groupBy("digest").agg(
                F.min("doc_id").alias("doc_id"),
                *(first(name).alias(name) for name in ("size", "buckets")),
            )
            canonical_docs = scratch.summary(canonical_docs)
            exact_matches = signatures.join(
                canonical_docs.selectExpr("digest", "doc_id AS other_id"), "digest"
            )
            id_counts = scratch.summary(
                signatures.groupBy("doc_id").agg(count("*").alias("n_rows"))
            )
            if not id_counts.where(col("n_rows") > 1).isEmpty():
                # Tiles join texts on id, so all duplicates of a row would land in the same tile.
                texts = texts.distinct()
            links = self._links(canonical_docs, texts, scratch).union(
                exact_matches["doc_id", "other_id"]
            )
            return materialize(
                compact_partitions(
                    with_class_ids(id_counts, connected_components(links, scratch))
                )
            )

    def deduplicate(self, docs: DataFrame) -> DataFrame:
        """Keep one row per cluster (the minimum id) with all columns. Null-id rows are retained."""
        is_canonical = col("doc_id") == col("class_id")
        duplicates = self.classes(docs).where(~is_canonical | (col("n_rows") > 1))
        duplicates = duplicates.select("doc_id", is_canonical.alias("stays_once"))
        joined = join_decisions(docs, duplicates)
        deduplicated = joined.where(col("stays_once").isNull()).select("row")
        if not duplicates.where("stays_once").isEmpty():
            first_row = min_by("row", struct("row.text"))
            deduplicated = deduplicated.union(
                joined.where("stays_once")
                .groupBy("doc_id")
                .agg(first_row)
                .drop("doc_id")
            )
        return deduplicated.select("row.*")

    def _sign(self, chunk: pa.RecordBatch) -> list:
        bags = shingle_bags(chunk["text"], self.shingle_words)
        signatures = compute_signatures(
            bags, len(chunk), self.bands * self.band_slots
        ).view(np.uint64)
        buckets = np.arange(self.bands, dtype=np.uint64)
        for slot in range(self.band_slots):
            buckets = mix(
                buckets * GOLDEN_GAMMA + signatures[:, slot :: self.band_slots]
            )
        term_counts = np.column_stack([bags.term.view(np.int64), bags.count])
        doc_bags = np.split(
            term_counts, np.searchsorted(bags.text, np.arange(1, len(chunk)))
        )
        digests = [xxh3_128_digest(bag.tobytes()) for bag in doc_bags]
        sizes = np.bincount(bags.text, bags.count, len(chunk)).astype(np.int64)
        return [
            chunk["doc_id"],
            digests,
            sizes,
            matrix_to_list_array(buckets.view(np.int64)),
        ]

    def _links(
        self, canonical_docs: DataFrame, texts: DataFrame, scratch: ScratchSpace
    ) -> DataFrame:
        """Return enough edges between distinct bags to connect all similar pairs in each bucket."""
        members = canonical_docs.select(
            explode("buckets").alias("bucket"), "doc_id", "size"
        )
        pivots = members.groupBy("bucket").agg(
            F.min("doc_id").alias("group"), count("*").alias("n_members")
        )
        pivots = scratch.summary(pivots.where(col("n_members") > 1).drop("n_members"))
        members = scratch.summary(members.join(pivots, "bucket"))
        candidate_ids = scratch.summary(
            members.select("doc_id", lit(True).alias("wanted")).distinct()
        )
        texts = scratch.store(
            join_lookup_tables(texts, {"doc_id": candidate_ids})
            .where("wanted")
            .drop("wanted")
        )

        is_pivot = col("doc_id") == col("group")
        pivot_links = self._verify(
            members.withColumn("is_probe", is_pivot), texts, scratch
        )
        clusters = connected_components(pivot_links, scratch)
        remaining = _select_candidate_members(
            with_class_ids(members.where(~is_pivot), clusters), scratch
        )
        remaining = remaining.join(
            self._linkable(remaining, texts, scratch), "doc_id", "semi"
        )
        cross_cluster_links = self._verify(
            _select_candidate_members(remaining, scratch), texts, scratch
        )
        return cross_cluster_links.union(clusters)

    def _linkable(
        self, members: DataFrame, texts: DataFrame, scratch: ScratchSpace
    ) -> DataFrame:
        """Return members that share enough shingles with other clusters to be a possible match."""

        def explode_shingles(chunk: pa.RecordBatch) -> list:
            bags = shingle_bags(chunk["text"], self.shingle_words)
            doc_columns = [
                chunk[name].take(bags.text) for name in ("doc_id", "class_id", "size")
            ]
            return [*doc_columns, bags.term.view(np.int64), bags.count]

        docs = texts.join(
            members.select("doc_id", "class_id", "size").distinct(), "doc_id"
        )
        schema = "doc_id long, class_id long, size long, term long, count long"
        shingles = scratch.store(map_text_chunks(docs, explode_shingles, schema))
        is_common = (F.min("class_id") != F.max("class_id")).alias("is_common")
        common_terms = scratch.summary(
            shingles.groupBy("term").agg(is_common).where("is_common")
        )
        shared_counts = shingles.join(common_terms, "term", "semi").groupBy(
            "doc_id", "size"
        )
        shared_counts = shared_counts.agg(F.sum("count").alias("count"))
        return scratch.summary(
            shared_counts.where(try_divide("count", "size") >= self.similarity)
        )

    def _verify(
        self, members: DataFrame, texts: DataFrame, scratch: ScratchSpace
    ) -> DataFrame:
        """Return edges that connect all similar probe-member pairs within each group."""
        members = members.groupBy("group", "doc_id").agg(
            F.max("is_probe").alias("is_probe"),
            greatest(F.max("size"), lit(_MIN_LOAD)).alias("load"),
        )
        tiles = assign_tiles(scratch.summary(members), self.tile_shingles, scratch)
        schema = "doc_id long, other_id long"
        return map_groups(
            tiles.join(texts, "doc_id"), TILE_KEYS, self._verify_tile, schema
        )

    def _verify_tile(self, tile: pa.Table) -> list:
        tile = tile.sort_by([("is_probe", "descending")])
        n_probes = np.count_nonzero(tile["is_probe"])
        ids = tile["doc_id"].to_numpy()
        text_indices, elements = _shingle_bags_to_sets(
            tile["text"].combine_chunks(), self.shingle_words
        )
        intersection = _intersection_sizes(text_indices, elements, n_probes, len(tile))
        sizes = np.bincount(text_indices, minlength=len(tile))
        union = sizes[:n_probes, None] + sizes[n_probes:] - intersection
        adjacency = intersection / np.maximum(union, 1) >= self.similarity
        root_ids = np.concatenate(
            label_tile_components(ids[:n_probes], ids[n_probes:], adjacency)
        )
        return [ids[ids != root_ids], root_ids[ids != root_ids]]


def _select_candidate_members(members: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Select members of multi-cluster buckets, marking those outside the largest cluster as probes.

    Buckets with the same smallest cluster form one ``group``, since their documents mostly overlap.
    """
    members = scratch.summary(members.select("bucket", "doc_id", "size", "class_id"))
    by_size = struct("count", "class_id")
    buckets = members.groupBy("bucket", "class_id").count().groupBy("bucket")
    buckets = buckets.agg(
        F.max(by_size)["class_id"].alias("largest"),
        F.min(by_size)["class_id"].alias("group"),
    )
    multi_cluster_buckets = scratch.summary(
        buckets.where(col("largest") != col("group"))
    )
    is_probe = col("class_id") != col("largest")
    return members.join(multi_cluster_buckets, "bucket").withColumn(
        "is_probe", is_probe
    )


def _shingle_bags_to_sets(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and hash of each shingle occurrence.

    Repeated shingles are numbered so that set intersections equal the multiset intersections.
    """
    text_indices, elements = [], []
    for chunk in chunk_slices(texts):
        bags = shingle_bags(texts[chunk], shingle_words)
        occurrence = range_indices(0, bags.count).astype(np.uint64)
        text_indices.append(np.repeat(bags.text + chunk.start, bags.count))
        elements.append(np.repeat(bags.term, bags.count) + occurrence * GOLDEN_GAMMA)
    return np.concatenate(text_indices), np.concatenate(elements)


def _intersection_sizes(
    text_indices: np.ndarray, elements: np.ndarray, n_probes: int, n_texts: int
) -> np.ndarray:
    """Count the elements each of the first ``n_probes`` texts shares with each remaining text."""
    probe_elements = np.sort(elements[text_indices < n_probes])
    member_elements = np.sort(elements[text_indices >= n_probes])
    probe_elements = probe_elements[run_starts(probe_elements)]
    shared_elements = probe_elements[find_sorted(member_elements, probe_elements)[0]]
    found, columns = find_sorted(shared_elements, elements)
    text_indices = text_indices[found]
    block_width = max(_MATRIX_CELLS // n_texts, 1)
    intersection = np.zeros((n_probes, n_texts - n_probes))
    for start in range(0, len(shared_elements), block_width):
        in_block = (columns >= start) & (columns < start + block_width)
        incidence = np.zeros(
            (n_texts, min(block_width, len(shared_elements) - start)), np.float32
        )
        incidence[text_indices[in_block], columns[in_block] - start] = 1
        intersection += incidence[:n_probes] @ incidence[n_probes:].T
    return intersection
