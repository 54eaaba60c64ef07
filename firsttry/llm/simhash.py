"""SimHash fingerprints (Charikar 2002) and block-based near-duplicate search (Manku et al. 2007)."""

from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bit_count,
    coalesce,
    col,
    concat,
    count,
    lit,
    lower,
    lpad,
    posexplode,
    struct,
    when,
    xxhash64,
)

from firsttry.llm.batches import chunk_slices, map_groups
from firsttry.llm.corpus import select_texts
from firsttry.llm.links import (
    TILE_KEYS,
    connected_components,
    assign_tiles,
    label_tile_components,
    with_class_ids,
)
from firsttry.llm.scratch import ScratchSpace, compact_partitions, materialize
from firsttry.llm.words import GOLDEN_GAMMA, mix, shingle_bags
from firsttry.workspace import ship_package

FINGERPRINT_BITS = 128
WORDS_PER_TERM = 2
HAMMING_RADIUS = 6
FINGERPRINTS_PER_TILE = 1 << 10

_FINGERPRINT_FIELDS = ("high", "low")
_BYTE_VOTES = 2.0 * np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1) - 1


def fingerprint(text: Column, shingle_size: int = WORDS_PER_TERM) -> Column:
    """Compute the 128-bit SimHash of a text as a struct of two longs.

    Terms are shingles of ``shingle_size`` lowercased words. Each term votes +1 or -1 on every bit
    according to its hash, weighted by 1 + ln(count). Ties resolve to 0, and null or blank text
    gets an all-zero fingerprint.
    """
    ship_package(SparkSession.active())

    def simhash(texts: pa.Array) -> pa.Array:
        chunks = [
            _compute_simhash(texts[chunk], shingle_size)
            for chunk in chunk_slices(texts)
        ]
        return pa.StructArray.from_arrays(
            list(np.concatenate(chunks).T), _FINGERPRINT_FIELDS
        )

    return arrow_udf(simhash, "high long, low long")(coalesce(text, lit("")))


def compute_fingerprints(
    docs: DataFrame, shingle_size: int = WORDS_PER_TERM
) -> DataFrame:
    """Return ``doc_id`` and ``fingerprint`` for every row, including duplicates and null IDs."""
    fingerprint_col = fingerprint(col("text"), shingle_size)
    return select_texts(docs).select("doc_id", fingerprint_col.alias("fingerprint"))


def to_hex(fingerprint_col: Column) -> Column:
    """Format a fingerprint as 32 lowercase hexadecimal digits."""
    return lower(
        concat(
            *(
                lpad(F.hex(fingerprint_col[field]), 16, "0")
                for field in _FINGERPRINT_FIELDS
            )
        )
    )


def hamming_similarity(left: Column, right: Column) -> Column:
    """Return the fraction of matching bits in two fingerprints (about 0.5 for unrelated texts)."""
    return (
        1
        - sum(
            bit_count(left[field].bitwiseXOR(right[field]))
            for field in _FINGERPRINT_FIELDS
        )
        / FINGERPRINT_BITS
    )


def find_hamming_neighbors(
    fingerprints: DataFrame,
    radius: int = HAMMING_RADIUS,
    key_blocks: int = 2,
    tile_size: int = FINGERPRINTS_PER_TILE,
) -> DataFrame:
    """For each row of ``fingerprints``, find all other rows within Hamming distance ``radius``.

    The bits are split into ``radius + key_blocks`` blocks, and each combination of ``key_blocks``
    blocks is the key of one hash table. Fingerprints within the radius match on at least one key,
    so there are no false negatives. More key blocks give more tables with smaller buckets, which
    suits a larger corpus.

    Adds ``n_near``, the neighbor count, and ``class_id``, the minimum ID in the row's connected
    component. Duplicate rows count as neighbors of each other. Rows with a null ID are excluded
    from the search and get nulls. ``fingerprints`` is scanned twice.
    """
    masks = _table_masks(radius, key_blocks)
    has_id = col("doc_id").isNotNull()
    with ScratchSpace(fingerprints.sparkSession) as scratch:
        distinct = (
            fingerprints.where(has_id)
            .select("doc_id", "fingerprint.*")
            .groupBy(*_FINGERPRINT_FIELDS)
        )
        distinct = distinct.agg(
            F.min("doc_id").alias("doc_id"), count("*").alias("n_equal")
        )
        distinct = scratch.summary(distinct)
        entries = distinct.select(
            "*", posexplode(lit(masks.tolist())).alias("table", "mask")
        )
        bucket_key = (
            col(field).bitwiseAND(col("mask")[i])
            for i, field in enumerate(_FINGERPRINT_FIELDS)
        )
        entries = entries.withColumn("group", xxhash64("table", *bucket_key)).drop(
            "mask"
        )
        buckets = scratch.summary(
            entries.groupBy("group").count().where(col("count") > 1)
        )
        candidates = scratch.summary(entries.join(buckets, "group", "semi"))
        candidates = candidates.withColumns({"is_probe": lit(True), "load": lit(1)})

        matches = map_groups(
            assign_tiles(candidates, tile_size, scratch),
            TILE_KEYS,
            partial(_search_tile, radius=radius, masks=masks.view(np.uint64)),
            "high long, low long, doc_id long, other_id long, n_found long",
        )
        matches = scratch.store(matches)
        match_counts = matches.groupBy(*_FINGERPRINT_FIELDS).agg(
            F.sum("n_found").alias("n_found")
        )
        n_near = col("n_equal") - 1 + coalesce("n_found", lit(0))
        results = with_class_ids(distinct, connected_components(matches, scratch))
        results = results.join(match_counts, list(_FINGERPRINT_FIELDS), "left")
        results = materialize(
            compact_partitions(
                results.select(*_FINGERPRINT_FIELDS, n_near.alias("n_near"), "class_id")
            )
        )
    keyed_rows = fingerprints.drop("n_near", "class_id").select(
        struct("*").alias("row"),
        *(
            when(has_id, col("fingerprint")[field]).alias(field)
            for field in _FINGERPRINT_FIELDS
        ),
    )
    return keyed_rows.join(results, list(_FINGERPRINT_FIELDS), "left").select(
        "row.*", "n_near", "class_id"
    )


def _compute_simhash(texts: pa.Array, shingle_size: int) -> np.ndarray:
    bags = shingle_bags(texts, shingle_size)
    # Integer weights sum exactly, so a fingerprint does not depend on other texts in the batch.
    weights = np.rint(16 * (1 + np.log(bags.count)))
    hashes = np.column_stack([mix(bags.term), mix(bags.term + GOLDEN_GAMMA)]).view(
        np.uint8
    )
    result = np.empty((len(texts), FINGERPRINT_BITS // 8), np.uint8)
    bin_offsets = bags.text * 256
    for byte in range(FINGERPRINT_BITS // 8):
        histogram = np.bincount(
            bin_offsets + hashes[:, byte], weights, 256 * len(texts)
        )
        result[:, byte] = np.packbits(histogram.reshape(-1, 256) @ _BYTE_VOTES > 0)
    return result.view(np.int64)


def _table_masks(radius: int, key_blocks: int) -> np.ndarray:
    """Return the (high, low) bitmasks that select each hash table's key from a fingerprint."""
    n_blocks = radius + key_blocks
    bit_to_block = np.arange(FINGERPRINT_BITS) * n_blocks // FINGERPRINT_BITS
    key_bits = [
        np.isin(bit_to_block, blocks)
        for blocks in combinations(range(n_blocks), key_blocks)
    ]
    return np.packbits(key_bits, axis=1).view(np.int64)


def _search_tile(tile: pa.Table, radius: int, masks: np.ndarray) -> list:
    column_names = (*_FINGERPRINT_FIELDS, "doc_id", "n_equal", "table", "is_probe")
    high, low, ids, n_equal, table, is_probe = (
        tile[name].to_numpy() for name in column_names
    )
    bits = np.column_stack([high, low]).view(np.uint64)
    probes = np.flatnonzero(is_probe)
    candidates = np.flatnonzero(~is_probe)
    xor_bits = bits[probes, None] ^ bits[candidates]
    distance = np.bitwise_count(xor_bits).sum(axis=2, dtype=np.uint8)
    adjacency = (distance > 0) & (distance <= radius)

    component_ids = ids.copy()
    n_found = np.zeros(len(ids), np.int64)
    for row in np.flatnonzero(adjacency.any(axis=1)):
        # Deduplicate across tables: count a pair only in the first table where its keys match.
        columns = np.flatnonzero(adjacency[row])
        probe = probes[row]
        key_matches = ~(xor_bits[row, columns, None] & masks).any(axis=2)
        adjacency[row, columns] = key_matches.argmax(axis=1) == table[probe]
        n_found[probe] = n_equal[candidates[adjacency[row]]].sum()
    component_ids[probes], component_ids[candidates] = label_tile_components(
        ids[probes], ids[candidates], adjacency
    )
    should_emit = (n_found > 0) | (component_ids != ids)
    return [column[should_emit] for column in (high, low, ids, component_ids, n_found)]
