"""Cluster near-duplicate documents using ProbMinHash, LSH banding and exact verification.

1. Compute a signature for each text, and deduplicate texts with identical shingles.
2. Bucket texts that match on a band. Buckets with the same minimum key (the leader) form one
   *candidate group*, so near duplicates are shuffled a few times rather than once per band.
3. Verify each candidate group on the full texts within a task, emitting one edge per text instead
   of all pairs.
4. Split groups that are too large for one task into tiles, which overlap enough to keep a dense
   cluster connected. Texts left outside the group's largest cluster are then compared with every
   tile, unless their unique shingles rule out any match. No possible match is dropped.
"""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmill.functions.arrays import find_run_starts
from reelmill.llm.batches import slice_by_bytes, rebatch_by_group
from reelmill.llm.components import connected_components
from reelmill.llm.corpus import (
    join_by_key,
    wrap_with_key,
    stage,
    text_or_empty,
    unwrap_keyed_rows,
    with_group_aggregates,
)
from reelmill.llm.prob_minhash import (
    BOUND_SLACK,
    Shingles,
    compute_band_buckets,
    compute_signatures,
    find_spanning_edges,
)
from reelmill.operators.skew import lookup_join, salted_join

_SLICE_BYTES = 1 << 20
# Minimum size counted per text, which bounds the number of texts in a tile.
_MIN_TEXT_BYTES = 4096
# One in this many texts is also assigned to a second tile.
_OVERLAP = 8


@dataclass(frozen=True)
class NearDedupConfig:
    """Near-deduplication settings. The default bands miss 1 in 20,000 pairs of similarity 0.8."""

    threshold: float = 0.8
    shingle_words: int = 5
    n_bands: int = 25
    band_registers: int = 5
    tile_bytes: int = 3 << 20


def cluster_near_duplicates(
    documents: DataFrame, settings: NearDedupConfig = NearDedupConfig()
) -> DataFrame:
    """Cluster documents transitively connected by pairs with similarity of at least ``threshold``.

    Similarity is the probability Jaccard of the lower-cased word shingles, weighted by their
    counts. Returns every input row, with two columns added or replaced: ``class_id``, the minimum
    ``doc_id`` in its cluster, and ``keep``, true only for the row with that id.

    A text shorter than a shingle matches only its exact duplicates, and all texts without words,
    including nulls, form one cluster. If ids are null or duplicated, rows are still evaluated
    individually, ``class_id`` is an arbitrary number, and one row per cluster is kept. Long texts
    are shingled without truncation. Empty input gives an empty result.
    """
    keyed_rows = wrap_with_key(documents)
    texts = keyed_rows.select("key", text_or_empty("row.text").alias("text"))
    sketches = stage(_compute_sketches(texts, settings))
    distinct_sketches = stage(
        sketches.groupBy("digest").agg(
            F.min("key").alias("key"), F.first("bands").alias("bands")
        )
    )
    members = stage(_find_candidate_groups(distinct_sketches))
    candidates = stage(join_by_key(texts, members, "left_semi"))
    roots = _find_verified_roots(members, candidates, settings)

    roots_by_digest = join_by_key(distinct_sketches, roots).select(
        "digest", _root_key().alias("root")
    )
    clusters = salted_join(
        sketches.select("key", "digest"), roots_by_digest, ["digest"], "key"
    )
    duplicates = stage(clusters.filter("key != root").drop("digest"))
    output_cols = {"class_id": _root_key(), "keep": F.col("root").isNull()}
    return unwrap_keyed_rows(join_by_key(keyed_rows, duplicates), output_cols)


def _root_key() -> Column:
    return F.coalesce("root", "key")


def _compute_sketches(texts: DataFrame, settings: NearDedupConfig) -> DataFrame:
    """Compute a digest of each text's weighted shingles, and its LSH bucket for each band."""
    n_bands = settings.n_bands
    n_registers = settings.n_bands * settings.band_registers

    def sketch_batches(batches):
        for batch in batches:
            for rows in slice_by_bytes(batch["text"], _SLICE_BYTES):
                shingles = Shingles.of(batch["text"][rows], settings.shingle_words)
                weighted = np.column_stack(
                    [shingles.hashes.view(np.int64), shingles.weights]
                )
                digests = map(
                    xxhash.xxh3_128_digest, np.split(weighted, shingles.offsets[1:-1])
                )
                buckets = compute_band_buckets(
                    compute_signatures(shingles, n_registers), n_bands
                ).ravel()
                bands = pa.ListArray.from_arrays(
                    np.arange(0, len(buckets) + 1, n_bands), buckets
                )
                columns = {
                    "key": batch["key"][rows],
                    "digest": list(digests),
                    "bands": bands,
                }
                yield pa.record_batch(columns)

    return texts.mapInArrow(
        sketch_batches, "key long, digest binary, bands array<long>"
    )


def _find_candidate_groups(sketches: DataFrame) -> DataFrame:
    """Return ``(leader, key)`` for texts in shared buckets; ``leader`` is the bucket's minimum key."""
    banded = sketches.select("key", F.explode("bands").alias("bucket"))
    with_leaders = with_group_aggregates(
        banded, "bucket", leader=(F.min, "key"), last=(F.max, "key")
    )
    return with_leaders.filter("leader < last").select("leader", "key").distinct()


def _find_verified_roots(
    members: DataFrame, texts: DataFrame, settings: NearDedupConfig
) -> DataFrame:
    """Return ``(key, root)`` for texts connected to a smaller key by verified edges."""
    size = F.greatest(F.octet_length("text"), F.lit(_MIN_TEXT_BYTES))
    with_sizes = stage(members.join(texts.select("key", size.alias("size")), "key"))
    n_tiles = F.ceil(F.sum("size") / settings.tile_bytes).alias("n_tiles")
    oversized_groups = stage(
        with_sizes.groupBy("leader").agg(n_tiles).filter("n_tiles > 1")
    )
    n_oversized = oversized_groups.count()
    tiled = lookup_join(
        with_sizes, oversized_groups, n_oversized, ["leader"], "key", "left"
    ).fillna(1, "n_tiles")

    is_replicated = F.pmod(F.xxhash64("key", "leader"), F.lit(_OVERLAP)) == 0
    tiles = F.array_distinct(
        F.array(_tile_id(0), F.when(is_replicated, _tile_id(1)).otherwise(_tile_id(0)))
    )
    tile_assignments = tiled.select("key", "leader", F.explode(tiles).alias("tile"))
    cells = tile_assignments.select("key", F.xxhash64("leader", "tile").alias("cell"))
    roots = connected_components(_build_verified_edges(cells, texts, settings))

    if not n_oversized:
        return roots
    candidates = _prune_candidates(
        tiled.filter("n_tiles > 1"), n_oversized, texts, settings
    )
    clustered = stage(join_by_key(candidates, roots).withColumn("root", _root_key()))
    cross_tile_edges = _build_verified_edges(
        _build_cross_tile_cells(clustered, n_oversized, settings), texts, settings
    )
    return connected_components(roots.unionByName(cross_tile_edges))


def _tile_id(seed: int, count_col: str = "n_tiles") -> Column:
    return F.pmod(F.xxhash64("leader", "key", F.lit(seed)), F.col(count_col))


def _build_verified_edges(
    cells: DataFrame, texts: DataFrame, settings: NearDedupConfig
) -> DataFrame:
    """Compare the texts in each cell exactly, and return edges connecting the near duplicates."""

    def verify_batches(batches):
        for rows in rebatch_by_group(batches, "cell", "text", _SLICE_BYTES):
            shingles = Shingles.of(rows["text"], settings.shingle_words)
            edges = [
                (start + root, start + member)
                for start, end in pairwise(
                    [*find_run_starts(rows["cell"].to_numpy()), len(rows)]
                )
                for root, member in find_spanning_edges(
                    shingles.texts(start, end), settings.threshold
                )
            ]
            roots, keys = rows["key"].to_numpy()[
                np.array(edges, np.int64).reshape(-1, 2).T
            ]
            yield pa.record_batch({"key": keys, "root": roots})

    texts_by_cell = join_by_key(texts, cells, "inner").repartition("cell")
    return texts_by_cell.sortWithinPartitions("cell", "key").mapInArrow(
        verify_batches, "key long, root long"
    )


def _prune_candidates(
    members: DataFrame, n_groups: int, texts: DataFrame, settings: NearDedupConfig
) -> DataFrame:
    """Drop members with too much weight in unique shingles to reach the similarity threshold.

    This avoids comparing large numbers of distinct texts that only share one common passage.
    """

    def explode_shingles(batches):
        for batch in batches:
            for rows in slice_by_bytes(batch["text"], _SLICE_BYTES):
                shingles = Shingles.of(batch["text"][rows], settings.shingle_words)
                keys = batch["key"][rows].take(shingles.owners())
                hashes = shingles.hashes.view(np.int64)
                yield pa.record_batch(
                    {"key": keys, "shingle": hashes, "share": shingles.shares()}
                )

    shingle_stats = (
        join_by_key(texts, members, "left_semi")
        .mapInArrow(explode_shingles, "key long, shingle long, share double")
        .groupBy("shingle")
        .agg(
            F.count("*").alias("n"),
            F.min("key").alias("key"),
            F.min("share").alias("share"),
        )
    )
    unique_weights = (
        shingle_stats.filter("n = 1").groupBy("key").agg(F.sum("share").alias("unique"))
    )
    shared_weight = 1 - F.coalesce("unique", F.lit(0))
    members = stage(
        members.join(unique_weights, "key", "left").withColumn("shared", shared_weight)
    )
    max_shared_weights = members.groupBy("leader").agg(F.max("shared").alias("most"))
    a, b = F.col("shared"), F.col("most")
    can_match = a * b >= (settings.threshold - BOUND_SLACK) * (a + b - a * b)
    candidates = lookup_join(
        members, max_shared_weights, n_groups, ["leader"], "key"
    ).filter(can_match)
    return candidates.select("leader", "key", "size")


def _build_cross_tile_cells(
    members: DataFrame, n_groups: int, settings: NearDedupConfig
) -> DataFrame:
    """Build cells that pair texts outside a group's largest cluster with every text in the group."""
    cluster_sizes = members.groupBy("leader", "root").agg(F.sum("size").alias("size"))
    group_stats = cluster_sizes.groupBy("leader").agg(
        F.max(F.struct("size", "root"))["root"].alias("main"),
        F.ceil(F.sum("size") / settings.tile_bytes).alias("n_tiles"),
        F.ceil((F.sum("size") - F.max("size")) / settings.tile_bytes).alias("n_outer"),
    )
    with_stats = lookup_join(
        members, group_stats.filter("n_outer > 0"), n_groups, ["leader"], "key"
    )

    def build_cell_ids(count_col: str, cell_id_fn) -> Column:
        return F.transform(F.sequence(F.lit(0), F.col(count_col) - 1), cell_id_fn)

    member_cells = build_cell_ids(
        "n_outer", lambda outer_tile: F.xxhash64("leader", outer_tile, _tile_id(2))
    )
    outer_cells = build_cell_ids(
        "n_tiles", lambda tile: F.xxhash64("leader", _tile_id(3, "n_outer"), tile)
    )
    is_outside_main = F.col("root") != F.col("main")
    cell_ids = F.when(
        is_outside_main, F.array_union(member_cells, outer_cells)
    ).otherwise(member_cells)
    return with_stats.select("key", F.explode(cell_ids).alias("cell"))
