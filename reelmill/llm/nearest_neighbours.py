"""Approximate nearest neighbours with a forest of random-projection trees.

The forest is fitted on a bounded sample and broadcast. Each vector is assigned to one leaf per
tree, and each query selects leaves to probe from a priority queue shared by all trees. Vectors and
queries are joined in blocks by subtree, so a query is shuffled once per subtree rather than once
per leaf. Tasks rank the vectors in the probed leaves by exact distance.

The number of probes per query is calibrated to reach the target recall, measured against
brute-force search on vectors held out from the sample.
"""

import logging
import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelmill.functions.arrays import find_run_starts
from reelmill.llm.batches import enumerate_runs, counts_to_offsets
from reelmill.llm.corpus import stage
from reelmill.llm.projection_forest import Forest
from reelmill.session import SEED, create_local_dataframe

RESULT_SCHEMA = "query_id long, rank int, vec_id long, score double"
MAX_SAMPLE_VALUES = 1 << 23
MAX_BLOCK_VALUES = 1 << 20
_BLOCKS_PER_LANE = 64
_MAX_HELD_OUT = 200
_MAX_DISTANCES_PER_BATCH = 1 << 20
_MAX_PENDING_PAIRS = 1 << 18

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class IndexConfig:
    """Settings for building and searching the index.

    The forest is fitted on at most ``sample_size`` vectors and ``MAX_SAMPLE_VALUES`` elements, with
    at least ``leaf_size`` sampled vectors per leaf. Each tree costs one shuffled copy of the table;
    with fewer trees, queries probe more leaves for the same ``recall``. Vectors are grouped into
    blocks of up to about ``block_size`` vectors and ``MAX_BLOCK_VALUES`` elements.
    """

    n_trees: int = 4
    leaf_size: int = 32
    sample_size: int = 30_000
    recall: float = 0.98
    block_size: int = 8192


def nearest_neighbours(
    embeddings: DataFrame,
    queries: DataFrame,
    k: int = 10,
    settings: IndexConfig = IndexConfig(),
) -> DataFrame:
    """Find each query's approximate ``k`` nearest neighbours by double-precision Euclidean distance.

    Both inputs have ``vec_id`` and ``embedding``; other columns are ignored. Returns ``query_id``,
    ``rank`` (1-based), ``vec_id`` and the distance as ``score``. A query never matches its own id,
    and ties are broken by the smaller id. A row is skipped if its id is null, or if its vector is
    null, all zeros, not of the most common dimension, or contains a null or non-finite value. Rows
    are deduplicated by id, keeping the lexicographically smallest vector. The result is empty if
    there are no valid vectors or queries.
    """
    spark = embeddings.sparkSession
    candidates = stage(_limit_duplicate_vectors(_get_valid_vectors(embeddings), k + 1))
    dimension_counts = candidates.groupBy(F.size("vector").alias("length")).count()
    if not (most_common := dimension_counts.orderBy(F.desc("count"), "length").first()):
        return create_local_dataframe(spark, [], RESULT_SCHEMA)
    dimension, n_candidates = most_common
    candidates = candidates.filter(F.size("vector") == dimension)
    queries = stage(_get_valid_vectors(queries).filter(F.size("vector") == dimension))

    forest, n_probes = _fit_forest(candidates, dimension, n_candidates, k, settings)
    planes = spark.sparkContext.broadcast(forest.planes)
    block_size = max(min(settings.block_size, MAX_BLOCK_VALUES // dimension), 1)
    height = forest.height_holding(block_size / n_candidates)

    @F.arrow_udf("array<array<int>>")
    def assign_leaves(vectors: pa.Array) -> pa.Array:
        return _group_by_subtree(
            Forest(planes.value).leaves_of(_to_matrix(vectors)), height
        )

    @F.arrow_udf("array<array<int>>")
    def probe_leaves(vectors: pa.Array) -> pa.Array:
        searches = map(Forest(planes.value).search, _to_matrix(vectors))
        leaves = [
            np.fromiter(islice(search, n_probes), np.int32) for search in searches
        ]
        return _group_by_subtree(np.stack(leaves), height)

    # Median splits keep the leaves balanced, but all queries may probe the same leaf.
    n_candidate_blocks = 1 + n_candidates // (forest.leaves_per_tree * block_size)
    n_query_blocks = 1 + queries.count() // block_size
    candidate_entries = _route_to_subtrees(
        candidates, assign_leaves("vector"), height, n_candidate_blocks
    )
    query_entries = _route_to_subtrees(
        queries, probe_leaves("vector"), height, n_query_blocks
    )
    scored = _rerank(
        _build_block_pairs(
            candidate_entries,
            query_entries,
            math.ceil(n_candidate_blocks / _BLOCKS_PER_LANE),
        ),
        k,
    )

    rank = F.dense_rank().over(
        Window.partitionBy("query_id").orderBy("score", "vec_id")
    )
    ranked = scored.select("query_id", rank.alias("rank"), "vec_id", "score")
    return ranked.filter(F.col("rank") <= k).distinct()


def _get_valid_vectors(embeddings: DataFrame) -> DataFrame:
    vector = F.col("embedding")
    is_finite = F.forall(vector, lambda value: F.abs(value) < float("inf"))
    is_valid = (
        F.col("vec_id").isNotNull()
        & is_finite
        & F.exists(vector, lambda value: value != 0)
    )
    by_id = embeddings.filter(is_valid).groupBy(
        F.col("vec_id").cast("long").alias("id")
    )
    return by_id.agg(F.min(vector).alias("vector"))


def _limit_duplicate_vectors(vectors: DataFrame, max_copies: int) -> DataFrame:
    """Keep the ``max_copies`` smallest ids per distinct vector, as only those can be in a result.

    Tasks apply the limit locally before the shuffle.
    """
    row_number = F.row_number().over(Window.partitionBy("vector").orderBy("id"))
    return (
        vectors.withColumn("copy", row_number)
        .filter(F.col("copy") <= max_copies)
        .drop("copy")
    )


def _fit_forest(
    candidates: DataFrame,
    dimension: int,
    n_candidates: int,
    k: int,
    settings: IndexConfig,
) -> tuple[Forest, int]:
    """Fit the forest on a sample, and return it with the number of leaves to probe per query."""
    sample_size = min(settings.sample_size, MAX_SAMPLE_VALUES // dimension)
    sample_key = F.pmod(F.xxhash64("id"), F.lit(n_candidates))
    sampled_rows = (
        candidates.filter(sample_key < 2 * sample_size)
        .orderBy(sample_key, "id")
        .limit(sample_size)
    )
    sample = _to_matrix(sampled_rows.toArrow()["vector"].combine_chunks())
    held_out, train = np.split(sample, [min(_MAX_HELD_OUT, len(sample) // 5)])

    forest = Forest.grow(train, settings.n_trees, max(settings.leaf_size, k + 1), SEED)
    n_probes = forest.probes_for_recall(held_out, train, k, settings.recall)
    logger.info(
        "%d leaves per query reach a recall of %s on the sample",
        n_probes,
        settings.recall,
    )
    return forest, n_probes


def _group_by_subtree(leaves: np.ndarray, height: int) -> pa.ListArray:
    """Split each row of ``leaves`` into one list per subtree of the given ``height``."""
    leaves = np.sort(leaves)
    is_subtree_start = np.diff(leaves >> height, prepend=-1) > 0
    leaf_lists = pa.ListArray.from_arrays(
        np.append(np.flatnonzero(is_subtree_start), leaves.size), leaves.ravel()
    )
    return pa.ListArray.from_arrays(
        counts_to_offsets(is_subtree_start.sum(axis=1)), leaf_lists
    )


def _route_to_subtrees(
    vectors: DataFrame, leaves: Column, height: int, n_blocks: int
) -> DataFrame:
    """Return one ``entry`` per vector and target ``subtree``, assigned to a ``block`` by id hash."""
    return vectors.withColumn("leaves", F.explode(leaves)).select(
        F.shiftright(F.col("leaves")[0], height).alias("subtree"),
        F.pmod(F.xxhash64("id"), F.lit(n_blocks)).cast("int").alias("block"),
        F.struct("id", "vector", "leaves").alias("entry"),
    )


def _build_block_pairs(
    candidate_entries: DataFrame, query_entries: DataFrame, n_salts: int
) -> DataFrame:
    """Pair each candidate block (``members``) with each ``queries`` block in the same subtree.

    The join key is salted with ``lane`` to spread large leaves across tasks. Candidates are
    shuffled once, and both the block aggregation and the join reuse that partitioning.
    """
    candidate_blocks = (
        candidate_entries.withColumn("lane", F.col("block") % n_salts)
        .repartition("subtree", "lane")
        .groupBy("subtree", "lane", "block")
        .agg(F.collect_list("entry").alias("members"))
    )
    query_blocks = (
        query_entries.groupBy("subtree", "block")
        .agg(F.collect_list("entry").alias("queries"))
        .withColumn("lane", F.explode(F.sequence(F.lit(0), F.lit(n_salts - 1))))
    )
    # Prevent a broadcast join: Spark's size estimate for the queries ignores their fan-out to leaves.
    return candidate_blocks.join(
        query_blocks.hint("merge"), ["subtree", "lane"]
    ).select("members", "queries")


class _Vectors(NamedTuple):
    ids: np.ndarray
    matrix: np.ndarray

    @classmethod
    def of(cls, block: pa.StructArray) -> "_Vectors":
        return cls(block.field("id").to_numpy(), _to_matrix(block.field("vector")))

    def take(self, indices: np.ndarray) -> "_Vectors":
        return _Vectors(self.ids[indices], self.matrix[indices])


def _rerank(block_pairs: DataFrame, k: int) -> DataFrame:
    """Compute exact distances in each block pair, emitting only a partial top ``k`` per query."""

    def rerank_batches(batches):
        pending, n_pending = [], 0
        for batch in batches:
            for query_block, candidate_block in zip(
                batch["queries"], batch["members"], strict=True
            ):
                for queries, candidates in _iter_leaf_batches(
                    query_block.values, candidate_block.values
                ):
                    pending.append(_find_nearest_neighbours(queries, candidates, k))
                    n_pending += len(pending[-1][0])
                    if n_pending > _MAX_PENDING_PAIRS:
                        yield _top_k_per_query(pending, k)
                        pending, n_pending = [], 0
        if n_pending:
            yield _top_k_per_query(pending, k)

    return block_pairs.mapInArrow(
        rerank_batches, "query_id long, vec_id long, score double"
    )


def _iter_leaf_batches(
    query_block: pa.StructArray, candidate_block: pa.StructArray
) -> Iterator[tuple[_Vectors, _Vectors]]:
    """Yield bounded batches of the queries that probe each leaf, with that leaf's candidates."""
    queries = _Vectors.of(query_block)
    candidates = _Vectors.of(candidate_block)
    query_rows = _rows_by_leaf(query_block)
    candidate_rows = _rows_by_leaf(candidate_block)
    for leaf in query_rows.keys() & candidate_rows.keys():
        leaf_candidates = candidates.take(candidate_rows[leaf])
        batch_size = max(_MAX_DISTANCES_PER_BATCH // len(leaf_candidates.ids), 1)
        for start in range(0, len(query_rows[leaf]), batch_size):
            yield queries.take(
                query_rows[leaf][start : start + batch_size]
            ), leaf_candidates


def _rows_by_leaf(block: pa.StructArray) -> dict[int, np.ndarray]:
    rows, _ = enumerate_runs(block.field("leaves").value_lengths().to_numpy())
    leaves = block.field("leaves").flatten().to_numpy()
    order = np.argsort(leaves)
    starts = find_run_starts(leaves[order])
    return dict(
        zip(
            leaves[order[starts]].tolist(),
            np.split(rows[order], starts[1:]),
            strict=True,
        )
    )


def _find_nearest_neighbours(queries: _Vectors, candidates: _Vectors, k: int) -> tuple:
    """Shortlist candidates with a matrix product, then compute exact distances from differences.

    The shortlist cutoff includes a tolerance for floating-point error in the product.
    """
    (query_ids, query_matrix), (candidate_ids, candidate_matrix) = queries, candidates
    squared_norms = np.einsum("ij,ij->i", candidate_matrix, candidate_matrix)
    is_not_self = query_ids[:, None] != candidate_ids
    approx_scores = np.where(
        is_not_self, squared_norms - 2 * query_matrix @ candidate_matrix.T, np.inf
    )
    kth = min(k, len(candidate_ids)) - 1
    tolerance = 1e-12 * (
        squared_norms.max() + np.einsum("ij,ij->i", query_matrix, query_matrix)
    )
    cutoffs = np.partition(approx_scores, kth, axis=1)[:, kth] + tolerance
    rows, columns = np.nonzero(is_not_self & (approx_scores <= cutoffs[:, None]))
    scores = np.sqrt(
        np.square(query_matrix[rows] - candidate_matrix[columns]).sum(axis=1)
    )
    return query_ids[rows], candidate_ids[columns], scores


def _top_k_per_query(pairs: list[tuple], k: int) -> pa.RecordBatch:
    query_ids, candidate_ids, scores = map(np.concatenate, zip(*pairs, strict=True))
    order = np.lexsort((candidate_ids, scores, query_ids))
    order = order[
        np.union1d(
            find_run_starts(query_ids[order]), find_run_starts(candidate_ids[order])
        )
    ]
    _, ranks = enumerate_runs(
        np.diff(find_run_starts(query_ids[order]), append=len(order))
    )
    top_k_indices = order[ranks < k]
    columns = {"query_id": query_ids, "vec_id": candidate_ids, "score": scores}
    return pa.record_batch(columns).take(top_k_indices)


def _to_matrix(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
