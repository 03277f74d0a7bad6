"""Exact top-k search by inner product, with a KD-tree per shard.

Candidates are hash-partitioned into shards of bounded size, and each shard is materialized once, in KD-tree order.
Queries are broadcast one bounded block at a time and search the shards in waves of geometrically increasing size. Each
query's k-th best score so far is carried across shards and waves as a threshold, so that later shards prune from the
start and return only hits that can still make the top k. Candidates are never reshuffled, regardless of query count.

A tree splits at the median of its widest dimension and stores the tight bounding box of each node. The box's best
corner is an upper bound on the score of any vector inside, so nodes are visited best-first and pruned once their bound
falls below the k-th score. Pruning is effective on low-dimensional or clustered data, and saves little otherwise.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import count, groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from gatehouse.functions.columns import coalesce_zero
from gatehouse.llm.frames import working_tables
from gatehouse.llm.pieces import prepare_arrow_udf
from gatehouse.sources.scratch import Materializer, materialize

_HITS_SCHEMA = "query_id bigint, vec_id bigint, score bigint"
_MIN_SCORE = np.iinfo(np.int64).min
# Scores are clipped to this magnitude. A clipped score raises an error only if it appears in the result.
_MAX_SCORE = np.iinfo(np.int64).max
_MIN_SHARD_VALUES = 1 << 16
_BATCH_GROWTH_FACTOR = 8
_MAX_EXACT_DOUBLE_INT = 1 << 53


@dataclass(frozen=True)
class VectorSearch:
    """Finds the `k` highest integer inner products of vectors whose components are quantized to `floor(scale * x)`.

    A shard or block holds at most about `task_values` components and a leaf `leaf_rows` vectors; both affect only
    performance.
    """

    k: int = 5
    scale: float = 256
    task_values: int = 1 << 22
    leaf_rows: int = 256

    def nearest(
        self, queries: DataFrame, candidates: DataFrame, skip_own_id: bool = True
    ) -> DataFrame:
        """Return `query_id`, 1-based `rank`, `vec_id` and `score` of each query's top k; ties go to the smaller id.

        Both inputs need `vec_id` and `embedding`; other columns are ignored. A row is dropped if its id or vector is
        null, or a scaled component is null or not finite. Shorter vectors are zero-padded. Duplicate candidate rows all
        count, whereas queries are deduplicated by id, keeping the lexicographically smallest vector.

        Scores are exact for components of any size. The search fails if a score in the result reaches ±(2^63 - 1).
        """
        with working_tables(queries.sparkSession) as materializer:
            query_df = materializer(
                self._quantised(queries)
                .groupBy("vec_id")
                .agg(F.min("vector").alias("vector")),
                "queries",
            )
            candidate_df = materializer(
                self._contenders(self._quantised(candidates)), "candidates"
            )
            num_blocks = self._parts(query_df, cores=1)
            cores = candidate_df.sparkSession.sparkContext.defaultParallelism
            num_shards = self._parts(candidate_df, cores)
            index_df = materializer(
                self._planted(
                    candidate_df.withColumn("shard", _hash_partition_id(num_shards))
                ),
                "trees",
            )
            wave_bounds = [0, min(cores, num_shards)]
            while wave_bounds[-1] < num_shards:
                wave_bounds.append(wave_bounds[-1] * _BATCH_GROWTH_FACTOR)

            result_dfs = [
                self._search(
                    query_df.where(_hash_partition_id(num_blocks) == block_id),
                    index_df,
                    wave_bounds,
                    skip_own_id,
                    _block_materializer(materializer, block_id),
                )
                for block_id in range(num_blocks)
            ]
            overflow_error = F.raise_error(
                F.format_string(
                    "The score of query %d does not fit a bigint", "query_id"
                )
            )
            score = F.when(F.abs("score") < _MAX_SCORE, F.col("score")).otherwise(
                overflow_error
            )
            return materialize(
                reduce(DataFrame.union, result_dfs).withColumn("score", score),
                "nearest",
            )

    def _quantised(self, rows: DataFrame) -> DataFrame:
        """Drop invalid rows and quantize embeddings. Components stay doubles, which hold any double's floor exactly."""
        scaled = F.transform(
            F.col("embedding").cast("array<double>"), lambda value: value * self.scale
        )
        is_finite = F.forall(scaled, lambda value: F.abs(value) < math.inf)
        vector = F.transform(
            scaled,
            lambda x: F.when(F.abs(x) < _MAX_EXACT_DOUBLE_INT, F.floor(x)).otherwise(x),
        )
        valid_df = rows.where(F.col("vec_id").isNotNull() & is_finite)
        return valid_df.select(F.col("vec_id").cast("bigint"), vector.alias("vector"))

    def _contenders(self, candidates: DataFrame) -> DataFrame:
        """Drop duplicate vectors that cannot make any query's top k. Both window limits are first applied map-side.

        Equal vectors tie, so only their `k` smallest ids can be returned, plus one if a query skips its own id. A
        duplicate row can be returned at most `k` times. Any group of duplicates therefore shrinks to a few rows.
        """
        duplicate_number = F.row_number().over(
            W.partitionBy("vector", "vec_id").orderBy("vec_id")
        )
        id_rank = F.dense_rank().over(W.partitionBy("vector").orderBy("vec_id"))
        capped_df = candidates.withColumn("place", duplicate_number).where(
            F.col("place") <= self.k
        )
        return (
            capped_df.withColumn("place", id_rank)
            .where(F.col("place") <= self.k + 1)
            .drop("place")
        )

    def _parts(self, rows: DataFrame, cores: int) -> int:
        """Return a partition count so that each fits in a task, with at least one per core unless they would be tiny."""
        num_values = rows.agg(coalesce_zero(F.sum(F.size("vector") + 1))).first()[0]
        return max(
            1,
            math.ceil(num_values / self.task_values),
            min(cores, num_values // _MIN_SHARD_VALUES),
        )

    def _planted(self, candidate_df: DataFrame) -> DataFrame:
        """Group the candidates by shard and sort each shard into KD-tree order."""
        prepare_arrow_udf(candidate_df.sparkSession, _HITS_SCHEMA)

        def sort_shard(shard: pa.Table) -> pa.Table:
            return shard.take(
                kd_tree_order(_to_padded_matrix(shard["vector"]), self.leaf_rows)
            )

        return candidate_df.groupBy("shard").applyInArrow(
            sort_shard, "vec_id bigint, vector array<double>, shard int"
        )

    def _search(
        self,
        block_df: DataFrame,
        index_df: DataFrame,
        wave_bounds: list[int],
        skip_own_id: bool,
        materializer: Materializer,
    ) -> DataFrame:
        """Return the ranked hits for a block of queries, searching one shard range of `wave_bounds` at a time."""
        sc = block_df.sparkSession.sparkContext
        queries = block_df.toArrow()
        # Nearby queries tend to visit the same nodes first, so group them to share tree traversals.
        queries = queries.take(
            kd_tree_order(_to_padded_matrix(queries["vector"]), self.leaf_rows)
        )
        rank = F.row_number().over(
            W.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        )
        top_k_df = None
        thresholds = np.full(queries.num_rows, _MIN_SCORE)
        for start, stop in pairwise(wave_bounds):
            if top_k_df is not None:
                kth_hits = top_k_df.where(F.col("rank") == self.k).toArrow()
                thresholds = (
                    kth_hits["score"]
                    .take(pc.index_in(queries["vec_id"], kth_hits["query_id"]))
                    .fill_null(_MIN_SCORE)
                )
            broadcast_queries = sc.broadcast(
                queries.append_column("floor", [np.asarray(thresholds)])
            )
            search_partition = partial(
                self._visit, asked=broadcast_queries, skip_own_id=skip_own_id
            )
            hits_df = index_df.where(
                F.col("shard").between(start, stop - 1)
            ).mapInArrow(search_partition, _HITS_SCHEMA)
            hits_df = (
                hits_df
                if top_k_df is None
                else hits_df.unionByName(top_k_df.drop("rank"))
            )
            ranked_df = hits_df.select(
                "query_id", rank.alias("rank"), "vec_id", "score"
            )
            top_k_df = materializer(
                ranked_df.where(F.col("rank") <= self.k), f"wave-{start}"
            )
            broadcast_queries.destroy()
        return top_k_df

    def _visit(
        self, batches: Iterator[pa.RecordBatch], asked: Broadcast, skip_own_id: bool
    ) -> Iterator[pa.RecordBatch]:
        """Yield the top-k hits of the broadcast queries in `asked` across the shards of one partition."""
        query_ids = asked.value["vec_id"].to_numpy()
        queries = _to_padded_matrix(asked.value["vector"])
        top_k = TopKScores(self.k, asked.value["floor"].to_numpy())
        for shard in _iter_shards(batches) if len(query_ids) else ():
            ids = shard["vec_id"].to_numpy()
            vectors = _to_padded_matrix(shard["vector"], queries.shape[1])
            tree = KDTree(vectors, self.leaf_rows)
            for query_group in KDTree(queries, self.leaf_rows).leaves():
                for active, rows in tree.promising_leaves(
                    queries, query_group, top_k.floors
                ):
                    scores = _exact_matmul(queries[active], vectors[rows].T)
                    if skip_own_id:
                        scores[query_ids[active, None] == ids[rows]] = _MIN_SCORE
                    top_k.offer(active, scores, ids[rows])
        is_hit = top_k.scores > _MIN_SCORE
        hits = [
            query_ids[np.nonzero(is_hit)[0]],
            top_k.ids[is_hit],
            top_k.scores[is_hit],
        ]
        yield pa.record_batch(hits, ["query_id", "vec_id", "score"])


def kd_tree_order(
    vectors: np.ndarray, leaf_rows: int, rows: np.ndarray | None = None
) -> np.ndarray:
    """Return the indices `rows` in KD-tree order, recursively splitting at the median of the widest dimension."""
    rows = np.arange(len(vectors)) if rows is None else rows
    if len(rows) <= leaf_rows:
        return rows
    middle = len(rows) // 2
    split_dim = np.argmax(np.ptp(vectors[rows], axis=0))
    halves = np.split(rows[np.argpartition(vectors[rows, split_dim], middle)], [middle])
    return np.concatenate([kd_tree_order(vectors, leaf_rows, half) for half in halves])


class KDTree:
    """A KD-tree node over some `rows` of a matrix, with their bounding box and two children unless it is a leaf.

    The matrix should be in `kd_tree_order`. Any other order is still correct, but gives looser bounding boxes.
    """

    def __init__(
        self, vectors: np.ndarray, leaf_rows: int, rows: np.ndarray | None = None
    ) -> None:
        self.rows = np.arange(len(vectors)) if rows is None else rows
        halves = (
            np.split(self.rows, [len(self.rows) // 2])
            if len(self.rows) > leaf_rows
            else []
        )
        self.halves = [KDTree(vectors, leaf_rows, half) for half in halves]
        points = [
            corner for child in self.halves for corner in (child.low, child.high)
        ] or vectors[self.rows]
        self.low = np.min(points, axis=0)
        self.high = np.max(points, axis=0)

    def leaves(self) -> list[np.ndarray]:
        """Return the row indices of each leaf."""
        return [rows for child in self.halves for rows in child.leaves()] or [self.rows]

    def promising_leaves(
        self, queries: np.ndarray, query_group: np.ndarray, thresholds: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each leaf, best-first, yield the queries of `query_group` that could reach their threshold, and its rows.

        The caller raises `thresholds` in place while iterating. A bound equal to the threshold is not pruned, since
        ties are broken by id.
        """
        heap, tiebreaker = [], count()

        def enqueue(node: KDTree, active: np.ndarray) -> None:
            by_sign = np.hstack(
                [np.maximum(queries[active], 0), np.minimum(queries[active], 0)]
            )
            bounds = _exact_matmul(by_sign, np.append(node.high, node.low))
            heapq.heappush(
                heap, (-bounds.max(), next(tiebreaker), node, active, bounds)
            )

        enqueue(self, query_group)
        while heap:
            _, _, node, active, bounds = heapq.heappop(heap)
            active = active[bounds >= thresholds[active]]
            if len(active) and not node.halves:
                yield active, node.rows
            elif len(active):
                for child in node.halves:
                    enqueue(child, active)


class TopKScores:
    """Tracks each query's top `k` `scores` and `ids`. `floors` holds the thresholds that new candidates must reach."""

    def __init__(self, k: int, thresholds: np.ndarray) -> None:
        self.floors = thresholds.copy()
        self.scores = np.full((len(thresholds), k), _MIN_SCORE)
        self.ids = np.zeros((len(thresholds), k), np.int64)

    def offer(
        self, query_indices: np.ndarray, scores: np.ndarray, ids: np.ndarray
    ) -> None:
        """Merge the candidates `ids` into the top k, given one row of `scores` for each of `query_indices`."""
        meets_threshold = scores.max(axis=1) >= self.floors[query_indices]
        query_indices = query_indices[meets_threshold]
        scores = scores[meets_threshold]
        ids = np.hstack([self.ids[query_indices], np.broadcast_to(ids, scores.shape)])
        scores = np.hstack(
            [
                self.scores[query_indices],
                np.where(
                    scores >= self.floors[query_indices, None], scores, _MIN_SCORE
                ),
            ]
        )
        top_k = np.lexsort((ids, ~scores))[:, : self.scores.shape[1]]
        self.scores[query_indices], self.ids[query_indices] = np.take_along_axis(
            scores, top_k, 1
        ), np.take_along_axis(ids, top_k, 1)
        self.floors[query_indices] = np.maximum(
            self.floors[query_indices], self.scores[query_indices, -1]
        )


def _iter_shards(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Yield one table for each run of consecutive rows with the same shard id."""

    def split_by_shard(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        boundaries = np.flatnonzero(
            np.diff(batch["shard"].to_numpy(), prepend=-1, append=-1)
        )
        return (batch[start:stop] for start, stop in pairwise(boundaries))

    for _, shard_batches in groupby(
        (run for batch in batches for run in split_by_shard(batch)),
        lambda run: run["shard"][0].as_py(),
    ):
        yield pa.Table.from_batches(shard_batches)


def _to_padded_matrix(vectors: pa.ChunkedArray, width: int | None = None) -> np.ndarray:
    """Stack vectors as rows, zero-padded or truncated to `width`, which defaults to the longest vector's length."""
    lengths = pc.list_value_length(vectors).to_numpy()
    max_length = int(lengths.max(initial=width or 1))
    matrix = np.zeros((len(lengths), max_length))
    matrix[np.arange(max_length) < lengths[:, None]] = pc.list_flatten(
        vectors
    ).to_numpy()
    return matrix[:, :width]


def _exact_matmul(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Multiply integer-valued matrices, in doubles when that is exact and in Python integers otherwise."""
    if (
        left.shape[1] * int(np.abs(left).max()) * int(np.abs(right).max())
        < _MAX_EXACT_DOUBLE_INT
    ):
        return (left @ right).astype(np.int64)
    to_int = np.frompyfunc(int, 1, 1)
    return np.clip(to_int(left) @ to_int(right), -_MAX_SCORE, _MAX_SCORE).astype(
        np.int64
    )


def _block_materializer(materializer: Materializer, block_id: int) -> Materializer:
    return lambda rows, name: materializer(rows, f"block-{block_id}-{name}")


def _hash_partition_id(num_partitions: int) -> Column:
    return F.pmod(F.xxhash64("vec_id", "vector"), F.lit(num_partitions)).cast("int")
