"""Distributed top-k inner product search over bounded-size vector shards and query blocks."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.workers import ship_library

SHARD_ROWS = 32768
BLOCK_ROWS = 32768
_MIN_BLOCK_ROWS = 256

SearchResult = tuple[np.ndarray, np.ndarray]
# Maps (shard vectors, queries, each query's own row index or -1, k) to the top-k row indices and scores per query.
ShardSearch = Callable[
    [np.ndarray, np.ndarray, np.ndarray, int], Iterable[SearchResult]
]


def filter_finite_vectors(df: DataFrame) -> DataFrame:
    """Select ``vec_id`` and ``embedding`` from rows with a non-null id and only finite vector components."""
    is_finite = F.forall(
        "embedding", lambda x: (F.abs(x.cast("double")) < float("inf")).eqNullSafe(True)
    )
    return df.select(F.col("vec_id").cast("long"), "embedding").filter(
        F.col("vec_id").isNotNull() & is_finite
    )


class TopK:
    """Running top-k for one query on one shard. Each row is scored at most once, and ties go to the lower row index."""

    def __init__(self, vectors: np.ndarray, query: np.ndarray, own_row: int, k: int):
        self._vectors = vectors
        self._query = query
        self._k = k
        self._unseen = np.ones(len(vectors), bool)
        if own_row >= 0:
            self._unseen[own_row] = False
        self.rows_left = len(vectors) - (own_row >= 0)
        self.rows = np.empty(0, np.intp)
        self.scores = np.empty(0, vectors.dtype)

    @property
    def is_full(self) -> bool:
        return len(self.rows) == self._k

    def offer(self, candidates: np.ndarray) -> None:
        """Compute exact scores for unseen candidates and merge them into the top k."""
        is_candidate = np.zeros(len(self._vectors), bool)
        is_candidate[candidates] = True
        new_rows = np.flatnonzero(is_candidate & self._unseen)
        self._unseen[new_rows] = False
        self.rows_left -= len(new_rows)
        # Unlike matmul, einsum sums every row in the same order, so identical vectors get identical scores.
        scores = np.concatenate(
            [
                self.scores,
                np.einsum("ij,j->i", self._vectors.take(new_rows, axis=0), self._query),
            ]
        )
        rows = np.concatenate([self.rows, new_rows])
        if len(rows) > self._k:
            meets_cutoff = scores >= np.partition(scores, -self._k)[-self._k]
            rows = rows[meets_cutoff]
            scores = scores[meets_cutoff]
        top_indices = np.lexsort((rows, -scores))[: self._k]
        self.rows, self.scores = rows[top_indices], scores[top_indices]


def search_in_blocks(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    search_fn: ShardSearch,
    score_type: str = "double",
    shard_rows: int = SHARD_ROWS,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Run ``search_fn`` for every query block on every shard, and merge into ``(query_id, rank, vec_id, score)``.

    Shards and blocks are hash-partitioned by id, so frequent vectors cause no skew. Each shard is replicated and indexed
    once per block, so blocks are made smaller than ``block_rows`` only when cores would otherwise be idle.

    Self-matches are excluded, and queries match only vectors of the same dimension. Rows are deduplicated by id,
    keeping the lexicographically smallest vector.
    """
    ship_library(vectors.sparkSession)
    dtype = np.int64 if score_type == "long" else np.float64
    num_shards = max(1, ceil(vectors.count() / shard_rows))
    num_queries = queries.count()
    cores_per_shard = vectors.sparkSession.sparkContext.defaultParallelism // num_shards
    num_blocks = max(
        1,
        ceil(num_queries / block_rows),
        min(cores_per_shard, num_queries // _MIN_BLOCK_ROWS),
    )

    def group_vectors(df: DataFrame, shard: Column, block: Column) -> DataFrame:
        deduplicated = df.groupBy("vec_id").agg(F.min("embedding").alias("embedding"))
        keyed = deduplicated.select(
            "*",
            F.size("embedding").alias("length"),
            shard.alias("shard"),
            block.alias("block"),
        )
        return keyed.groupBy("length", "shard", "block")

    def search_cogroup(shard: pa.Table, block: pa.Table) -> pa.Table:
        query_ids = [np.empty(0, np.int64)]
        vec_ids = [np.empty(0, np.int64)]
        scores = [np.empty(0, dtype)]
        if len(shard) and len(block):
            (shard_vec_ids, matrix), (block_query_ids, query_matrix) = _as_matrix(
                shard, dtype
            ), _as_matrix(block, dtype)
            own_rows = np.where(
                np.isin(block_query_ids, shard_vec_ids),
                np.searchsorted(shard_vec_ids, block_query_ids),
                -1,
            )
            for query_id, (rows, top_scores) in zip(
                block_query_ids,
                search_fn(matrix, query_matrix, own_rows, k),
                strict=True,
            ):
                query_ids.append(np.full(len(rows), query_id))
                vec_ids.append(shard_vec_ids[rows])
                scores.append(top_scores)
        return pa.table(
            list(map(np.concatenate, (query_ids, vec_ids, scores))),
            ["query_id", "vec_id", "score"],
        )

    left = group_vectors(
        vectors,
        F.pmod(F.hash("vec_id"), num_shards),
        F.explode(F.sequence(F.lit(0), F.lit(num_blocks - 1))),
    )
    right = group_vectors(
        queries,
        F.explode(F.sequence(F.lit(0), F.lit(num_shards - 1))),
        F.pmod(F.hash("vec_id"), num_blocks),
    )
    candidates = left.cogroup(right).applyInArrow(
        search_cogroup, f"query_id long, vec_id long, score {score_type}"
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return candidates.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )


def _as_matrix(table: pa.Table, dtype: type) -> tuple[np.ndarray, np.ndarray]:
    table = table.sort_by("vec_id")
    components = table["embedding"].combine_chunks().flatten().to_numpy()
    return table["vec_id"].to_numpy(), components.astype(dtype).reshape(
        len(table), len(components) // len(table)
    )


def scan_shard(
    vectors: np.ndarray, queries: np.ndarray, own_rows: np.ndarray, k: int
) -> Iterator[SearchResult]:
    """Search a shard by brute force, as a baseline for other :data:`ShardSearch` implementations."""
    for query, own_row in zip(queries, own_rows, strict=True):
        top_k = TopK(vectors, query, own_row, k)
        top_k.offer(np.arange(len(vectors)))
        yield top_k.rows, top_k.scores


def recall(retrieved: DataFrame, ground_truth: DataFrame) -> float:
    """Return the fraction of ground-truth neighbours that were retrieved, or 1 if ``ground_truth`` is empty."""
    hits = ground_truth.join(
        retrieved.select("query_id", "vec_id", F.lit(1).alias("hit")),
        ["query_id", "vec_id"],
        "left",
    )
    return hits.agg(F.coalesce(F.avg(F.zeroifnull("hit")), F.lit(1.0))).first()[0]
