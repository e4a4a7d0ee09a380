"""Exact top-k inner product search using the threshold algorithm (Fagin, Lotem and Naor, 2001).

Each shard keeps one sorted list per dimension. A query scans the lists in lockstep, descending for positive components
and ascending for negative ones, and computes the full score of every row it visits. The values at the current depth give
an upper bound on the score of any unseen row, so the search stops as soon as that bound is below the k-th best score.
"""

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.vector_search import (
    BLOCK_ROWS,
    SHARD_ROWS,
    SearchResult,
    TopK,
    filter_finite_vectors,
    search_in_blocks,
)

_FIRST_STEP = 16
# Inner products of vectors below this squared norm cannot overflow int64.
_MAX_SQUARED_NORM = 9.2e18


def quantise(df: DataFrame, scale: int) -> DataFrame:
    """Quantise each embedding component ``x`` to ``floor(scale * x)``.

    Drops rows with a null id, a null or non-finite vector, or a vector large enough for its scores to overflow.
    """
    scaled = F.transform("embedding", lambda x: x.cast("double") * scale)
    is_in_range = (
        F.aggregate(scaled, F.lit(0.0), lambda acc, x: acc + x * x) < _MAX_SQUARED_NORM
    )
    return (
        filter_finite_vectors(df)
        .filter(is_in_range)
        .withColumn("embedding", F.transform(scaled, lambda x: F.floor(x)))
    )


def threshold_search(
    vectors: np.ndarray, queries: np.ndarray, own_rows: np.ndarray, k: int
) -> Iterator[SearchResult]:
    """Build and search one shard's sorted lists, doubling the scan depth between threshold checks."""
    num_vectors = len(vectors)
    ascending = np.argsort(vectors.T, axis=1).astype(np.int32)
    # For dimension d, list 2d is in ascending order and list 2d + 1 is in descending order.
    sorted_lists = np.stack([ascending, ascending[:, ::-1]], axis=1).reshape(
        -1, num_vectors
    )
    for query, own_row in zip(queries, own_rows, strict=True):
        top_k = TopK(vectors, query, own_row, k)
        nonzero_dims = np.flatnonzero(query)
        if not len(nonzero_dims):
            top_k.offer(np.arange(min(num_vectors, k + 1)))
        list_ids = 2 * nonzero_dims + (query[nonzero_dims] > 0)
        weights = query[nonzero_dims].astype(object)
        depth = 0
        while len(nonzero_dims) and top_k.rows_left:
            candidates = sorted_lists[list_ids, depth : max(_FIRST_STEP, 2 * depth)]
            depth += candidates.shape[1]
            top_k.offer(candidates.ravel())
            # An unseen row equal to the k-th score could still win the tie-break, so the bound must be strictly lower.
            if top_k.is_full and vectors[candidates[:, -1], nonzero_dims].astype(
                object
            ) @ weights < int(top_k.scores[-1]):
                break
        yield top_k.rows, top_k.scores


def exact_top_k(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    scale: int = 256,
    shard_rows: int = SHARD_ROWS,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return each query's top ``k`` inner products after :func:`quantise` as ``(query_id, rank, vec_id, score)``.

    Both inputs need ``vec_id`` and ``embedding``. Scores are integers, and ties go to the smaller id. Self-matches are
    excluded, and all candidates are returned if there are fewer than ``k``. Zero vectors are included and score 0. Rows
    with a null id, a null vector, or a null or non-finite component are dropped. Duplicate rows count once.
    """
    vectors = quantise(vectors, scale)
    queries = quantise(queries, scale)
    return search_in_blocks(
        vectors, queries, k, threshold_search, "long", shard_rows, block_rows
    )
