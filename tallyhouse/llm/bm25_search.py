"""Exact top-k BM25 neighbour search over a corpus with a sharded index.

Queries are balanced across memory-bounded tasks, and every shard's index is streamed to each task. A block of shards
is pruned only when a score upper bound shows that none of its documents can enter a query's top k. The cost is at
least quadratic in the corpus size.
"""

from __future__ import annotations

import pickle
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import cached_property
from itertools import chain, pairwise
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.bm25 import Bm25Index
from tallyhouse.llm.ragged import RaggedArray, concat_ranges
from tallyhouse.llm.shard_layout import BUNDLE_SHARDS
from tallyhouse.llm.subwords import load_subwords
from tallyhouse.session import default_setting
from tallyhouse.storage.scratch import spooled

_TASK_BYTES = 64 << 20
# A task with less query data than this would spend most of its time reading the index.
_MIN_TASK_BYTES = 4 << 20
# Task memory for one top-k entry, and an estimate for the query terms of a whole shard.
_BYTES_PER_RESULT = 12
_SHARD_TERM_BYTES = 1 << 20
# A shard of short texts has more queries than fit in one task's memory budget.
_QUERIES_PER_CHUNK = 1024
# Keep result batches small, because the receiving process holds several copies of each.
_TRANSFER_BATCH_BYTES = 2 << 20
_POSTINGS_PER_BLOCK = 700_000
_SCORES_PER_BATCH = 1 << 19
# Posting lists are padded into strips of this size, which are far cheaper to fetch than individual postings.
_STRIP_SIZE = 8
# A term that occurs in more than this fraction of candidates may be cheaper to score with a dense matrix product.
_DENSE_TERM_THRESHOLD = 1 / 12
# Costs of accumulating one posting and fetching one matrix weight, relative to one multiply-add in that product.
_POSTING_COST = 50
_FETCH_COST = 8


class CorpusSearch:
    """Searches rows of ``shard`` and pickled ``index``. ``numbers`` maps each shard to its global document ids."""

    def __init__(self, shards_df: DataFrame, numbers: dict[int, np.ndarray]):
        self._spark = shards_df.sparkSession
        self._shards = shards_df
        self._numbers = numbers

    def neighbours(
        self, is_query: np.ndarray, is_candidate: np.ndarray, top_k: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield query document ids and their ``top_k`` candidates, one shard or chunk of a shard at a time.

        Ties are broken by lowest document id. Results are spooled to shared storage until they are consumed.
        """
        tasks = _assign_query_tasks(
            self._numbers, is_query, top_k, self._spark.sparkContext.defaultParallelism
        )
        if not tasks:
            return
        broadcast_state = self._spark.sparkContext.broadcast(
            (self._numbers, is_query, is_candidate, tasks)
        )

        def build_query_chunks(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            numbers, is_query, _, tasks = broadcast_state.value
            for row in (
                row
                for batch in batches
                for row in batch.to_pylist()
                if row["shard"] in tasks
            ):
                index = pickle.loads(row["index"])
                doc_ids = numbers[row["shard"]]
                chunk_ids = (np.cumsum(is_query[doc_ids]) - 1) // _QUERIES_PER_CHUNK
                for chunk_id, task in enumerate(tasks[row["shard"]]):
                    queries = _QueryChunk(
                        index,
                        doc_ids,
                        is_query[doc_ids] & (chunk_ids == chunk_id),
                        top_k,
                    )
                    yield pa.record_batch(
                        {"task": [task], "asking": [pickle.dumps(queries)]}
                    )

        def search_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            # Workers are reused, and would otherwise keep an earlier stage's tokeniser in memory.
            load_subwords.cache_clear()
            pa.default_memory_pool().release_unused()
            numbers, _, is_candidate, _ = broadcast_state.value
            query_chunks: list[_QueryChunk] = []

            def iter_shards() -> Iterator[dict]:
                """Yield the shards to search, buffering the first until all of the task's queries are loaded."""
                pending = []
                for row in (row for batch in batches for row in batch.to_pylist()):
                    pending += filter(None, [row["searched"]])
                    if row["asking"] is None:
                        yield from pending
                        pending = []
                    else:
                        query_chunks.append(pickle.loads(row["asking"]))
                yield from pending

            for first_shard in (shards := iter_shards()):
                _CandidateBlock(
                    chain([first_shard], shards), numbers, is_candidate
                ).offer_to(query_chunks)
            for chunk_batch in _batch_query_chunks(query_chunks, top_k):
                top_ids = [
                    queries.lists().astype("<i4").tobytes() for queries in chunk_batch
                ]
                yield pa.record_batch(
                    {
                        "numbers": [[queries.numbers for queries in chunk_batch]],
                        "best": [top_ids],
                    }
                )

        queries_df = self._shards.mapInArrow(
            build_query_chunks, "task long, asking binary"
        )
        joined_df = self._past(
            queries_df.repartitionById(
                max(map(max, tasks.values())) + 1, F.col("task").cast("int")
            )
        )
        # Each row is a whole shard, so the default batch sizes would use far too much memory.
        with (
            default_setting(
                self._spark, "spark.sql.parquet.columnarReaderBatchSize", "1"
            ),
            default_setting(
                self._spark, "spark.sql.execution.arrow.maxBytesPerBatch", "1m"
            ),
            # A split is fetched whole, so write one result batch per file and read one file per split.
            default_setting(self._spark, "spark.sql.files.maxRecordsPerFile", "1"),
            spooled(
                joined_df.mapInArrow(
                    search_partition, "numbers array<array<long>>, best array<binary>"
                )
            ) as results_df,
            default_setting(self._spark, "spark.sql.files.openCostInBytes", "1g"),
        ):
            for result_batch in results_df.toLocalIterator(prefetchPartitions=True):
                for query_ids, top_ids in zip(*result_batch, strict=True):
                    yield np.array(query_ids), np.frombuffer(top_ids, "<i4").reshape(
                        -1, top_k
                    )
        broadcast_state.destroy()

    def _long_first(self) -> DataFrame:
        """Return all shards, starting with the quarter of the bundles that have the longest texts.

        Long texts score highest, so they raise the top-k thresholds early and fewer later candidates qualify.
        """
        doc_counts = Counter()
        for shard, doc_ids in self._numbers.items():
            doc_counts[shard // BUNDLE_SHARDS] += len(doc_ids)
        long_bundles = set(
            sorted(doc_counts, key=doc_counts.get)[: len(doc_counts) // 4]
        )
        is_long = F.col("shard").isin(
            [shard for shard in self._numbers if shard // BUNDLE_SHARDS in long_bundles]
        )
        return self._shards.filter(is_long).union(self._shards.filter(~is_long))

    def _past(self, queries_df: DataFrame) -> DataFrame:
        """Cross join so that each partition gets its own ``asking`` rows, followed by every shard as ``searched``."""
        shard = F.struct("shard", "index")
        row_id = F.monotonically_increasing_id()
        stream_df = (
            self._long_first()
            .coalesce(1)
            .select(shard.alias("searched"), (row_id == 0).alias("starts_stream"))
        )
        task_queries_df = queries_df.select(
            "asking", (row_id % (1 << 33) == 0).alias("starts_task")
        )
        # A task joins the first streamed shard to all of its query rows before advancing, so its queries arrive first.
        joined_df = stream_df.crossJoin(
            task_queries_df.hint("shuffle_replicate_nl")
        ).filter("starts_stream OR starts_task")
        return joined_df.selectExpr(
            "if(starts_stream, asking, NULL) AS asking",
            "if(starts_task, searched, NULL) AS searched",
        )


def _assign_query_tasks(
    numbers: dict[int, np.ndarray], is_query: np.ndarray, top_k: int, num_cores: int
) -> dict[int, list[int]]:
    """Map each shard that has queries to the task ids of its query chunks.

    Every task reads the whole index, so use the fewest tasks that load the cores evenly within the memory budget.
    """
    shards, sizes, tasks = [], [], {}
    for shard, doc_ids in numbers.items():
        for remaining in range(
            np.count_nonzero(is_query[doc_ids]), 0, -_QUERIES_PER_CHUNK
        ):
            shards.append(shard)
            sizes.append(
                min(remaining, _QUERIES_PER_CHUNK)
                * (_BYTES_PER_RESULT * top_k + _SHARD_TERM_BYTES / len(doc_ids))
            )
    total_bytes = sum(sizes)
    num_tasks = min(
        ceil(total_bytes / (_TASK_BYTES * num_cores)) * num_cores,
        ceil(total_bytes / _MIN_TASK_BYTES),
    )
    loads = np.zeros(num_tasks)
    for size, shard in sorted(zip(sizes, shards, strict=True), reverse=True):
        task = int(loads.argmin())
        tasks.setdefault(shard, []).append(task)
        loads[task] += size
    return tasks


def _batch_query_chunks(
    query_chunks: Iterable[_QueryChunk], top_k: int
) -> Iterator[list[_QueryChunk]]:
    """Group consecutive query chunks into batches whose results are small enough to transfer together."""
    batch, remaining_bytes = [], _TRANSFER_BATCH_BYTES
    for queries in query_chunks:
        size = 4 * top_k * len(queries.numbers) + queries.numbers.nbytes
        if batch and size > remaining_bytes:
            yield batch
            batch, remaining_bytes = [], _TRANSFER_BATCH_BYTES
        batch.append(queries)
        remaining_bytes -= size
    if batch:
        yield batch


class _QueryChunk:
    """A chunk of query documents from one shard, each with its running, unsorted top-k candidates."""

    def __init__(
        self, index: Bm25Index, numbers: np.ndarray, is_query: np.ndarray, top_k: int
    ):
        self.numbers = numbers[is_query]
        self._depth = top_k
        self.terms, self.places = index.queries(is_query)
        self.askers = np.bincount(self.places.values).astype(
            np.min_scalar_type(len(self.numbers))
        )
        # Minimum score a candidate needs to enter each query's top k.
        self.least = np.full(len(self.numbers), -float(top_k))

    @cached_property
    def _kept(self) -> tuple[np.ndarray, np.ndarray]:
        """Top-k candidate ids and scores. Empty slots have distinct negative scores, so rank last and never tie."""
        scores = np.tile(-1.0 - np.arange(self._depth), (len(self.numbers), 1))
        return np.full(scores.shape, -1, np.int32), scores

    def keep_best(
        self, query_idx: np.ndarray, candidates: np.ndarray, new_scores: np.ndarray
    ) -> None:
        """Merge newly scored candidates into each query's top k, evicting the lowest-ranked entries."""
        is_competitive = new_scores >= self.least[query_idx, None]
        if len(candidates) > self._depth and np.count_nonzero(
            is_competitive
        ) > self._depth * len(query_idx):
            is_competitive &= _top_k_mask(new_scores, self._depth)
        needs_update = is_competitive.any(axis=1)
        if not needs_update.any():
            return
        query_idx, flat_idx = query_idx[needs_update], np.flatnonzero(is_competitive)
        top_ids, scores = (array[query_idx] for array in self._kept)
        counts = np.diff(
            np.searchsorted(flat_idx, np.arange(len(new_scores) + 1) * len(candidates))
        )
        columns = flat_idx - np.repeat(
            np.arange(len(new_scores)) * len(candidates), counts
        )
        new_scores = new_scores.take(flat_idx)
        candidates = candidates.take(columns)
        counts = counts[needs_update]
        rows = np.repeat(np.arange(len(query_idx)), counts)
        # Duplicates would slow down partition(), so the padding continues the empty slots' descending scores.
        padding = -1.0 - self._depth - np.arange(counts.max())
        merged = np.empty((len(scores), self._depth + len(padding)))
        merged[:, : self._depth], merged[:, self._depth :] = scores, padding
        merged.ravel()[
            concat_ranges(
                np.arange(self._depth, merged.size + 1, merged.shape[1]), counts
            )
        ] = new_scores
        merged.partition(-self._depth, axis=1)
        thresholds = merged[:, -self._depth]
        is_evicted = scores < thresholds[:, None]
        is_admitted = new_scores >= thresholds[rows]
        surplus = np.bincount(
            rows[is_admitted], minlength=len(scores)
        ) - np.count_nonzero(is_evicted, axis=1)
        ends = np.cumsum(counts)
        for row in np.flatnonzero(surplus):
            old_ties = np.flatnonzero(scores[row] == thresholds[row])
            start = ends[row] - counts[row]
            new_ties = start + np.flatnonzero(
                new_scores[start : ends[row]] == thresholds[row]
            )
            cutoff_id = np.sort(
                np.concatenate([top_ids[row, old_ties], candidates[new_ties]])
            )[-surplus[row]]
            is_evicted[row, old_ties], is_admitted[new_ties] = (
                top_ids[row, old_ties] >= cutoff_id,
                candidates[new_ties] < cutoff_id,
            )
        free_slots = np.flatnonzero(is_evicted)
        top_ids.ravel()[free_slots], scores.ravel()[free_slots] = (
            candidates[is_admitted],
            new_scores[is_admitted],
        )
        self._kept[0][query_idx], self._kept[1][query_idx], self.least[query_idx] = (
            top_ids,
            scores,
            thresholds,
        )

    def lists(self) -> np.ndarray:
        """Return each query's top-k candidate ids, sorted by descending score and then by id."""
        order = np.argsort(-self._kept[1])
        top_ids, scores = (np.take_along_axis(array, order, 1) for array in self._kept)
        ranks = np.cumsum(np.diff(scores, prepend=np.inf) < 0, axis=1)
        return np.sort(ranks << 32 | top_ids.view(np.uint32)).astype(np.int32)


def _top_k_mask(scores: np.ndarray, k: int) -> np.ndarray:
    """Return a mask of the ``k`` highest scores in each row, breaking ties by lowest column index."""
    thresholds = np.sort(scores, axis=1)[:, -k, None]
    is_above = scores > thresholds
    is_tied = scores == thresholds
    remaining_slots = k - np.count_nonzero(is_above, axis=1, keepdims=True)
    return is_above | is_tied & (
        np.cumsum(is_tied, axis=1, dtype=np.int32) <= remaining_slots
    )


class _CandidateBlock:
    """Candidates from a few shards, sorted by id, with postings for all terms and a dense matrix for frequent ones.

    Consumes ``shards`` until the block is full, or until a bundle ends and the block has reached a minimum size.
    """

    def __init__(
        self,
        shards: Iterable[dict],
        numbers: dict[int, np.ndarray],
        is_candidate: np.ndarray,
    ):
        parts, self._numbers = [], np.empty(0, np.int64)
        for shard in shards:
            doc_ids = numbers[shard["shard"]]
            terms, doc_idx, weights = pickle.loads(shard["index"]).entries(
                is_candidate[doc_ids]
            )
            columns = np.cumsum(is_candidate[doc_ids], dtype=np.int32) + (
                len(self._numbers) - 1
            )
            parts.append((terms, columns.take(doc_idx), weights))
            self._numbers = np.append(self._numbers, doc_ids[is_candidate[doc_ids]])
            target_size = (
                _POSTINGS_PER_BLOCK
                if (shard["shard"] + 1) % BUNDLE_SHARDS
                else _POSTINGS_PER_BLOCK // BUNDLE_SHARDS
            )
            if sum(len(part[0]) for part in parts) + len(self._numbers) >= target_size:
                break
        terms, doc_idx, weights = map(np.concatenate, zip(*parts, strict=True))
        parts.clear()
        term_order = np.argsort(terms, kind="stable")
        # Append a sentinel term that sorts last and has no postings, to represent terms missing from this block.
        terms = np.append(terms[term_order], ~np.uint64(0))
        self._numbers, columns = np.unique(self._numbers, return_inverse=True)
        doc_idx = columns.astype(np.min_scalar_type(len(columns))).take(doc_idx)[
            term_order
        ]
        weights = weights[term_order]
        starts = np.flatnonzero(np.append(True, terms[1:] != terms[:-1]))
        self._terms = terms[starts]
        lengths = np.diff(starts, append=len(doc_idx))
        del terms, term_order
        self._ceilings = np.append(np.maximum.reduceat(weights, starts[:-1]), 0)
        self._highest_score = np.bincount(doc_idx, weights).max(initial=0)
        is_dense = lengths > max(8, _DENSE_TERM_THRESHOLD * len(self._numbers))
        # Row 0 stays all zeros, as a placeholder for terms that are stored only as postings.
        self._dense = np.zeros((is_dense.sum() + 1, len(self._numbers)))
        for row, start, length in zip(
            self._dense[1:], starts[is_dense], lengths[is_dense], strict=True
        ):
            row[doc_idx[start : start + length]] = weights[start : start + length]
        strip_counts = -(-lengths // _STRIP_SIZE)
        strip_starts = np.cumsum(strip_counts) - strip_counts
        self._places = np.stack(
            [np.cumsum(is_dense) * is_dense, strip_starts, strip_counts],
            axis=1,
            dtype=np.int32,
        )
        self._holders, self._weights = (
            np.zeros((strip_counts.sum(), _STRIP_SIZE), array.dtype)
            for array in (doc_idx, weights)
        )
        flat_idx = concat_ranges(strip_starts * _STRIP_SIZE, lengths)
        self._holders.ravel()[flat_idx], self._weights.ravel()[flat_idx] = (
            doc_idx,
            weights,
        )

    def offer_to(self, query_chunks: Iterable[_QueryChunk]) -> None:
        """Score the block against batches of queries and update their top k, pruning queries by score upper bound."""
        if not len(self._numbers):
            return
        for queries in query_chunks:
            if self._highest_score < queries.least.min(initial=np.inf):
                continue
            term_idx = np.searchsorted(self._terms, queries.terms)
            term_idx[self._terms[term_idx] != queries.terms] = len(self._terms) - 1
            active_idx = np.flatnonzero(
                self._bounds(term_idx, queries.places) >= queries.least
            )
            if not len(active_idx):
                continue
            locations, dense = self._cheapest(
                term_idx, queries.askers, len(queries.numbers), len(active_idx)
            )
            batch_size = max(1, _SCORES_PER_BATCH // max(dense.shape))
            for query_idx in np.array_split(
                active_idx, -(-len(active_idx) // batch_size)
            ):
                query_terms = queries.places.take(query_idx)
                queries.keep_best(
                    query_idx,
                    self._numbers,
                    self._scores(
                        locations.take(query_terms.values, 0),
                        query_terms.offsets,
                        dense,
                    ),
                )

    def _bounds(self, term_idx: np.ndarray, query_terms: RaggedArray) -> np.ndarray:
        """Return a score upper bound for each query, based on the sum of its terms' maximum weights in this block."""
        bounds = np.zeros(len(query_terms))
        has_terms = query_terms.lengths > 0
        max_weights = self._ceilings.take(term_idx).take(query_terms.values)
        bounds[has_terms] = np.add.reduceat(
            max_weights, query_terms.offsets[:-1][has_terms]
        )
        return np.minimum(bounds, self._highest_score)

    def _cheapest(
        self,
        term_idx: np.ndarray,
        query_freqs: np.ndarray,
        num_queries: int,
        num_active: int,
    ) -> tuple[np.ndarray, ...]:
        """Choose sparse or dense scoring per term by estimated cost. Return the term locations and the dense matrix."""
        locations = self._places.take(term_idx, axis=0)
        frequent_idx = np.flatnonzero(locations[:, 0])
        sparse_cost = (
            query_freqs[frequent_idx]
            / num_queries
            * num_active
            * locations[frequent_idx, 2]
            * _STRIP_SIZE
            * _POSTING_COST
        )
        dense_idx = frequent_idx[
            sparse_cost > (num_active + _FETCH_COST) * len(self._numbers)
        ]
        dense = self._dense.take(np.append(0, locations[dense_idx, 0]), axis=0)
        locations[frequent_idx, 0] = 0
        locations[dense_idx, 0], locations[dense_idx, 2] = np.arange(1, len(dense)), 0
        return locations, dense

    def _scores(
        self, locations: np.ndarray, offsets: np.ndarray, dense: np.ndarray
    ) -> np.ndarray:
        """Return the query-by-candidate score matrix. ``offsets`` delimits each query's term rows in ``locations``."""
        (dense_rows, strip_starts, strip_counts), indicators = locations.T, np.zeros(
            (len(offsets) - 1, len(dense))
        )
        indicators.ravel()[
            np.repeat(np.arange(0, indicators.size, len(dense)), np.diff(offsets))
            + dense_rows
        ] = 1
        scores = indicators @ dense
        query_strips = RaggedArray.of_lengths(
            concat_ranges(strip_starts, strip_counts), strip_counts
        ).joined(offsets)
        for row, (start, stop) in zip(
            scores, pairwise(query_strips.offsets.tolist()), strict=True
        ):
            strip_idx = query_strips.values[start:stop]
            row += np.bincount(
                self._holders.take(strip_idx, 0).ravel(),
                self._weights.take(strip_idx, 0).ravel(),
                len(row),
            )
        return scores
