"""Distributed sum of fixed-size per-partition vectors, such as hash bucket counts or model weight updates."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tallyhouse.llm.ragged import RaggedArray
from tallyhouse.storage.scratch import eager_shuffle_cleanup
from tallyhouse.workers import ship_library

_BLOCK_SIZE = 1024
_SCHEMA = "block long, totals binary"


def _to_record_batch(block_ids: np.ndarray, blocks: np.ndarray) -> pa.RecordBatch:
    totals = RaggedArray(blocks.ravel(), np.arange(len(blocks) + 1) * _BLOCK_SIZE)
    return pa.record_batch({"block": block_ids, "totals": totals.to_binary()})


def _sum_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals: dict[int, np.ndarray] = {}
    for batch in batches:
        blocks = RaggedArray.of_binary(batch["totals"], np.float64)
        for row, block_id in enumerate(batch["block"].to_pylist()):
            totals[block_id] = totals.get(block_id, 0) + blocks[row]
    if totals:
        yield _to_record_batch(np.array(list(totals)), np.array(list(totals.values())))


def sum_over_partitions(
    df: DataFrame,
    sum_partition: Callable[[Iterator[pa.RecordBatch]], np.ndarray],
    size: int,
) -> np.ndarray:
    """Apply ``sum_partition`` to each partition's batches and sum the resulting vectors of length ``size``.

    The vectors are reduced block-wise on the executors, so the driver collects one vector regardless of the task count.
    """
    ship_library(df.sparkSession)

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        blocks = np.pad(
            sum_partition(batches).astype(np.float64), (0, -size % _BLOCK_SIZE)
        ).reshape(-1, _BLOCK_SIZE)
        nonzero_block_ids = np.flatnonzero(blocks.any(axis=1))
        yield _to_record_batch(nonzero_block_ids, blocks[nonzero_block_ids])

    total = np.zeros((-(-size // _BLOCK_SIZE), _BLOCK_SIZE))
    block_sums = (
        df.mapInArrow(compute_partial_sums, _SCHEMA)
        .repartition("block")
        .mapInArrow(_sum_blocks, _SCHEMA)
    )
    with eager_shuffle_cleanup(df.sparkSession):
        for block_id, block in block_sums.collect():
            total[block_id] = np.frombuffer(block, np.float64)
    return total.ravel()[:size]
