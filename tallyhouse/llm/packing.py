"""Pack related documents into the same training sequence using lexical retrieval (Staniszewski et al., 2023).

One pass computes the corpus BM25 statistics. Documents are then shuffled once into size-bounded shards, which are
tokenised and indexed. Each window is filled with a seed document's top-ranked unused neighbours from the whole corpus.
The document that overflows is split, and its remainder seeds the next window. Neighbours are ranked on the executors.
Each selection depends on all earlier ones, so selection runs on the driver, using only each document's index, token
count and neighbour list.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from tempfile import TemporaryFile
from typing import BinaryIO

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.bm25 import FREQUENCY_BITS, Bm25Index, Postings, Bm25Weighting
from tallyhouse.llm.bm25_search import CorpusSearch
from tallyhouse.llm.ragged import (
    RaggedArray,
    iter_batch_chunks,
    iter_column_chunks,
    concat_ranges,
)
from tallyhouse.llm.shard_layout import (
    BUNDLE_SHARDS,
    NUM_TEXT_CLASSES,
    ShardLayout,
    classify_texts,
    compute_text_sizes,
)
from tallyhouse.llm.subwords import load_subwords
from tallyhouse.llm.sums import sum_over_partitions
from tallyhouse.llm.tables import text_hash, sanitized_text
from tallyhouse.llm.terms import Words
from tallyhouse.session import create_small_df
from tallyhouse.storage.scratch import persist_to_scratch
from tallyhouse.workers import ship_library

_SEQUENCE_BITS = 32
_NEIGHBOUR_LISTS_PER_BATCH = 128

_SHARDED_DOCS_SCHEMA = "doc_id long, text string, shard long"
_SHARDS_SCHEMA = "shard long, index binary, doc_ids array<long>, hashes array<long>, lengths array<long>, ids binary"
_PIECES_SCHEMA = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"


@dataclass(frozen=True)
class PackingConfig:
    """End-of-document token (``end_id``), maximum sequence length (``window``) and target shard size (``shard_bytes``)."""

    end_id: int
    window: int = 2048
    shard_bytes: int = 2 << 20


def pack_documents(
    docs: DataFrame, vocabulary: str, config: PackingConfig
) -> DataFrame:
    """Pack documents into sequences and return one row per document piece.

    Each row gives the piece's ``start`` in its document and its ``offset`` in sequence ``sequence_id``. ``ids`` holds
    the piece's ``length`` token ids as little-endian 32-bit integers, and ``doc_tokens`` is the document's token count.
    Every token belongs to exactly one piece, and every sequence but the last is full. The upper 32 bits of
    ``sequence_id`` identify a run of about ``shard_bytes`` of token ids; nothing else depends on the shard size.

    Null text is treated as empty and yields only the end token. Long texts span as many windows as needed. Ties between
    neighbours are broken by document id, nulls last. Rows with the same id and text are deduplicated.
    """
    ship_library(docs.sparkSession)
    docs = docs.select(F.col("doc_id").cast("long"), sanitized_text().alias("text"))
    weighting, layout = _compute_corpus_statistics(docs, config.shard_bytes)
    if not layout.bundles:
        return create_small_df(docs.sparkSession, [], _PIECES_SCHEMA)
    shards = persist_to_scratch(
        _build_indexed_shards(docs, layout, weighting, vocabulary, config)
    )
    indices_by_shard, lengths = _number_documents(shards)
    order = compute_retrieval_order(
        CorpusSearch(shards.select("shard", "index"), indices_by_shard).neighbours,
        lengths,
        config.window,
    )
    positions = np.empty_like(lengths)
    positions[order] = np.cumsum(lengths[order]) - lengths[order]
    positions_bc = docs.sparkSession.sparkContext.broadcast(
        {shard: positions[indices] for shard, indices in indices_by_shard.items()}
    )

    def split_into_pieces(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            token_ids = RaggedArray.of_lengths(
                np.frombuffer(row["ids"], "<u4"), np.array(row["lengths"])
            )
            yield _split_at_window_boundaries(
                pa.array(row["doc_ids"], pa.int64()),
                token_ids,
                positions_bc.value[row["shard"]],
                config,
            )

    return shards.drop("index", "hashes").mapInArrow(split_into_pieces, _PIECES_SCHEMA)


def compute_retrieval_order(
    search: Callable[
        [np.ndarray, np.ndarray, int], Iterable[tuple[np.ndarray, np.ndarray]]
    ],
    lengths: np.ndarray,
    window: int,
    depth: int = 512,
) -> np.ndarray:
    """Return the order in which to pack documents into windows, given their token counts.

    Neighbours are fetched ``depth`` at a time, which does not affect the result. When a seed's list is exhausted, the
    unused documents are searched again to refill it and all other lists that are running low. The lists are stored in
    a temporary file.
    """
    is_unused = np.ones(len(lengths), bool)
    order = np.empty(len(lengths), np.int64)
    num_placed = 0
    position = 0
    with TemporaryFile() as file:
        neighbour_lists = _NeighbourLists(file, len(lengths), depth)
        while num_placed < len(lengths):
            remaining_tokens = -position % window
            if not remaining_tokens:
                seed = int(is_unused.argmax())
                selected = np.array([seed])
            else:
                [neighbours] = neighbour_lists.read(seed, 1)
                if not is_unused[neighbours].any():
                    needs_refill = is_unused & neighbour_lists.run_low(is_unused)
                    needs_refill[seed] = True
                    for query_indices, results in search(
                        needs_refill, is_unused, min(depth, len(lengths) - num_placed)
                    ):
                        neighbour_lists.write(query_indices, results)
                    [neighbours] = neighbour_lists.read(seed, 1)
                neighbours = neighbours[is_unused[neighbours]]
                selected = neighbours[
                    : np.searchsorted(np.cumsum(lengths[neighbours]), remaining_tokens)
                    + 1
                ]
                if lengths[selected].sum() >= remaining_tokens:
                    seed = int(selected[-1])
            is_unused[selected] = False
            order[num_placed : num_placed + len(selected)] = selected
            num_placed += len(selected)
            position += int(lengths[selected].sum())
    return order


class _NeighbourLists:
    """File-backed table of ``depth`` neighbour indices per document.

    Document 0 is the first seed and is always already used, so zero also serves as the padding value.
    """

    def __init__(self, file: BinaryIO, num_docs: int, depth: int):
        self._file = file
        self._depth = depth
        self._row_bytes = 4 * depth
        file.truncate(num_docs * self._row_bytes)

    def read(self, start: int, count: int) -> np.ndarray:
        self._file.seek(start * self._row_bytes)
        return np.frombuffer(self._file.read(count * self._row_bytes), "<i4").reshape(
            -1, self._depth
        )

    def write(self, doc_indices: np.ndarray, neighbour_lists: np.ndarray) -> None:
        for doc_index, neighbours in zip(
            doc_indices.tolist(), neighbour_lists.astype("<i4"), strict=True
        ):
            self._file.seek(doc_index * self._row_bytes)
            self._file.write(neighbours.tobytes().ljust(self._row_bytes, b"\0"))

    def run_low(self, is_unused: np.ndarray) -> np.ndarray:
        """Return a mask of the documents with at most ``depth // 2`` unused neighbours in their list."""
        batches = (
            self.read(start, _NEIGHBOUR_LISTS_PER_BATCH)
            for start in range(0, len(is_unused), _NEIGHBOUR_LISTS_PER_BATCH)
        )
        return np.concatenate(
            [is_unused.take(batch).sum(axis=1) <= self._depth // 2 for batch in batches]
        )


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Concatenate pieces into one row per sequence: ``sequence_id``, ``doc_ids`` and the unpadded ``ids``."""
    sorted_pieces = F.array_sort(
        F.collect_list(F.struct("offset", "doc_id", "ids"))
    ).alias("pieces")
    concatenated_ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    grouped = pieces.groupBy("sequence_id").agg(sorted_pieces)
    return grouped.select(
        "sequence_id",
        F.col("pieces.doc_id").alias("doc_ids"),
        concatenated_ids.alias("ids"),
    )


def _compute_corpus_statistics(
    docs: DataFrame, shard_bytes: int
) -> tuple[Bm25Weighting, ShardLayout]:
    """Compute the BM25 weighting and the shard layout in a single pass over the corpus."""
    num_buckets = 1 << FREQUENCY_BITS
    num_counters = num_buckets + NUM_TEXT_CLASSES + 2

    def compute_partition_statistics(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        sums = np.zeros(num_counters, np.int64)
        for texts in iter_column_chunks(batch["text"] for batch in batches):
            words = Words.of(texts).hashes()
            sizes = compute_text_sizes(texts)
            postings = Postings.of(words)
            np.add.at(sums, postings.frequency_buckets, 1)
            np.add.at(sums, num_buckets + classify_texts(postings, sizes), sizes)
            sums[-2:] += len(words), len(words.values)
        return sums

    sums = sum_over_partitions(
        docs.select("text"), compute_partition_statistics, num_counters
    )
    return Bm25Weighting.of(sums[:num_buckets], *sums[-2:]), ShardLayout(
        sums[num_buckets:-2], shard_bytes
    )


def _build_indexed_shards(
    docs: DataFrame,
    layout: ShardLayout,
    weighting: Bm25Weighting,
    vocabulary: str,
    config: PackingConfig,
) -> DataFrame:
    """Partition documents into shards and return one row per shard with its BM25 index and token ids."""
    weighting_bc, layout_bc = map(
        docs.sparkSession.sparkContext.broadcast, (weighting, layout)
    )

    def assign_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_batch_chunks(batches, "text"):
            text_classes = classify_texts(
                Postings.of(Words.of(batch["text"]).hashes()),
                compute_text_sizes(batch["text"]),
            )
            shards = layout_bc.value.shards(text_classes, batch["place"].to_numpy())
            yield batch.drop_columns("place").append_column("shard", pa.array(shards))

    def index_shard(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        unique_rows = {
            (row["doc_id"], row["hash"], row["text"])
            for batch in batches
            for row in batch.to_pylist()
        }
        doc_ids, hashes, texts = zip(*unique_rows, strict=True)
        texts = pa.array(texts, pa.string())
        token_ids = load_subwords(vocabulary).encode(texts, config.end_id)
        yield pa.record_batch(
            {
                "shard": [key[1].as_py()],
                "index": [
                    pickle.dumps(
                        Bm25Index(Words.of(texts).hashes(), weighting_bc.value)
                    )
                ],
                "doc_ids": pa.array([doc_ids], pa.list_(pa.int64())),
                "hashes": [hashes],
                "lengths": [token_ids.lengths],
                "ids": [token_ids.values.astype("<u4").tobytes()],
            }
        )

    sharded_docs = docs.withColumn("place", F.xxhash64("doc_id", "text")).mapInArrow(
        assign_shards, _SHARDED_DOCS_SCHEMA
    )
    sharded_docs = sharded_docs.withColumns(
        {"hash": text_hash(), "bundle": (F.col("shard") / BUNDLE_SHARDS).cast("int")}
    )
    return (
        sharded_docs.repartitionById(layout.bundles, "bundle")
        .groupBy("bundle", "shard")
        .applyInArrow(index_shard, _SHARDS_SCHEMA)
    )


def _number_documents(shards: DataFrame) -> tuple[dict[int, np.ndarray], np.ndarray]:
    """Assign global document indices in id order, nulls last. Return the indices by shard and token counts by index."""
    metadata = shards.select("shard", "doc_ids", "hashes", "lengths").toArrow()
    flattened = pa.table(
        {name: pc.list_flatten(metadata[name]) for name in metadata.column_names[1:]}
    )
    sort_order = pc.sort_indices(
        flattened, [("doc_ids", "ascending"), ("hashes", "ascending")]
    ).to_numpy()
    doc_indices = np.split(
        np.argsort(sort_order),
        np.cumsum(pc.list_value_length(metadata["lengths"]).to_numpy())[:-1],
    )
    return (
        dict(zip(metadata["shard"].to_pylist(), doc_indices, strict=True)),
        flattened["lengths"].to_numpy()[sort_order],
    )


def _split_at_window_boundaries(
    doc_ids: pa.Array,
    token_ids: RaggedArray,
    positions: np.ndarray,
    config: PackingConfig,
) -> pa.RecordBatch:
    """Split documents at window boundaries, given their start ``positions`` in the concatenated token stream."""
    sequences, offsets = np.divmod(
        concat_ranges(positions, token_ids.lengths), config.window
    )
    boundaries = np.union1d(token_ids.offsets, np.flatnonzero(offsets == 0))
    doc_indices = np.searchsorted(token_ids.offsets, boundaries[:-1], "right") - 1
    run, index_in_run = np.divmod(
        sequences[boundaries[:-1]],
        max(1, config.shard_bytes // (token_ids.values.itemsize * config.window)),
    )
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_indices),
            "start": boundaries[:-1] - token_ids.offsets[doc_indices],
            "length": np.diff(boundaries),
            "doc_tokens": token_ids.lengths[doc_indices],
            "sequence_id": (run << _SEQUENCE_BITS) + index_in_run,
            "offset": offsets[boundaries[:-1]],
            "ids": RaggedArray(token_ids.values, boundaries).to_binary(),
        }
    )
