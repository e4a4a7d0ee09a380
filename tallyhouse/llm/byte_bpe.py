"""Byte-level BPE encoding and decoding, vectorised over the distinct pre-tokenised pieces in a batch of texts.

Pieces are bucketed by length and each bucket is padded into a matrix. In each step, every row merges its leftmost
lowest-ranked pair and shifts the remaining ids left. Rows with no merges left are emitted, and the matrix shrinks by
one column.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm.ragged import RaggedArray, iter_column_chunks, concat_ranges
from tallyhouse.llm.subwords import SPLIT_PATTERN, read_ranks
from tallyhouse.llm.terms import mix64
from tallyhouse.workers import ship_library

_BUCKET_WIDTHS = (4, 6, 8, 10, 12, 16, 24, 32, 64, 128, 256, 512)
_TEXT_BYTES_PER_CHUNK = 2 << 20


class PairTable:
    """Open-addressing hash table mapping a pair of token ids to the merged token's id, which is also its rank."""

    def __init__(self, ranks: dict[bytes, int]):
        self.absent = max(ranks.values()) + 1
        merges = [
            (ranks[token[:split]], ranks[token[split:]], rank)
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        ]
        left, right, merged = np.array(merges, np.int32).reshape(-1, 3).T
        self._bits = (4 * len(merges) + 1).bit_length()
        self._keys = np.zeros(1 << self._bits, np.uint64)
        self._ranks = np.full(1 << self._bits, self.absent, np.int32)
        keys, slots = self._home(left, right)
        while len(keys):
            is_empty = self._keys[slots] == 0
            self._keys[slots[is_empty]] = keys[is_empty]
            inserted = self._keys[slots] == keys
            self._ranks[slots[inserted]] = merged[inserted]
            keys = keys[~inserted]
            merged = merged[~inserted]
            slots = (slots[~inserted] + 1) % len(self._keys)

    def _home(
        self, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        keys = (((left.astype(np.uint64) + 1) << 32) | right.astype(np.uint64)).ravel()
        return keys, (mix64(keys) >> 64 - self._bits).astype(np.intp)

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return each pair's merge rank, or the ``absent`` sentinel, which exceeds all ranks and is never merged."""
        keys, slots = self._home(left, right)
        probing = np.arange(len(keys))
        while len(probing):
            stored_keys = self._keys[slots[probing]]
            probing = probing[(stored_keys != keys[probing]) & (stored_keys != 0)]
            slots[probing] = (slots[probing] + 1) % len(self._keys)
        return self._ranks[slots].reshape(left.shape)


class ByteBpe:
    """Byte-level BPE tokenizer defined by merge ranks and a split pattern, with no special tokens.

    The letter and number character classes depend on the Unicode version of the installed ``regex`` package.
    """

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        self._ranks = ranks
        self._pairs = PairTable(ranks)
        self._pattern = regex.compile(pattern)
        id_to_token = {rank: token for token, rank in ranks.items()}
        self._tokens = pa.array(
            [id_to_token.get(rank, b"") for rank in range(self._pairs.absent + 1)],
            pa.large_binary(),
        )
        self._byte_ids = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )

    def encode(self, texts: pa.Array) -> RaggedArray:
        """Encode each text as token ids. Null texts produce an empty sequence."""
        matches = [self._pattern.findall(text or "") for text in texts.to_pylist()]
        pieces = pa.array(
            list(chain.from_iterable(matches)), pa.large_string()
        ).dictionary_encode()
        ids = self._encode_pieces(pieces.dictionary.cast(pa.large_binary())).take(
            pieces.indices
        )
        return ids.joined(np.cumsum([0, *map(len, matches)]))

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to bytes. Null lists, null ids and out-of-vocabulary ids produce no bytes."""
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        absent = self._pairs.absent
        tokens = RaggedArray.of_binary(
            self._tokens.take(
                np.where((flat_ids >= 0) & (flat_ids < absent), flat_ids, absent)
            )
        )
        return tokens.joined(
            np.cumsum([0, *ids.value_lengths().fill_null(0).to_numpy()])
        ).to_binary()

    def _encode_pieces(self, distinct_pieces: pa.Array) -> RaggedArray:
        """Encode the pieces by writing each one's ids at its byte offset, then dropping the unused positions."""
        pieces = RaggedArray.of_binary(distinct_pieces)
        absent = self._pairs.absent
        starts = pieces.offsets[:-1]
        lengths = pieces.lengths
        ids = np.full(len(pieces.values), absent, np.int32)
        ids[starts] = (
            pc.index_in(distinct_pieces, self._tokens).fill_null(absent).to_numpy()
        )
        buckets = np.where(
            ids[starts] == absent, np.searchsorted(_BUCKET_WIDTHS, lengths), -1
        )
        for bucket, width in enumerate(_BUCKET_WIDTHS):
            rows = np.flatnonzero(buckets == bucket)
            matrix = np.full((len(rows), width + 1), absent, np.int32)
            matrix[np.arange(width + 1) < lengths[rows, None]] = self._byte_ids[
                pieces.take(rows).values
            ]
            for finished, merged in self._merge_rows(matrix):
                is_token = merged != absent
                ids[concat_ranges(starts[rows[finished]], is_token.sum(axis=1))] = (
                    merged[is_token]
                )
        for row in np.flatnonzero(buckets == len(_BUCKET_WIDTHS)):
            merged = self._merge_long_piece(pieces[row].tobytes())
            ids[starts[row] : starts[row] + len(merged)] = merged
        token_positions = np.flatnonzero(ids != absent)
        return RaggedArray(
            ids[token_positions], np.searchsorted(token_positions, pieces.offsets)
        )

    def _merge_rows(self, ids: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Apply BPE merges row-wise, yielding ``(row indexes, ids)`` as rows finish. The last column must be padding."""
        rows = np.arange(len(ids))
        ranks = self._pairs.ranks(ids[:, :-1], ids[:, 1:])
        while len(rows):
            merge_pos = ranks.argmin(axis=1)
            merged = ranks[np.arange(len(rows)), merge_pos]
            can_merge = merged != self._pairs.absent
            yield rows[~can_merge], ids[~can_merge]
            rows, ids, ranks, merge_pos, merged = (
                array[can_merge] for array in (rows, ids, ranks, merge_pos, merged)
            )
            before_merge = np.arange(ranks.shape[1]) < merge_pos[:, None]
            ids = np.where(before_merge, ids[:, :-1], ids[:, 1:])
            ranks = np.where(before_merge[:, :-1], ranks[:, :-1], ranks[:, 1:])
            row = np.arange(len(rows))
            ids[row, merge_pos] = merged
            for pair_pos in (np.maximum(merge_pos - 1, 0), merge_pos):
                ranks[row, pair_pos] = self._pairs.ranks(
                    ids[row, pair_pos], ids[row, pair_pos + 1]
                )

    def _merge_long_piece(self, piece: bytes) -> list[int]:
        """Apply BPE merges to a long piece using a heap, since the matrix approach is quadratic in piece length."""
        ends = list(range(1, len(piece) + 1))
        prev_starts = list(range(-1, len(piece)))
        heap: list[tuple[int, int, int]] = []

        def push_candidate(start: int) -> None:
            if start >= 0 and ends[start] < len(piece):
                end = ends[ends[start]]
                if (rank := self._ranks.get(piece[start:end])) is not None:
                    heapq.heappush(heap, (rank, start, end))

        for start in range(len(piece)):
            push_candidate(start)
        while heap:
            _, start, end = heapq.heappop(heap)
            middle = ends[start]
            if 0 < middle < len(piece) and ends[middle] == end:
                ends[start], ends[middle], prev_starts[end] = end, 0, start
                push_candidate(prev_starts[start])
                push_candidate(start)
        return [self._ranks[piece[start:end]] for start, end in enumerate(ends) if end]


@lru_cache(maxsize=1)
def _load(rank_file: str, pattern: str) -> ByteBpe:
    return ByteBpe(read_ranks(rank_file), pattern)


def bpe_encode(
    text: Column | str, rank_file: str, pattern: str = SPLIT_PATTERN
) -> Column:
    """Encode the full text as ``array<int>`` ids after replacing invalid UTF-8. Null or empty text gives ``[]``."""
    ship_library(SparkSession.active())

    @F.arrow_udf("array<int>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for chunk in iter_column_chunks(batches, _TEXT_BYTES_PER_CHUNK):
            yield _load(rank_file, pattern).encode(chunk).to_list()

    return encode(F.make_valid_utf8(text))


def bpe_decode(ids: Column | str, rank_file: str) -> Column:
    """Decode token id arrays to bytes. Null arrays, null ids and out-of-vocabulary ids produce no bytes."""
    ship_library(SparkSession.active())

    @F.arrow_udf("binary")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for chunk in iter_column_chunks(batches):
            yield _load(rank_file, SPLIT_PATTERN).decode(chunk)

    return decode(ids)
