"""Word tokenization and hashing for lexical retrieval and classification."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyhouse.llm.ragged import RaggedArray, concat_ranges

# The odd multipliers of the SplitMix64 generator.
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_FIRST_MIXER = np.uint64(0xBF58476D1CE4E5B9)
_SECOND_MIXER = np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mixing function on 64-bit values."""
    values = (values ^ (values >> 30)) * _FIRST_MIXER
    values = (values ^ (values >> 27)) * _SECOND_MIXER
    return values ^ (values >> 31)


@dataclass(frozen=True)
class Words:
    """Word spans in a batch of texts: runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased."""

    eight_bytes_at: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Words:
        """Split texts into words. Null texts produce no words."""
        padded = pc.binary_join_element_wise(
            texts.cast(pa.string()).fill_null(""), " " * 8, ""
        )
        text_bytes = RaggedArray.of_binary(pc.ascii_lower(padded))
        buffer = text_bytes.values
        in_word = (
            (buffer - np.uint8(ord("a")) < 26)
            | (buffer - np.uint8(ord("0")) < 10)
            | (buffer >= 0x80)
        )
        bounds = np.flatnonzero(np.diff(in_word, prepend=False))
        starts = bounds[0::2].copy()
        return cls(
            _sliding_uint64_view(buffer),
            starts,
            bounds[1::2] - starts,
            np.searchsorted(starts, text_bytes.offsets),
        )

    @classmethod
    def whole(cls, rows: RaggedArray) -> Words:
        """Treat each row of bytes as a single word, without splitting or lowercasing."""
        return cls(
            _sliding_uint64_view(np.pad(rows.values, (0, 8))),
            rows.offsets[:-1],
            rows.lengths,
            np.arange(len(rows) + 1),
        )

    def _load(
        self, starts: np.ndarray, lengths: np.ndarray, max_bytes: int = 8
    ) -> np.ndarray:
        return (
            self.eight_bytes_at[starts]
            & _LOW_BYTE_MASKS[np.minimum(lengths, max_bytes)]
        )

    def hashes(self) -> RaggedArray:
        """Return a 64-bit hash of each full word."""
        state = self._load(self.starts, self.lengths)
        long_indices = np.flatnonzero(self.lengths > 8)
        if len(long_indices):
            tail_counts = (self.lengths[long_indices] - 1) // 8
            word_indices = np.repeat(long_indices, tail_counts)
            offsets = 8 * concat_ranges(1, tail_counts)
            tail_chunks = self._load(
                self.starts[word_indices] + offsets,
                self.lengths[word_indices] - offsets,
            )
            state[long_indices] += np.add.reduceat(
                mix64(tail_chunks + offsets.astype(np.uint64) * _GOLDEN_GAMMA),
                np.cumsum(tail_counts) - tail_counts,
            )
        return RaggedArray(mix64(state), self.offsets)

    def stem_hashes(self, prefix_length: int) -> RaggedArray:
        """Hash the first ``prefix_length`` bytes (at most 8) of each word longer than ``prefix_length``."""
        long_indices = np.flatnonzero(self.lengths > prefix_length)
        stems = self._load(
            self.starts[long_indices], self.lengths[long_indices], prefix_length
        )
        return RaggedArray(mix64(~stems), np.searchsorted(long_indices, self.offsets))


def _sliding_uint64_view(padded: np.ndarray) -> np.ndarray:
    """View a byte array as overlapping little-endian uint64 values, one per byte offset."""
    return np.ndarray(max(len(padded) - 7, 0), "<u8", padded, strides=1)
