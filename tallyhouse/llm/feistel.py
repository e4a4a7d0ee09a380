"""A keyed permutation of ``range(size)`` that each task can compute independently, without a lookup table or sort."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from hashlib import blake2b

import numpy as np

from tallyhouse.llm.terms import mix64


@dataclass(frozen=True)
class FeistelPermutation:
    """An eight-round balanced Feistel network with cycle-walking (Black and Rogaway, 2002).

    The network permutes a domain whose size is a power of four no smaller than ``size``. It is reapplied to
    out-of-range results until they fall within ``range(size)``, which takes fewer than four iterations on average.
    """

    size: int
    key: str

    def slots(self, indexes: np.ndarray) -> np.ndarray:
        """Apply the permutation, mapping each index to its slot."""
        return self._walk(indexes, self._forward)

    def indexes(self, slots: np.ndarray) -> np.ndarray:
        """Apply the inverse permutation, mapping each slot to its original index."""
        return self._walk(slots, self._backward)

    @property
    def _half_bits(self) -> int:
        return max(1, ((self.size - 1).bit_length() + 1) // 2)

    @property
    def _step_keys(self) -> np.ndarray:
        return np.frombuffer(blake2b(self.key.encode()).digest(), "<u8")

    def _walk(
        self, values: np.ndarray, permute: Callable[[np.ndarray], np.ndarray]
    ) -> np.ndarray:
        values = np.asarray(values).astype(np.uint64)
        if (values >= self.size).any():
            raise ValueError(f"the permutation is of range({self.size})")
        pending = np.arange(len(values))
        while len(pending):
            values[pending] = permute(values[pending])
            pending = pending[values[pending] >= self.size]
        return values.astype(np.int64)

    def _forward(self, values: np.ndarray) -> np.ndarray:
        left, right = np.divmod(values, 1 << self._half_bits)
        for round_key in self._step_keys:
            left, right = right, left ^ (
                mix64(right + round_key) >> 64 - self._half_bits
            )
        return left << self._half_bits | right

    def _backward(self, values: np.ndarray) -> np.ndarray:
        left, right = np.divmod(values, 1 << self._half_bits)
        for round_key in self._step_keys[::-1]:
            left, right = (
                right ^ (mix64(left + round_key) >> 64 - self._half_bits),
                left,
            )
        return left << self._half_bits | right
