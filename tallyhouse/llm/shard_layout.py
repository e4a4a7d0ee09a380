"""Assign documents to shards so that each shard holds texts of similar vocabulary and length.

A text's class combines its most frequent word, a rough proxy for its language, with a length bucket. Classes occupy
consecutive byte ranges sized by their texts, and the combined range is partitioned into equal shards. This layout
speeds up search across shards without changing the results.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyhouse.llm.bm25 import FREQUENCY_BITS, Postings

_WORD_CLASSES = 1024
_LENGTH_CLASSES = 64
_CLASSES_PER_DOUBLING = 3
# Bytes added to every document's size to bound the number of documents in a shard.
_DOCUMENT_OVERHEAD = 64

NUM_TEXT_CLASSES = _WORD_CLASSES * _LENGTH_CLASSES
# Number of consecutive shards that are stored, and therefore searched, together.
BUNDLE_SHARDS = 4


def compute_text_sizes(texts: pa.Array) -> np.ndarray:
    """Return each text's size in bytes, including the per-document overhead."""
    return pc.binary_length(texts).to_numpy().astype(np.int64) + _DOCUMENT_OVERHEAD


def classify_texts(postings: Postings, sizes: np.ndarray) -> np.ndarray:
    """Return each text's class, based on its most frequent word and its length bucket."""
    top_words = np.zeros(len(sizes), np.int64)
    np.maximum.at(
        top_words,
        postings.documents,
        postings.counts << FREQUENCY_BITS | postings.frequency_buckets,
    )
    length_class = np.minimum(
        _CLASSES_PER_DOUBLING * np.log2(sizes), _LENGTH_CLASSES - 1
    ).astype(np.int64)
    return top_words % _WORD_CLASSES * _LENGTH_CLASSES + length_class


class ShardLayout:
    """Maps text classes to shards, given each class's total bytes. Word classes too small to fill a bundle are merged."""

    def __init__(self, class_bytes: np.ndarray, shard_bytes: int):
        self._widths = class_bytes.astype(np.int64)
        self._shard_bytes = shard_bytes
        word_class, length_class = np.divmod(
            np.arange(NUM_TEXT_CLASSES), _LENGTH_CLASSES
        )
        is_rare = (
            np.bincount(word_class, class_bytes)[word_class]
            < BUNDLE_SHARDS * shard_bytes
        )
        order = np.lexsort((length_class, np.where(is_rare, -1, word_class)))
        self._starts = np.empty_like(self._widths)
        self._starts[order] = np.cumsum(self._widths[order]) - self._widths[order]
        self.bundles = -(-int(self._widths.sum()) // (BUNDLE_SHARDS * shard_bytes))

    def shards(self, text_classes: np.ndarray, hashes: np.ndarray) -> np.ndarray:
        """Return each document's shard. Its hash sets its offset within its class, so large classes span many shards."""
        return (
            self._starts[text_classes] + hashes % self._widths[text_classes].clip(1)
        ) // self._shard_bytes
