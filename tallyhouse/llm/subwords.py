"""Byte-level BPE tokenization with a pretrained vocabulary, encoding each distinct word instead of each occurrence."""

from __future__ import annotations

import base64
import os
from array import array
from collections.abc import Callable
from functools import lru_cache
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from tokenizers import Tokenizer

from tallyhouse.llm.ragged import RaggedArray
from tallyhouse.llm.terms import Words

# The GPT-2 pre-tokenization pattern, which splits text into the pieces that byte-level BPE encodes independently.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Lookup table covering the leading UTF-8 byte of every whitespace character.
_MAY_START_WHITESPACE = np.isin(np.arange(256), [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3])

TEXT_BYTES_PER_CALL = 4 << 20

_CACHE_BYTES = 16 << 20
_SLOT_BITS = 23
_WORDS_PER_CALL = 64


def resolve_vocabulary_path(name: str, folder: str | None = None) -> str:
    """Return the vocabulary's path in ``folder`` (default: ``TOKENIZER_DIR``). It must exist on every executor."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def read_ranks(path: str) -> dict[bytes, int]:
    """Read a ``.tiktoken`` file into a token-to-rank mapping. The ranks are also the token ids."""
    lines = (line.split() for line in Path(path).read_bytes().splitlines() if line)
    return {base64.b64decode(token): int(rank) for token, rank in lines}


class SubwordTokenizer:
    """Caching tokenizer that matches the underlying library exactly. Special tokens are encoded as ordinary text.

    The split pattern always starts a new piece at a space followed by a non-whitespace character. Texts are split into
    words at those boundaries, and only words missing from this worker's cache are passed to the library.
    """

    def __init__(
        self, encode: Callable[[str], list[int]], tokens: list[bytes] | list[str]
    ):
        self.tokens = tokens
        self.dtype = np.dtype("<u2" if len(tokens) < 1 << 16 else "<u4")
        self._encode = encode
        self._token_bytes = np.array([len(token) for token in tokens])
        self._known = self._known_ids = pa.array([b""], pa.binary())
        self._known_at = np.zeros(1 << _SLOT_BITS, np.int32)

    @property
    def begins_with_space(self) -> np.ndarray:
        """Boolean mask, indexed by token id, of the tokens that begin with a space."""
        space = self.tokens[self._encode(" ")[0]]
        return np.array([token.startswith(space) for token in self.tokens])

    def encode(self, texts: pa.Array, end_id: int) -> RaggedArray:
        """Encode each text as token ids followed by ``end_id``. Nulls are treated as empty strings."""
        text_bytes = RaggedArray.of_binary(texts)
        is_word_start = text_bytes.values == ord(" ")
        is_word_start[text_bytes.offsets[1:][text_bytes.lengths > 0] - 1] = False
        spaces = np.flatnonzero(is_word_start)
        is_word_start[spaces[_MAY_START_WHITESPACE[text_bytes.values[spaces + 1]]]] = (
            False
        )
        words, offsets = text_bytes.split(is_word_start)
        distinct = words.to_binary().dictionary_encode()
        ids = RaggedArray.of_binary(
            self._word_ids(distinct.dictionary).take(distinct.indices), self.dtype
        ).joined(offsets)
        # The cache outgrows its buffers on every call. Release the old ones, which Arrow would otherwise retain.
        pa.default_memory_pool().release_unused()
        return RaggedArray(
            np.insert(ids.values, ids.offsets[1:], end_id),
            ids.offsets + np.arange(len(ids) + 1),
        )

    def _word_ids(self, words: pa.Array) -> pa.Array:
        """Return token ids for distinct words, encoding cache misses. Hash lookups are verified by comparing words."""
        if self._known.nbytes > _CACHE_BYTES:
            # Evict all but the oldest quarter: the earliest entries tend to be the most frequent words.
            self._known, self._known_ids = (
                arr[: len(arr) // 4 + 1] for arr in (self._known, self._known_ids)
            )
        slots = (
            Words.whole(RaggedArray.of_binary(words)).hashes().values >> 64 - _SLOT_BITS
        )
        cache_indices = np.minimum(self._known_at[slots], len(self._known) - 1)
        misses = np.flatnonzero(pc.not_equal(self._known.take(cache_indices), words))
        self._known_at[slots[misses]] = cache_indices[misses] = len(
            self._known
        ) + np.arange(len(misses))
        new_ids = self._encode_words(
            RaggedArray.of_binary(words.take(misses))
        ).to_binary()
        self._known = pa.concat_arrays([self._known, words.take(misses)])
        self._known_ids = pa.concat_arrays([self._known_ids, new_ids])
        return self._known_ids.take(cache_indices)

    def _encode_words(self, words: RaggedArray) -> RaggedArray:
        """Encode words, batching those that start at a split boundary, and recover word offsets from token lengths."""
        starts = words.offsets[:-1]
        text_bytes = words.values.tobytes()
        ids = array("I")
        second_bytes = words.values[np.minimum(starts + 1, words.offsets[1:] - 1)]
        is_batch_start = (words.values[starts] != ord(" ")) | _MAY_START_WHITESPACE[
            second_bytes
        ]
        is_batch_start[::_WORDS_PER_CALL] = True
        for start, stop in pairwise(
            [*starts[is_batch_start].tolist(), len(text_bytes)]
        ):
            ids.fromlist(self._encode(text_bytes[start:stop].decode()))
        values = np.frombuffer(ids, np.uintc).astype(self.dtype)
        return RaggedArray(
            values,
            np.searchsorted(
                np.cumsum(self._token_bytes[values]), words.offsets, "right"
            ),
        )


@lru_cache(maxsize=1)
def load_subwords(path: str) -> SubwordTokenizer:
    """Load a tokenizer from a ``.tiktoken`` rank file or a byte-level ``tokenizers`` file, cached per process."""
    if path.endswith(".tiktoken"):
        ranks = read_ranks(path)
        encoding = tiktoken.Encoding(
            path, pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
        )
        return SubwordTokenizer(encoding.encode_ordinary, sorted(ranks, key=ranks.get))
    # Spark allocates one core per task, so the library must not start its own threads.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_file(path)
    pre_tokenizer = tokenizer.pre_tokenizer
    if (
        tokenizer.normalizer
        or not getattr(pre_tokenizer, "use_regex", False)
        or pre_tokenizer.add_prefix_space
    ):
        raise ValueError(f"{path} is not a plain byte-level BPE vocabulary")
    tokenizer.encode_special_tokens = True
    vocabulary = tokenizer.get_vocab()
    return SubwordTokenizer(
        lambda text: tokenizer.encode_batch_fast([text], add_special_tokens=False)[
            0
        ].ids,
        sorted(vocabulary, key=vocabulary.get),
    )
