"""Within-class token probabilities, the second factor of the language model's class-factored softmax.

Attention predicts the next token's class. Within a word, only a few tokens of that class can follow, and the corpus
word counts identify them. A token's within-class probability is therefore conditioned on the previous token and then on
the whole word prefix, with each level interpolated with the lower-order one (Witten and Bell, 1991). The probabilities
in a class still sum to one, and because they depend on nothing outside the word, each distinct word is scored once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.ragged import RaggedArray, concat_ranges
from tallyhouse.llm.terms import mix64
from tallyhouse.operators.lookup import lookup_join
from tallyhouse.storage.scratch import spooled, persist_to_scratch
from tallyhouse.workers import ship_library

_CONTINUATIONS_SCHEMA = "context long, token int, weight double, block long"


@dataclass(frozen=True)
class _BackoffLevel:
    """Hashed contexts with their backoff weights, and the discounted probabilities of their continuations."""

    contexts: np.ndarray
    left_over: np.ndarray
    continuations: np.ndarray
    own_shares: np.ndarray

    @classmethod
    def count(
        cls, contexts: np.ndarray, tokens: np.ndarray, weights: np.ndarray
    ) -> _BackoffLevel:
        continuations, first_indices, continuation_indices = np.unique(
            contexts + tokens, return_index=True, return_inverse=True
        )
        counts = np.bincount(continuation_indices, weights, len(continuations))
        unique_contexts, context_indices = np.unique(
            contexts[first_indices], return_inverse=True
        )
        distinct_counts = np.bincount(context_indices, minlength=len(unique_contexts))
        totals = (
            np.bincount(context_indices, counts, len(unique_contexts)) + distinct_counts
        )
        # The last entries are the defaults for unseen contexts and continuations.
        return cls(
            unique_contexts,
            np.append(distinct_counts / totals, 1),
            continuations,
            np.append(counts / totals[context_indices], 0),
        )

    @classmethod
    def of_rows(cls, table: pa.Table) -> _BackoffLevel:
        contexts, tokens = (
            table[name].to_numpy().astype(np.uint64) for name in ("context", "token")
        )
        backoff_weights, discounted_probs = (
            table[name].to_numpy() for name in ("left_over", "own_share")
        )
        return cls(
            contexts,
            np.append(backoff_weights, 1),
            contexts + tokens,
            np.append(discounted_probs, 0),
        )

    def over(self, other: _BackoffLevel) -> _BackoffLevel:
        """Merge with ``other``, giving precedence to this level's entries."""
        return _BackoffLevel(
            np.append(self.contexts, other.contexts),
            np.append(self.left_over[:-1], other.left_over),
            np.append(self.continuations, other.continuations),
            np.append(self.own_shares[:-1], other.own_shares),
        )

    def shares(
        self, contexts: np.ndarray, tokens: np.ndarray, lower_order_probs: np.ndarray
    ) -> np.ndarray:
        discounted_probs = self.own_shares[
            _find_indices(contexts + tokens, self.continuations)
        ]
        return (
            discounted_probs
            + self.left_over[_find_indices(contexts, self.contexts)] * lower_order_probs
        )


@dataclass(frozen=True)
class SpellingModel:
    """Refines each token's base within-class log probability (``log_share``) using its context in the word.

    No class may contain both word-initial and continuation tokens.
    """

    token_class: np.ndarray
    log_share: np.ndarray
    after_token: _BackoffLevel
    after_prefix: _BackoffLevel

    @classmethod
    def of(
        cls,
        words: RaggedArray,
        counts: np.ndarray,
        token_class: np.ndarray,
        base_log_probs: np.ndarray,
        min_count: int | None = None,
    ) -> SpellingModel:
        """Fit the model on distinct words and their counts.

        The lower-order level handles unseen words, so it counts each word once. The higher-order level divides counts
        by that of the rarest word. Pass that count as ``min_count`` if ``words`` is only a subset of the vocabulary.
        """
        indices, bigram_contexts, prefix_contexts = _hash_contexts(words, token_class)
        tokens = words.values[indices]
        weights = counts[words.rows[indices]] / (
            min_count or min(counts.tolist(), default=1)
        )
        levels = _BackoffLevel.count(
            bigram_contexts, tokens, np.ones(len(indices))
        ), _BackoffLevel.count(prefix_contexts, tokens, weights)
        return cls(token_class, base_log_probs, *levels)

    def log10_gains(self, words: RaggedArray) -> np.ndarray:
        """Return each word's gain in log10 probability relative to the base within-class probabilities."""
        indices, bigram_contexts, prefix_contexts = _hash_contexts(
            words, self.token_class
        )
        tokens = words.values[indices]
        base_probs = np.exp(self.log_share[tokens])
        probs = self.after_prefix.shares(
            prefix_contexts,
            tokens,
            self.after_token.shares(bigram_contexts, tokens, base_probs),
        )
        return np.bincount(
            words.rows[indices], np.log10(probs / base_probs), len(words)
        )


def with_spelling_gains(
    word_counts: DataFrame,
    token_class: np.ndarray,
    base_log_probs: np.ndarray,
    dtype: np.dtype,
    block_bytes: int = 1 << 20,
) -> DataFrame:
    """Add each distinct ``word``'s ``gain`` under a :class:`SpellingModel` fitted on all words with a positive ``count``.

    Words are sorted and split into blocks of about ``block_bytes``, which does not affect the results. Sorting
    co-locates words with a common prefix, so most contexts can be counted within one block. The remaining contexts are
    aggregated across all blocks and joined back.
    """
    ship_library(word_counts.sparkSession)
    min_count = word_counts.filter("count > 0").agg(F.min("count")).first()[0] or 1
    token_stats_bc = word_counts.sparkSession.sparkContext.broadcast(
        (token_class, base_log_probs)
    )

    def count_block(key: tuple[pa.Scalar], block: pa.Table) -> pa.Table:
        words = RaggedArray.of_binary(block["word"].combine_chunks(), dtype)
        partial_counts = _count_shared_continuations(
            words, block["count"].to_numpy() / min_count, token_stats_bc.value[0]
        )
        return partial_counts.append_column(
            "block", pa.repeat(key[0], len(partial_counts))
        )

    def score_block(block: pa.Table, global_probs: pa.Table) -> pa.Table:
        words = RaggedArray.of_binary(block["word"].combine_chunks(), dtype)
        counts = block["count"].to_numpy()
        local_model = SpellingModel.of(
            words.take(np.flatnonzero(counts)),
            counts[counts > 0],
            *token_stats_bc.value,
            min_count,
        )
        global_level = _BackoffLevel.of_rows(global_probs)
        model = replace(
            local_model,
            after_token=global_level,
            after_prefix=global_level.over(local_model.after_prefix),
        )
        return pa.table(
            {
                "word": block["word"],
                "count": counts,
                "gain": model.log10_gains(words).astype(np.float64),
            }
        )

    with spooled(_sort_into_blocks(word_counts, block_bytes)) as blocks:
        with spooled(
            blocks.groupBy("block").applyInArrow(count_block, _CONTINUATIONS_SCHEMA)
        ) as continuations:
            cogrouped = blocks.groupBy("block").cogroup(
                _aggregate_continuation_probs(continuations).groupBy("block")
            )
            return persist_to_scratch(
                cogrouped.applyInArrow(
                    score_block, "word binary, count long, gain double"
                )
            )


def _sort_into_blocks(word_counts: DataFrame, block_bytes: int) -> DataFrame:
    def assign_block_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        byte_offset = 0
        for batch in batches:
            sizes = pc.binary_length(batch["word"]).to_numpy()
            block_ids = (batch["part"].to_numpy() << 32) + (
                byte_offset + np.cumsum(sizes)
            ) // block_bytes
            byte_offset += sizes.sum()
            yield pa.record_batch(
                {"word": batch["word"], "count": batch["count"], "block": block_ids}
            )

    partitioned = word_counts.repartitionByRange("word").withColumn(
        "part", F.spark_partition_id().cast("long")
    )
    return partitioned.sortWithinPartitions("word").mapInArrow(
        assign_block_ids, "word binary, count long, block long"
    )


def _count_shared_continuations(
    words: RaggedArray, weights: np.ndarray, token_class: np.ndarray
) -> pa.Table:
    """Sum a block's ``weight`` by ``context`` and ``token``, for the contexts that may also occur in other blocks.

    These are all lower-order contexts, plus the higher-order ones that are prefixes of the block's first or last word.
    """
    indices, bigram_contexts, prefix_contexts = _hash_contexts(words, token_class)
    positions = concat_ranges(0, words.lengths)
    is_boundary_prefix = np.zeros(len(indices), bool)
    for word in pc.min_max(words.to_binary()).as_py().values():
        boundary_tokens = np.append(
            np.frombuffer(word, words.values.dtype).astype(np.int64), -1
        )
        mismatch_counts = np.append(
            0, np.cumsum(words.values != boundary_tokens.take(positions, mode="clip"))
        )
        is_boundary_prefix |= (
            mismatch_counts[indices] == mismatch_counts[indices - positions[indices]]
        )
    tokens = words.values[indices].astype(np.int32)
    weights = weights[words.rows[indices]]
    columns = {
        "context": np.append(bigram_contexts, prefix_contexts[is_boundary_prefix]).view(
            np.int64
        ),
        "token": np.append(tokens, tokens[is_boundary_prefix]),
        "weight": np.append(weights > 0, weights[is_boundary_prefix]),
    }
    aggregated = (
        pa.table(columns)
        .group_by(["context", "token"], use_threads=False)
        .aggregate([("weight", "sum")])
    )
    return aggregated.select(["context", "token", "weight_sum"]).rename_columns(
        list(columns)
    )


def _aggregate_continuation_probs(continuations: DataFrame) -> DataFrame:
    """Compute corpus-wide probabilities for each block's continuations, dropping contexts with no positive count."""
    token_weights = (
        continuations.filter("weight > 0")
        .groupBy("context", "token")
        .agg(F.sum("weight").alias("weight"))
    )
    context_totals = token_weights.groupBy("context").agg(
        F.count("*").alias("kinds"), (F.sum("weight") + F.count("*")).alias("total")
    )
    weighted = lookup_join(
        continuations.drop("weight"), token_weights, "context", "token"
    )
    return lookup_join(weighted, context_totals, "context", how="inner").selectExpr(
        "block",
        "context",
        "token",
        "kinds / total AS left_over",
        "zeroifnull(weight) / total AS own_share",
    )


def _hash_contexts(
    words: RaggedArray, token_class: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the indices of continuation tokens, and their class hashed with the previous token and with the prefix."""
    tokens = words.values.astype(np.uint64)
    positions = concat_ranges(0, words.lengths)
    indices = np.flatnonzero(positions)
    positional_hashes = mix64(tokens + ((positions.astype(np.uint64) + 1) << 32))
    prefix_sums = np.cumsum(positional_hashes) - positional_hashes
    classes = token_class[words.values[indices]].astype(np.uint64) + 1
    return (
        indices,
        mix64(tokens[indices - 1] + (classes << 32)),
        mix64(
            prefix_sums[indices] - prefix_sums[indices - positions[indices]] + classes
        ),
    )


def _find_indices(keys: np.ndarray, known_keys: np.ndarray) -> np.ndarray:
    return pc.index_in(pa.array(keys), pa.array(known_keys)).fill_null(-1).to_numpy()
