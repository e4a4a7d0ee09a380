"""Document scoring with a self-attention language model trained on the corpus itself.

A document is a sequence of words (split on ASCII whitespace, with A-Z lower-cased) followed by an end token. It is
tokenised once, and all later passes read the stored subword ids. Each word is encoded losslessly with a leading space,
so its ids also serve as its key in the word counts for the unigram baseline.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from math import log10

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.attention import AttentionModel, ModelConfig
from tallyhouse.llm.ragged import RaggedArray, iter_batch_chunks, iter_column_chunks
from tallyhouse.llm.spelling import with_spelling_gains
from tallyhouse.llm.subwords import TEXT_BYTES_PER_CALL, load_subwords
from tallyhouse.llm.sums import sum_over_partitions
from tallyhouse.llm.tables import sanitized_text
from tallyhouse.llm.terms import Words
from tallyhouse.operators.lookup import lookup_join
from tallyhouse.storage.scratch import spooled, persist_to_scratch
from tallyhouse.workers import ship_library

_ID_BYTES_PER_CHUNK = 8 << 20
_MAX_COMMON_WORD_LENGTH = 32
_BUCKETS_PER_SPLIT = 8

_PARTIAL_SCORES_SCHEMA = """
    doc_id long, held_out boolean, score double, n_subwords long, n_tokens long,
    n_common long, common_logs double, rare_words array<binary>"""


@dataclass(frozen=True)
class TrainingConfig:
    """Training settings for the language model.

    A single task first trains twice on about ``warm_up_tokens`` tokens: once to cluster similar tokens into classes,
    and once to produce the initial weights for all tasks. One full epoch follows, split into ``passes`` rounds. Each
    round uses a different shard of the documents: every task trains on its own partition, and the weights are averaged.
    Scores therefore vary slightly with the partitioning. Spelling statistics use every word of the training text.
    """

    shape: ModelConfig = ModelConfig()
    warm_up_tokens: int = 2_000_000
    passes: int = 2
    seed: int = 0


def score_documents(
    docs: DataFrame,
    held_out: Column,
    vocab_path: str,
    training: TrainingConfig = TrainingConfig(),
    most_common_words: int = 1 << 22,
) -> DataFrame:
    """Train on the documents that are not ``held_out``, then score all documents, returning one row per input row.

    ``score`` is the model's log10 probability of the text's ``n_subwords`` ids. ``base_score`` is the log10 probability
    of its ``n_tokens`` tokens (words plus the end token) under a unigram model with add-half smoothing; ``n_known`` of
    them occur in the training set of ``train_tokens`` tokens.

    Words with a relative training frequency above ``1 / most_common_words`` are broadcast, which caps the broadcast at
    ``most_common_words`` entries. All other words are looked up with a join, which is thus not skewed by hot keys.

    A null text is treated as empty and has only an end token. Long texts are not truncated. Duplicate rows are trained
    on and scored once per occurrence. With no training documents, the model is untrained and ``base_score`` is 0.
    """
    ship_library(docs.sparkSession)
    tokenizer = load_subwords(vocab_path)
    segmenter = _WordSegmenter(
        np.append(tokenizer.begins_with_space, True), tokenizer.dtype
    )
    shard = F.when(held_out, -1).otherwise(F.pmod(F.hash("doc_id"), training.passes))
    tokenised = docs.select(
        F.col("doc_id").cast("long"),
        shard.alias("share"),
        _word_ids(vocab_path).alias("ids"),
    )
    with spooled(tokenised, partition_by="share") as corpus:
        train_docs = corpus.filter("share >= 0")
        word_counts = persist_to_scratch(_count_words(corpus, segmenter))
        known_words = word_counts.filter("count > 0")
        train_tokens, vocab_size = known_words.agg(
            F.coalesce(F.sum("count"), F.lit(0)), F.count("*")
        ).first()
        subword_counts = _count_subwords(known_words, segmenter)
        model = AttentionModel.untrained(
            training.shape, tokenizer.tokens, subword_counts, training.seed
        )
        model = _train(model, train_docs, training, segmenter, subword_counts)
        word_stats = with_spelling_gains(
            word_counts, model.token_class, model.log_share, segmenter.dtype
        )
        is_common = (F.col("count") > train_tokens // most_common_words) & (
            F.length("word") <= _MAX_COMMON_WORD_LENGTH
        )
        partial_scores = _score(
            corpus, model, segmenter, word_stats.filter(is_common).toArrow()
        )
        scored = persist_to_scratch(
            partial_scores.withColumn("row", F.monotonically_increasing_id())
        )

    rare_words = scored.select("row", F.explode("rare_words").alias("word"))
    rare_words = lookup_join(
        rare_words, word_stats.hint("shuffle_hash"), "word", how="inner"
    )
    is_known = F.col("count") > 0
    rare_words = rare_words.groupBy("row").agg(
        F.count_if(is_known).alias("n_rare"),
        F.sum(F.when(is_known, F.log10(F.col("count") + 0.5))).alias("rare_logs"),
        F.sum("gain").alias("rare_gains"),
    )
    n_known = F.col("n_common") + F.zeroifnull("n_rare")
    log_count_sum = (
        F.col("common_logs")
        + F.zeroifnull("rare_logs")
        + (F.col("n_tokens") - n_known) * log10(0.5)
    )
    return scored.join(rare_words, "row", "left").select(
        "doc_id",
        "held_out",
        "n_tokens",
        n_known.alias("n_known"),
        F.lit(train_tokens).cast("long").alias("train_tokens"),
        (
            log_count_sum
            - F.col("n_tokens") * log10(train_tokens + 0.5 * (vocab_size + 1))
        ).alias("base_score"),
        (F.col("score") + F.zeroifnull("rare_gains")).alias("score"),
        "n_subwords",
    )


@dataclass(frozen=True)
class _WordSegmenter:
    """Splits stored subword ids into words and the end token."""

    starts_word: np.ndarray
    dtype: np.dtype

    def cut(self, ids: RaggedArray) -> tuple[pa.Array, np.ndarray]:
        words, offsets = ids.split(self.starts_word[ids.values])
        return words.to_binary(), offsets


def _word_ids(vocab_path: str) -> Column:
    @F.arrow_udf("binary")
    def encode_words(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokenizer = load_subwords(vocab_path)
        for chunk in iter_column_chunks(batches, TEXT_BYTES_PER_CALL):
            yield tokenizer.encode(
                _normalize_texts(chunk), end_id=len(tokenizer.tokens)
            ).to_binary()

    return encode_words(sanitized_text())


def _normalize_texts(texts: pa.Array) -> pa.Array:
    """Lower-case A-Z and normalise whitespace to a single space before each word."""
    text = RaggedArray.of_binary(
        pc.ascii_lower(pc.binary_join_element_wise("", texts.cast(pa.string()), " "))
    )
    text_bytes = text.values.copy()
    text_bytes[
        np.flatnonzero(text_bytes - np.uint8(ord("\t")) <= ord("\r") - ord("\t"))
    ] = ord(" ")
    is_space = text_bytes == ord(" ")
    is_extra_space = is_space & np.append(is_space[1:], True)
    return RaggedArray(
        text_bytes[~is_extra_space],
        text.offsets - np.searchsorted(np.flatnonzero(is_extra_space), text.offsets),
    ).to_binary()


def _count_words(corpus: DataFrame, segmenter: _WordSegmenter) -> DataFrame:
    """Count each distinct word in the training text. Words found only in held-out documents get a count of zero.

    Each chunk's partial counts are shuffled as one row per hash bucket. Using several buckets per input split spreads
    them evenly across tasks and keeps each bucket smaller than a split, regardless of corpus size.
    """
    num_buckets = _BUCKETS_PER_SPLIT * max(1, corpus.rdd.getNumPartitions())

    def compute_partial_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in iter_batch_chunks(batches, "ids", _ID_BYTES_PER_CHUNK):
            words, offsets = segmenter.cut(
                RaggedArray.of_binary(chunk["ids"], segmenter.dtype)
            )
            encoded = words.dictionary_encode()
            is_train = np.repeat(chunk["share"].to_numpy() >= 0, np.diff(offsets))
            counts = np.bincount(
                encoded.indices.to_numpy()[is_train], minlength=len(encoded.dictionary)
            )
            bucket_ids = (
                Words.whole(RaggedArray.of_binary(encoded.dictionary)).hashes().values
                % num_buckets
            )
            order = np.argsort(
                bucket_ids.astype(np.min_scalar_type(num_buckets)), kind="stable"
            )
            bucket_counts = RaggedArray.of_lengths(
                counts[order], np.bincount(bucket_ids.astype(np.intp))
            ).to_list()
            bucket_words = pa.ListArray.from_arrays(
                bucket_counts.offsets, encoded.dictionary.take(order)
            )
            yield pa.record_batch(
                {
                    "bucket": np.arange(len(bucket_counts)),
                    "word": bucket_words,
                    "count": bucket_counts,
                }
            )

    def merge_counts(bucket: pa.Table) -> pa.Table:
        flat = pa.table(
            {name: pc.list_flatten(bucket[name]) for name in ("word", "count")}
        )
        totals = flat.group_by("word", use_threads=False).aggregate([("count", "sum")])
        return totals.select(["word", "count_sum"]).rename_columns(flat.column_names)

    schema = "bucket long, word array<binary>, count array<long>"
    partial_counts = corpus.select("ids", "share").mapInArrow(
        compute_partial_counts, schema
    )
    return partial_counts.groupBy("bucket").applyInArrow(
        merge_counts, "word binary, count long"
    )


def _count_subwords(word_counts: DataFrame, segmenter: _WordSegmenter) -> np.ndarray:
    vocab_size = len(segmenter.starts_word)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        counts = np.zeros(vocab_size)
        for batch in batches:
            ids = RaggedArray.of_binary(batch["word"], segmenter.dtype)
            counts += np.bincount(
                ids.values,
                np.repeat(batch["count"].to_numpy(), ids.lengths),
                vocab_size,
            )
        return counts

    return sum_over_partitions(word_counts, count_partition, vocab_size)


def _train(
    model: AttentionModel,
    train_docs: DataFrame,
    training: TrainingConfig,
    segmenter: _WordSegmenter,
    subword_counts: np.ndarray,
) -> AttentionModel:
    sample_key = F.pmod(F.xxhash64("doc_id"), 1 << 52) / (1 << 52)
    warm_up_docs = train_docs.filter(
        sample_key * model.corpus_tokens < training.warm_up_tokens
    )
    warm_up_docs = warm_up_docs.repartition(1).sortWithinPartitions(sample_key, "ids")
    model = _train_and_average(model, warm_up_docs, segmenter.dtype).regrouped(
        training.shape.classes, segmenter.starts_word, subword_counts
    )
    model = _train_and_average(model, warm_up_docs, segmenter.dtype)
    for shard in range(training.passes):
        model = _train_and_average(
            model, train_docs.filter(F.col("share") == shard), segmenter.dtype
        )
    return model


def _train_and_average(
    model: AttentionModel, corpus: DataFrame, dtype: np.dtype
) -> AttentionModel:
    """Train a model replica on each partition and average the parameters, weighted by token count."""
    broadcast_model = corpus.sparkSession.sparkContext.broadcast(model)

    def compute_weighted_delta(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        chunks = (
            RaggedArray.of_binary(chunk["ids"], dtype)
            for chunk in iter_batch_chunks(batches, "ids")
        )
        trained, num_tokens = broadcast_model.value.trained_on(chunks)
        return (
            np.append(trained.weights - broadcast_model.value.weights, 1.0) * num_tokens
        )

    sums = sum_over_partitions(
        corpus.select("ids"), compute_weighted_delta, len(model.weights) + 1
    )
    broadcast_model.destroy()
    return replace(
        model, weights=(model.weights + sums[:-1] / max(sums[-1], 1)).astype(np.float32)
    )


def _score(
    corpus: DataFrame,
    model: AttentionModel,
    segmenter: _WordSegmenter,
    common_words: pa.Table,
) -> DataFrame:
    """Compute each document's model score plus the spelling and baseline terms for its common words.

    The remaining words are returned in ``rare_words`` for the caller to look up with a join.
    """
    broadcast_state = corpus.sparkSession.sparkContext.broadcast((model, common_words))

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, common_words = broadcast_state.value
        common_gains = np.append(common_words["gain"].to_numpy(), 0)
        log_counts = np.append(np.log10(common_words["count"].to_numpy() + 0.5), 0)
        for chunk in iter_batch_chunks(batches, "ids", _ID_BYTES_PER_CHUNK):
            ids = RaggedArray.of_binary(chunk["ids"], segmenter.dtype)
            words, offsets = segmenter.cut(ids)
            encoded = words.dictionary_encode()
            word_indexes = encoded.indices.to_numpy()
            common_indexes = (
                pc.index_in(encoded.dictionary, common_words["word"])
                .fill_null(-1)
                .to_numpy()[word_indexes]
            )
            gains = RaggedArray(common_gains[common_indexes], offsets)
            rare_positions = np.flatnonzero(common_indexes < 0)
            rare_offsets = np.searchsorted(rare_positions, offsets)
            parts = (
                RaggedArray.of_binary(part, segmenter.dtype)
                for part in iter_column_chunks([chunk["ids"]])
            )
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "held_out": pc.less(chunk["share"], 0),
                    "score": np.concatenate(
                        [model.log10_probabilities(part) for part in parts]
                    )
                    + gains.sums(),
                    "n_subwords": ids.lengths,
                    "n_tokens": np.diff(offsets),
                    "n_common": np.diff(offsets - rare_offsets),
                    "common_logs": RaggedArray(
                        log_counts[common_indexes], offsets
                    ).sums(),
                    "rare_words": pa.ListArray.from_arrays(
                        rare_offsets.astype(np.int32), words.take(rare_positions)
                    ),
                }
            )

    return corpus.mapInArrow(score_partition, _PARTIAL_SCORES_SCHEMA)
