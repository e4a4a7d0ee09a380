"""Toxicity scoring using positive-unlabelled (PU) learning on confirmed toxic documents and unlabelled text.

Spark samples both sets, counts their words and stems, and selects those significantly over-represented in the toxic
set. An ensemble of classifiers is then fitted on random reweightings of the sample, and their scores are averaged.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm.pu_learning import SparseRows, fit_non_negative_pu, sigmoid
from tallyhouse.llm.ragged import RaggedArray, iter_batch_chunks, iter_column_chunks
from tallyhouse.llm.terms import Words
from tallyhouse.storage.scratch import eager_shuffle_cleanup, spooled
from tallyhouse.workers import ship_library

_STEM_BYTES = (4, 5, 6)
_ROW_BITS = 16
_FILTER_BITS = 20
# Reference word count for length normalisation, which down-weights features in longer texts.
_TYPICAL_WORDS = 500
_MIN_Z_SCORE = 3
_INITIAL_BIAS = -3.0


@dataclass(frozen=True)
class PuTrainingConfig:
    """Sample size limits, feature limit, ensemble size and seed for PU training."""

    max_positives: int = 5_000
    max_unlabelled: int = 20_000
    max_features: int = 2_048
    classifiers: int = 5
    seed: int = 0


@dataclass(frozen=True)
class Vocabulary:
    """Sorted hashes of the words and stems used as model features."""

    features: np.ndarray

    @cached_property
    def _may_be_known(self) -> np.ndarray:
        prefilter = np.zeros(1 << _FILTER_BITS, bool)
        prefilter[self.features % len(prefilter)] = True
        return prefilter

    def vectorise(self, texts: pa.Array) -> SparseRows:
        """Return length-normalised log counts of the vocabulary's features in each text, without truncation."""
        feature_groups = _extract_features(texts)
        flat_indices = []
        for group in feature_groups:
            positions = np.flatnonzero(
                self._may_be_known[group.values & (1 << _FILTER_BITS) - 1]
            )
            positions = positions[np.isin(group.values[positions], self.features)]
            text_indices = np.searchsorted(group.offsets, positions, "right") - 1
            flat_indices.append(
                text_indices * len(self.features)
                + np.searchsorted(self.features, group.values[positions])
            )
        unique_indices, counts = np.unique(
            np.concatenate(flat_indices), return_counts=True
        )
        rows, columns = np.divmod(unique_indices, max(len(self.features), 1))
        length_norms = np.sqrt(1 + feature_groups[0].lengths / _TYPICAL_WORDS)
        return SparseRows(
            rows, columns, np.log2(1 + counts) / length_norms[rows], len(texts)
        )


@dataclass(frozen=True)
class ToxicityModel:
    """Ensemble of linear classifiers. ``weights`` has one row per classifier, with the bias in the last column."""

    features: np.ndarray
    weights: np.ndarray

    def score(self, text: Column | str) -> Column:
        """Score the full text from 0 to 1 using only its words. Null scores the same as text with no known features."""
        ship_library(SparkSession.active())

        @F.arrow_udf("double")
        def toxicity(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
            vocabulary = Vocabulary(self.features)
            for chunk in iter_column_chunks(texts):
                matrix = vocabulary.vectorise(chunk)
                yield pa.array(
                    np.mean(
                        [sigmoid(matrix.margins(weights)) for weights in self.weights],
                        axis=0,
                    )
                )

        return toxicity(text)


def fit_toxicity(
    docs: DataFrame,
    positive_ids: DataFrame,
    prior: float,
    config: PuTrainingConfig = PuTrainingConfig(),
) -> ToxicityModel:
    """Fit a model on ``docs``, given confirmed toxic ``doc_id`` values and ``prior``, the overall toxic fraction.

    Sampling is by id hash, so documents with a null id are ignored. Duplicate rows count once, and documents with the
    same text form one example with a higher weight. With no positives, or a prior of 0, all texts score as non-toxic.
    """
    ship_library(docs.sparkSession)
    with spooled(
        _sample_training_texts(docs, positive_ids, config)
    ) as sample, eager_shuffle_cleanup(docs.sparkSession):
        examples = (
            sample.select("example", "positive", "unlabelled")
            .toArrow()
            .sort_by("example")
        )
        example_ids, positive, unlabelled = (
            column.to_numpy() for column in examples.columns
        )
        if not positive.any() or prior <= 0:
            return ToxicityModel(np.empty(0, np.int64), np.array([[_INITIAL_BIAS]]))
        selected_features = _select_features(
            sample, examples, prior, config.max_features
        )
        vocabulary = Vocabulary(selected_features["feature"].to_numpy())
        entries = (
            _vectorise_sample(sample, vocabulary)
            .toArrow()
            .sort_by([("example", "ascending"), ("column", "ascending")])
        )

    rows = np.searchsorted(example_ids, entries["example"].to_numpy())
    matrix = SparseRows(
        rows,
        entries["column"].to_numpy(),
        entries["value"].to_numpy(),
        len(example_ids),
    )
    initial_weights = np.append(selected_features["start"].to_numpy(), _INITIAL_BIAS)
    bootstrap_weights = np.random.default_rng(config.seed).exponential(
        size=(config.classifiers, len(example_ids))
    )
    weights = [
        fit_non_negative_pu(
            matrix, positive * w, unlabelled * w, prior, initial_weights
        )
        for w in bootstrap_weights
    ]
    return ToxicityModel(vocabulary.features, np.array(weights))


def drop_toxic(docs: DataFrame, model: ToxicityModel, threshold: float) -> DataFrame:
    """Return rows scoring below ``threshold`` with all columns, including non-toxic null, empty and duplicate texts."""
    return docs.filter(model.score(docs["text"]) < threshold)


def _extract_features(texts: pa.Array) -> list[RaggedArray]:
    """Return each text's 48-bit feature hashes: one array for words, followed by one per stem length."""
    words = Words.of(texts)
    feature_groups = [words.hashes(), *map(words.stem_hashes, _STEM_BYTES)]
    return [
        RaggedArray((group.values >> _ROW_BITS).view(np.int64), group.offsets)
        for group in feature_groups
    ]


def _sample_training_texts(
    docs: DataFrame, positive_ids: DataFrame, config: PuTrainingConfig
) -> DataFrame:
    """Return one row per distinct sampled text, with its document counts in the positive and unlabelled samples."""

    def sample_ids(df: DataFrame, size: int, is_positive: bool) -> DataFrame:
        sort_key = F.xxhash64("doc_id", F.lit(is_positive), F.lit(config.seed))
        sampled = df.select("doc_id").dropna().distinct().orderBy(sort_key).limit(size)
        return sampled.withColumn("is_positive", F.lit(is_positive))

    matched_ids = positive_ids.select("doc_id").join(
        docs.select("doc_id"), "doc_id", "semi"
    )
    sampled = sample_ids(matched_ids, config.max_positives, True).union(
        sample_ids(docs, config.max_unlabelled, False)
    )
    texts = docs.select("doc_id", "text").join(F.broadcast(sampled), "doc_id")
    count_exprs = [
        F.size(
            F.collect_set(F.when(F.col("is_positive") == is_positive, F.col("doc_id")))
        ).alias(name)
        for is_positive, name in ((True, "positive"), (False, "unlabelled"))
    ]
    return (
        texts.groupBy("text")
        .agg(*count_exprs)
        .withColumn("example", F.xxhash64("text"))
    )


def _select_features(
    sample: DataFrame, examples: pa.Table, prior: float, max_features: int
) -> pa.Table:
    """Select the features most over-represented in positive examples by z-score, each with an initial weight."""

    def count_partition_features(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in iter_batch_chunks(batches, "text", 4 << 20):
            for start in range(0, len(chunk), 1 << _ROW_BITS - 1):
                yield _count_features(chunk.slice(start, 1 << _ROW_BITS - 1))

    counts = sample.mapInArrow(
        count_partition_features,
        "feature long, texts long, confirmed long, unlabelled long",
    )
    totals = counts.groupBy("feature").agg(
        *(F.sum(name).alias(name) for name in counts.columns[1:])
    )
    num_positive, num_unlabelled = (
        int(np.count_nonzero(examples[name])) for name in ("positive", "unlabelled")
    )
    base_rate = num_positive / len(examples)
    z_score = (F.col("confirmed") - base_rate * F.col("texts")) / F.sqrt(
        base_rate * F.col("texts") + 0.25
    )
    # Estimate P(toxic | feature) by Bayes' rule from the feature's document frequency in each sample.
    unlabelled_frequency = (F.col("unlabelled") + 1) / num_unlabelled
    precision = F.least(
        prior * F.col("confirmed") / num_positive / unlabelled_frequency, F.lit(1.0)
    )
    # A feature must also at least double the odds of toxicity. This excludes common words and keeps the matrix sparse.
    is_informative = (z_score >= _MIN_Z_SCORE) & (precision >= 2 * prior / (1 + prior))
    top_features = (
        totals.filter(is_informative)
        .orderBy(z_score.desc(), "feature")
        .limit(max_features)
    )
    return (
        top_features.select("feature", (precision**2).alias("start"))
        .toArrow()
        .sort_by("feature")
    )


def _count_features(chunk: pa.RecordBatch) -> pa.RecordBatch:
    keys = np.sort(
        np.concatenate(
            [
                group.values << _ROW_BITS - 1 | group.rows
                for group in _extract_features(chunk["text"])
            ]
        )
    )
    features, rows = np.divmod(keys[np.diff(keys, prepend=-1) != 0], 1 << _ROW_BITS - 1)
    run_starts = np.flatnonzero(np.diff(features, prepend=-1))
    offsets = np.append(run_starts, len(rows))
    positive_counts, unlabelled_counts = (
        RaggedArray(chunk[name].to_numpy()[rows] > 0, offsets).sums().astype(np.int64)
        for name in ("positive", "unlabelled")
    )
    counts = {
        "texts": np.diff(offsets),
        "confirmed": positive_counts,
        "unlabelled": unlabelled_counts,
    }
    return pa.record_batch({"feature": features[run_starts], **counts})


def _vectorise_sample(sample: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    def vectorise_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in iter_batch_chunks(batches, "text"):
            matrix = vocabulary.vectorise(chunk["text"])
            example_ids = chunk["example"].take(matrix.rows)
            yield pa.record_batch(
                {
                    "example": example_ids,
                    "column": matrix.columns,
                    "value": matrix.values,
                }
            )

    return sample.select("example", "text").mapInArrow(
        vectorise_partition, "example long, column long, value double"
    )
