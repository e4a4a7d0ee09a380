"""Tests for positive-unlabelled (PU) learning and toxicity scoring."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyhouse.llm.jobs import (
    TOXICITY_THRESHOLD,
    train_toxicity_model,
    toxicity_scores,
)
from tallyhouse.llm.pu_learning import risk_gradient, sigmoid
from tallyhouse.llm.tables import is_held_out, read_corpus_table
from tallyhouse.llm.toxicity import PuTrainingConfig, drop_toxic, fit_toxicity
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, prose

# Made-up words that stand in for real insults.
INSULTS = ["grubwort", "snarfle", "blorpish", "zogbrain"]


def text_of(seed, words=80):
    """Generate synthetic text, appending insults when the seed is a multiple of 5."""
    return " ".join(
        [
            prose(seed, words),
            *random.Random(seed).choices(INSULTS, k=words // 25 * (seed % 5 == 0)),
        ]
    )


@pytest.fixture(scope="module")
def model(spark):
    docs_df = documents(spark, [*map(text_of, range(1000)), *EDGE_CASE_TEXTS])
    positives_df = docs_df.filter("doc_id < 1000 AND doc_id % 15 = 0")
    return fit_toxicity(
        docs_df.union(docs_df.limit(5)),
        positives_df.union(positives_df),
        0.2,
        PuTrainingConfig(max_unlabelled=800),
    )


def test_gradient_reverses_when_corrected_risk_is_negative():
    positive_weights = np.array([1.0, 0])
    unlabelled_weights = np.array([0, 1.0])
    initial_gradient = risk_gradient(
        np.zeros(2), positive_weights, unlabelled_weights, 0.2
    )
    assert initial_gradient.tolist() == pytest.approx([-2 * 0.2 / 4, 1 / 4])
    overfit_logits = np.array([3.0, -3.0])
    assert (unlabelled_weights - 0.2 * positive_weights) @ sigmoid(overfit_logits) < 0
    assert np.sign(
        risk_gradient(overfit_logits, positive_weights, unlabelled_weights, 0.2)
    ).tolist() == [1, -1]


def test_drops_unseen_toxic_documents_and_preserves_other_rows(spark, model):
    texts = [
        *map(text_of, range(2000, 2200)),
        text_of(0, 30_000),
        text_of(1, 30_000),
        *EDGE_CASE_TEXTS,
    ]
    docs_df = documents(spark, texts)
    filtered_df = drop_toxic(docs_df, model, TOXICITY_THRESHOLD)
    assert filtered_df.schema == docs_df.schema
    assert sorted(filtered_df.collect()) == sorted(
        docs_df.filter("doc_id > 200 OR doc_id % 5 != 0").collect()
    )


def test_null_and_empty_text_have_equal_scores(spark, model):
    null_score, empty_score = (
        row[0]
        for row in documents(spark, [None, ""]).select(model.score("text")).collect()
    )
    assert 0 < null_score == empty_score < 0.5


def test_drops_no_rows_without_training_examples(spark):
    empty_df = documents(spark, [])
    docs_df = documents(spark, [text_of(0), None])
    for unlabelled_df, positives_df in (
        (empty_df, docs_df),
        (docs_df, empty_df),
        (docs_df.filter("text IS NULL"), docs_df),
    ):
        assert (
            drop_toxic(
                docs_df,
                fit_toxicity(unlabelled_df, positives_df, 0.1),
                TOXICITY_THRESHOLD,
            ).count()
            == 2
        )


def test_held_out_accuracy_on_sample_documents(spark, sample_dir):
    labels_df = read_corpus_table(spark, sample_dir("sf0.1"), "labels")
    held_out_df = (
        toxicity_scores(spark, sample_dir("sf0.1"))
        .filter("held_out")
        .join(labels_df, "doc_id")
    )
    positive_rate_by_label = dict(
        held_out_df.groupBy("toxic").avg("predicted").collect()
    )
    assert positive_rate_by_label[1] > 0.9 and positive_rate_by_label[0] < 0.01


def test_held_out_labels_do_not_leak_into_training(spark, sample_dir):
    docs_df, labels_df = (
        read_corpus_table(spark, sample_dir("sf0.01"), name)
        for name in ("documents", "labels")
    )
    flipped_df = labels_df.withColumn(
        "toxic", F.when(is_held_out(3), 1 - F.col("toxic")).otherwise(F.col("toxic"))
    )
    assert np.array_equal(
        train_toxicity_model(docs_df, labels_df).weights,
        train_toxicity_model(docs_df.repartition(3), flipped_df).weights,
    )
