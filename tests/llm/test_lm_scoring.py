"""Tests for the attention language model and corpus scoring."""

import random
import tracemalloc
from collections import Counter
from dataclasses import replace
from math import log10
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest

from tallyhouse.llm.attention import (
    AttentionModel,
    Network,
    ModelConfig,
    build_context_windows,
)
from tallyhouse.llm.jobs import lm_scores
from tallyhouse.llm.lm_scoring import (
    TrainingConfig,
    _normalize_texts,
    _count_words,
    _WordSegmenter,
    score_documents,
)
from tallyhouse.llm.ragged import RaggedArray
from tallyhouse.llm.spelling import SpellingModel, with_spelling_gains
from tallyhouse.llm.subwords import resolve_vocabulary_path
from tallyhouse.llm.tables import is_held_out
from tallyhouse.session import create_small_df
from tallyhouse.storage.scratch import persist_to_scratch
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, prose
from tests.support import collect_task_metrics

TOKENS = [bytes([letter]) for letter in b"abcdefghijk"]
END_TOKEN_ID = len(TOKENS)
SMALL_SHAPE = ModelConfig(classes=6, context=6, stride=4, windows_per_step=16)


def untrained(config=SMALL_SHAPE):
    return AttentionModel.untrained(
        config, TOKENS, np.full(END_TOKEN_ID + 1, 10.0), seed=0
    )


def make_ragged(*rows):
    return RaggedArray.of_lengths(
        np.concatenate(rows).astype(np.uint16), np.array([len(row) for row in rows])
    )


def scores(spark, texts, ids=None, **options):
    vocab_path = resolve_vocabulary_path("byte_bpe_multi_50k.tiktoken")
    return score_documents(
        documents(spark, texts, ids), is_held_out(5), vocab_path, **options
    ).collect()


def test_context_windows_overlap_and_target_each_token_once():
    rows = [np.arange(length) % END_TOKEN_ID for length in (1, 4, 5, 23)]
    windows = build_context_windows(make_ragged(*rows), SMALL_SHAPE, END_TOKEN_ID)
    for doc_index, row in enumerate(rows):
        doc_mask = windows.documents == doc_index
        assert (
            windows.targets[doc_mask][windows.is_token[doc_mask]].tolist()
            == row.tolist()
        )
    assert windows.inputs[windows.documents == 3][:3].tolist() == [
        [END_TOKEN_ID, END_TOKEN_ID, END_TOKEN_ID, 0, 1, 2],
        [1, 2, 3, 4, 5, 6],
        [5, 6, 7, 8, 9, 10],
    ]


@pytest.mark.parametrize("length", [1, 3, 4, 9])
def test_next_token_probabilities_sum_to_one(length):
    model = replace(untrained(), weights=untrained().weights * 3)
    prefix = np.arange(length)
    prefix_logp, *extended_logps = model.log10_probabilities(
        make_ragged(
            prefix, *(np.append(prefix, token) for token in range(END_TOKEN_ID + 1))
        )
    )
    assert sum(10 ** (logp - prefix_logp) for logp in extended_logps) == pytest.approx(
        1, abs=1e-4
    )


@pytest.mark.parametrize("sharpness", [1, 30], ids=["mild scores", "clipped scores"])
def test_gradients_match_finite_differences(sharpness):
    model = replace(untrained(), weights=untrained().weights.astype(np.float64) * 3)
    Network(model).query *= sharpness
    ids = make_ragged(np.random.default_rng(0).integers(END_TOKEN_ID, size=15))
    windows = build_context_windows(ids, model.shape, END_TOKEN_ID)
    input_grads, layer_grads = Network(model).gradients(
        windows.inputs, model.token_class[windows.targets], windows.is_token
    )
    embedding_grads = np.zeros((END_TOKEN_ID + 1, SMALL_SHAPE.width))
    np.add.at(embedding_grads, windows.inputs, input_grads)
    direction = np.random.default_rng(1).normal(size=len(model.weights)) * 1e-6
    perturbed_models = (
        replace(model, weights=model.weights + sign * direction) for sign in (1, -1)
    )
    logp_plus, logp_minus = (
        perturbed.log10_probabilities(ids)[0] for perturbed in perturbed_models
    )
    assert np.append(embedding_grads, layer_grads) @ direction == pytest.approx(
        (logp_minus - logp_plus) * np.log(10) / 2, rel=1e-3
    )


def test_batch_gradients_match_per_window_gradients_with_bounded_memory():
    model = untrained(ModelConfig())
    windows = build_context_windows(
        make_ragged(np.random.default_rng(0).integers(END_TOKEN_ID, size=8005)),
        model.shape,
        END_TOKEN_ID,
    )
    network = Network(model)
    batch = (windows.inputs, model.token_class[windows.targets], windows.is_token)
    tracemalloc.start()
    input_grads, layer_grads = network.gradients(*batch)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak_bytes < 2 * input_grads.nbytes
    window_grads = [
        network.gradients(*(array[[window]] for array in batch))
        for window in range(len(input_grads))
    ]
    np.testing.assert_allclose(
        input_grads, np.concatenate([grad for grad, _ in window_grads]), atol=1e-5
    )
    np.testing.assert_allclose(
        layer_grads, sum(grad for _, grad in window_grads), atol=1e-3
    )


def test_normalization_matches_ascii_whitespace_split():
    texts = [
        text or "" for text in (*EDGE_CASE_TEXTS, "\x08A\tB\x0e\rC\x1f", "", "last\n")
    ]
    expected = [b" ".join([b"", *text.encode().lower().split()]) for text in texts]
    assert _normalize_texts(pa.array(texts)).to_pylist() == expected
    assert [_normalize_texts(pa.array([text]))[0].as_py() for text in texts] == expected


def test_word_counts_are_aggregated_before_shuffle(spark):
    rng = random.Random(0)
    texts = [
        [
            (0, *rng.choices(range(1, END_TOKEN_ID), k=rng.randrange(6)))
            for _ in range(300)
        ]
        for _ in range(12)
    ]
    rows = [
        (np.concatenate(text).astype("<u2").tobytes(), i % 3 - 1)
        for i, text in enumerate(texts)
    ]
    corpus_df = persist_to_scratch(
        create_small_df(spark, rows, "ids binary, share int").repartition(3)
    )
    actual = []
    counts_df = _count_words(
        corpus_df, _WordSegmenter(np.arange(END_TOKEN_ID + 1) == 0, np.dtype("<u2"))
    )
    assert (
        sum(
            collect_task_metrics(
                spark,
                "Shuffle Records Written",
                lambda: actual.extend(counts_df.collect()),
            )
        )
        < 100
    )
    train_counts = Counter(
        word for i, text in enumerate(texts) if i % 3 for word in text
    )
    expected = sorted({(word, train_counts[word]) for text in texts for word in text})
    assert (
        sorted(
            (tuple(np.frombuffer(word, "<u2").tolist()), count)
            for word, count in actual
        )
        == expected
    )


def test_attention_learns_to_copy_an_earlier_token():
    def make_copy_task(seed):
        tokens = np.random.default_rng(seed).integers(1, END_TOKEN_ID, 8000)
        return make_ragged(
            np.column_stack([tokens, np.zeros_like(tokens), tokens]).ravel()
        )

    model, _ = untrained(replace(SMALL_SHAPE, classes=END_TOKEN_ID + 1)).trained_on(
        [make_copy_task(0), make_copy_task(1)]
    )
    # Under a bigram model, two of every three tokens would each have a log10 loss of at least 1.
    assert -model.log10_probabilities(make_copy_task(2))[0] / 8000 < 1.4


def test_regrouping_clusters_similar_embeddings_and_separates_word_starts():
    model = untrained()
    ids = np.arange(END_TOKEN_ID + 1)
    Network(model).embeddings[:] = (ids % 2)[:, None]
    regrouped = model.regrouped(8, ids >= 6, np.full(END_TOKEN_ID + 1, 10.0))
    classes = [
        np.flatnonzero(regrouped.token_class == class_id).tolist()
        for class_id in range(regrouped.shape.classes)
    ]
    assert sorted(classes) == [[0, 2, 4], [1, 3, 5], [6, 8, 10], [7, 9, 11]]
    assert (
        10 ** regrouped.log10_probabilities(make_ragged(*ids[:, None]))
    ).sum() == pytest.approx(1)


@pytest.mark.parametrize("start", [[0], [0, 1], [3, 1], [0, 1, 2], [9, 9]])
def test_spelling_model_keeps_within_class_probabilities_normalized(start):
    model = untrained()
    known_words = make_ragged([0], [0, 1, 2], [0, 1, 4], [0, 2], [5, 1, 1])
    spelling = SpellingModel.of(
        known_words, np.array([9, 7, 2, 3, 4]), model.token_class, model.log_share
    )
    prefix_gain, *extended_gains = spelling.log10_gains(
        make_ragged(start, *([*start, token] for token in range(END_TOKEN_ID + 1)))
    )
    probabilities = np.exp(model.log_share) * 10 ** (
        np.array(extended_gains) - prefix_gain
    )
    assert np.bincount(model.token_class, probabilities) == pytest.approx(
        np.ones(model.shape.classes)
    )


def test_spelling_model_conditions_on_full_word_prefix():
    model = untrained()
    spelling = SpellingModel.of(
        make_ragged([0, 5, 1], [9, 5, 2]),
        np.array([4, 4]),
        model.token_class,
        model.log_share,
    )
    known_gain, mixed_gain, unrelated_gain = spelling.log10_gains(
        make_ragged([0, 5, 1], [0, 5, 2], [7, 7])
    )
    assert known_gain - mixed_gain == pytest.approx(log10(3)) and unrelated_gain == 0


@pytest.mark.parametrize("block_bytes", [40, 1 << 20])
def test_blockwise_spelling_gains_match_in_memory_model(spark, block_bytes):
    model, rng = untrained(), random.Random(0)
    distinct_words = {
        tuple(rng.choices(range(4), k=rng.choice([1, 2, 3, 4, 5, 30])))
        for _ in range(400)
    }
    words = make_ragged(*distinct_words)
    counts = np.array(rng.choices([0, 2, 3, 50], k=len(distinct_words)))
    reference = SpellingModel.of(
        words.take(np.flatnonzero(counts)),
        counts[counts > 0],
        model.token_class,
        model.log_share,
    )
    keys = words.to_binary().to_pylist()
    counts_df = create_small_df(
        spark, list(zip(keys, counts.tolist(), strict=True)), "word binary, count long"
    )
    rows = with_spelling_gains(
        counts_df, model.token_class, model.log_share, words.values.dtype, block_bytes
    ).collect()
    expected = dict(zip(keys, reference.log10_gains(words), strict=True))
    assert {bytes(row.word): row.gain for row in rows} == pytest.approx(expected)


def test_scores_do_not_depend_on_which_words_are_broadcast(spark):
    texts = [prose(seed) for seed in range(30)]
    join_scores, broadcast_scores = (
        {row.doc_id: row.score for row in scores(spark, texts, most_common_words=limit)}
        for limit in (1, 1 << 22)
    )
    assert join_scores == pytest.approx(broadcast_scores, rel=1e-3)


def test_model_beats_unigram_baseline_on_held_out_documents(spark, sample_dir):
    held_out_df = lm_scores(spark, sample_dir("sf0.1")).filter("held_out")
    score, base_score = held_out_df.selectExpr(
        "sum(score) / sum(n_tokens)", "sum(base_score) / sum(n_tokens)"
    ).first()
    assert score > base_score


@pytest.mark.parametrize("most_common_words", [1, 50, 1 << 22])
def test_baseline_matches_reference_unigram_model_on_edge_cases(
    spark, most_common_words
):
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *(prose(seed) for seed in range(20)),
        prose(1, 30_000),
        "twice",
        "twice",
        "no id",
    ]
    ids = [*range(len(texts) - 3), 900, 900, None]
    tokenized_docs = [[*(text or "").encode().lower().split(), "end"] for text in texts]
    held_out_flags = [
        doc_id is not None and crc32(str(doc_id).encode()) % 5 == 1 for doc_id in ids
    ]
    counts = Counter(
        token
        for doc, held_out in zip(tokenized_docs, held_out_flags, strict=True)
        if not held_out
        for token in doc
    )
    denominator = counts.total() + 0.5 * (len(counts) + 1)
    rows = scores(spark, texts, ids, most_common_words=most_common_words)
    assert Counter(row.doc_id for row in rows) == Counter(ids)
    for row in rows:
        tokens = tokenized_docs[ids.index(row.doc_id)]
        assert row[1:5] == (
            held_out_flags[ids.index(row.doc_id)],
            len(tokens),
            sum(t in counts for t in tokens),
            counts.total(),
        )
        assert row.base_score == pytest.approx(
            sum(log10((counts[token] + 0.5) / denominator) for token in tokens)
        )
        assert -np.inf < row.score < 0


def test_held_out_text_is_excluded_from_training_and_outscores_scrambled_text(spark):
    held_out_ids = [
        doc_id for doc_id in range(400) if crc32(str(doc_id).encode()) % 5 == 1
    ]
    original_texts = [prose(seed) for seed in range(400)]
    # Synthetic test data: deliberately corrupt the held-out texts by shuffling their characters.
    scrambled_texts = [
        (
            "".join(random.Random(0).sample(text, len(text)))
            if doc_id in held_out_ids
            else text
        )
        for doc_id, text in enumerate(original_texts)
    ]
    config = TrainingConfig(ModelConfig(windows_per_step=32))
    original_rows, scrambled_rows = (
        {row.doc_id: row for row in scores(spark, texts, training=config)}
        for texts in (original_texts, scrambled_texts)
    )
    for doc_id, row in original_rows.items():
        if doc_id in held_out_ids:
            assert (
                row.score / row.n_subwords
                > scrambled_rows[doc_id].score / scrambled_rows[doc_id].n_subwords + 0.5
            )
        else:
            assert row.score == pytest.approx(scrambled_rows[doc_id].score, rel=0.02)


def test_scoring_without_training_documents(spark):
    assert scores(spark, []) == []
    [row] = scores(spark, ["only held out"], [3])
    assert row[1:6] == (True, 4, 0, 0, 0)
