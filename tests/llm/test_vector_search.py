"""Tests for LSH forest and threshold algorithm vector search against brute-force references."""

from math import inf, nan

import duckdb
import numpy as np
import pytest

from tallyhouse.llm.jobs import QUANTISED_TOP_K_SQL, threshold_top_k
from tallyhouse.llm.prefix_forest import (
    LshForestConfig,
    approximate_neighbours,
    measure_recall,
)
from tallyhouse.llm.tables import read_corpus_table
from tallyhouse.llm.threshold_search import exact_top_k, threshold_search
from tallyhouse.llm.vector_search import TopK
from tallyhouse.session import create_small_df
from tests.llm.corpus import with_conflicting_columns
from tests.support import assert_same_rows

INVALID_VECTORS = [
    (900, None),
    (901, [1.0, None]),
    (902, [nan, 1.0]),
    (903, [1.0, -inf]),
    (None, [9.0, 9.0]),
]


def make_vectors_df(spark, rows):
    return with_conflicting_columns(
        create_small_df(spark, rows, "vec_id long, embedding array<float>")
    )


def brute_force_top_k(matrix, query_ids, k):
    rows = []
    for query_id in query_ids:
        scores = (matrix * matrix[query_id]).sum(axis=1)
        top_ids = sorted(
            (i for i in range(len(matrix)) if i != query_id),
            key=lambda i: (-scores[i], i),
        )[:k]
        rows += [
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(top_ids, 1)
        ]
    return rows


@pytest.fixture
def rows_left(monkeypatch):
    """Record the number of unscored rows in the shard after each ``TopK.offer`` call."""
    unscored_counts, original_offer = [], TopK.offer
    monkeypatch.setattr(
        TopK,
        "offer",
        lambda top_k, rows: (
            original_offer(top_k, rows),
            unscored_counts.append(top_k.rows_left),
        ),
    )
    return unscored_counts


@pytest.mark.parametrize("dimensions", [1, 3, 40])
def test_threshold_algorithm_is_exact_across_shards_with_ties(spark, dimensions):
    matrix = (
        np.random.default_rng(dimensions)
        .integers(-3, 4, (600, dimensions))
        .astype(np.float32)
        / 100
    )
    matrix[::3], matrix[7] = matrix[0], 0
    vectors_df = make_vectors_df(
        spark, [*enumerate(matrix.tolist()), (5, matrix[5].tolist()), *INVALID_VECTORS]
    )
    result_df = exact_top_k(
        vectors_df,
        vectors_df.filter("vec_id % 7 = 0"),
        5,
        shard_rows=250,
        block_rows=50,
    )
    expected = brute_force_top_k(
        np.floor(256 * matrix.astype(float)).astype(int), range(0, 600, 7), 5
    )
    assert sorted(result_df.collect()) == expected


def test_threshold_algorithm_stops_early(rows_left):
    matrix = np.random.default_rng(0).normal(0, 1000, (20_000, 2)).astype(np.int64)
    [(top_ids, _)] = threshold_search(matrix, matrix[:1], np.array([0]), 5)
    assert top_ids.tolist() == [
        vec_id for _, _, vec_id, _ in brute_force_top_k(matrix, [0], 5)
    ]
    assert rows_left[-1] > 18_000


def test_threshold_top_k_job_matches_reference_sql(spark, sample_dir):
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW embeddings AS FROM '{sample_dir('sf0.1')}/embeddings.parquet'"
        )
        expected = connection.sql(QUANTISED_TOP_K_SQL).to_arrow_table()
    assert_same_rows(threshold_top_k(spark, sample_dir("sf0.1")), expected)


def test_lsh_forest_finds_maximum_inner_products_with_varying_norms(spark):
    rng = np.random.default_rng(1)
    matrix = (rng.normal(size=(1500, 24)) * rng.uniform(0.2, 3, (1500, 1))).astype(
        np.float32
    )
    matrix[::3] = matrix[0]
    vectors_df = make_vectors_df(spark, list(enumerate(matrix.tolist())))
    rows = sorted(
        approximate_neighbours(
            vectors_df, vectors_df.filter("vec_id % 20 = 0"), 20, shard_rows=600
        ).collect()
    )
    exact_pairs = {
        (query_id, vec_id)
        for query_id, _, vec_id, _ in brute_force_top_k(
            matrix.astype(float), range(0, 1500, 20), 20
        )
    }
    assert len(rows) == len(exact_pairs)
    assert len(
        exact_pairs & {(row.query_id, row.vec_id) for row in rows}
    ) >= 0.95 * len(exact_pairs)
    assert rows == sorted(rows, key=lambda row: (row.query_id, -row.score, row.vec_id))
    inner_products = [
        matrix[row.query_id].astype(float) @ matrix[row.vec_id] for row in rows
    ]
    assert [row.score for row in rows] == pytest.approx(inner_products, rel=1e-12)


def test_lsh_forest_scores_few_candidates_on_clustered_data(rows_left):
    rng = np.random.default_rng(2)
    matrix = np.repeat(rng.normal(size=(200, 32)), 25, axis=0) + rng.normal(
        0, 0.1, (5000, 32)
    )
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    [(top_ids, _)] = LshForestConfig()(matrix, matrix[:1], np.array([0]), 10)
    assert max(top_ids) < 25
    assert rows_left[-1] > 4900


def test_recall_on_sample_embeddings(spark, sample_dir):
    vectors_df = read_corpus_table(spark, sample_dir("sf0.1"), "embeddings")
    assert measure_recall(vectors_df, vectors_df.filter("vec_id % 20 = 0"), 20) >= 0.95


def test_edge_case_vectors_and_fewer_than_k_candidates(spark):
    finite_vectors = [
        (1, [1.0, 0.0]),
        (2, [2.0, 1.0]),
        (2, [2.0, 1.0]),
        (3, [0.0, 0.0]),
        (4, [1.0]),
        (5, []),
    ]
    vectors_df = make_vectors_df(spark, [*finite_vectors, *INVALID_VECTORS])
    assert sorted(approximate_neighbours(vectors_df, vectors_df, 5).collect()) == [
        (1, 1, 2, 2.0),
        (2, 1, 1, 2.0),
    ]
    vectors_df = vectors_df.union(make_vectors_df(spark, [(6, [1e30, 1.0])]))
    assert sorted(exact_top_k(vectors_df, vectors_df, 5, scale=1).collect()) == [
        *[(1, 1, 2, 2), (1, 2, 3, 0)],
        *[(2, 1, 1, 2), (2, 2, 3, 0)],
        *[(3, 1, 1, 0), (3, 2, 2, 0)],
    ]


@pytest.mark.parametrize("search", [approximate_neighbours, exact_top_k])
def test_returns_no_rows_without_queries_or_candidates(spark, search):
    empty_df = make_vectors_df(spark, [])
    single_row_df = make_vectors_df(spark, [(1, [1.0])])
    assert [
        search(*inputs, 3).collect()
        for inputs in (
            (empty_df, single_row_df),
            (single_row_df, empty_df),
            (single_row_df, single_row_df),
        )
    ] == [[], [], []]
