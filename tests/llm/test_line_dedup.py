"""Test fuzzy line deduplication against a brute-force reference implementation."""

import random
from itertools import batched, combinations

import pytest
from pyspark.sql import functions as F

from tallyhouse.llm.line_dedup import (
    FuzzyDedupConfig,
    _compute_lsh_buckets,
    _get_bucket_members,
    deduplicate_lines,
    drop_duplicate_lines,
)
from tallyhouse.operators.components import connected_components
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    label_connected_components,
    prose,
)
from tests.support import collect_task_metrics


def brute_force_removed_lines(texts):
    """Return the line numbers to remove from each text, using all-pairs Jaccard similarity."""
    shingles = {
        (doc_id, line_number): {
            line[start : start + 8] for start in range(max(1, len(line) - 7))
        }
        for doc_id, text in enumerate(texts)
        for line_number, line in enumerate((text or "").split("\n"))
        if line.encode().strip()
    }
    similar_pairs = [
        (a, b)
        for a, b in combinations(shingles, 2)
        if 5 * len(shingles[a] & shingles[b]) >= 4 * len(shingles[a] | shingles[b])
    ]
    duplicates = [
        line_id
        for line_id, canonical_id in label_connected_components(
            shingles, similar_pairs
        ).items()
        if line_id != canonical_id
    ]
    return [
        [
            line_number
            for line_doc_id, line_number in duplicates
            if line_doc_id == doc_id
        ]
        for doc_id in range(len(texts))
    ]


def apply_random_edits(line, seed, edits):
    characters = list(line)
    for position in random.Random(seed).sample(range(len(line)), edits):
        characters[position] = "語"
    return "".join(characters)


def test_removes_exact_and_near_duplicates_and_preserves_edge_case_texts(spark):
    lines = [prose(seed, 40) for seed in range(40)]
    texts = [
        *EDGE_CASE_TEXTS,
        *(
            "\n".join(
                [line, "Menu", "", apply_random_edits(lines[seed - 1], seed, 1), line]
            )
            for seed, line in enumerate(lines)
        ),
        *(apply_random_edits(line, 0, 12) for line in lines),
        *(apply_random_edits(prose(99, 20_000), seed, 30) for seed in range(2)),
        "Menu.\nMenu\n",
    ]
    rows = sorted(deduplicate_lines(documents(spark, texts)).collect())
    assert [row.removed_lines for row in rows] == brute_force_removed_lines(texts)
    assert rows[0] == (0, None, 0, [])
    for row, text in zip(rows[1:], texts[1:], strict=True):
        retained_lines = [
            line
            for line_number, line in enumerate(text.split("\n"))
            if line_number not in row.removed_lines
        ]
        assert (row.text, row.n_lines) == (
            "\n".join(retained_lines),
            text.count("\n") + 1,
        )


@pytest.mark.parametrize("slice_lines", [7, 256])
def test_finds_all_duplicates_in_buckets_with_dissimilar_lines(spark, slice_lines):
    base, edit_chain = prose(1, 60), [prose(1, 60)]
    for seed in range(25):
        edit_chain.append(apply_random_edits(edit_chain[-1], seed, 3))
    outliers = [
        apply_random_edits(base, seed, 3 + seed % 6) for seed in range(100, 160)
    ]
    texts = [
        *edit_chain,
        *outliers,
        *(apply_random_edits(line, 7, 2) for line in outliers),
        *[base] * 70,
    ]
    # With one row per band, similar lines almost certainly become candidate pairs, and buckets are large.
    config = FuzzyDedupConfig(band_rows=1, slice_lines=slice_lines)
    rows = sorted(deduplicate_lines(documents(spark, texts), config).collect())
    assert [row.removed_lines for row in rows] == brute_force_removed_lines(texts)


def test_second_pass_edges_merge_components_without_reprocessing_lines(
    spark, monkeypatch
):
    texts, component_results = [prose(1, 60)], []
    for seed in range(25):
        texts.append(apply_random_edits(texts[-1], seed, 3))
    texts += [
        apply_random_edits(prose(seed // 2, 60), seed, 1) for seed in range(100, 300)
    ]

    def connected_components_spy(edges):
        component_results.append(connected_components(edges))
        return component_results[-1]

    monkeypatch.setattr(
        "tallyhouse.llm.line_dedup.connected_components", connected_components_spy
    )
    rows = deduplicate_lines(
        documents(spark, texts), FuzzyDedupConfig(band_rows=1)
    ).collect()
    expected = brute_force_removed_lines(texts)
    assert [row.removed_lines for row in sorted(rows)] == expected
    first_pass_count, second_pass_count = (df.count() for df in component_results)
    assert (
        second_pass_count > 0
        and first_pass_count + second_pass_count == expected.count([0])
    )


def test_bucket_member_lookup_collects_few_bytes_per_shared_bucket(spark, settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    lines = spark.range(0, 400_000, numPartitions=2).selectExpr(
        "id AS line", "id DIV 2 AS bucket0"
    )
    shared_buckets = spark.range(0, 200_000, numPartitions=2).toDF("bucket")
    member_counts = []
    result_sizes = collect_task_metrics(
        spark,
        "Result Size",
        lambda: member_counts.append(
            _get_bucket_members(lines, shared_buckets).count()
        ),
    )
    assert member_counts == [400_000]
    assert sum(result_sizes) < 5 * 200_000


def test_recall_just_above_the_threshold(spark):
    lines = [prose(seed, 60)[:290] for seed in range(400)]
    pairs = [
        f"{line}\n{apply_random_edits(line, seed, 4)}"
        for seed, line in enumerate(lines)
    ]
    expected = [brute_force_removed_lines([pair])[0] for pair in pairs]
    actual = [
        row.removed_lines
        for row in sorted(deduplicate_lines(documents(spark, pairs)).collect())
    ]
    assert all(
        actual_lines in ([], expected_lines)
        for actual_lines, expected_lines in zip(actual, expected, strict=True)
    )
    assert actual.count([1]) >= 0.96 * expected.count([1]) > 50


@pytest.mark.parametrize(
    ("shingle_chars", "length", "edits"), [(8, 75, 1), (5, 290, 6)]
)
def test_band_collision_rate_matches_jaccard_prediction(
    spark, shingle_chars, length, edits
):
    def get_shingles(line):
        return {
            line[start : start + shingle_chars]
            for start in range(len(line) - shingle_chars + 1)
        }

    config = FuzzyDedupConfig(shingle_chars)
    lines = [prose(seed, 60)[:length] for seed in range(2000)]
    pairs = [
        (line, apply_random_edits(line, seed, edits)) for seed, line in enumerate(lines)
    ]
    similarities = [
        len(get_shingles(a) & get_shingles(b)) / len(get_shingles(a) | get_shingles(b))
        for a, b in pairs
    ]
    bucket_rows = sorted(
        _compute_lsh_buckets(
            documents(spark, ["\n".join(pair) for pair in pairs]), config
        ).collect()
    )
    collision_counts = [
        len(set(a[-config.bands :]) & set(b[-config.bands :]))
        for a, b in batched(bucket_rows, 2)
    ]
    assert sum(collision_counts) == pytest.approx(
        config.bands * sum(similarity**config.band_rows for similarity in similarities),
        rel=0.05,
    )
    assert sum(map(bool, collision_counts)) == pytest.approx(
        sum(map(config.recall, similarities)), rel=0.015
    )


def test_preserves_columns_and_drops_fully_duplicated_documents(spark):
    texts = [
        "first\nsecond",
        "second\n\nfirst",
        "own\nfirst",
        "own\nfirst",
        "own\nno id",
        None,
        "",
        "\n",
    ]
    docs = documents(spark, texts, [1, 2, 3, 3, None, 4, 5, 6]).withColumn(
        "n_chars", F.lit(99).cast("long")
    )
    deduplicated = drop_duplicate_lines(docs)
    assert deduplicated.dtypes == docs.dtypes
    assert sorted(
        (
            (row.doc_id, row.text, row.n_chars, row.removed)
            for row in deduplicated.collect()
        ),
        key=repr,
    ) == [
        (1, "first\nsecond", 99, "extra"),
        (3, "own", 3, "extra"),
        (3, "own", 3, "extra"),
        (4, None, 99, "extra"),
        (5, "", 99, "extra"),
        (6, "\n", 99, "extra"),
        (None, "no id", 5, "extra"),
    ]


def test_no_documents(spark):
    assert deduplicate_lines(documents(spark, [])).collect() == []
