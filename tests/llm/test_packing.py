"""Tests for BM25 retrieval and retrieval-based sequence packing."""

import pickle
import tracemalloc
from collections import Counter, defaultdict
from itertools import accumulate
from math import log
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest

from tallyhouse.llm.bm25 import FREQUENCY_BITS, Bm25Index, Postings, Bm25Weighting
from tallyhouse.llm.bm25_search import CorpusSearch, _CandidateBlock, _QueryChunk
from tallyhouse.llm.jobs import build_packed_pieces
from tallyhouse.llm.packing import (
    PackingConfig,
    assemble_sequences,
    pack_documents,
    compute_retrieval_order,
)
from tallyhouse.llm.shard_layout import (
    NUM_TEXT_CLASSES,
    ShardLayout,
    classify_texts,
    compute_text_sizes,
)
from tallyhouse.llm.subwords import resolve_vocabulary_path
from tallyhouse.llm.terms import Words
from tallyhouse.session import default_setting, create_small_df
from tallyhouse.storage.scratch import persist_to_scratch
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, prose, load_tiktoken_encoding
from tests.support import collect_task_metrics


def run_packing(docs_df, **options):
    return pack_documents(
        docs_df,
        resolve_vocabulary_path("byte_bpe_50k.json"),
        PackingConfig(end_id=1, **options),
    )


def group_rows(rows, group_key, sort_key):
    groups = defaultdict(list)
    for row in sorted(rows, key=lambda row: row[sort_key]):
        groups[row[group_key]].append(row)
    return groups


def test_scores_match_bm25_formula():
    texts = [prose(seed, 20 + 5 * seed) for seed in range(30)]
    words = Words.of(pa.array(texts)).hashes()
    frequencies = np.bincount(
        Postings.of(words).frequency_buckets, minlength=1 << FREQUENCY_BITS
    )
    index = Bm25Index(
        words, Bm25Weighting.of(frequencies, len(texts), len(words.values))
    )
    term_counts = [Counter(text.split()) for text in texts]
    doc_freqs = Counter(word for counts in term_counts for word in counts)
    avg_length = len(words.values) / len(texts)

    def compute_weight(word, counts):
        idf = max(
            0, log((len(texts) - doc_freqs[word] + 0.5) / (doc_freqs[word] + 0.5))
        )
        return (
            idf
            * counts[word]
            * 2.2
            / (counts[word] + 1.2 * (0.25 + 0.75 * counts.total() / avg_length))
        )

    assert index.scores(29)[:29] == pytest.approx(
        [
            sum(compute_weight(word, counts) for word in term_counts[29])
            for counts in term_counts[:29]
        ]
    )


def test_packs_each_token_exactly_once_without_gaps(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        *map(prose, range(60)),
        prose(0, 20_000),
        "twice",
        "twice",
        "no id",
    ]
    ids = [*range(len(texts) - 3), 900, 900, None]
    pieces_df = build_packed_pieces(documents(spark, texts, ids))
    encoding = load_tiktoken_encoding("byte_bpe_50k.tiktoken")
    rows = pieces_df.collect()
    by_document = group_rows(rows, "doc_id", "start")
    by_sequence = group_rows(rows, "sequence_id", "offset")
    for doc_id, text in zip(ids, texts, strict=True):
        pieces, tokens = by_document[doc_id], np.array(
            [*encoding.encode_ordinary(text or ""), 1], "<u4"
        )
        assert [*(row.start for row in pieces), len(tokens)] == list(
            accumulate((row.length for row in pieces), initial=0)
        )
        for row in pieces:
            assert (row.ids_crc32, row.doc_tokens) == (
                crc32(tokens[row.start :][: row.length]),
                len(tokens),
            )
    sizes = []
    for sequence in sorted(assemble_sequences(pieces_df).collect()):
        pieces = by_sequence[sequence.sequence_id]
        *offsets, size = accumulate((row.length for row in pieces), initial=0)
        assert ([row.offset for row in pieces], sequence.ids) == (
            offsets,
            b"".join(row.ids for row in pieces),
        )
        sizes.append(size)
    assert set(sizes[:-1]) == {2048} and sizes[-1] <= 2048


def test_packs_same_topic_documents_together(spark):
    texts = [
        f"{prose(seed, 30)} topic{seed % 20} subject{seed % 20} theme{seed % 20}"
        for seed in range(200)
    ]
    sequences = group_rows(
        run_packing(documents(spark, texts), window=256).collect(),
        "sequence_id",
        "offset",
    ).values()
    topic_matches = [
        row.doc_id % 20 == seed.doc_id % 20
        for seed, *neighbours in sequences
        for row in neighbours
    ]
    assert sum(topic_matches) > 0.6 * len(topic_matches)


def test_packing_selects_top_unused_neighbours_across_shards(spark, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    texts = [prose(seed if seed % 7 else 0, 10 + seed % 7 * 5) for seed in range(700)]
    words = Words.of(pa.array(texts)).hashes()
    encoding = load_tiktoken_encoding("byte_bpe_50k.tiktoken")
    frequencies = np.bincount(
        Postings.of(words).frequency_buckets, minlength=1 << FREQUENCY_BITS
    )
    index = Bm25Index(
        words, Bm25Weighting.of(frequencies, len(texts), len(words.values))
    )
    unused_ids = list(range(len(texts)))
    expected = []
    position = 0
    while unused_ids:
        window_end = position + -position % 256
        scores = (
            index.scores(expected[-1])
            if position < window_end
            else np.zeros(len(texts))
        )
        for doc_id in sorted(unused_ids, key=(-scores).__getitem__):
            unused_ids.remove(doc_id)
            expected.append(doc_id)
            position += len(encoding.encode_ordinary(texts[doc_id])) + 1
            if position >= window_end:
                break
    rows = (
        run_packing(documents(spark, texts), window=256, shard_bytes=15_000)
        .filter("start = 0")
        .collect()
    )
    assert [
        row.doc_id
        for row in sorted(rows, key=lambda row: (row.sequence_id, row.offset))
    ] == expected


def test_packing_avoids_skew_from_duplicates_and_ignores_input_partitioning(spark):
    docs_df = documents(spark, [prose(seed if seed % 3 else 0) for seed in range(600)])
    rows = sorted(run_packing(docs_df, shard_bytes=20_000).collect())
    assert rows == sorted(
        run_packing(docs_df.repartition(5), shard_bytes=20_000).collect()
    )
    assert (
        max(Counter(row.sequence_id >> 32 for row in rows if row.start == 0).values())
        < 60
    )


def test_empty_corpus_and_empty_documents(spark):
    assert run_packing(documents(spark, [])).collect() == []
    assert [
        row.offset
        for row in sorted(run_packing(documents(spark, [None, "", None])).collect())
    ] == [0, 1, 2]


def build_indexes(texts, num_shards):
    """Return a global BM25 index, the document IDs by shard, and the per-shard indexes."""
    words = Words.of(pa.array(texts)).hashes()
    frequencies = np.bincount(
        Postings.of(words).frequency_buckets, minlength=1 << FREQUENCY_BITS
    )
    weighting = Bm25Weighting.of(frequencies, len(texts), len(words.values))
    ids_by_shard = dict(
        enumerate(
            np.array_split(np.random.default_rng(0).permutation(len(texts)), num_shards)
        )
    )
    return (
        Bm25Index(words, weighting),
        ids_by_shard,
        [Bm25Index(words.take(ids), weighting) for ids in ids_by_shard.values()],
    )


def rank_candidates(index, query_id, is_candidate):
    candidates = np.flatnonzero(is_candidate)
    return candidates[
        np.argsort(-index.scores(query_id)[candidates], kind="stable")
    ].tolist()


def test_search_bounds_memory_per_query_term_and_breaks_ties_by_id():
    texts = [
        prose(seed if seed % 4 else 0, 300 * bool(seed % 50)) for seed in range(1200)
    ]
    (global_index, ids_by_shard, indexes), is_candidate = (
        build_indexes(texts, 3),
        np.arange(len(texts)) % 5 > 0,
    )
    tracemalloc.start()
    query_chunks = [
        _QueryChunk(index, ids_by_shard[shard], np.ones(index.size, bool), 8)
        for shard, index in enumerate(indexes)
    ]
    for shard, index in enumerate(indexes):
        _CandidateBlock(
            [{"shard": shard, "index": pickle.dumps(index)}], ids_by_shard, is_candidate
        ).offer_to(query_chunks)
    retained_bytes, _ = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert retained_bytes < 4 * 300 * len(texts)
    for queries in query_chunks:
        assert queries.lists()[::5].tolist() == [
            rank_candidates(global_index, query_id, is_candidate)[:8]
            for query_id in queries.numbers[::5]
        ]


def test_search_prunes_shards_that_cannot_reach_top_k(monkeypatch):
    texts = [
        prose(seed, 40) if seed % 3 else f"x{prose(seed, 40).replace(' ', ' x')}"
        for seed in range(300)
    ]
    texts[3] += f" {texts[1]}"
    words = Words.of(pa.array(texts)).hashes()
    all_docs_mask = np.ones(300, bool)
    frequencies = np.bincount(
        Postings.of(words).frequency_buckets, minlength=1 << FREQUENCY_BITS
    )
    weighting = Bm25Weighting.of(frequencies, len(texts), len(words.values))
    ids_by_shard = {shard: np.arange(shard, 300, 3) for shard in (1, 2, 0)}
    indexes = {
        shard: Bm25Index(words.take(ids), weighting)
        for shard, ids in ids_by_shard.items()
    }
    recorded_scores = []
    score_fn = _CandidateBlock._scores
    monkeypatch.setattr(
        _CandidateBlock,
        "_scores",
        lambda *args: recorded_scores.append(score_fn(*args)) or recorded_scores[-1],
    )
    queries = _QueryChunk(indexes[1], ids_by_shard[1], all_docs_mask[:100], 8)
    global_index = Bm25Index(words, weighting)
    for shard, index in indexes.items():
        _CandidateBlock(
            [{"shard": shard, "index": pickle.dumps(index)}],
            ids_by_shard,
            all_docs_mask,
        ).offer_to([queries])
    assert queries.lists().tolist() == [
        rank_candidates(global_index, query_id, all_docs_mask)[:8]
        for query_id in ids_by_shard[1]
    ]
    assert 3 in queries.lists()[0]
    assert sum(scores.size for scores in recorded_scores) == 100 * 200 + 100


def test_shards_are_balanced_and_group_texts_by_vocabulary_and_length():
    categories = [
        (word, size)
        for _ in range(500)
        for word in ("the ", "und ")
        for size in (10, 80)
    ]
    texts = pa.array(
        [
            word * size + prose(seed, size)
            for seed, (word, size) in enumerate(categories)
        ]
    )
    sizes = compute_text_sizes(texts)
    hashes = np.random.default_rng(0).integers(-(1 << 62), 1 << 62, len(texts))
    text_classes = classify_texts(Postings.of(Words.of(texts).hashes()), sizes)
    shard_ids = ShardLayout(
        np.bincount(text_classes, sizes, NUM_TEXT_CLASSES), 50_000
    ).shards(text_classes, hashes)
    assert np.bincount(shard_ids, sizes).max() < 1.5 * 50_000
    assert len(set(zip(shard_ids, categories, strict=True))) < len(
        set(shard_ids)
    ) + len(set(categories))


def test_neighbours_yields_one_batch_per_shard(spark):
    (global_index, ids_by_shard, indexes), all_docs_mask = build_indexes(
        [prose(seed, 30) for seed in range(90)], 6
    ), np.ones(90, bool)
    shards_df = persist_to_scratch(
        create_small_df(
            spark,
            list(enumerate(map(pickle.dumps, indexes))),
            "shard long, index binary",
        )
    )
    batches = list(
        CorpusSearch(shards_df, ids_by_shard).neighbours(
            all_docs_mask, all_docs_mask, 20
        )
    )
    assert sorted(query_ids.tolist() for query_ids, _ in batches) == sorted(
        ids.tolist() for ids in ids_by_shard.values()
    )
    for query_ids, neighbours in batches:
        assert neighbours.tolist() == [
            rank_candidates(global_index, query_id, all_docs_mask)[:20]
            for query_id in query_ids
        ]


def test_small_query_set_does_not_rescan_index_per_split(spark):
    (global_index, ids_by_shard, indexes), batches = (
        build_indexes([prose(seed, 30) for seed in range(120)], 6),
        [],
    )
    shards_df = create_small_df(
        spark, list(enumerate(map(pickle.dumps, indexes))), "shard long, index binary"
    )
    search = CorpusSearch(
        persist_to_scratch(shards_df.repartitionById(6, shards_df.shard.cast("int"))),
        ids_by_shard,
    )
    is_query = np.arange(120) % 4 == 0
    is_candidate = np.arange(120) % 3 == 0
    records_read = collect_task_metrics(
        spark,
        "Records Read",
        lambda: batches.extend(search.neighbours(is_query, is_candidate, 9)),
    )
    assert sum(records_read) <= 3 * len(indexes)
    actual = {
        query_id: neighbours.tolist()
        for batch in batches
        for query_id, neighbours in zip(*batch, strict=True)
    }
    assert actual == {
        query_id: rank_candidates(global_index, query_id, is_candidate)[:9]
        for query_id in np.flatnonzero(is_query)
    }


def test_shard_with_many_short_texts_is_searched_in_batches(spark):
    (global_index, ids_by_shard, [index]), all_docs_mask = build_indexes(
        [prose(seed, 4) for seed in range(2500)], 1
    ), np.ones(2500, bool)
    shards_df = persist_to_scratch(
        create_small_df(spark, [(0, pickle.dumps(index))], "shard long, index binary")
    )
    batches = list(
        CorpusSearch(shards_df, ids_by_shard).neighbours(
            all_docs_mask, all_docs_mask, 512
        )
    )
    assert max(len(query_ids) for query_ids, _ in batches) <= 1024
    assert sorted(
        query_id for query_ids, _ in batches for query_id in query_ids
    ) == list(range(2500))
    for query_ids, neighbours in batches:
        assert neighbours[::100].tolist() == [
            rank_candidates(global_index, query_id, all_docs_mask)[:512]
            for query_id in query_ids[::100]
        ]


def test_task_result_size_is_bounded_for_large_splits(spark):
    (global_index, ids_by_shard, indexes), batches = (
        build_indexes([prose(seed, 4) for seed in range(3000)], 10),
        [],
    )
    shards_df = persist_to_scratch(
        create_small_df(
            spark,
            list(enumerate(map(pickle.dumps, indexes))),
            "shard long, index binary",
        )
    )
    search = CorpusSearch(shards_df, ids_by_shard)
    all_docs_mask = np.ones(3000, bool)
    with default_setting(spark, "spark.sql.files.minPartitionNum", "1"):
        result_sizes = collect_task_metrics(
            spark,
            "Result Size",
            lambda: batches.extend(
                search.neighbours(all_docs_mask, all_docs_mask, 512)
            ),
        )
    assert max(result_sizes) < 2_200_000
    assert sorted(
        query_id for query_ids, _ in batches for query_id in query_ids
    ) == list(range(3000))
    for query_ids, neighbours in batches:
        assert neighbours[::100].tolist() == [
            rank_candidates(global_index, query_id, all_docs_mask)[:512]
            for query_id in query_ids[::100]
        ]


def test_retrieval_order_does_not_retain_neighbour_lists_in_memory():
    def rank_by_descending_id(is_query, is_candidate, k):
        top_ids = np.flatnonzero(is_candidate)[::-1][:k]
        return (
            (query_ids, np.tile(top_ids, (len(query_ids), 1)))
            for query_ids in np.array_split(np.flatnonzero(is_query), 100)
        )

    lengths = np.append(1, np.full(5999, 2))
    tracemalloc.start()
    order = compute_retrieval_order(rank_by_descending_id, lengths, 64)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert order.tolist() == [0, *range(5999, 0, -1)]
    assert peak_bytes < 400 * len(lengths)
