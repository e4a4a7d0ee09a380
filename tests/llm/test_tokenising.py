"""Tests for subword encoding, word hashing and vectorised BPE against reference libraries and plain Python."""

import hashlib
import re
import unicodedata

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tallyhouse.llm.byte_bpe import ByteBpe, bpe_decode, bpe_encode
from tallyhouse.llm.jobs import bpe_round_trip
from tallyhouse.llm.ragged import iter_column_chunks
from tallyhouse.llm.subwords import load_subwords, read_ranks, resolve_vocabulary_path
from tallyhouse.llm.terms import Words
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, prose, load_tiktoken_encoding

RANKS_FILE = "byte_bpe_50k.tiktoken"
FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\t",
    "\u00a0",
    "\u3000",
    "\x1d",
    "'s",
    "'",
    "a",
    "the",
    "É",
    "12",
    ".",
    "“",
    "語",
    "😀",
]
TRICKY_TEXTS = st.lists(
    st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join), max_size=6
)
HYPOTHESIS_SETTINGS = settings(max_examples=200, deadline=None, database=None)


@pytest.fixture(scope="module")
def library():
    return load_tiktoken_encoding(RANKS_FILE)


@pytest.fixture(scope="module")
def bpe():
    return ByteBpe(read_ranks(resolve_vocabulary_path(RANKS_FILE)))


@pytest.mark.parametrize("name", [RANKS_FILE, "byte_bpe_50k.json"])
def test_distinct_word_encoding_matches_full_text_encoding(name):
    reference = Tokenizer.from_file(resolve_vocabulary_path("byte_bpe_50k.json"))
    reference.encode_special_tokens = True

    def assert_matches_reference(texts):
        ids = load_subwords(resolve_vocabulary_path(name)).encode(
            pa.array(texts, pa.string()), end_id=1
        )
        assert ids.to_list().to_pylist() == [
            [*reference.encode(text or "").ids, 1] for text in texts
        ]

    assert_matches_reference([*EDGE_CASE_TEXTS, prose(1, 3000)])
    HYPOTHESIS_SETTINGS(given(TRICKY_TEXTS)(assert_matches_reference))()


def test_rejects_non_byte_level_vocabulary():
    with pytest.raises(ValueError, match="byte-level"):
        load_subwords(resolve_vocabulary_path("word_bpe_49k.json"))


@HYPOTHESIS_SETTINGS
@given(texts=TRICKY_TEXTS | st.lists(st.text("ab=", max_size=700), max_size=3))
def test_vectorised_bpe_matches_tiktoken(bpe, library, texts):
    ids = bpe.encode(pa.array(texts, pa.string())).to_list()
    assert ids.to_pylist() == [library.encode_ordinary(text) for text in texts]
    assert bpe.decode(ids).to_pylist() == [text.encode() for text in texts]


def test_encoding_matches_tiktoken_for_assigned_code_points(bpe, library):
    characters = [
        chr(code_point)
        for code_point in range(0x33500)
        if unicodedata.category(chr(code_point)) not in ("Cn", "Cs")
    ]
    texts = [f"{character}'s 1{character}'s" for character in characters]
    ids = bpe.encode(pa.array(texts)).to_list().to_pylist()
    assert [
        text
        for text, actual in zip(texts, ids, strict=True)
        if actual != library.encode_ordinary(text)
    ] == []


def test_encodes_long_pretokens_with_alternate_vocabulary():
    vocab_file = "byte_bpe_multi_50k.tiktoken"
    texts = [*EDGE_CASE_TEXTS, "ab" * 20_000, prose(2, 2000).replace(" ", "")]
    ids = ByteBpe(read_ranks(resolve_vocabulary_path(vocab_file))).encode(
        pa.array(texts)
    )
    assert ids.to_list().to_pylist() == load_tiktoken_encoding(
        vocab_file
    ).encode_ordinary_batch([text or "" for text in texts])


def test_bpe_columns_round_trip_edge_cases_and_duplicates(spark, library):
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, prose(3, 50_000)]
    vocab_path = resolve_vocabulary_path(RANKS_FILE)
    encoded_df = documents(spark, texts).withColumn(
        "ids", bpe_encode("text", vocab_path)
    )
    rows = (
        encoded_df.select("ids", bpe_decode("ids", vocab_path)).sort("doc_id").collect()
    )
    assert rows == [
        (library.encode_ordinary(text or ""), (text or "").encode()) for text in texts
    ]
    assert documents(spark, []).select(bpe_encode("text", vocab_path)).collect() == []


def test_decode_skips_null_and_out_of_range_ids(bpe, library):
    [valid_id] = library.encode_ordinary("a")
    assert bpe.decode(
        pa.array([None, [], [-5, valid_id, None, 10**6]])
    ).to_pylist() == [b"", b"", b"a"]


def test_round_trip_job_digests_match_tiktoken(spark, sample_dir, library):
    expected = []
    for doc in pq.read_table(f"{sample_dir('sf0.01')}/documents.parquet").to_pylist():
        ids = library.encode_ordinary(doc["text"])
        digests = (
            hashlib.sha256(text.encode()).hexdigest()
            for text in (" ".join(map(str, ids)), doc["text"])
        )
        expected.append((doc["doc_id"], len(ids), *digests))
    assert sorted(bpe_round_trip(spark, sample_dir("sf0.01")).collect()) == sorted(
        expected
    )


def test_word_hashes_are_consistent_and_do_not_collide():
    texts = [
        *EDGE_CASE_TEXTS,
        prose(4, 3000),
        "abcdefgh12345678 12345678abcdefgh abcdefgh ABCDEFGHi",
    ]
    hashes = Words.of(pa.array(texts)).hashes()
    words_per_text = [
        re.findall(rb"[a-z0-9\x80-\xff]+", (text or "").encode().lower())
        for text in texts
    ]
    assert hashes.lengths.tolist() == [len(words) for words in words_per_text]
    pairs = set(
        zip(
            (word for words in words_per_text for word in words),
            hashes.values.tolist(),
            strict=True,
        )
    )
    assert (
        len(pairs)
        == len({word for word, _ in pairs})
        == len({word_hash for _, word_hash in pairs})
    )


def test_chunks_are_bounded_and_preserve_all_rows():
    texts = ["abc", None, "de", "x" * 20, "", "f"]
    chunks = [chunk.to_pylist() for chunk in iter_column_chunks([pa.array(texts)], 5)]
    assert chunks == [["abc", None, "de"], ["x" * 20], ["", "f"]]
