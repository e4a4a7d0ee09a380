"""Synthetic texts and small document DataFrames for tests."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence
from itertools import accumulate

import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm.subwords import SPLIT_PATTERN, read_ranks, resolve_vocabulary_path
from tallyhouse.session import create_small_df

_SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo wu ya ze né rö tion".split()
_WORDS = [
    "".join(random.Random(seed).choices(_SYLLABLES, k=1 + seed % 4))
    for seed in range(4000)
]
_ZIPF_CUM_WEIGHTS = list(accumulate(1 / rank for rank in range(5, len(_WORDS) + 5)))

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c",
    "One",
    "two  WORDS ",
    "It's 1,234.50€, they'll say.\n\n  Next\u00a0 line\u3000\u2003 here \u00a0x \x1c y\x85 z",
    "ÉCOLE École école İı ß 日本語のテキスト 😀😀 e\u0301 \x00nul “quoted”",
    "a <|endoftext|> b<|endoftext|>",
    "a" * 3000,
    " " * 700 + "x" + "\n" * 600,
]

# Names that collide with the operators' internal columns.
CONFLICTING_COLUMNS = "ids score shard row line number removed text_hash fingerprint group component count host rank".split()


def prose(seed: int, words: int = 120) -> str:
    return " ".join(
        random.Random(seed).choices(_WORDS, cum_weights=_ZIPF_CUM_WEIGHTS, k=words)
    )


def documents(
    spark: SparkSession,
    texts: Iterable[str | None],
    doc_ids: Sequence[int | None] | None = None,
) -> DataFrame:
    rows = list(
        enumerate(texts) if doc_ids is None else zip(doc_ids, texts, strict=True)
    )
    return with_conflicting_columns(
        create_small_df(spark, rows, "doc_id long, text string")
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit("extra") for name in CONFLICTING_COLUMNS})


def load_tiktoken_encoding(name: str) -> tiktoken.Encoding:
    ranks = read_ranks(resolve_vocabulary_path(name))
    return tiktoken.Encoding(
        name, pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def label_connected_components(nodes: Iterable, edges: Iterable[tuple]) -> dict:
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}
