"""Job entry points that run the corpus operators on a data directory with production parameters."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm.byte_bpe import bpe_decode, bpe_encode
from tallyhouse.llm.line_dedup import deduplicate_lines
from tallyhouse.llm.lm_scoring import score_documents
from tallyhouse.llm.packing import PackingConfig, pack_documents
from tallyhouse.llm.prefix_forest import approximate_neighbours
from tallyhouse.llm.simhash import SimHashConfig, find_near_duplicate_groups
from tallyhouse.llm.subwords import resolve_vocabulary_path
from tallyhouse.llm.tables import is_held_out, read_corpus_table
from tallyhouse.llm.threshold_search import exact_top_k
from tallyhouse.llm.toxicity import ToxicityModel, fit_toxicity
from tallyhouse.llm.training_shards import write_training_shards
from tallyhouse.llm.url_filter import UrlRule, fit_url_model, classify_urls
from tallyhouse.storage.scratch import resolve_output_folder

SIMHASH_CONFIG = SimHashConfig(shingle_words=3, radius=2)
PACKING_CONFIG = PackingConfig(end_id=1, window=2048)
TOXICITY_THRESHOLD = 0.7
URL_RULES = (
    UrlRule("block", "net", "/"),
    UrlRule("allow", "example.net", "/en/"),
    UrlRule("block", "example.com", "/de/"),
    UrlRule("allow", "org", "/fr/"),
)

# Brute-force DuckDB reference query for threshold_top_k.
QUANTISED_TOP_K_SQL = """
    WITH vectors AS (
        SELECT vec_id, [floor(256 * x::DOUBLE) FOR x IN embedding] AS v FROM embeddings
        WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
    ), scored AS (
        SELECT q.vec_id AS query_id, c.vec_id, list_inner_product(q.v, c.v)::BIGINT AS score
        FROM vectors q JOIN vectors c ON q.vec_id != c.vec_id AND len(q.v) = len(c.v)
        WHERE q.vec_id % 50 = 0
    )
    SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank, vec_id, score
    FROM scored QUALIFY rank <= 5
"""

_LANGUAGE_MODEL_FOLDS = 5
_TOXICITY_FOLDS = 3


def lm_scores(
    spark: SparkSession, data_dir: str, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Score every document with a language model and a unigram baseline, both trained on an 80% split."""
    vocab_path = resolve_vocabulary_path("byte_bpe_multi_50k.tiktoken", tokenizer_dir)
    docs = read_corpus_table(spark, data_dir, "documents")
    return score_documents(docs, is_held_out(_LANGUAGE_MODEL_FOLDS), vocab_path)


def training_shards(
    spark: SparkSession,
    data_dir: str,
    *,
    key: str = "epoch-0",
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all documents to binary shards in the training order determined by ``key``, and return the index."""
    docs = read_corpus_table(spark, data_dir, "documents")
    vocab_path = resolve_vocabulary_path("byte_bpe_50k.tiktoken", tokenizer_dir)
    return write_training_shards(
        docs, resolve_output_folder(spark, output_dir), vocab_path, key
    )


def forest_neighbours(
    spark: SparkSession, data_dir: str, *, query_every: int = 20, k: int = 20
) -> DataFrame:
    """Find approximate nearest neighbours among all embeddings, querying each id divisible by ``query_every``."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    return approximate_neighbours(
        vectors, vectors.filter(F.col("vec_id") % query_every == 0), k
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash fingerprint and the minimum id in its near-duplicate group."""
    groups = find_near_duplicate_groups(
        read_corpus_table(spark, data_dir, "documents"), SIMHASH_CONFIG
    )
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode every document, returning SHA-256 digests of both results for external verification."""
    rank_file = resolve_vocabulary_path("byte_bpe_50k.tiktoken", tokenizer_dir)
    encoded = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id", bpe_encode("text", rank_file).alias("ids")
    )
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2(bpe_decode("ids", rank_file), 256).alias("decoded_sha256"),
    )


def url_verdicts(
    spark: SparkSession,
    data_dir: str,
    labelled_urls: DataFrame,
    rules: Sequence[UrlRule] = URL_RULES,
) -> DataFrame:
    """Allow or block each page by ``rules``, falling back to a model trained on the given ``(url, blocked)`` rows."""
    return classify_urls(
        read_corpus_table(spark, data_dir, "pages"), fit_url_model(labelled_urls), rules
    )


def threshold_top_k(
    spark: SparkSession, data_dir: str, *, query_every: int = 50, k: int = 5
) -> DataFrame:
    """Find the exact top-k matches among all quantised embeddings, querying each id divisible by ``query_every``."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    return exact_top_k(
        vectors, vectors.filter(F.col("vec_id") % query_every == 0), k, scale=256
    )


def build_packed_pieces(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack documents into training sequences and return each piece with its token ids and their checksum."""
    pieces = pack_documents(
        docs,
        resolve_vocabulary_path("byte_bpe_50k.json", tokenizer_dir),
        PACKING_CONFIG,
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def retrieval_packing(
    spark: SparkSession, data_dir: str, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents with their lexical neighbours and return the position of each piece."""
    return build_packed_pieces(
        read_corpus_table(spark, data_dir, "documents"), tokenizer_dir
    ).drop("ids")


def train_toxicity_model(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Train a toxicity model on the two thirds of the documents that are not held out.

    Documents labelled toxic are the positive examples. The other labels are used only to estimate the class prior.
    """
    train_labels = labels.filter(~is_held_out(_TOXICITY_FOLDS))
    prior = train_labels.agg(F.avg((F.col("toxic") == 1).cast("int"))).first()[0] or 0.0
    return fit_toxicity(
        docs.filter(~is_held_out(_TOXICITY_FOLDS)),
        train_labels.filter("toxic = 1"),
        prior,
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, flagging the held-out third for evaluation on unseen text."""
    docs = read_corpus_table(spark, data_dir, "documents")
    score = train_toxicity_model(
        docs, read_corpus_table(spark, data_dir, "labels")
    ).score("text")
    scored = docs.select(
        "doc_id", is_held_out(_TOXICITY_FOLDS).alias("held_out"), score.alias("score")
    )
    return scored.withColumn(
        "predicted", (F.col("score") >= TOXICITY_THRESHOLD).cast("int")
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every document after removing exact and near duplicates of earlier lines in the corpus."""
    return deduplicate_lines(read_corpus_table(spark, data_dir, "documents"))
