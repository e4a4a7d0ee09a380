"""Corpus table helpers and column expressions shared by the operators."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.session import prepare


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the ``documents``, ``labels``, ``pages`` or ``embeddings`` table from ``data_dir``."""
    return prepare(spark).read.parquet(f"{data_dir}/{name}.parquet")


def sanitized_text() -> Column:
    """Return the ``text`` column with nulls converted to empty strings and invalid UTF-8 replaced."""
    return F.make_valid_utf8(F.coalesce("text", F.lit("")))


def is_held_out(num_folds: int) -> Column:
    """Return whether a document is in the holdout fold, one of ``num_folds``. Null ids are never held out."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(1)


def text_hash() -> Column:
    """Hash the ``text`` column to distinguish documents with duplicate or null ids."""
    return F.xxhash64("text")


def document_join_condition(docs: DataFrame, doc_attributes: DataFrame) -> Column:
    """Build a null-safe join condition on ``(doc_id, text_hash)``, unaffected by other columns on either side."""
    return docs["doc_id"].eqNullSafe(doc_attributes["doc_id"]) & (
        F.xxhash64(docs["text"]) == doc_attributes["text_hash"]
    )


def deduplicate_documents(docs: DataFrame) -> DataFrame:
    """Deduplicate documents by id and text."""
    temp_hash_col = "_" * max(map(len, docs.columns)) + "hash"
    return (
        docs.withColumn(temp_hash_col, text_hash())
        .dropDuplicates(["doc_id", temp_hash_col])
        .drop(temp_hash_col)
    )
