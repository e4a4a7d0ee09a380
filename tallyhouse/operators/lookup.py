"""Skew-tolerant many-to-one joins and selective key lookups in large tables."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_FILTER_WORDS = 1 << 22
_KEYS_PER_WORD = 4
_WORDS_PER_ROW = 16


def lookup_join(
    df: DataFrame, dimension: DataFrame, *keys: str, how: str = "left"
) -> DataFrame:
    """Join ``df`` to a ``dimension`` that has at most one row per join key.

    A dimension usually comes straight from a window or aggregate on its key. Spark would reuse that
    partitioning for the join, which prevents adaptive query execution (AQE) from splitting skewed partitions. Adding
    the key's hash to the join keys forces a new shuffle on both sides. AQE then uses the shuffle statistics to
    broadcast the dimension if it is small, or otherwise to split skewed keys, including null, across tasks.
    """
    key_hash = F.hash(*keys)
    joined = df.withColumn("_key_hash", key_hash).join(
        dimension.withColumn("_key_hash", key_hash), [*keys, "_key_hash"], how
    )
    return joined.drop("_key_hash")


def filter_by_keys(df: DataFrame, keys_df: DataFrame, *keys: str) -> DataFrame:
    """Return the rows of ``df`` whose non-null keys occur in ``keys_df``, prefiltering to avoid a full shuffle."""
    candidates = bloom_prefilter(df, keys_df, *keys)
    return lookup_join(
        candidates, keys_df.select(*keys).distinct(), *keys, how="semi"
    ).select(*df.columns)


def bloom_prefilter(
    df: DataFrame, keys_df: DataFrame, *keys: str, how: str = "semi"
) -> DataFrame:
    """Return the rows of ``df`` whose keys occur in ``keys_df``, plus false positives, without shuffling ``df``.

    Builds a blocked Bloom filter from ``keys_df`` and broadcasts only its non-zero words, at most four million
    regardless of the key count. With 20 million keys, the false positive rate is about 2%.
    ``how="anti"`` returns exactly the rows that the filter rejects.
    """
    word, mask = _bloom_word_and_mask(*keys)
    bloom_filter = keys_df.groupBy(word.alias("_word")).agg(
        F.bit_or(mask).alias("_bits")
    )
    might_contain = (word == F.col("_word")) & (F.col("_bits").bitwiseAND(mask) == mask)
    return df.join(F.broadcast(bloom_filter), might_contain, how)


def compact_bloom_prefilter(df: DataFrame, keys_df: DataFrame, *keys: str) -> DataFrame:
    """Filter like :func:`bloom_prefilter`, optimized for a large ``keys_df`` that is cheap to count.

    The filter is sized from the row count for a false positive rate of about 2%, up to the same four million words.
    Each broadcast row packs multiple words, so a key takes about three bytes of driver memory instead of a full row.
    """
    num_rows = min(
        keys_df.count() // (_KEYS_PER_WORD * _WORDS_PER_ROW) + 1,
        _FILTER_WORDS // _WORDS_PER_ROW,
    )
    word, mask = _bloom_word_and_mask(*keys)
    row_index = F.floor(word / _WORDS_PER_ROW) % num_rows
    offset = (word % _WORDS_PER_ROW).cast("int")
    key_masks = keys_df.select(
        row_index.alias("_row"), offset.alias("place"), mask.alias("bits")
    )
    words = F.array(
        *(F.expr(f"bit_or(if(place = {n}, bits, 0L))") for n in range(_WORDS_PER_ROW))
    )
    might_contain = (row_index == F.col("_row")) & (
        F.col("_words")[offset].bitwiseAND(mask) == mask
    )
    return df.join(
        F.broadcast(key_masks.groupBy("_row").agg(words.alias("_words"))),
        might_contain,
        "semi",
    )


def _bloom_word_and_mask(*keys: str) -> tuple[Column, Column]:
    """Return a key's word index in a maximum-size Bloom filter and the mask of the two bits it sets."""
    hash_sql = f"xxhash64({', '.join(f'`{key}`' for key in keys)})"
    word = F.expr(f"shiftright({hash_sql}, 12) & {_FILTER_WORDS - 1}")
    mask = F.expr(
        f"shiftleft(1L, int({hash_sql} & 63)) | shiftleft(1L, int(shiftright({hash_sql}, 6) & 63))"
    )
    return word, mask
