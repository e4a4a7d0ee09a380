"""Corpus-wide exact and fuzzy line deduplication in pure Spark SQL.

1. Compute a MinHash signature of each line's character shingles and split it into LSH bands. Lines that share a band
   bucket are candidates.
2. Verify each bucket's lines against its pivot (its most frequent line) and build connected components from the matches.
3. Verify the candidate pairs that are still in different components. This gives exactly the same components as
   verifying every candidate pair, without generating all pairs within a near-duplicate group.
4. Keep the first line of each component.

Lines and shingles are identified by 64-bit hashes. Text is shuffled only to verify pairs and to rewrite documents.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import batched

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.llm.tables import document_join_condition, text_hash
from tallyhouse.operators.components import connected_components
from tallyhouse.operators.latest import latest_per_key
from tallyhouse.operators.lookup import compact_bloom_prefilter, lookup_join
from tallyhouse.storage.scratch import spooled, persist_to_scratch

# Hashing several shingles per row amortises the cost of updating a signature. With a much larger value, the generated
# methods have too many arguments for the JVM's optimising compiler.
_SHINGLES_PER_ROW = 20
_HASH_BITS = 30
_DENSIFICATION_ATTEMPTS = 12
_PARITY_WORDS = 16
_DOCUMENT_KEY_COLUMNS = ["doc_id", "text_hash"]
_LINE_COLUMNS = [*_DOCUMENT_KEY_COLUMNS, "number", "line"]


@dataclass(frozen=True)
class FuzzyDedupConfig:
    """MinHash LSH settings for fuzzy line deduplication.

    Two lines are near duplicates if the Jaccard similarity of their shingle sets is at least ``threshold``. Shingles
    are ``shingle_chars`` characters long, and a shorter line is treated as a single shingle. Buckets with more than
    ``slice_lines`` lines are compared in slices.
    """

    shingle_chars: int = 8
    threshold: float = 0.8
    bands: int = 8
    band_rows: int = 4
    slice_lines: int = 256

    def recall(self, similarity: float) -> float:
        """Return the probability that a pair this similar is a candidate (by default 0.985 at 0.8, 0.9998 at 0.9)."""
        return 1 - (1 - similarity**self.band_rows) ** self.bands


def deduplicate_lines(
    docs: DataFrame, config: FuzzyDedupConfig = FuzzyDedupConfig()
) -> DataFrame:
    """Remove duplicate and near-duplicate lines across all documents.

    Returns one row per input row with ``doc_id``, the remaining ``text``, the original line count ``n_lines`` and the
    numbers of the ``removed_lines``.

    Lines are split on line feeds and numbered from 0. Each group of directly or transitively similar lines keeps its
    first line by document id (nulls last) and line number, including within a document. Blank lines are always kept,
    null and empty texts are returned unchanged, and long lines are not truncated. Rows with the same id and text are
    treated as one document.
    """
    joined, removed_lines = _join_removed_lines(docs, config)
    return joined.select(
        docs["doc_id"],
        _remove_lines(docs["text"], removed_lines).alias("text"),
        F.coalesce(F.array_size(F.split(docs["text"], "\n")), F.lit(0)).alias(
            "n_lines"
        ),
        F.coalesce(removed_lines, F.array().cast("array<int>")).alias("removed_lines"),
    )


def drop_duplicate_lines(
    docs: DataFrame, config: FuzzyDedupConfig = FuzzyDedupConfig()
) -> DataFrame:
    """Deduplicate as :func:`deduplicate_lines` does, preserving all input columns and updating ``n_chars`` if present.

    A document is dropped if deduplication removes all of its non-blank lines.
    """
    joined, removed_lines = _join_removed_lines(docs, config)
    text = _remove_lines(docs["text"], removed_lines)
    updates = {"text": text}
    if "n_chars" in docs.columns:
        length = F.length(text).cast(docs.schema["n_chars"].dataType)
        updates["n_chars"] = F.when(removed_lines.isNull(), docs["n_chars"]).otherwise(
            length
        )
    columns = [
        updates.get(name, docs[position]).alias(name)
        for position, name in enumerate(docs.columns)
    ]
    return joined.filter(removed_lines.isNull() | _has_content(text)).select(*columns)


def _has_content(text: Column | str) -> Column:
    return F.regexp_like(text, F.lit(r"\S"))


def _remove_lines(text: Column, removed_lines: Column) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        line_numbers = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), removed_lines
        )
        return F.array_join(
            F.transform(line_numbers, lambda line_number: lines[line_number]), "\n"
        )

    return F.when(removed_lines.isNull(), text).otherwise(
        F.transform(F.array(F.split(text, "\n")), join_remaining_lines)[0]
    )


def _join_removed_lines(
    docs: DataFrame, config: FuzzyDedupConfig
) -> tuple[DataFrame, Column]:
    """Left-join documents to their sorted line numbers to remove (null if none); return the result and that column."""
    texts = docs.select("doc_id", "text")
    with (
        spooled(_compute_lsh_buckets(texts, config)) as lines,
        spooled(_find_shared_buckets(lines)) as shared_buckets,
        spooled(_get_bucket_members(lines, shared_buckets)) as members,
        spooled(_find_candidate_occurrences(lines, members)) as occurrences,
    ):
        labelled = _with_component(
            occurrences, _find_line_components(texts, members, occurrences, config)
        )
        first_occurrences = labelled.groupBy("component").agg(
            F.min(_line_position()).alias("kept")
        )
        duplicates = lookup_join(labelled, first_occurrences, "component").filter(
            _line_position() != F.col("kept")
        )
        removals = persist_to_scratch(
            duplicates.groupBy(*_DOCUMENT_KEY_COLUMNS).agg(
                F.sort_array(F.collect_list("number")).alias("removed")
            )
        )
    return (
        docs.join(
            removals.hint("shuffle_hash"),
            document_join_condition(docs, removals),
            "left",
        ),
        removals["removed"],
    )


def _line_position() -> Column:
    """Return the sort key that orders lines across the corpus."""
    return F.struct(
        F.isnull("doc_id").alias("has_no_id"), *_DOCUMENT_KEY_COLUMNS, "number"
    )


def _last_shingle_offset(config: FuzzyDedupConfig) -> str:
    """Return SQL for the last shingle's byte offset in ``wide``, the line encoded as UTF-32 for direct indexing."""
    return f"greatest(1, length(wide) - {4 * config.shingle_chars - 1})"


def _compute_lsh_buckets(texts: DataFrame, config: FuzzyDedupConfig) -> DataFrame:
    """Return each non-blank line's position, its hash as ``line``, and its LSH bucket in each band."""
    split_docs = texts.select(
        "doc_id", text_hash().alias("text_hash"), F.split("text", "\n").alias("lines")
    )
    lines = split_docs.select(
        *_DOCUMENT_KEY_COLUMNS, F.posexplode_outer("lines").alias("number", "text")
    ).filter(_has_content("text"))
    utf32_lines = lines.selectExpr(
        *_DOCUMENT_KEY_COLUMNS,
        "number",
        "xxhash64(text) AS line",
        "encode(text, 'UTF-32') AS wide",
    )
    bands = batched(
        (F.col("signature")[n] for n in range(config.bands * config.band_rows)),
        config.band_rows,
    )
    buckets = (
        F.xxhash64(F.lit(band_id), *band).alias(f"bucket{band_id}")
        for band_id, band in enumerate(bands)
    )
    return _compute_minhash_signatures(utf32_lines, config).select(
        *_LINE_COLUMNS, *buckets
    )


def _hash_shingles(lines: DataFrame, config: FuzzyDedupConfig) -> DataFrame:
    """Hash runs of consecutive shingles into columns ``h0``, ``h1``, etc., one row per run.

    Positions past the end of a line get a sentinel above the hash range.

    Uses tabulation hashing (Patrascu and Thorup, 2012): each character pair is hashed once, and a shingle's hash
    combines different bits of its pairs' hashes, which is cheaper than hashing every shingle in full.
    """
    pair_chars = min(2, config.shingle_chars)
    offsets = [
        min(offset, config.shingle_chars - pair_chars)
        for offset in range(0, config.shingle_chars, pair_chars)
    ]
    spare_bits = 64 - _HASH_BITS
    shifts = {
        offset: spare_bits * n // max(1, len(offsets) - 1)
        for n, offset in enumerate(offsets)
    }

    def build_pair_hash_expr(n: int) -> str:
        return (
            f"xxhash64(substring(wide, start + {4 * n}, {4 * pair_chars})) AS pair{n}"
        )

    def build_shingle_hash_expr(n: int) -> str:
        combined = " ^ ".join(
            f"shiftleft(pair{n + offset}, {shift})" for offset, shift in shifts.items()
        )
        return f"if(room >= {4 * n}, int(shiftrightunsigned({combined}, {spare_bits})), {1 << _HASH_BITS}) AS h{n}"

    runs = lines.selectExpr("*", f"{_last_shingle_offset(config)} AS last")
    runs = runs.selectExpr(
        "*", f"explode(sequence(1, last, {4 * _SHINGLES_PER_ROW})) AS start"
    )
    pair_hashes = runs.selectExpr(
        *_LINE_COLUMNS,
        "last - start AS room",
        *map(build_pair_hash_expr, range(_SHINGLES_PER_ROW + offsets[-1])),
    )
    return pair_hashes.selectExpr(
        *_LINE_COLUMNS, *map(build_shingle_hash_expr, range(_SHINGLES_PER_ROW))
    )


def _compute_minhash_signatures(
    lines: DataFrame, config: FuzzyDedupConfig
) -> DataFrame:
    """Compute one-permutation MinHash signatures (Li, Owen and Zhang, 2012).

    A signature holds the minimum shingle hash in each bin of the hash range. Empty bins are densified from the first
    non-empty bin in a fixed random order (Shrivastava, 2017), so two lines agree in any bin with a probability equal to
    their Jaccard similarity.
    """
    num_bins = 1 << (config.bands * config.band_rows - 1).bit_length()
    bin_width = (1 << _HASH_BITS) // num_bins
    shingle_hashes = _hash_shingles(lines, config)

    def build_bin_min_expr(bin_id: int) -> str:
        offsets = ", ".join(
            f"h{n} ^ {bin_id * bin_width}" for n in range(_SHINGLES_PER_ROW)
        )
        return f"min(least({bin_width}, {offsets}))"

    bin_mins = shingle_hashes.groupBy(*_LINE_COLUMNS).agg(
        F.expr(f"array({', '.join(map(build_bin_min_expr, range(num_bins)))}) AS bins")
    )
    probes = [
        "own",
        *(
            f"bins[hash(number, {attempt}) & {num_bins - 1}]"
            for attempt in range(_DENSIFICATION_ATTEMPTS)
        ),
    ]
    densified = f"CASE {' '.join(f'WHEN {probe} < {bin_width} THEN {probe}' for probe in probes)} ELSE array_min(bins) END"
    signature = f"if(array_contains(bins, {bin_width}), transform(bins, (own, number) -> {densified}), bins)"
    return bin_mins.selectExpr(*_LINE_COLUMNS, f"{signature} AS signature")


def _find_line_components(
    texts: DataFrame,
    members: DataFrame,
    occurrences: DataFrame,
    config: FuzzyDedupConfig,
) -> DataFrame:
    """Return ``(line, component)`` for each line whose near-duplicate group contains a line with a smaller hash."""
    with (
        spooled(_select_candidate_positions(occurrences)) as positions,
        spooled(_fetch_candidate_text(texts, positions)) as candidates,
    ):
        pivot_pairs = members.filter("line != other")
        edges = _verify_pairs(pivot_pairs.select("line", "other"), candidates, config)
        components = connected_components(edges).toDF("line", "component")
        non_pivot_lines = pivot_pairs.filter("size > 2").select("bucket", "line")
        with (
            spooled(
                _get_unresolved_bucket_lines(
                    _with_component(non_pivot_lines, components), config
                )
            ) as unresolved,
            spooled(
                _build_parity_sketches(
                    candidates.join(unresolved, "line", "semi"), config
                )
            ) as sketches,
        ):
            cross_edges = _verify_pairs(
                _find_cross_component_pairs(unresolved.join(sketches, "line"), config),
                candidates,
                config,
            )
            return _merge_components(
                components, cross_edges.select("component", "other_component")
            )


def _merge_components(components: DataFrame, edges: DataFrame) -> DataFrame:
    """Merge the components connected by ``edges``, treating each as a single node to reduce the number of passes."""
    merged = connected_components(edges).toDF("component", "least")
    relabelled = lookup_join(components, merged, "component").select(
        "line", F.coalesce("least", "component").alias("component")
    )
    return relabelled.union(merged)


def _with_component(lines: DataFrame, components: DataFrame) -> DataFrame:
    return lines.join(components, "line", "left").withColumn(
        "component", F.coalesce("component", "line")
    )


def _explode_buckets(lines: DataFrame) -> DataFrame:
    return lines.select(
        "line", F.explode(F.array(*lines.drop(*_LINE_COLUMNS).columns)).alias("bucket")
    )


def _find_shared_buckets(lines: DataFrame) -> DataFrame:
    """Return the buckets that contain more than one distinct line."""
    is_shared = (F.min("line") != F.max("line")).alias("is_shared")
    return (
        _explode_buckets(lines)
        .groupBy("bucket")
        .agg(is_shared)
        .filter("is_shared")
        .select("bucket")
    )


def _get_bucket_members(lines: DataFrame, shared_buckets: DataFrame) -> DataFrame:
    """Return each shared bucket's distinct lines, with the bucket ``size`` and its most frequent line as ``other``."""
    entries = compact_bloom_prefilter(_explode_buckets(lines), shared_buckets, "bucket")
    members = entries.groupBy("bucket", "line").count()
    pivots = members.groupBy("bucket").agg(
        _most_frequent("line").alias("other"), F.count("*").alias("size")
    )
    return lookup_join(members, pivots.filter("size > 1"), "bucket", how="inner")


def _most_frequent(column: str) -> Column:
    """Select the value with the highest ``count``, using a deterministic tie-breaker that varies by bucket."""
    return F.max_by(column, F.col("count") + F.xxhash64("bucket", column) / 2.0**65)


def _find_candidate_occurrences(lines: DataFrame, members: DataFrame) -> DataFrame:
    """Return all occurrences of lines that repeat or share a bucket (``is_candidate``). Others are never removed."""
    flagged = lines.selectExpr("line", "false AS is_candidate").union(
        members.selectExpr("line", "true")
    )
    line_counts = flagged.groupBy("line").agg(
        F.max("is_candidate").alias("is_candidate"), F.count("*").alias("mentions")
    )
    possible_duplicates = line_counts.filter("mentions > 1").drop("mentions")
    return lookup_join(
        lines.select(*_LINE_COLUMNS),
        possible_duplicates.hint("shuffle_hash"),
        "line",
        how="inner",
    )


def _select_candidate_positions(occurrences: DataFrame) -> DataFrame:
    """Select one occurrence of each line that shares a bucket, grouped by document."""
    representatives = latest_per_key(
        occurrences.filter("is_candidate"), ["line"], [*_DOCUMENT_KEY_COLUMNS, "number"]
    )
    return representatives.groupBy(*_DOCUMENT_KEY_COLUMNS).agg(
        F.collect_list(F.struct("number", "line")).alias("wanted")
    )


def _fetch_candidate_text(texts: DataFrame, positions: DataFrame) -> DataFrame:
    """Return ``(line, text)`` for the lines at the given positions."""
    texts = compact_bloom_prefilter(texts, positions, "doc_id")
    matched_docs = texts.join(
        positions.hint("shuffle_hash"), document_join_condition(texts, positions)
    )
    exploded = matched_docs.select(
        "wanted", F.split("text", "\n").alias("lines")
    ).selectExpr("lines", "inline(wanted)")
    return exploded.selectExpr("line", "lines[number] AS text")


def _shingles(text_col: str, config: FuzzyDedupConfig) -> str:
    """Return SQL for a line's shingle hashes, including duplicates.

    The encoded line is bound to a lambda variable, since a column would be copied for every shingle.
    """
    shingle_hash = f"xxhash64(substring(wide, start, {4 * config.shingle_chars}))"
    all_hashes = f"transform(sequence(1, {_last_shingle_offset(config)}, 4), start -> {shingle_hash})"
    return f"transform(array(encode({text_col}, 'UTF-32')), wide -> {all_hashes})[0]"


def _verify_pairs(
    pairs: DataFrame, candidates: DataFrame, config: FuzzyDedupConfig
) -> DataFrame:
    """Return the distinct rows where the exact Jaccard similarity of ``line`` and ``other`` meets the threshold."""
    extra_cols = pairs.drop("line", "other").columns
    distinct_pairs = pairs.selectExpr(
        "least(line, other) AS line", "greatest(line, other) AS other", *extra_cols
    ).distinct()
    text_pairs = distinct_pairs.join(candidates, "line").join(
        candidates.toDF("other", "other_text"), "other"
    )
    shingled = text_pairs.selectExpr(
        "*", f"{_shingles('text', config)} a", f"{_shingles('other_text', config)} b"
    )
    # size(a) + size(b) - common is an upper bound on the union size. Skip array_union when that already proves a match.
    threshold = f"{config.threshold}D - 1e-12"
    is_similar = f"common / (size(a) + size(b) - common) >= {threshold} OR common / size(array_union(a, b)) >= {threshold}"
    # Filter with explode, since predicate pushdown would recompute the shingle arrays for every reference to them.
    with_overlap = shingled.selectExpr("*", "size(array_intersect(a, b)) AS common")
    return with_overlap.selectExpr(
        "line",
        f"explode(if({is_similar}, array(other), array())) AS other",
        *extra_cols,
    )


def _get_unresolved_bucket_lines(
    labelled: DataFrame, config: FuzzyDedupConfig
) -> DataFrame:
    """Return lines in multi-component buckets, with each bucket's ``largest`` component and number of ``slices``."""
    component_sizes = labelled.groupBy("bucket", "component").count()
    bucket_stats = component_sizes.groupBy("bucket").agg(
        F.count("*").alias("components"),
        _most_frequent("component").alias("largest"),
        F.ceil(F.sum("count") / config.slice_lines).alias("slices"),
    )
    unresolved = lookup_join(
        labelled, bucket_stats.filter("components > 1"), "bucket", how="inner"
    )
    return unresolved.withColumn(
        "buckets", F.collect_list("bucket").over(Window.partitionBy("line"))
    )


def _build_parity_sketches(
    candidates: DataFrame, config: FuzzyDedupConfig
) -> DataFrame:
    """Compute each line's distinct shingle count and a bitmap of the count's parity in each hash bin."""
    shingles = candidates.selectExpr(
        "line", f"explode(array_distinct({_shingles('text', config)})) AS shingle"
    )
    word_index = f"shiftright(shingle, 6) & {_PARITY_WORDS - 1}"
    bit_mask = "shiftleft(1L, int(shingle & 63))"
    parity_words = [
        F.expr(f"bit_xor(if(({word_index}) = {n}, {bit_mask}, 0L)) AS parity{n}")
        for n in range(_PARITY_WORDS)
    ]
    return shingles.groupBy("line").agg(F.count("*").alias("size"), *parity_words)


def _find_cross_component_pairs(
    sketched_lines: DataFrame, config: FuzzyDedupConfig
) -> DataFrame:
    """Return pairs in the same bucket but different components, pruning those that cannot meet the threshold.

    Each pair is emitted only for its lowest shared bucket id. The self-join is salted by slice, and only lines outside
    a bucket's largest component are replicated to every slice.
    """
    replicated = sketched_lines.filter("component != largest").selectExpr(
        "*", "explode(sequence(0, slices - 1)) AS slice"
    )
    salted = sketched_lines.selectExpr("*", "pmod(line, slices) AS slice")
    # The parity Hamming distance and the size difference are both lower bounds on the number of unshared shingles.
    hamming_distance = " + ".join(
        f"bit_count(a.parity{word} ^ b.parity{word})" for word in range(_PARITY_WORDS)
    )
    max_diff_ratio = (1 - config.threshold) / (1 + config.threshold)
    join_condition = f"""
        a.bucket = b.bucket AND a.slice = b.slice AND (b.component = b.largest OR a.component < b.component)
        AND greatest({hamming_distance}, abs(a.size - b.size)) <= (a.size + b.size) * {max_diff_ratio}D + 1e-9
        AND NOT exists(a.buckets, lesser -> lesser < a.bucket AND array_contains(b.buckets, lesser))"""
    pairs = replicated.alias("a").join(salted.alias("b"), F.expr(join_condition))
    return pairs.selectExpr(
        "a.line", "b.line AS other", "a.component", "b.component AS other_component"
    )
