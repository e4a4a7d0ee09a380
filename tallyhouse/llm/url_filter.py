"""URL classification using block and allow rules, with a fallback to logistic regression on character n-grams.

Training and scoring use native Spark SQL expressions. Scoring is a single projection with no shuffle, so frequent hosts
cannot cause data skew.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass
from math import sqrt
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.storage.scratch import cached

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_NGRAM_LENGTHS = (3, 4, 5)
_BIAS_INDEX = 0


@dataclass(frozen=True)
class UrlRule:
    """Rule that applies ``verdict`` to URLs on ``host`` or its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith(f".{self.host}")) & path.startswith(
            self.path
        )


@dataclass(frozen=True)
class UrlModel:
    """Logistic regression model with one weight per hash bucket. The first weight is the bias."""

    weights: tuple[float, ...]

    def block_probability(self, host: Column, path: Column) -> Column:
        return self.probability(_ngram_buckets(host, path, len(self.weights)))

    def probability(self, buckets: Column) -> Column:
        """Return the block probability for a URL's n-gram buckets, scaling counts by 1 / sqrt(number of n-grams)."""
        weights = F.from_json(
            F.lit(json.dumps([weight or 0 for weight in self.weights])), "array<double>"
        )
        margin = F.aggregate(
            buckets,
            F.struct(F.lit(0.0).alias("sum"), F.lit(0).alias("count")),
            lambda acc, bucket: F.struct(
                (acc.sum + weights[bucket]).alias("sum"), (acc.count + 1).alias("count")
            ),
            lambda acc: acc.sum / F.sqrt(acc.count),
        )
        return 1 / (1 + F.exp(-margin - self.weights[_BIAS_INDEX]))


def extract_host_and_path(url: Column | str) -> tuple[Column, Column]:
    """Extract the host (ASCII-lowercased) and path after the first ``://``. Both are empty for null or no match."""
    host, path = (
        F.regexp_extract(F.coalesce(url, F.lit("")), _HOST_AND_PATH_PATTERN, group)
        for group in (1, 2)
    )
    return F.translate(host, ascii_uppercase, ascii_lowercase).alias(
        "host"
    ), path.alias("path")


def _ngram_buckets(host: Column, path: Column, num_buckets: int) -> Column:
    def hash_field(field_id: int, text: Column) -> Column:
        # Fixed-width UTF-32 lets n-grams be sliced by offset without rescanning, so long URLs take linear time.
        encoded = F.array(F.encode(F.concat(F.lit("^"), text, F.lit("$")), "UTF-32"))
        hashed = F.transform(
            encoded,
            lambda utf32: F.concat(
                *(hash_ngrams(field_id, utf32, n) for n in _NGRAM_LENGTHS)
            ),
        )
        return hashed[0]

    def hash_ngrams(field_id: int, utf32: Column, n: int) -> Column:
        starts = F.sequence(
            F.lit(1), F.greatest(F.length(utf32) - 4 * n + 1, F.lit(1)), F.lit(4)
        )
        return F.transform(
            starts,
            lambda start: hash_to_bucket(field_id, F.substring(utf32, start, 4 * n)),
        )

    def hash_to_bucket(field_id: int, ngram: Column) -> Column:
        return F.pmod(F.hash(F.lit(field_id), ngram), num_buckets - 1) + 1

    return F.concat(hash_field(0, host), hash_field(1, path))


def fit_url_model(
    labelled_urls: DataFrame,
    num_buckets: int = 1 << 15,
    num_steps: int = 25,
    learning_rate: float = 0.5,
    l2: float = 1e-4,
    max_examples: int = 20_000,
) -> UrlModel:
    """Fit a model on ``(url, blocked)`` rows using full-batch AdaGrad. Each step collects at most ``num_buckets`` sums.

    Examples are deduplicated, null labels are dropped, and inputs above ``max_examples`` are sampled deterministically.
    With no examples, every URL scores 0.5.
    """
    examples = (
        labelled_urls.select(
            *extract_host_and_path("url"), F.col("blocked").cast("int").alias("label")
        )
        .dropna()
        .distinct()
    )
    sample = examples.orderBy(F.xxhash64("host", "path", "label")).limit(max_examples)
    features = sample.select(
        "label",
        _ngram_buckets(F.col("host"), F.col("path"), num_buckets).alias("buckets"),
    )
    weights = [0.0] * num_buckets
    squared_grad_sums = [1e-6] * num_buckets
    with cached(features):
        num_examples = features.count()
        for _ in range(num_steps if num_examples else 0):
            error = (
                UrlModel(tuple(weights)).probability(F.col("buckets")) - F.col("label")
            ) / num_examples
            errors = features.select(
                "buckets", F.size("buckets").alias("size"), error.alias("error")
            )
            exploded = errors.select(
                "size",
                "error",
                F.explode(F.array_prepend("buckets", _BIAS_INDEX)).alias("bucket"),
            )
            feature_value = F.when(F.col("bucket") == _BIAS_INDEX, 1).otherwise(
                1 / F.sqrt("size")
            )
            for bucket, gradient in (
                exploded.groupBy("bucket")
                .agg(F.sum(F.col("error") * feature_value))
                .collect()
            ):
                gradient += l2 * weights[bucket] * (bucket != _BIAS_INDEX)
                squared_grad_sums[bucket] += gradient**2
                weights[bucket] = round(
                    weights[bucket]
                    - learning_rate * gradient / sqrt(squared_grad_sums[bucket]),
                    6,
                )
    return UrlModel(tuple(weights))


def classify_urls(
    pages: DataFrame,
    model: UrlModel,
    rules: Sequence[UrlRule] = (),
    threshold: float = 0.5,
) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and the model's ``score`` for each input row.

    The longest matching rule takes precedence, with ties broken by rule order. If none matches, ``rule`` is null and
    the URL is blocked when its score exceeds ``threshold``. A null URL, or one without ``://``, is treated as an empty
    host and path. Long URLs are not truncated, and duplicate rows get the same verdict.
    """
    host, path = F.col("host"), F.col("path")
    sorted_rules = sorted(rules, key=lambda rule: -len(rule.name))
    rule_matches = [
        F.when(rule.fits(host, path), F.lit([rule.name, rule.verdict]))
        for rule in sorted_rules
    ]
    best_match = F.coalesce(*rule_matches, F.lit(None).cast("array<string>"))
    parsed_urls = pages.select("page_id", *extract_host_and_path("url"))
    scored = parsed_urls.withColumns(
        {"ruling": best_match, "score": model.block_probability(host, path)}
    )
    verdict = F.coalesce(
        F.col("ruling")[1],
        F.when(F.col("score") > threshold, "block").otherwise("allow"),
    )
    return scored.select(
        "page_id",
        host,
        path,
        F.col("ruling")[0].alias("rule"),
        verdict.alias("verdict"),
        "score",
    )
