"""URL filtering with allow and block rules, falling back to a trained model if no rule matches.

The model is a logistic regression on hashed character n-grams of host and path. Features, loss,
gradient and verdicts are all built-in Spark expressions, and classifying a table takes one scan.
"""

import json
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cotravel.llm.optimize import minimize
from cotravel.operators.frames import with_columns_evaluated_once
from cotravel.scratch import materialize

ALLOW, BLOCK = "allow", "block"

_NGRAM_SIZES = (3, 4, 5)
_BIAS_BUCKET = 0
_HOST_PATH_PATTERN = "://([^/?#]*)([^?#]*)"
_ALPHABET = "abcdefghijklmnopqrstuvwxyz"


class UrlRule(NamedTuple):
    """An allow or block rule for a host and its subdomains, limited to the prefix ``path``."""

    verdict: str
    host: str
    path: str

    @property
    def name(self) -> str:
        return self.host + self.path


def extract_host(url: Column | str) -> Column:
    """Extract the host: from the first ``://`` up to ``/``, ``?`` or ``#``, ASCII-lowercased."""
    return F.translate(_extract_url_part(url, 1), _ALPHABET.upper(), _ALPHABET)


def extract_path(url: Column | str) -> Column:
    """Extract the path: everything after the host up to ``?`` or ``#``."""
    return _extract_url_part(url, 2)


def apply_rules(pages: DataFrame, rules: Sequence[UrlRule]) -> DataFrame:
    """Add the ``host`` and ``path`` of each ``url``, and the matching ``rule`` and its ``verdict``.

    The longest match takes precedence, with ties broken by rule order; both columns are null if no
    rule matches. A URL that is null or has no ``://`` gets an empty host and path. All rows are
    kept, and existing columns with these names are overwritten.
    """
    host, path = F.col("host"), F.col("path")
    rule_name = verdict = F.lit(None).cast("string")
    for rule in sorted(reversed(rules), key=lambda rule: len(rule.name)):
        is_match = (
            (host == rule.host) | host.endswith(f".{rule.host}")
        ) & path.startswith(rule.path)
        rule_name = F.when(is_match, rule.name).otherwise(rule_name)
        verdict = F.when(is_match, rule.verdict).otherwise(verdict)
    parsed = pages.withColumns(
        {"host": extract_host("url"), "path": extract_path("url")}
    )
    return parsed.withColumns({"rule": rule_name, "verdict": verdict})


def fit(
    labelled_urls: DataFrame,
    max_examples: int = 2_000,
    n_buckets: int = 1 << 14,
    reg_param: float = 0.1,
    max_evaluations: int = 20,
) -> np.ndarray:
    """Fit one weight per hash bucket on rows with a ``url`` and a ``verdict``.

    At most ``max_examples`` distinct rows are used, sampled by hash. Verdicts other than allow and
    block are ignored. If there are no examples, all weights are 0.
    """
    valid_urls = (
        labelled_urls.filter(F.col("verdict").isin(ALLOW, BLOCK))
        .select("url", "verdict")
        .distinct()
    )
    sample = valid_urls.orderBy(F.xxhash64("url"), "verdict").limit(max_examples)
    label = (F.col("verdict") == BLOCK).cast("double").alias("label")
    buckets = _hash_features(extract_host("url"), extract_path("url"), n_buckets).alias(
        "buckets"
    )
    # The sample is bounded, so use one partition: it avoids a shuffle and fixes the summation order.
    examples = materialize(sample.select(label, buckets)).coalesce(1)

    def objective(weights: np.ndarray) -> tuple[float, np.ndarray]:
        loss = reg_param * weights @ weights / 2
        gradient = reg_param * weights
        for bucket, bucket_loss, bucket_gradient in _loss_and_gradient_by_bucket(
            examples, weights
        ).collect():
            loss += bucket_loss
            gradient[bucket] += bucket_gradient
        return loss, gradient

    return minimize(objective, n_buckets, max_evaluations)


def classify_urls(
    pages: DataFrame, weights: np.ndarray, rules: Sequence[UrlRule] = ()
) -> DataFrame:
    """Run ``apply_rules``, add ``block_chance``, and use the model's verdict if no rule matches.

    The model only blocks at a probability above 0.5, so an untrained model allows every URL.
    """
    buckets = _hash_features(F.col("host"), F.col("path"), len(weights))
    block_probability = F.round(_sigmoid(_log_odds(buckets, weights)), 6)
    model_verdict = F.when(F.col("block_chance") > 0.5, BLOCK).otherwise(ALLOW)
    scored = apply_rules(pages, rules).withColumn("block_chance", block_probability)
    return scored.withColumn("verdict", F.coalesce("verdict", model_verdict))


def _extract_url_part(url: Column | str, group: int) -> Column:
    return F.coalesce(F.regexp_extract(url, _HOST_PATH_PATTERN, group), F.lit(""))


def _hash_features(host: Column, path: Column, n_buckets: int) -> Column:
    """Return the bias bucket and each n-gram's hash bucket. Host and path get boundary markers."""

    def hash_ngrams(field: str, text: Column, size: int) -> Column:
        padded = F.concat(F.lit("^"), text, F.lit("$"))
        ngrams = F.regexp_extract_all(padded, F.lit(f"(?s)(?=(.{{{size}}}))."))
        salt = F.lit(field)
        return F.transform(
            ngrams, lambda ngram: F.pmod(F.hash(salt, ngram), n_buckets - 1) + 1
        )

    fields = {"host": host, "path": path}
    ngram_buckets = (
        hash_ngrams(*field, size) for field in fields.items() for size in _NGRAM_SIZES
    )
    return F.concat(F.array(F.lit(_BIAS_BUCKET)), *ngram_buckets)


def _log_odds(buckets: Column, weights: np.ndarray) -> Column:
    """Sum the bucket weights and divide by the square root of the count to normalize for length."""
    weight_array = F.from_json(
        F.lit(json.dumps(weights.round(6).tolist())), "ARRAY<DOUBLE>"
    )

    def make_accumulator(total: Column, count: Column) -> Column:
        return F.struct(total.alias("total"), count.alias("count"))

    return F.aggregate(
        buckets,
        make_accumulator(F.lit(0.0), F.lit(0)),
        lambda acc, bucket: make_accumulator(
            acc["total"] + weight_array[bucket], acc["count"] + 1
        ),
        lambda acc: acc["total"] / F.sqrt(acc["count"]),
    )


def _sigmoid(log_odds: Column) -> Column:
    return 0.5 + 0.5 * F.tanh(log_odds / 2)


def _loss_and_gradient_by_bucket(examples: DataFrame, weights: np.ndarray) -> DataFrame:
    """Compute each bucket's share of the logistic loss and the loss gradient for its weight."""
    log_odds = F.col("log_odds")
    label = F.col("label")
    n_features = F.size("buckets")
    loss = (
        F.greatest(log_odds, F.lit(0.0))
        + F.log1p(F.exp(-F.abs(log_odds)))
        - label * log_odds
    )
    gradient = (_sigmoid(log_odds) - label) / F.sqrt(n_features)
    return (
        with_columns_evaluated_once(
            examples, {"log_odds": _log_odds(F.col("buckets"), weights)}
        )
        .withColumns({"loss": loss / n_features, "slope": gradient})
        .select(F.explode("buckets").alias("bucket"), "loss", "slope")
        .groupBy("bucket")
        .sum("loss", "slope")
    )
