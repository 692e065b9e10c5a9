"""Filter pages by URL using explicit rules, falling back to a character n-gram classifier.

URLs matched by a rule are used to train two Markov models, one for allowed and one for blocked
URLs. All other URLs are scored by their mean per-character log-likelihood ratio of blocked to
allowed. The models are count tables over all labeled URLs, so they grow with the data and are
joined rather than collected to the driver.
"""

import string
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    avg,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    crc32,
    exp,
    explode,
    greatest,
    instr,
    isnull,
    least,
    left,
    lit,
    log,
    md5,
    overlay,
    regexp_extract,
    regexp_extract_all,
    right,
    sequence,
    sort_array,
    struct,
    translate,
    try_divide,
    unhex,
    when,
)

from lendhall.llm.arrays import sigmoid
from lendhall.llm.tasks import settle
from lendhall.plans.joins import lookup_join

ALLOW, BLOCK = "allow", "block"
VERDICTS = (ALLOW, BLOCK)

# Sentinel characters that mark the start and end of a URL.
_START, _END = "\x02", "\x03"
# Uniform character probability that the lowest-order model backs off to.
_BASE_PROBABILITY = 1 / 256


class Rule(NamedTuple):
    """A rule that matches URLs on ``host`` or its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"


@dataclass(frozen=True)
class UrlModel:
    """Character n-gram counts by verdict, with a linear calibration from log ratio to log-odds."""

    counts: DataFrame
    order: int
    slope: float
    intercept: float


def apply_rules(pages_df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Parse each URL and find its best matching rule.

    The host follows the first ``://`` and has its ASCII letters lowercased; the path ends before
    any ``?`` or ``#``. Both are empty if ``url`` is null or has no ``://``. The longest rule takes
    precedence, with ties broken by the longer host and then in favor of blocking.

    Returns:
        ``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and ``url``. Both ``rule`` and
        ``verdict`` are null if no rule matches.
    """
    url, url_pattern = coalesce("url", lit("")), r"://([^/?#]*)([^?#]*)"
    host = regexp_extract(url, url_pattern, 1)
    parsed_df = pages_df.select(
        "page_id",
        translate(host, string.ascii_uppercase, string.ascii_lowercase).alias("host"),
        regexp_extract(url, url_pattern, 2).alias("path"),
        "url",
    )
    best = lit(None).cast("struct<rule: string, verdict: string>")
    for rule in sorted(
        rules, key=lambda r: (len(r.host + r.path), len(r.host), r.verdict)
    ):
        if rule.verdict not in VERDICTS:
            raise ValueError(f"a verdict is one of {VERDICTS}, not {rule.verdict!r}")
        matches_host = concat(lit("."), "host").endswith(f".{rule.host}")
        candidate = struct(
            lit(rule.host + rule.path).alias("rule"), lit(rule.verdict).alias("verdict")
        )
        best = when(
            matches_host & col("path").startswith(rule.path), candidate
        ).otherwise(best)
    return parsed_df.withColumn("best", best).select(
        "page_id", "host", "path", "best.*", "url"
    )


def fit_url_model(examples_df: DataFrame, order: int = 4) -> UrlModel:
    """Train on the full ``url`` of every row from ``apply_rules`` that has a ``verdict``.

    The models use up to ``order`` characters of context. For calibration, a fifth of the URLs is
    held out and scored using the counts from the rest.
    """
    urls_df = settle(
        examples_df.filter(col("verdict").isin(*VERDICTS))
        .select(_normalized_url(), "verdict")
        .distinct()
        .withColumn("held_back", crc32("address") % 5 == 0)
    )
    count_aggs = [
        count_if(col("verdict") == verdict).alias(verdict) for verdict in VERDICTS
    ]
    counts_df = settle(
        _extract_ngrams(urls_df, order).groupBy("gram", "held_back").agg(*count_aggs)
    )
    holdout_df = _url_log_ratios(
        urls_df.filter("held_back"), counts_df.filter("NOT held_back"), order
    )
    # Clipping and rounding the ratios limits the collected histogram to 4,001 buckets.
    bucket = F.round(greatest(lit(-20.0), least("ratio", lit(20.0))), 2).alias("ratio")
    histogram = sorted(holdout_df.groupBy(bucket).agg(*count_aggs).collect())
    return UrlModel(
        counts_df, order, *_calibrate(*np.array(histogram, float).reshape(-1, 3).T)
    )


def filter_urls(
    pages_df: DataFrame,
    rules: Sequence[Rule],
    model: UrlModel | None = None,
    max_risk: float = 0.5,
) -> DataFrame:
    """Classify each row's ``url`` using the rules, falling back to the model if none matches.

    By default, the model is trained on the URLs that the rules match. Every input row produces one
    output row, including duplicates and rows with a null ``page_id``; other columns are ignored.
    Rules match on host and path, which are empty for a malformed URL. The model scores every
    character of any URL, including scheme, query and fragment, and treats null as an empty string.
    A risk equal to ``max_risk`` is allowed, as is every URL if there was no training data. Empty
    input produces an empty result.

    Returns:
        The columns of ``apply_rules`` except ``url``, with ``verdict`` always populated, plus
        ``risk``: the probability of being blocked, set only for rows classified by the model.
    """
    labeled_df = apply_rules(pages_df, rules)
    model = model or fit_url_model(labeled_df)
    unmatched_df = settle(
        labeled_df.filter(isnull("rule")).select(_normalized_url()).distinct()
    )
    ratios_df = _url_log_ratios(unmatched_df, model.counts, model.order)
    scored_df = lookup_join(
        labeled_df.withColumn("key", _url_key(_normalized_url())), ratios_df, "key"
    )
    risk = 1 / (1 + exp(-(model.slope * col("ratio") + model.intercept)))
    verdict = coalesce("verdict", when(risk > max_risk, BLOCK).otherwise(ALLOW))
    return scored_df.select(
        "page_id", "host", "path", "rule", verdict.alias("verdict"), risk.alias("risk")
    )


def _normalized_url() -> Column:
    """Return the full ``url`` with its ``host`` lowercased."""
    url = coalesce("url", lit(""))
    return overlay(url, "host", instr(url, "://") + 3).alias("address")


def _url_key(url: Column) -> Column:
    """Hash a URL to a fixed-size join key, so n-gram rows need not carry a possibly long URL."""
    return unhex(md5(url))


def _extract_ngrams(urls_df: DataFrame, order: int) -> DataFrame:
    """Explode each URL into one n-gram per character and end marker, with its preceding context."""
    padded = concat(lit(_START * order), "address", lit(_END))
    ngrams = regexp_extract_all(padded, lit(f"(?s)(?=(.{{{order + 1}}}))."))
    return urls_df.withColumn("gram", explode(ngrams)).drop("address")


def _url_log_ratios(urls_df: DataFrame, counts_df: DataFrame, order: int) -> DataFrame:
    """Score each URL, replacing the ``address`` column with ``key`` and ``ratio``.

    ``ratio`` is the mean per-character log-likelihood under the blocked model minus that under the
    allowed model.
    """
    ngrams_df = _extract_ngrams(
        urls_df.withColumn("key", _url_key(col("address"))), order
    )
    ratios_df = settle(
        _ngram_log_ratios(ngrams_df.select("gram").distinct(), counts_df, order)
    )
    by_url = lookup_join(ngrams_df, ratios_df, "gram").groupBy(
        ngrams_df.drop("gram").columns
    )
    return by_url.agg(avg("ratio").alias("ratio"))


def _ngram_log_ratios(
    ngrams_df: DataFrame, counts_df: DataFrame, order: int
) -> DataFrame:
    """Compute the log ratio of each n-gram's last character using Witten-Bell interpolation.

    From the empty context to the longest, each order interpolates its counts with the lower-order
    estimate. The lower order gets more weight the more distinct characters have followed the
    context, and all the weight if the context is unseen, so the effective order varies by position.
    """

    def explode_suffixes(df: DataFrame) -> DataFrame:
        context_size = col("size")
        exploded_df = df.withColumn("size", explode(sequence(lit(0), lit(order))))
        suffix = right("gram", context_size + 1)
        return exploded_df.withColumns(
            {"ending": suffix, "context": left(suffix, context_size)}
        )

    suffixes_df = (
        explode_suffixes(counts_df)
        .groupBy("ending", "context")
        .agg(*(F.sum(v).alias(v) for v in VERDICTS))
    )
    contexts_df = suffixes_df.groupBy("context").agg(
        *(F.sum(verdict).alias(f"{verdict}_total") for verdict in VERDICTS),
        *(count_if(col(verdict) > 0).alias(f"{verdict}_kinds") for verdict in VERDICTS),
    )
    joined_df = lookup_join(
        lookup_join(explode_suffixes(ngrams_df), suffixes_df.drop("context"), "ending"),
        contexts_df,
        "context",
    )
    levels = sort_array(
        collect_list(struct("size", *VERDICTS, *contexts_df.columns[1:]))
    )

    def probability(verdict: str) -> Column:
        def interpolate(lower_order_prob: Column, level: Column) -> Column:
            total = level[f"{verdict}_total"]
            num_distinct = level[f"{verdict}_kinds"]
            prob = try_divide(
                level[verdict] + num_distinct * lower_order_prob, total + num_distinct
            )
            return coalesce(prob, lower_order_prob)

        return aggregate("levels", lit(_BASE_PROBABILITY), interpolate)

    levels_df = joined_df.fillna(0).groupBy("gram").agg(levels.alias("levels"))
    return levels_df.select(
        "gram", log(probability(BLOCK) / probability(ALLOW)).alias("ratio")
    )


def _calibrate(
    ratios: np.ndarray, allowed: np.ndarray, blocked: np.ndarray
) -> list[float]:
    """Return the Platt scaling slope and intercept, from a logistic fit to smoothed labels."""
    features = np.stack([ratios, np.ones_like(ratios)], axis=1)
    totals = allowed + blocked
    targets = blocked * (1 - 1 / (blocked.sum() + 2)) + allowed / (allowed.sum() + 2)
    weights, l2_penalty = np.zeros(2), 0.01
    for _ in range(100):
        probs = sigmoid(features @ weights)
        gradient = features.T @ (totals * probs - targets) + l2_penalty * weights
        hessian = (
            features.T * totals * probs * (1 - probs)
        ) @ features + l2_penalty * np.eye(2)
        weights -= np.linalg.solve(hessian, gradient) / 2
    return weights.tolist()
