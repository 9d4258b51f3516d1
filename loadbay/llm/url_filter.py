"""URL filtering by host and path rules, falling back to character n-gram models when no rule matches.

One variable-order Markov model is trained on the URLs that the rules allow, and one on those they block.
Witten-Bell smoothing weights longer contexts by how often they were observed. A URL's score is the
per-character log-likelihood ratio of the two models. A held-out fold of the rule-labelled URLs calibrates
the score into the probability that the URL belongs to the blocked class.

The models are DataFrames of n-gram counts and are never collected to the driver. Only built-in Spark
functions are used.
"""

import math
import string
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadbay.errors import InvalidArgumentError
from loadbay.llm.corpus import pack_rows, unpack_rows
from loadbay.operators.joins import lookup
from loadbay.sources.scratch import materialize

VERDICTS = ("allow", "block")
MAX_CONTEXT_CHARS = 4
NUM_FOLDS = 5

# Control characters that pad a URL, the alphabet size assumed for unseen characters, and a floor for the score variance.
_START, _END = "\x02", "\x03"
_ALPHABET_SIZE = 256
_MIN_VARIANCE = 1e-6


class UrlRule(NamedTuple):
    """A rule matching URLs on ``host`` or its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = ""


def split_url(url: Column) -> tuple[Column, Column]:
    """Extract the host, with A-Z lower-cased, and the path. Both are empty if the URL is null or has no ``://``."""
    host, path = (
        F.regexp_extract(F.coalesce(url, F.lit("")), r"://([^/?#]*)([^?#]*)", group)
        for group in (1, 2)
    )
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase), path


def match_url_rule(host: Column, path: Column, rules: Sequence[UrlRule]) -> Column:
    """Return a struct of the longest matching ``rule`` and its ``verdict``, or null. Block rules take precedence on ties."""
    if any(rule.verdict not in VERDICTS for rule in rules):
        raise InvalidArgumentError("a rule must allow or block")
    cases = []
    for rule in sorted(
        rules,
        key=lambda rule: (-len(rule.host + rule.path), rule.verdict != "block", rule),
    ):
        domain = rule.host.lower()
        result = F.struct(
            F.lit(domain + rule.path).alias("rule"),
            F.lit(rule.verdict).alias("verdict"),
        )
        cases.append(
            F.when(
                ((host == domain) | host.endswith(f".{domain}"))
                & path.startswith(rule.path),
                result,
            )
        )
    return F.coalesce(*cases, F.lit(None).cast("struct<rule: string, verdict: string>"))


def _extract_char_ngrams(max_context: int) -> Column:
    """Explode ``url`` into n-grams: each character, and the end marker, with its ``max_context`` preceding characters."""
    padded = F.concat(F.lit(_START * max_context), "url", F.lit(_END))
    return F.explode(
        F.regexp_extract_all(padded, F.lit(rf"(?s)(?=(.{{{max_context + 1}}}))."), 1)
    ).alias("gram")


def _explode_ngram_orders(ngrams: DataFrame, max_context: int) -> DataFrame:
    """Explode each ``gram`` into one row per ``order`` (context length), with that order's ``ngram`` and ``context``."""
    exploded = ngrams.withColumn(
        "order", F.explode(F.sequence(F.lit(0), F.lit(max_context)))
    )
    ngram = F.right("gram", F.col("order") + 1)
    return exploded.withColumns(
        {"ngram": ngram, "context": F.left(ngram, F.col("order"))}
    )


def _count_ngrams(examples: DataFrame, max_context: int) -> DataFrame:
    """Count the occurrences of each ``ngram`` of every order, per verdict."""
    grouped = examples.select("verdict", _extract_char_ngrams(max_context)).groupBy(
        "gram"
    )
    counts = grouped.agg(
        *(F.count_if(F.col("verdict") == label).alias(label) for label in VERDICTS)
    )
    return (
        _explode_ngram_orders(counts, max_context)
        .groupBy("context", "ngram")
        .agg(*(F.sum(v).alias(v) for v in VERDICTS))
    )


def _compute_ngram_log_ratios(
    ngrams: DataFrame, counts: DataFrame, max_context: int
) -> DataFrame:
    """Compute, per ``gram``, the ``log_ratio`` of its last character's probability under the block and allow models."""
    contexts = counts.groupBy("context").agg(
        *(F.sum(label).alias(f"{label}_total") for label in VERDICTS),
        *(F.count_if(F.col(label) > 0).alias(f"{label}_kinds") for label in VERDICTS),
    )
    joined = lookup(
        lookup(
            _explode_ngram_orders(ngrams, max_context),
            counts.drop("context"),
            ["ngram"],
        ),
        contexts,
        ["context"],
    )
    count_cols = [
        f"{label}{suffix}" for label in VERDICTS for suffix in ("", "_total", "_kinds")
    ]
    order_stats = joined.groupBy("gram").agg(
        F.sort_array(F.collect_list(F.struct("order", *count_cols))).alias("ladder")
    )

    def log_probability(label: str) -> Column:
        def interpolate(backoff: Column, stats: Column) -> Column:
            num_types = stats[f"{label}_kinds"]
            smoothed = F.try_divide(
                F.coalesce(stats[label], F.lit(0)) + num_types * backoff,
                stats[f"{label}_total"] + num_types,
            )
            return F.coalesce(smoothed, backoff)

        return F.log(F.aggregate("ladder", F.lit(1 / _ALPHABET_SIZE), interpolate))

    return order_stats.select(
        "gram", (log_probability("block") - log_probability("allow")).alias("log_ratio")
    )


def compute_likelihood_ratios(
    urls: DataFrame, examples: DataFrame, max_context: int = MAX_CONTEXT_CHARS
) -> DataFrame:
    """Return ``url_no`` and ``score`` for rows of ``url_no`` and ``url``; higher is more similar to the blocked examples.

    ``examples`` has ``url`` and ``verdict``. Each distinct n-gram is smoothed once, however many URLs contain it.
    """
    counts = materialize(_count_ngrams(examples, max_context))
    ngrams = urls.select("url_no", _extract_char_ngrams(max_context))
    ratios = materialize(
        _compute_ngram_log_ratios(ngrams.select("gram").distinct(), counts, max_context)
    )
    return (
        lookup(ngrams, ratios, ["gram"])
        .groupBy("url_no")
        .agg(F.avg("log_ratio").alias("score"))
    )


def _calibrate_block_probability(holdout: DataFrame) -> Column:
    """Estimate the block probability given ``score`` by fitting two normal distributions with a pooled variance.

    Returns null if either class is missing from the holdout set, or if its blocked URLs do not score higher on average.
    """
    moments = (
        holdout.groupBy("verdict")
        .agg(F.count("*"), F.avg("score"), F.var_pop("score"))
        .collect()
    )
    stats = {verdict: values for verdict, *values in moments}
    if len(stats) < 2 or stats["block"][1] <= stats["allow"][1]:
        return F.lit(None).cast("double")
    (n_allow, allow_mean, allow_var), (n_block, block_mean, block_var) = (
        stats["allow"],
        stats["block"],
    )
    variance = max(
        (n_allow * allow_var + n_block * block_var) / (n_allow + n_block), _MIN_VARIANCE
    )
    log_odds = (block_mean - allow_mean) / variance * (
        F.col("score") - (allow_mean + block_mean) / 2
    ) + math.log(n_block / n_allow)
    return 1 / (1 + F.exp(-log_odds))


def classify_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule],
    min_probability: float = 0.9,
    max_context: int = MAX_CONTEXT_CHARS,
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict``, ``score`` and ``block_probability`` to rows with a ``url``.

    The verdict comes from the matching rule. If none matches, it is "block" when the probability is at least
    ``min_probability``. It defaults to "allow" for a null or empty URL, which has no score, and when there are too few
    rule-labelled URLs to calibrate. URLs are deduplicated before training and scoring.
    """
    url = F.coalesce(F.col("url"), F.lit("")).alias("url")
    urls = (
        pages.select(url)
        .distinct()
        .withColumns(dict(zip(["host", "path"], split_url(F.col("url")), strict=True)))
    )
    urls = urls.withColumn(
        "ruling", match_url_rule(F.col("host"), F.col("path"), rules)
    )
    urls = materialize(
        urls.select(
            "url",
            "host",
            "path",
            "ruling.*",
            F.monotonically_increasing_id().alias("url_no"),
        )
    )

    has_rule = F.col("rule").isNotNull()
    is_holdout = F.pmod(F.xxhash64("url"), F.lit(NUM_FOLDS)) == 0
    scores = compute_likelihood_ratios(
        urls.filter(F.col("url") != ""),
        urls.filter(has_rule & ~is_holdout),
        max_context,
    )
    scored = materialize(urls.join(scores, "url_no", "left"))
    scored = scored.withColumn(
        "block_probability",
        _calibrate_block_probability(scored.filter(has_rule & is_holdout)),
    )
    model_verdict = F.when(
        F.col("block_probability") >= min_probability, "block"
    ).otherwise("allow")
    classified = lookup(
        pack_rows(pages, url),
        scored.withColumn("verdict", F.coalesce("verdict", model_verdict)),
        ["url"],
    )
    return unpack_rows(
        classified, "host", "path", "rule", "verdict", "score", "block_probability"
    )
