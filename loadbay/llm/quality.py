"""Quality rules with cutoffs calibrated on labelled documents for risk control (after Angelopoulos et al., 2021).

Each rule scores a text from 0 to 1 and rejects it above a cutoff. The rules are fixed in advance, so the labels
act as a holdout set. An exact binomial bound limits how many good labelled documents may be rejected per stratum,
with a Bonferroni correction over the strata that have enough labels to certify a cutoff (Tarone, 1990). This error
budget is split across the rules, with any remainder going to the earlier ones. Each share is then reduced by one
to account for cutoff selection, which corrects exactly for testing multiple rules and cutoffs (Wald's tolerance
limits, 1943). Among the cutoffs within a rule's share, the one with the fewest errors on the labels is used.

With probability ``confidence``, simultaneously in all strata, the combined rules therefore reject at most
``false_rejection`` of the good documents that pass the base rules, provided that the labelled documents
are an independent sample of them. Only built-in Spark functions are used.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loadbay.errors import InvalidArgumentError
from loadbay.functions.names import column
from loadbay.llm.corpus import (
    NON_WHITESPACE_PATTERN,
    bind_once,
    pack_rows,
    row_digest,
    total,
    unpack_rows,
    text_or_empty,
)
from loadbay.operators.joins import lookup
from loadbay.sources.scratch import materialize, materialize_with_metrics

SYMBOLS = r"[#*$%&|<>]"
WINDOW_WORDS = 8
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
MEASURES = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_stutters",
]


@dataclass(frozen=True)
class RiskBudget:
    """Calibration settings: maximum false rejection rate, confidence level and cutoff grid resolution."""

    false_rejection: float = 0.05
    confidence: float = 0.95
    grid_steps: int = 200

    def __post_init__(self) -> None:
        if not (
            0 < self.false_rejection < 1
            and 0.5 <= self.confidence < 1
            and self.grid_steps > 0
        ):
            raise InvalidArgumentError(
                "false_rejection must be in (0, 1), confidence in [0.5, 1) and grid_steps positive"
            )


def default_rules() -> dict[str, Column]:
    """Return the default score expressions over the quality metrics. Scores range from 0 to 1; higher is worse."""
    word_count = F.col("n_words")
    char_count = F.col("word_chars")
    return {
        "symbols": F.try_divide("n_symbols", char_count),
        "duplicate_lines": F.try_divide("n_dup_lines", word_count),
        "stutter": F.try_divide("n_stutters", word_count),
        "short_words": F.try_divide(word_count, char_count),
        "long_words": 1 - F.try_divide(word_count, char_count),
    }


def _window_keys(words: Column) -> Column:
    """Compute a 32-bit hash per word n-gram. Each word is hashed once, and each step doubles the window width."""

    def combine_hashes(keys: Column, width: int) -> Column:
        count = F.greatest(F.size(keys) - width, F.lit(0))
        halves = F.slice(keys, 1, count), F.slice(keys, width + 1, count)
        return F.zip_with(
            *halves, lambda left, right: F.shiftleft(left, width).bitwiseXOR(right)
        )

    keys, width = F.transform(words, lambda word: F.hash(word)), 1
    while width < WINDOW_WORDS:
        step = min(width, WINDOW_WORDS - width)
        keys, width = bind_once(keys, partial(combine_hashes, width=step)), width + step
    return keys


def _find_duplicate_entries(
    entries: Column, key_fn: Callable[[Column], Column]
) -> Column:
    """Return the entries whose key occurs more than once. Sorting the entries must order them by ``key_fn``."""

    def filter_duplicates(sorted_entries: Column) -> Column:
        def is_duplicate(entry: Column, i: Column) -> Column:
            return key_fn(entry).isin(
                key_fn(F.get(sorted_entries, i - 1)),
                key_fn(F.get(sorted_entries, i + 1)),
            )

        return F.filter(sorted_entries, is_duplicate)

    return bind_once(F.sort_array(entries), filter_duplicates)


def _count_repeated_ngram_words(words: Column, keys: Column) -> Column:
    """Count the words covered by an n-gram that occurs more than once.

    Only n-grams with matching hashes are built and compared as text, so collisions cost time but do not affect the count.
    """

    def decode_ngram(packed: Column) -> Column:
        start = packed.bitwiseAND(2**32 - 1).cast("int")
        ngram = F.array_join(F.slice(words, start + 1, WINDOW_WORDS), " ")
        return F.struct(ngram.alias("window"), start.alias("start"))

    def count_covered(starts: Column) -> Column:
        return total(
            F.transform(
                starts,
                lambda start, i: F.least(
                    F.get(starts, i + 1) - start, F.lit(WINDOW_WORDS)
                ),
            )
        )

    packed_keys = F.transform(
        keys, lambda key, start: F.shiftleft(key.cast("long"), 32).bitwiseOR(start)
    )
    candidates = F.transform(
        _find_duplicate_entries(packed_keys, lambda packed: F.shiftright(packed, 32)),
        decode_ngram,
    )
    starts = F.sort_array(
        _find_duplicate_entries(candidates, lambda candidate: candidate["window"])[
            "start"
        ]
    )
    return F.when(F.size(F.array_distinct(keys)) == F.size(keys), 0).otherwise(
        bind_once(starts, count_covered)
    )


def _build_quality_metrics(text: Column, words: Column) -> Column:
    non_blank_lines = F.filter(
        F.split(text, "\n"), lambda line: line.rlike(NON_WHITESPACE_PATTERN)
    )
    counts = [
        F.size(words),
        F.length(F.concat_ws("", words)),
        F.regexp_count(text, F.lit(SYMBOLS)),
        bind_once(
            non_blank_lines,
            lambda lines: F.size(lines) - F.size(F.array_distinct(lines)),
        ),
        bind_once(_window_keys(words), partial(_count_repeated_ngram_words, words)),
        F.size(F.filter(words, lambda word, i: word == F.get(words, i - 1))),
    ]
    return F.struct(
        *(
            count.cast("long").alias(name)
            for name, count in zip(MEASURES, counts, strict=True)
        )
    )


def compute_quality_metrics(docs: DataFrame, *extra_cols: str | Column) -> DataFrame:
    """Return ``extra_cols``, the quality metrics and ``base_failed``, which flags short or repetitive texts.

    Words are split on ASCII whitespace. ``word_chars`` counts their code points, ``n_symbols`` the matches of
    ``SYMBOLS``, ``n_dup_lines`` the non-blank lines that duplicate an earlier line, ``n_repeat_words`` the words
    covered by repeated 8-grams, and ``n_stutters`` the words that repeat the previous word.
    A null or blank text has zero for every metric and fails the base rules.
    """
    words = F.regexp_extract_all(
        text_or_empty(), F.lit(f"{NON_WHITESPACE_PATTERN}+"), 0
    )
    # Use a generator so the metrics are evaluated once; a projection would be inlined into each downstream filter.
    metrics = docs.select(
        *extra_cols,
        F.inline(
            F.array(
                bind_once(
                    words, lambda arr: _build_quality_metrics(text_or_empty(), arr)
                )
            )
        ),
    )
    is_repetitive = 100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col(
        "n_words"
    )
    return metrics.withColumn(
        "base_failed", (F.col("n_words") < MIN_WORDS) | is_repetitive
    )


def max_allowed_errors(trials: Column, rate: float, alpha: float) -> Column:
    """Return the largest ``k`` with ``P(Binomial(trials, rate) <= k) <= alpha``, or -1 if there is none.

    The exact CDF is accumulated in log space. ``alpha`` is below 0.5, so ``k`` lies below the mean.
    """

    def add_term(acc: Column, k: Column) -> Column:
        log_pmf = acc["term"] + F.log((trials - k) / (k + 1) * (rate / (1 - rate)))
        log_cdf = F.greatest(acc["mass"], log_pmf) + F.log1p(
            F.exp(-F.abs(acc["mass"] - log_pmf))
        )
        best = F.when(acc["mass"] <= F.log(F.lit(alpha)), k).otherwise(acc["best"])
        return F.struct(
            log_pmf.alias("term"), log_cdf.alias("mass"), best.alias("best")
        )

    log_pmf_zero = trials * F.log1p(F.lit(-rate))
    initial = F.struct(
        log_pmf_zero.alias("term"),
        log_pmf_zero.alias("mass"),
        F.lit(-1).cast("long").alias("best"),
    )
    return F.aggregate(F.sequence(F.lit(0), F.floor(trials * rate)), initial, add_term)[
        "best"
    ]


def _score_to_grid_step(score: Column, budget: RiskBudget) -> Column:
    """Return the grid step of the strictest cutoff that accepts ``score``. A null score passes every cutoff."""
    return F.least(
        F.greatest(F.ceil(score * budget.grid_steps), F.lit(0)),
        F.lit(budget.grid_steps),
    )


def certify_cutoffs(
    labelled: DataFrame, rules: Mapping[str, Column], budget: RiskBudget
) -> DataFrame:
    """Calibrate cutoffs on documents that have quality metrics, a ``stratum`` and a boolean ``good`` label.

    Returns ``stratum``, ``rule``, ``step``, ``cutoff`` and the supporting counts ``n_good``, ``good_rejected`` and
    ``bad_rejected``. A rule has no row for a stratum if no cutoff is certified, or none rejects more bad than good
    documents. Ties are broken by taking the median cutoff, which leaves a margin on both sides.
    """
    steps = F.create_map(
        *(
            part
            for name, score in rules.items()
            for part in (F.lit(name), _score_to_grid_step(score, budget))
        )
    )
    scores = labelled.select("stratum", "good", F.explode(steps).alias("rule", "step"))
    bins = scores.groupBy("stratum", "rule", "step").agg(
        F.count_if("good").alias("good"), F.count_if(~F.col("good")).alias("bad")
    )
    histograms = bins.groupBy("stratum", "rule").agg(
        F.collect_list(F.struct("step", "good", "bad")).alias("bins"),
        F.sum("good").alias("n_good"),
    )
    has_enough_labels = (
        F.pow(1 - budget.false_rejection, "n_good") <= 1 - budget.confidence
    )
    histograms, metrics = materialize_with_metrics(
        histograms.filter(has_enough_labels), strata=F.count("*") / len(rules)
    )
    alpha = (1 - budget.confidence) / max(metrics["strata"], 1)
    max_errors = max_allowed_errors(F.col("n_good"), budget.false_rejection, alpha)
    remaining_rules = len(rules) - F.array_position(F.lit(list(rules)), F.col("rule"))

    def count_rejected(label: str) -> Column:
        return total(
            F.filter("bins", lambda entry: entry["step"] > F.col("step"))[label]
        ).cast("long")

    certified = (
        histograms.withColumn(
            "allowed", F.floor((max_errors + 1 + remaining_rules) / len(rules)) - 1
        )
        .withColumn("step", F.explode(F.sequence(F.lit(0), F.lit(budget.grid_steps))))
        .withColumns(
            {
                "good_rejected": count_rejected("good"),
                "bad_rejected": count_rejected("bad"),
            }
        )
        .withColumn("gain", F.col("bad_rejected") - F.col("good_rejected"))
        .filter((F.col("good_rejected") <= F.col("allowed")) & (F.col("gain") > 0))
    )
    ranked = certified.withColumn(
        "rank",
        F.rank().over(Window.partitionBy("stratum", "rule").orderBy(F.desc("gain"))),
    )
    ties = F.sort_array(
        F.collect_list(F.struct("step", "n_good", "good_rejected", "bad_rejected"))
    )
    best = (
        ranked.filter(F.col("rank") == 1)
        .groupBy("stratum", "rule")
        .agg(ties.alias("ties"))
    )
    selected = best.select(
        "stratum",
        "rule",
        F.inline(F.slice("ties", F.shiftright(F.size("ties"), 1) + 1, 1)),
    )
    return selected.withColumn("cutoff", F.col("step") / budget.grid_steps)


def _apply_quality_rules(
    docs: DataFrame,
    labels: DataFrame,
    stratum: str | None,
    rules: Mapping[str, Column] | None,
    budget: RiskBudget,
    *extra_cols: Column,
) -> DataFrame:
    rules = rules or default_rules()
    stratum_col = F.lit("") if stratum is None else column(stratum)
    metrics = materialize(
        compute_quality_metrics(
            docs, "doc_id", stratum_col.alias("stratum"), *extra_cols
        )
    )

    doc_labels = labels.groupBy("doc_id").agg(
        (F.max(F.col("quality").cast("int")) > 0).alias("good")
    )
    candidates = (
        metrics.filter(~F.col("base_failed"))
        .select("doc_id", "stratum", *MEASURES)
        .distinct()
    )
    labelled = lookup(
        candidates, doc_labels.filter(F.col("good").isNotNull()), ["doc_id"], "inner"
    )
    cutoffs = certify_cutoffs(labelled, rules, budget).groupBy("stratum")
    cutoffs = cutoffs.agg(
        F.map_from_entries(F.collect_list(F.struct("rule", "step"))).alias("steps")
    )

    violations = [
        F.when(_score_to_grid_step(score, budget) > F.col("steps")[name], name)
        for name, score in rules.items()
    ]
    evaluated = lookup(
        metrics, materialize(cutoffs), ["stratum"], null_matches=["stratum"]
    )
    evaluated = evaluated.withColumn(
        "broken_rules", F.array_compact(F.array(*violations))
    ).drop("steps")
    return evaluated.withColumn(
        "kept", ~F.col("base_failed") & (F.size("broken_rules") == 0)
    )


def evaluate_quality(
    docs: DataFrame,
    labels: DataFrame,
    stratum: str | None = "lang",
    rules: Mapping[str, Column] | None = None,
    budget: RiskBudget = RiskBudget(),
) -> DataFrame:
    """Return ``doc_id``, ``stratum``, the quality metrics, ``base_failed``, ``broken_rules`` and ``kept``.

    ``labels`` has ``doc_id`` and ``quality`` (1 is good). Null labels are ignored, a document with
    conflicting labels counts as good, and duplicate rows count once. Null is treated as its own stratum.
    If a stratum has too few good labels to certify a cutoff, only the base rules apply.
    """
    return _apply_quality_rules(docs, labels, stratum, rules, budget)


def drop_low_quality(
    docs: DataFrame,
    labels: DataFrame,
    stratum: str | None = "lang",
    rules: Mapping[str, Column] | None = None,
    budget: RiskBudget = RiskBudget(),
) -> DataFrame:
    """Return the rows of ``docs`` that pass ``evaluate_quality``, unchanged and with duplicates preserved."""
    digest = row_digest(docs).alias("digest")
    rejected = (
        _apply_quality_rules(docs, labels, stratum, rules, budget, digest)
        .filter(~F.col("kept"))
        .select("digest")
        .distinct()
    )
    return unpack_rows(
        lookup(pack_rows(docs, digest), rejected, ["digest"], "left_anti")
    )
