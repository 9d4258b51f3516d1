"""Secret detection in text, using regex patterns and statistical randomness tests.

Every long run of token characters is a candidate. Its encoding is inferred from its character set, and three
tests measure how far it deviates from a random string in that encoding: a chi-squared uniformity test over
the alphabet, a runs test on the alphabet's lower and upper halves, and a serial correlation test.

Flagging tokens for which randomness cannot be rejected would flag every short word, so these are equivalence
tests instead: the null hypothesis is that the token is at least as structured as natural language. The combined
p-value is the largest of the three, and shrinks as a random token gets longer. The Benjamini-Hochberg
procedure then controls the false discovery rate (FDR) over the whole corpus, separately for each encoding
and length band. P-values use normal approximations. Only built-in Spark functions are used, and
matched text is never stored.
"""

import math
import string
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loadbay.errors import InvalidArgumentError
from loadbay.llm.corpus import bind_once, total, text_or_empty
from loadbay.operators.joins import lookup
from loadbay.sources.scratch import materialize


class SecretPattern(NamedTuple):
    """A detection rule that reports each full match of ``regex`` whose ``group`` has at least ``min_chars`` characters."""

    kind: str
    regex: str
    group: int = 0
    min_chars: int = 0


SECRET_PATTERNS = (
    SecretPattern(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    SecretPattern("access", r"AKIA[A-Z0-9]{12,}"),
    SecretPattern("hex", r"[0-9a-f]{32,}"),
)
RANDOM_KIND = "random"
MIN_TOKEN_CHARS = 20

# Alphabets are ordered from smallest to largest. A token without digits never matches a single-case encoding.
_BASE62 = string.digits + string.ascii_uppercase + string.ascii_lowercase
ENCODINGS = {
    "decimal": string.digits,
    "hex": string.digits + "abcdef",
    "upper_hex": string.digits + "ABCDEF",
    "base32": "234567" + string.ascii_uppercase,
    "base36": string.digits + string.ascii_lowercase,
    "upper_base36": string.digits + string.ascii_uppercase,
    "base62": _BASE62,
    "base64": "+/" + _BASE62,
    "base64url": "-_" + _BASE62,
    "mixed": "-+/_" + _BASE62,
}

# Thresholds for a structured token: the index of coincidence of natural language (or twice that of random text,
# if higher), and the correlation limit for the runs and serial correlation tests.
LANGUAGE_COINCIDENCE = 0.05
MAX_CORRELATION = 0.75

# Z-scores are rounded down to discrete steps so that ranking all p-values needs only a histogram.
_STEPS_PER_SIGMA = 20
_MAX_STEP = 8 * _STEPS_PER_SIGMA


def _detect_alphabet(token: Column) -> Column:
    cases = []
    for alphabet in ENCODINGS.values():
        digit_lookahead = "(?=.*[0-9])" if len(alphabet) < len(_BASE62) else ""
        cases.append(
            F.when(token.rlike(rf"^{digit_lookahead}[{alphabet}]+$"), alphabet)
        )
    return F.coalesce(*cases)


def _uniformity_z_score(token: Column, alphabet: Column) -> Column:
    """Score how far Pearson's chi-squared statistic is below that of a structured source (Patnaik's approximation)."""
    length = F.length(token).cast("double")
    size = F.length(alphabet).cast("double")
    squared_counts = F.transform(
        F.split(alphabet, ""),
        lambda char: F.pow(length - F.length(F.replace(token, char)), 2),
    )
    chi_squared = size / length * total(squared_counts) - length
    noncentrality = (length - 1) * F.greatest(
        size * LANGUAGE_COINCIDENCE - 1, F.lit(1.0)
    )
    mean = size - 1 + noncentrality
    variance = 2 * (mean + noncentrality) / (9 * mean * mean)
    return (1 - variance - F.cbrt(chi_squared / mean)) / F.sqrt(variance)


def _runs_test_z_score(codes: Column, size: Column) -> Column:
    """Score how far the run count is within its bounds. A random token switches alphabet halves with probability 0.5."""
    num_pairs = F.size(codes) - 1
    switches = F.size(
        F.filter(
            codes, lambda code, i: (2 * code > size) != (2 * F.get(codes, i - 1) > size)
        )
    )
    return (
        math.asin(MAX_CORRELATION) - F.asin(F.abs(2 * switches / num_pairs - 1))
    ) * F.sqrt(num_pairs)


def _serial_correlation_z_score(codes: Column) -> Column:
    """Score how far the absolute circular lag-1 autocorrelation is below its limit, using the Fisher transformation."""
    length = F.size(codes)
    correction = F.pow(total(codes), 2) / length
    products = total(F.transform(codes, lambda code, i: code * codes[(i + 1) % length]))
    correlation = F.try_divide(
        products - correction,
        total(F.transform(codes, lambda code: code * code)) - correction,
    )
    return (
        math.atanh(MAX_CORRELATION) - F.atanh(F.least(F.abs(correlation), F.lit(0.999)))
    ) * F.sqrt(length - 3)


def score_randomness(token: Column) -> Column:
    """Return a struct of the token's ``encoding`` and ``evidence``, the lowest test z-score (high for random tokens)."""
    encoding_names = F.create_map(
        *(F.lit(part) for name, chars in ENCODINGS.items() for part in (chars, name))
    )

    def run_tests(alphabet: Column) -> Column:
        def score_independence(codes: Column) -> Column:
            return F.least(
                _runs_test_z_score(codes, F.length(alphabet)),
                _serial_correlation_z_score(codes),
            )

        codes = F.transform(F.split(token, ""), lambda char: F.position(char, alphabet))
        z_score = F.least(
            _uniformity_z_score(token, alphabet), bind_once(codes, score_independence)
        )
        return F.struct(
            encoding_names[alphabet].alias("encoding"), z_score.alias("evidence")
        )

    return bind_once(_detect_alphabet(token), run_tests)


def _find_pattern_matches(
    text: Column, pattern_index: int, pattern: SecretPattern
) -> Column:
    """Return a pattern's matches, each with its ``length`` and ``advance`` (end offset from the previous match's end)."""

    def build_match_structs(matches: Column, gaps: Column) -> Column:
        def to_struct(match: Column, match_index: Column) -> Column:
            randomness = (
                score_randomness(match) if pattern.kind == RANDOM_KIND else F.lit(None)
            )
            secret = (
                F.regexp_extract(match, pattern.regex, pattern.group)
                if pattern.group
                else match
            )
            return F.struct(
                F.lit(pattern_index).alias("kind_no"),
                match_index.alias("match_no"),
                (F.length(gaps[match_index]) + F.length(match)).alias("advance"),
                F.length(match).alias("length"),
                (F.length(secret) >= pattern.min_chars).alias("long_enough"),
                randomness.cast("struct<encoding: string, evidence: double>").alias(
                    "test"
                ),
            )

        return F.transform(matches, to_struct)

    def locate_matches(matches: Column) -> Column:
        return bind_once(
            F.when(F.size(matches) > 0, F.split(text, pattern.regex)),
            lambda gaps: build_match_structs(matches, gaps),
        )

    return bind_once(
        F.regexp_extract_all(text, F.lit(pattern.regex), 0), locate_matches
    )


def compute_fdr_thresholds(candidates: DataFrame, false_discovery: float) -> DataFrame:
    """Return the lowest z-score ``step`` that is significant under Benjamini-Hochberg, if any, per ``encoding`` and ``band``."""
    p_values = [1.0] + [
        math.erfc(step / _STEPS_PER_SIGMA / math.sqrt(2)) / 2
        for step in range(1, _MAX_STEP + 1)
    ]
    family_window = Window.partitionBy("encoding", "band")
    rank = F.sum("count").over(family_window.orderBy(F.desc("step")))
    bins = candidates.groupBy("encoding", "band", "step").count()
    bins = bins.withColumn(
        "limit", false_discovery * rank / F.sum("count").over(family_window)
    )
    significant = bins.filter(F.lit(p_values)[F.col("step")] <= F.col("limit"))
    return significant.groupBy("encoding", "band").agg(F.min("step").alias("threshold"))


def find_secrets(
    docs: DataFrame,
    patterns: tuple[SecretPattern, ...] = SECRET_PATTERNS,
    false_discovery: float = 0.01,
    min_token_chars: int = MIN_TOKEN_CHARS,
) -> DataFrame:
    """Return ``doc_id`` and ``spans``: structs of ``kind``, ``start`` and ``end``, in code points, end exclusive.

    Spans are sorted by start and then by the order of ``patterns``, with randomness test matches (kind "random") last.
    Matches of the same kind are leftmost and non-overlapping; different kinds may overlap. A null text, or one
    without secrets, gets an empty array. Each length band spans a factor of sqrt(2).
    """
    if not 0 < false_discovery < 1 or min_token_chars < 4:
        raise InvalidArgumentError(
            "false_discovery must be in (0, 1), and tokens need at least four characters"
        )
    all_patterns = [
        *patterns,
        SecretPattern(RANDOM_KIND, rf"[A-Za-z0-9+/_-]{{{min_token_chars},}}"),
    ]
    matches = F.concat(
        *(
            _find_pattern_matches(text_or_empty(), i, pattern)
            for i, pattern in enumerate(all_patterns)
        )
    )
    scanned = docs.select("doc_id", matches.alias("found"))
    scanned = materialize(scanned.withColumn("row_no", F.monotonically_increasing_id()))

    step = F.least(
        F.greatest(F.floor(F.col("test.evidence") * _STEPS_PER_SIGMA), F.lit(0)),
        F.lit(_MAX_STEP),
    )
    candidates = scanned.select("row_no", F.inline("found")).withColumns(
        {
            "encoding": F.col("test.encoding"),
            "band": F.floor(2 * F.log2("length")),
            "step": step.cast("int"),
        }
    )
    thresholds = materialize(
        compute_fdr_thresholds(
            candidates.filter(F.col("test").isNotNull()), false_discovery
        )
    )
    candidates = candidates.withColumn(
        "end",
        F.sum("advance").over(
            Window.partitionBy("row_no", "kind_no").orderBy("match_no")
        ),
    )
    secrets = lookup(candidates, thresholds, ["encoding", "band"]).filter(
        F.col("long_enough")
        & (F.col("test").isNull() | (F.col("step") >= F.col("threshold")))
    )

    span = F.struct((F.col("end") - F.col("length")).alias("start"), "kind_no", "end")
    spans_by_row = secrets.groupBy("row_no").agg(
        F.sort_array(F.collect_list(span)).alias("spans")
    )
    kinds = F.lit([pattern.kind for pattern in all_patterns])
    spans = F.transform(
        "spans",
        lambda s: F.struct(
            kinds[s["kind_no"]].alias("kind"),
            s["start"].alias("start"),
            s["end"].alias("end"),
        ),
    )
    return scanned.join(spans_by_row, "row_no", "left").select(
        "doc_id", F.coalesce(spans, F.array()).alias("spans")
    )
