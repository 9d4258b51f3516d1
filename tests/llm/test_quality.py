import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from loadbay.llm import jobs, quality
from loadbay.sources.tables import create_local_df, read_table
from tests.llm.corpora import (
    documents,
    sort_records,
    make_edge_case_records,
    generate_text,
    read_records,
    with_conflicting_columns,
    split_words,
)
from tests.support import data_dir, rows, values

BASE_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def reference_metrics(doc_id, text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    windows = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    counts = Counter(windows)
    n_repeated = len(
        {
            start + offset
            for start, window in enumerate(windows)
            if counts[window] > 1
            for offset in range(8)
        }
    )
    n_symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    failed = len(words) < 20 or 100 * n_repeated > 30 * len(words)
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        failed,
    )


def make_labels_df(spark, records):
    return create_local_df(spark, records, "doc_id bigint, quality int")


def generate_corrupted_text(seed):
    """Generate text that is deliberately corrupted with symbols between words."""
    return generate_text(seed).replace(" ", "$$$ ")


def test_job_metrics_match_brute_force(spark):
    expected = [
        reference_metrics(*record)
        for record in read_records("documents", "doc_id", "text", scale="sf0.01")
    ]
    assert rows(
        jobs.quality_verdicts(spark, data_dir("sf0.01")), *BASE_COLUMNS
    ) == sort_records(expected)


def test_unlabelled_edge_case_rows_get_base_verdict(spark):
    eight_words = "a b c d e f g h"
    repetitive_texts = [
        "x " * 9,
        f"{eight_words} {generate_text(1)} {eight_words}",
        "a|\n \n \na|\na| \n",
        "y " * 50_000,
    ]
    records = [*make_edge_case_records(), *enumerate(repetitive_texts, start=20)]
    docs = with_conflicting_columns(
        documents(spark, records).withColumn("lang", F.lit(None).cast("string"))
    )
    verdicts_df = quality.evaluate_quality(docs, make_labels_df(spark, []))
    assert rows(verdicts_df, *BASE_COLUMNS) == sort_records(
        reference_metrics(*record) for record in records
    )
    assert verdicts_df.filter("kept = base_failed").count() == 0


@pytest.mark.parametrize("kept_bits", [-1, 3])
def test_repeated_word_count_is_exact_when_window_keys_collide(
    spark, monkeypatch, kept_bits
):
    original_window_keys = quality._window_keys
    monkeypatch.setattr(
        quality,
        "_window_keys",
        lambda w: F.transform(
            original_window_keys(w), lambda key: key.bitwiseAND(kept_bits)
        ),
    )
    records = [
        (count, " ".join(random.Random(count).choices(["a", "aa"], k=count)))
        for count in range(80)
    ]
    metrics_df = quality.compute_quality_metrics(documents(spark, records), "doc_id")
    assert rows(metrics_df, *BASE_COLUMNS) == [
        reference_metrics(*record) for record in records
    ]


@pytest.mark.parametrize(("rate", "level"), [(0.01, 0.0025), (0.2, 0.05)])
def test_max_allowed_errors_matches_exact_binomial_bound(spark, rate, level):
    def reference_bound(trials):
        cdf = 0
        for errors in range(trials + 1):
            cdf += (
                math.comb(trials, errors)
                * rate**errors
                * (1 - rate) ** (trials - errors)
            )
            if cdf > level:
                return errors - 1

    sizes = [0, 1, 13, 14, 596, 597, 900]
    trials_df = create_local_df(spark, [(size,) for size in sizes], "n bigint")
    assert rows(
        trials_df.select("n", quality.max_allowed_errors(F.col("n"), rate, level))
    ) == [(n, reference_bound(n)) for n in sizes]


def test_cutoff_respects_risk_budget_with_many_low_scoring_bad_documents(spark):
    scores = spark.range(30_000).select(
        F.lit("s").alias("stratum"),
        (F.col("id") < 3_000).alias("good"),
        (F.col("id") % 1000 / 1000).alias("x"),
    )
    (cutoff_row,) = quality.certify_cutoffs(
        scores, {"x": F.col("x")}, quality.RiskBudget(0.1)
    ).collect()
    assert 0.9 < cutoff_row.cutoff <= 0.92
    assert cutoff_row.good_rejected < 0.1 * cutoff_row.n_good


def test_combined_rules_respect_risk_budget_in_every_stratum(spark):
    """Good documents score uniformly on two independent rules, so the true risk of any cutoffs is known."""
    scores = spark.range(200_000, numPartitions=4).selectExpr(
        "id % 100 AS stratum", "id < 50000 AS good", "rand(1) AS x", "rand(99) AS y"
    )
    cutoffs = quality.certify_cutoffs(
        scores, {"x": F.col("x"), "y": F.col("y")}, quality.RiskBudget(0.2)
    )
    risks = values(
        cutoffs.groupBy("stratum").agg((1 - F.product("cutoff")).alias("risk")), "risk"
    )
    assert len(risks) == 100 and 0.15 < max(risks) <= 0.2


def test_limited_labels_certify_rules_in_order_regardless_of_tiny_strata(spark):
    """At 5% risk and 95% confidence, certifying one cutoff requires 59 good labels and two require 93."""

    def get_certified_rules(n_good):
        good_records = [("main", True, 0.1)] * n_good
        tiny_strata = [(f"tiny {n}", True, 0.1) for n in range(50)]
        scores = create_local_df(
            spark,
            [*good_records, *tiny_strata, ("main", False, 0.9)],
            "stratum string, good boolean, x double",
        )
        return values(
            quality.certify_cutoffs(
                scores, dict.fromkeys("zya", F.col("x")), quality.RiskBudget()
            ),
            "rule",
        )

    assert [get_certified_rules(n_good) for n_good in (58, 59, 92, 93)] == [
        [],
        ["z"],
        ["z"],
        ["y", "z"],
    ]


def test_only_strata_with_enough_labels_get_cutoffs(spark):
    good = [(n, generate_text(n), None if n < 700 else "rare") for n in range(720)]
    bad = [
        (1000 + n, generate_corrupted_text(n), None if n < 20 else "rare")
        for n in range(30)
    ]
    unlabelled = [
        (2000, generate_corrupted_text(50), None),
        (2001, generate_corrupted_text(51), "rare"),
        (None, generate_corrupted_text(52), None),
    ]
    unlabelled += [(2002, generate_text(2002), None)] * 2
    labels = [
        *((n, 1) for n, *_ in good),
        *((n, 0) for n, *_ in bad),
        (0, 0),
        (1, 1),
        (2000, None),
        (None, 1),
    ]
    docs = with_conflicting_columns(
        documents(spark, good + bad + unlabelled, ", lang string")
    )
    filtered_df = quality.drop_low_quality(docs, make_labels_df(spark, labels))
    assert filtered_df.columns == docs.columns
    assert values(filtered_df, "doc_id") == [
        *range(720),
        *range(1020, 1030),
        2001,
        2002,
        2002,
    ]


def test_verdicts_agree_with_held_out_labels(spark):
    docs, labels = (
        read_table(spark, data_dir("sf0.1"), name) for name in ("documents", "labels")
    )
    verdicts_df = quality.evaluate_quality(
        docs, labels.filter("doc_id % 2 = 0"), stratum=None
    ).filter("NOT base_failed")
    held_out_df = verdicts_df.join(labels.filter("doc_id % 2 = 1"), "doc_id")
    pass_rates = dict(
        rows(held_out_df.groupBy("quality").agg(F.avg(F.col("kept").cast("int"))))
    )
    assert pass_rates[1] > 0.99 and pass_rates[0] < 0.05


def test_filter_matches_quality_report(spark):
    docs, labels = (
        read_table(spark, data_dir("sf0.01"), name) for name in ("documents", "labels")
    )
    filtered_df = quality.drop_low_quality(docs, labels)
    verdicts_df = quality.evaluate_quality(docs, labels)
    assert values(filtered_df, "doc_id") == values(verdicts_df.filter("kept"), "doc_id")
    assert verdicts_df.filter("NOT kept AND NOT base_failed").count() > 0


def test_empty_input(spark):
    assert (
        rows(
            quality.evaluate_quality(
                documents(spark, [], ", lang string"), make_labels_df(spark, [(1, 1)])
            )
        )
        == []
    )
