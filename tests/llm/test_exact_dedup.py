import hashlib
import re

import pytest
from pyspark.sql import functions as F

from loadbay.llm import exact_dedup, jobs, jobs_sql
from tests.llm.corpora import (
    documents,
    sort_records,
    make_edge_case_records,
    with_conflicting_columns,
)
from tests.support import assert_matches_sql, data_dir, rows

# Texts that differ only in whitespace or in the order or number of their two-character blocks.
SIMILAR_TEXTS = "ab abab ababab abababab abcd cdab abcdab aba a b".split() + [
    "a b",
    "a \n\tb",
    "a\rb",
    " a b",
    "abab",
]


def reference_report(records):
    normalized = [
        (doc_id, re.sub(r"[\x20\x09-\x0D]+", " ", text or ""))
        for doc_id, text in records
    ]
    report = []
    for doc_id, text in normalized:
        group = [other_id for other_id, other_text in normalized if other_text == text]
        keep_id = min(
            (other_id for other_id in group if other_id is not None), default=None
        )
        report.append(
            (
                doc_id,
                keep_id,
                len(group),
                doc_id == keep_id,
                hashlib.sha256(text.encode()).hexdigest(),
            )
        )
    return sort_records(report)


def test_job_matches_reference_sql(spark):
    input_dir = data_dir("sf0.01")
    assert (
        assert_matches_sql(
            jobs.exact_duplicates(spark, input_dir),
            jobs_sql.EXACT_DUPLICATES_SQL,
            input_dir,
        )
        > 0
    )


def test_edge_cases_match_brute_force(spark):
    long_text = dict(make_edge_case_records())[6]
    records = [
        *make_edge_case_records(),
        (20, long_text.replace(" ", "\t ")),
        (21, long_text[:-1] + "?"),
        (6, long_text),
        (None, "no id"),
    ]
    docs_df = with_conflicting_columns(documents(spark, records))
    assert rows(exact_dedup.find_exact_duplicate_groups(docs_df)) == reference_report(
        records
    )


@pytest.mark.parametrize("locators", [2**62, 3])
def test_distinguishes_similar_texts_despite_hash_collisions(
    spark, monkeypatch, locators
):
    monkeypatch.setattr(
        exact_dedup, "_locator", lambda block: F.xxhash64(block) % locators
    )
    records = list(enumerate(SIMILAR_TEXTS))
    assert rows(
        exact_dedup.find_exact_duplicate_groups(
            documents(spark, records), block_chars=2
        )
    ) == reference_report(records)


def test_reports_every_copy_of_heavily_duplicated_row(spark):
    docs_df = spark.range(25_000).select(
        F.lit(1).alias("doc_id"), F.lit("abcd").alias("text")
    )
    report_df = exact_dedup.find_exact_duplicate_groups(docs_df, block_chars=2)
    assert rows(report_df.groupBy("keep_id", "group_size").count()) == [
        (1, 25_000, 25_000)
    ]


def test_dedup_keeps_one_unmodified_row_per_text(spark):
    records = [
        (5, "a b"),
        (3, "a  b"),
        (3, "a  b"),
        (None, "a b"),
        (3, "c"),
        (8, ""),
        (7, None),
        (None, "d"),
    ]
    docs_df = with_conflicting_columns(documents(spark, records))
    deduped_df = exact_dedup.drop_exact_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert rows(deduped_df, "doc_id", "text") == [
        (3, "a  b"),
        (3, "c"),
        (7, None),
        (None, "d"),
    ]


def test_empty_input(spark):
    assert rows(exact_dedup.find_exact_duplicate_groups(documents(spark, []))) == []
