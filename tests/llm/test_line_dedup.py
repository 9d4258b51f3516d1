from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from loadbay.llm import jobs, jobs_sql, line_dedup
from tests.llm.corpora import (
    ascii_lower,
    documents,
    sort_records,
    make_edge_case_records,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_matches_sql, data_dir, rows


def reference_line_dedup(records, min_documents, select_keep_id):
    def normalize_line(line):
        return ascii_lower(line.strip(" \t\n\x0b\x0c\r"))

    doc_ids_by_line = defaultdict(set)
    for doc_id, text in records:
        for line in (text or "").split("\n"):
            doc_ids_by_line[normalize_line(line)].add(doc_id)
    keep_id_by_line = {
        k: select_keep_id(ids - {None})
        for k, ids in doc_ids_by_line.items()
        if len(k) >= 40 and len(ids) >= min_documents
    }
    result = []
    for doc_id, text in records:
        lines = (text or "").split("\n")
        retained_lines = [
            line
            for line in lines
            if keep_id_by_line.get(normalize_line(line), doc_id) == doc_id
        ]
        result.append(
            (
                doc_id,
                "\n".join(retained_lines),
                len(lines),
                len(lines) - len(retained_lines),
            )
        )
    return sort_records(result)


def run_line_dedup(docs_df, **options):
    return rows(
        line_dedup.drop_repeated_lines(docs_df, **options),
        "doc_id",
        "text",
        "n_lines",
        "n_dropped",
    )


def test_job_matches_reference_sql(spark):
    input_dir = data_dir("sf0.1")
    report_df = jobs.repeated_lines(spark, input_dir)
    assert_matches_sql(report_df, jobs_sql.REPEATED_LINES_SQL, input_dir)
    assert report_df.filter("n_dropped > 0").count() > 0


@pytest.mark.parametrize(
    ("keep", "owner", "min_documents"), [("largest", max, 5), ("smallest", min, 2)]
)
def test_edge_cases_and_thresholds_match_brute_force(spark, keep, owner, min_documents):
    min_length_line = "é" * 39 + "x"
    short_line = "é" * 39
    line_in_four_docs = "y" * 50
    records = [
        *make_edge_case_records(),
        *(
            (20 + n, f"{min_length_line}\n{short_line}\n \t{min_length_line[:-1]}X\r\n")
            for n in range(5)
        ),
        *((30 + n % 4, f"{line_in_four_docs}\n{line_in_four_docs}") for n in range(8)),
        (None, min_length_line),
        (19, min_length_line.upper()),
        (18, "\n".join([min_length_line] * 30_000)),
    ]
    docs_df = with_conflicting_columns(documents(spark, records))
    assert run_line_dedup(
        docs_df, keep=keep, min_documents=min_documents
    ) == reference_line_dedup(records, min_documents, owner)


def test_undersized_filter_does_not_affect_results(spark):
    records = [
        (n, "\n".join(f"{(n * 37 + line) % 90_000:045d}" for line in range(60)))
        for n in range(2_500)
    ]
    docs_df = documents(spark, records).repartition(5)
    assert run_line_dedup(
        docs_df, min_documents=2, max_filter_bytes=1
    ) == reference_line_dedup(records, 2, min)


def test_candidate_filter_has_low_false_positive_rate(spark):
    docs_df = documents(
        spark, [(n, generate_text(n, 600)) for n in range(500)]
    ).repartition(4)
    candidates_df = line_dedup._with_candidate_lines(
        docs_df, 40, line_dedup.MAX_FILTER_BYTES
    )
    assert candidates_df.agg(F.sum(F.size("suspects"))).first()[0] < 0.02 * 500 * 40


def test_empty_input(spark):
    assert run_line_dedup(documents(spark, [])) == []
