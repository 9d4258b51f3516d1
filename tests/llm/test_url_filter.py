import math
import random
import re
from collections import Counter, defaultdict

import pytest

from loadbay.llm import jobs, url_filter
from loadbay.llm.url_filter import UrlRule
from loadbay.sources.tables import create_local_df
from tests.llm.corpora import (
    ascii_lower,
    sort_records,
    read_records,
    with_conflicting_columns,
)
from tests.support import data_dir, rows

# All URLs in this file are synthetic test data.
EDGE_CASE_URLS = [
    None,
    "",
    "example.org/es/",
    "http://EXAMPLE.Org/es/1?x=/#y",
    "http://example.org",
    "http://badexample.org/es/",
    "http://a.b.example.org/en/12",
    "http://example.org/ES/",
    "http://org/",
    "x://É.com/de/\n?u=http://b.org/",
    "http://a.com:80/de/",
    "http://a.com?/de/",
    "://",
    "http://a.net/" + "long/" * 40_000,
]


def reference_verdict(page_id, url):
    match = re.search(r"://([^/?#]*)([^?#]*)", url or "")
    host, path = (ascii_lower(match[1]), match[2]) if match else ("", "")
    matching_rules = [
        rule
        for rule in jobs.URL_RULES
        if f".{host}".endswith(f".{rule.host}") and path.startswith(rule.path)
    ]
    best_rule = max(
        matching_rules, key=lambda rule: len(rule.host + rule.path), default=None
    )
    return (
        page_id,
        host,
        path,
        best_rule and best_rule.host + best_rule.path,
        best_rule and best_rule.verdict,
    )


def collect_verdicts(verdicts_df):
    results = rows(verdicts_df, "page_id", "host", "path", "rule", "verdict")
    assert {verdict for *_, verdict in results} <= {"allow", "block"}
    return [(*row, rule, rule and verdict) for *row, rule, verdict in results]


def make_pages_df(spark, records):
    return create_local_df(spark, records, "page_id bigint, url string")


def test_job_matches_reference_verdicts(spark):
    expected = sort_records(
        reference_verdict(*record)
        for record in read_records("pages", "page_id", "url", scale="sf0.1")
    )
    assert collect_verdicts(jobs.url_verdicts(spark, data_dir("sf0.1"))) == expected


def test_edge_case_and_duplicate_rows_match_reference_verdicts(spark):
    records = [
        *enumerate(EDGE_CASE_URLS),
        (3, EDGE_CASE_URLS[3]),
        (None, EDGE_CASE_URLS[6]),
    ]
    verdicts_df = url_filter.classify_urls(
        with_conflicting_columns(make_pages_df(spark, records)), jobs.URL_RULES
    )
    assert collect_verdicts(verdicts_df) == sort_records(
        reference_verdict(*record) for record in records
    )
    assert (
        rows(verdicts_df.filter("page_id < 2"), "verdict", "score")
        == [("allow", None)] * 2
    )


def test_scores_match_reference_witten_bell_model(spark):
    examples = [
        ("abcab", "allow"),
        ("abd", "allow"),
        ("xabx", "block"),
        ("xxé", "block"),
    ]
    urls = ["abc", "xab", "q", "éé"]

    def extract_ngrams(url):
        padded = f"\x02\x02{url}\x03"
        return [
            ([padded[pos - order : pos] for order in range(3)], padded[pos])
            for pos in range(2, len(padded))
        ]

    def log_likelihood(url, label):
        counts_by_context = defaultdict(Counter)
        log_prob = 0.0
        for contexts, char in (
            ngram
            for text, verdict in examples
            if verdict == label
            for ngram in extract_ngrams(text)
        ):
            for context in contexts:
                counts_by_context[context][char] += 1
        for contexts, char in extract_ngrams(url):
            prob = 1 / 256
            for counts in filter(None, map(counts_by_context.get, contexts)):
                prob = (counts[char] + len(counts) * prob) / (
                    counts.total() + len(counts)
                )
            log_prob += math.log(prob)
        return log_prob

    scores_df = url_filter.compute_likelihood_ratios(
        create_local_df(spark, enumerate(urls), "url_no long, url string"),
        create_local_df(spark, examples, "url string, verdict string"),
        max_context=2,
    )
    expected = [
        (log_likelihood(url, "block") - log_likelihood(url, "allow")) / (len(url) + 1)
        for url in urls
    ]
    assert [score for _, score in rows(scores_df)] == pytest.approx(expected)


def test_model_generalizes_to_hosts_without_matching_rule(spark):
    rng = random.Random(1)
    topics = {
        "allow": ["library", "garden", "physics"],
        "block": ["casino", "pills", "bets"],
    }

    def generate_url(label, domain):
        return f"https://{rng.choice(topics[label])}.{domain}/{rng.choice(topics[label])}/{rng.randrange(999)}"

    matched_pages = [
        (None, generate_url(label, f"{label[0]}.test"))
        for label in topics
        for _ in range(300)
    ]
    unmatched_pages = [
        (n, generate_url(label, "c.test"))
        for n, label in enumerate(["allow", "block"] * 50)
    ]
    rules = [UrlRule("allow", "a.test"), UrlRule("block", "b.test")]
    verdicts_df = url_filter.classify_urls(
        make_pages_df(spark, matched_pages + unmatched_pages), rules
    ).filter("rule IS NULL")
    assert rows(verdicts_df, "page_id", "verdict") == list(
        enumerate(["allow", "block"] * 50)
    )


def test_empty_input_and_empty_rules(spark):
    assert (
        rows(url_filter.classify_urls(make_pages_df(spark, []), jobs.URL_RULES)) == []
    )
    unmatched_df = url_filter.classify_urls(
        make_pages_df(spark, [(1, "http://a.test/")]), []
    )
    assert rows(unmatched_df, "rule", "verdict") == [(None, "allow")]
