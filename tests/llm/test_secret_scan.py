import hashlib
import math
import random
import re

from pyspark.sql import functions as F

from loadbay.llm import jobs, secret_scan
from loadbay.sources.tables import create_local_df
from tests.llm.corpora import (
    documents,
    sort_records,
    make_edge_case_records,
    generate_text,
    read_records,
    with_conflicting_columns,
)
from tests.support import data_dir, rows

# All credentials in this file are synthetic test data.
EDGE_CASE_TEXTS = [
    '\U0001f600é PassWord\' = "abc.def-gh" token:short api_key=secret=12345678 APIKEY :x1234567',
    "AKIA" + "A" * 11 + " xAKIA" + "B" * 12 + "AKIA1 " + "f" * 31 + " g" + "0a" * 16,
    "token=" + "ab" * 20 + "\nſecret=12345678 toKen=12345678 secret=\t12345678",
    "token=token :12345678",
    " ".join(["passwd:12345678"] * 20_000),
]
NON_SECRET_TOKENS = [
    "internationalization_and_localization",
    "AbstractSingletonProxyFactoryBean",
    "src/main/resources/application",
    "Donaudampfschifffahrtsgesellschaft",
    "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
    "10000000000000000000000001",
    "aB3aB3aB3aB3aB3aB3aB3aB3aB3aB3",
    "------------------------------",
]
REFERENCE_PATTERNS = [
    (
        "assign",
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    ("access", r"AKIA[A-Z0-9]+", 0, 16),
    ("hex", r"[0-9a-f]+", 0, 32),
]


def reference_spans(text):
    spans = [
        (kind, *match.span())
        for kind, pattern, group, min_length in REFERENCE_PATTERNS
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def collect_spans_by_id(docs, kind_filter):
    results = secret_scan.find_secrets(docs).collect()
    return sort_records(
        (doc_id, [tuple(span) for span in spans if kind_filter(span.kind)])
        for doc_id, spans in results
    )


def test_job_matches_reference_patterns(spark):
    expected = []
    for doc_id, text in read_records("documents", "doc_id", "text", scale="sf0.01"):
        spans = reference_spans(text)
        digest = hashlib.sha256(
            ",".join(":".join(map(str, span)) for span in spans).encode()
        ).hexdigest()
        expected.append(
            (
                doc_id,
                *(
                    sum(span[0] == kind for span in spans)
                    for kind, *_ in REFERENCE_PATTERNS
                ),
                digest,
            )
        )
    actual = rows(jobs.secret_spans(spark, data_dir("sf0.01")))
    assert [row[:-1] for row in actual] == sort_records(expected)
    assert any("random" in row[-1] for row in actual)
    assert all(row[-1] == "" for row in actual if not any(row[1:4]))


def test_edge_case_rows_match_reference_patterns(spark):
    records = [
        *make_edge_case_records(),
        *enumerate(EDGE_CASE_TEXTS, start=7),
        (None, EDGE_CASE_TEXTS[0]),
    ]
    actual = collect_spans_by_id(
        with_conflicting_columns(documents(spark, records)),
        lambda kind: kind != "random",
    )
    assert actual == sort_records(
        (doc_id, reference_spans(text)) for doc_id, text in records
    )


def test_detects_random_tokens_in_every_encoding_and_ignores_non_secrets(spark):
    rng = random.Random(3)
    alphabets = [
        alphabet for alphabet in secret_scan.ENCODINGS.values() for _ in range(20)
    ]
    tokens = [
        "".join(rng.choices(alphabet, k=rng.randint(48, 90))) for alphabet in alphabets
    ]
    tokens += ["".join(rng.choices(alphabets[-1], k=200_000))]
    records = [
        (n, f"é {token} {generate_text(n)}")
        for n, token in enumerate(tokens + NON_SECRET_TOKENS * 5)
    ]
    spans_by_id = dict(
        collect_spans_by_id(documents(spark, records), lambda kind: kind == "random")
    )
    hits = [
        spans_by_id[n] == [("random", 2, 2 + len(token))]
        for n, token in enumerate(tokens)
    ]
    assert hits[-1] and sum(hits) > 0.95 * len(tokens)
    assert not any(spans_by_id[n] for n in range(len(tokens), len(records)))


def test_selects_narrowest_matching_encoding(spark):
    samples = {
        "0123": "decimal",
        "01af": "hex",
        "face": "base62",
        "A2Z7": "base32",
        "a+Z0": "base64",
    }
    samples |= {"a-_0": "base64url", "a/_0": "mixed"}
    tokens = create_local_df(spark, [(token,) for token in samples], "token string")
    assert (
        dict(
            rows(
                tokens.select(
                    "token", secret_scan.score_randomness(F.col("token"))["encoding"]
                )
            )
        )
        == samples
    )


def test_fdr_thresholds_match_benjamini_hochberg(spark):
    rng = random.Random(5)
    bands = {
        band: [rng.randrange(1, upper_bound) for _ in range(200)]
        for band, upper_bound in enumerate([20, 55, 70, 150])
    }
    expected = []
    for band, steps in bands.items():
        ranked = enumerate(sorted(steps, reverse=True), start=1)
        if significant := [
            step
            for rank, step in ranked
            if math.erfc(step / 20 / 2**0.5) / 2 <= 0.05 * rank / 200
        ]:
            expected.append(("hex", band, significant[-1]))
    candidates = [
        ("hex", band, step) for band, steps in bands.items() for step in steps
    ]
    candidates_df = create_local_df(
        spark, candidates, "encoding string, band int, step int"
    )
    assert rows(secret_scan.compute_fdr_thresholds(candidates_df, 0.05)) == expected


def test_empty_input(spark):
    assert rows(secret_scan.find_secrets(documents(spark, []))) == []
