import hashlib
import random
import string

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from loadbay.errors import InvalidArgumentError
from loadbay.llm import byte_bpe, jobs
from loadbay.sources.tables import create_local_df
from tests.llm.corpora import (
    documents,
    sort_records,
    make_edge_case_records,
    read_records,
    with_conflicting_columns,
)
from tests.support import data_dir, rows

BYTE_RANKS = {bytes([byte]): byte for byte in range(256)}


@pytest.fixture(scope="module")
def vocabulary():
    return byte_bpe.read_vocabulary()


@pytest.fixture(scope="module")
def codec(vocabulary):
    with byte_bpe._Codec(vocabulary) as bpe_codec:
        yield bpe_codec


def make_reference_encoder(ranks):
    encoding = tiktoken.Encoding(
        "own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return lambda text: np.array(encoding.encode_ordinary(text or ""), "<u4").tobytes()


@pytest.fixture(scope="module")
def expected_ids():
    return make_reference_encoder(byte_bpe.read_ranks())


def test_job_matches_tiktoken(spark, expected_ids):
    expected = []
    for doc_id, text in read_records("documents", "doc_id", "text", scale="sf0.01"):
        ids = expected_ids(text)
        expected.append(
            (
                doc_id,
                len(ids) // 4,
                *(hashlib.sha256(data).hexdigest() for data in (ids, text.encode())),
            )
        )
    assert rows(jobs.token_round_trip(spark, data_dir("sf0.01"))) == sort_records(
        expected
    )


def test_edge_cases_round_trip_exactly(spark, vocabulary, expected_ids):
    records = [
        *make_edge_case_records(),
        (20, "<|endoftext|> isn't  special \n\n"),
        (21, "12345 ٣٤ Ⅷ 日本語"),
    ]
    encoded_df = byte_bpe.encode_documents(
        with_conflicting_columns(documents(spark, records)), vocabulary
    )
    actual = rows(
        byte_bpe.decode_documents(encoded_df, vocabulary),
        "doc_id",
        "token_ids",
        "decoded",
        "row",
    )
    assert actual == sort_records(
        (i, expected_ids(text), (text or "").encode(), "theirs") for i, text in records
    )


@settings(max_examples=40, deadline=None)
@given(
    st.lists(
        st.text(
            st.characters(exclude_categories=["Cs", "Cn"]) | st.sampled_from(" \n'stea")
        ),
        min_size=1,
    )
)
def test_arbitrary_text_matches_tiktoken(codec, expected_ids, texts):
    ids = codec.encode(pa.array(texts))
    assert ids.to_pylist() == [expected_ids(text) for text in texts]
    assert codec.decode(ids).to_pylist() == [text.encode() for text in texts]


def test_unicode_pretokenization_matches_tiktoken(codec, expected_ids):
    """An apostrophe is grouped with a preceding symbol, but not with a letter or digit."""
    texts = [
        f"a{chr(code_point)}'s 1"
        for code_point in (*range(0, 0xD800, 5), *range(0xE000, 0x40000, 5))
    ]
    assert codec.encode(pa.array(texts)).to_pylist() == [
        expected_ids(text) for text in texts
    ]


def test_very_long_words_match_tiktoken(codec, expected_ids):
    letters = "".join(random.Random(1).choices(string.ascii_lowercase, k=600))
    texts = [
        "b" + "a" * 100_001,
        " " * 20_000,
        "the" * 5_000,
        "=" * 9_999,
        "0123456789" * 999,
        "語" * 3_000,
        letters,
    ]
    assert codec.encode(pa.array(texts)).to_pylist() == [
        expected_ids(text) for text in texts
    ]


@pytest.mark.parametrize("seed", range(4))
def test_merges_leftmost_lowest_rank_pair_first_with_random_ranks(seed):
    rng = random.Random(seed)
    tokens = dict.fromkeys(
        "".join(rng.choices("ab", k=rng.randint(2, 5))).encode() for _ in range(40)
    )
    ranks = BYTE_RANKS | {token: rank for rank, token in enumerate(tokens, start=256)}
    texts = [
        "".join(rng.choices("ab", [3, 1], k=length)) for length in range(1, 140, 3)
    ]
    with byte_bpe._Codec(byte_bpe.build_vocabulary(ranks)) as codec:
        assert codec.encode(pa.array(texts)).to_pylist() == list(
            map(make_reference_encoder(ranks), texts)
        )


def test_invalid_token_ids_decode_to_null(spark, vocabulary):
    records = [
        (1, None),
        (2, b""),
        (3, b"\x40\0\0\0"),
        (4, b"\x40\0\0\0\0\0\x10\0"),
        (5, b"\x40\0\0"),
    ]
    decoded_df = byte_bpe.decode_documents(
        create_local_df(spark, records, "doc_id int, token_ids binary"), vocabulary
    )
    assert rows(decoded_df, "doc_id", "decoded") == [
        (1, b""),
        (2, b""),
        (3, b"a"),
        (4, None),
        (5, None),
    ]


def test_empty_input(spark, vocabulary):
    assert (
        rows(byte_bpe.encode_documents(documents(spark, []), vocabulary, verify=True))
        == []
    )


def test_rejects_vocabulary_with_missing_bytes():
    with pytest.raises(InvalidArgumentError):
        byte_bpe.build_vocabulary({b"a": 0})
