import random
from itertools import combinations

import pytest
import xxhash

from loadbay.errors import InvalidArgumentError
from loadbay.llm import jobs, simhash
from loadbay.sources.tables import create_local_df
from tests.llm.corpora import (
    ascii_lower,
    documents,
    sort_records,
    make_edge_case_records,
    generate_text,
    read_records,
    with_conflicting_columns,
    split_words,
)
from tests.support import data_dir, rows, values


def reference_fingerprint(text):
    words = split_words(ascii_lower(text))
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hash_bits = [
        f"{xxhash.xxh64_intdigest(shingle.encode(), 42):064b}" for shingle in shingles
    ]
    return int(
        "0"
        + "".join(
            "01"[2 * votes.count("1") > len(hash_bits)] for votes in zip(*hash_bits)
        ),
        2,
    )


def find_component_minimums(fingerprints, max_distance):
    components = {fingerprint: {fingerprint} for fingerprint in fingerprints}
    for left, right in combinations(components, 2):
        if ((left ^ right) % 2**64).bit_count() <= max_distance and components[
            left
        ] is not components[right]:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return {
        fingerprint: min(component) for fingerprint, component in components.items()
    }


def reference_report(records):
    fingerprints = [(doc_id, reference_fingerprint(text)) for doc_id, text in records]
    roots = find_component_minimums([fingerprint for _, fingerprint in fingerprints], 3)

    def get_min_doc_id(fingerprint):
        return min(
            (
                other_id
                for other_id, other in fingerprints
                if other_id is not None and roots[other] == roots[fingerprint]
            ),
            default=None,
        )

    return sort_records(
        (doc_id, f"{fingerprint:016x}", get_min_doc_id(fingerprint))
        for doc_id, fingerprint in fingerprints
    )


def test_job_matches_brute_force(spark):
    expected = reference_report(read_records("documents", "doc_id", "text"))
    assert rows(jobs.near_duplicates(spark, data_dir("sf0.001"))) == expected


def test_edge_case_rows_match_brute_force(spark):
    docs = with_conflicting_columns(documents(spark, make_edge_case_records()))
    assert rows(simhash.find_near_duplicate_groups(docs)) == reference_report(
        make_edge_case_records()
    )


@pytest.mark.parametrize(("distance", "block_rows"), [(3, 512), (3, 4), (1, 4), (7, 8)])
def test_grouping_matches_brute_force_for_chains_and_skewed_buckets(
    spark, distance, block_rows
):
    rng, fingerprints = random.Random(distance), set()
    for num_mutable_bits in (64, 64, 64, 24, 16):
        fingerprint = rng.getrandbits(64)
        for _ in range(120):
            for bit in rng.sample(
                range(num_mutable_bits), rng.randint(1, distance + 1)
            ):
                fingerprint ^= 1 << bit
            fingerprints.add(fingerprint - 2**63)
    fingerprints_df = create_local_df(
        spark, [(fingerprint,) for fingerprint in fingerprints], "fingerprint bigint"
    )
    groups_df = simhash.group_fingerprints(fingerprints_df, distance, block_rows)
    assert dict(rows(groups_df, "fingerprint", "root")) == find_component_minimums(
        fingerprints, distance
    )


def test_deduplication_keeps_one_unchanged_row_per_group(spark):
    text = generate_text(1, 5000)
    records = [
        (5, text),
        (3, text + " more"),
        (3, text + " more"),
        (None, text),
        (9, generate_text(2)),
        (None, None),
    ]
    docs = with_conflicting_columns(documents(spark, records))
    deduplicated_df = simhash.drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert rows(deduplicated_df, "doc_id", "text") == [
        (3, text + " more"),
        (9, generate_text(2)),
        (None, None),
    ]


def test_empty_input(spark):
    assert (
        values(simhash.find_near_duplicate_groups(documents(spark, [])), "doc_id") == []
    )


def test_rejects_max_distance_too_large_for_byte_blocking(spark):
    with pytest.raises(InvalidArgumentError):
        simhash.group_fingerprints(spark.range(1).toDF("fingerprint"), max_distance=8)
