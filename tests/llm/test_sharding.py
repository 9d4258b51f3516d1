import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from loadbay.errors import InvalidArgumentError
from loadbay.llm import jobs, sharding
from loadbay.llm.sharding import Shard
from tests.llm.corpora import (
    documents,
    sort_records,
    make_edge_case_records,
    read_records,
    with_conflicting_columns,
)
from tests.support import data_dir, rows

NUM_KEYS = 60_000


def collect_shard_assignments(spark, tree):
    assignments_df = spark.range(NUM_KEYS).select(
        "id", F.inline(F.array(sharding.assign_shard(F.col("id"), tree)))
    )
    return [tuple(assignment) for _, *assignment in rows(assignments_df)]


def assert_contiguous_slots(manifest):
    slots = rows(manifest, "shard", "slot")
    shard_sizes = Counter(shard for shard, _ in slots)
    assert slots == [
        (shard, slot) for shard, size in shard_sizes.items() for slot in range(size)
    ]


def test_shard_sizes_are_proportional_to_weights(spark):
    tree = [
        Shard(0, 0, 0, 1),
        Shard(0, 0, 1, 3),
        Shard(0, 1, 2, 2),
        Shard(1, 0, 3, 4),
        Shard(2, 0, 4, 0),
    ]
    shares = {
        assignment: count / NUM_KEYS
        for assignment, count in Counter(collect_shard_assignments(spark, tree)).items()
    }
    assert shares == pytest.approx(
        {leaf[:3]: leaf.weight / 10 for leaf in tree[:4]}, abs=0.01
    )


def test_keys_move_only_to_subtrees_with_increased_weight(spark):
    tree = sharding.build_uniform_tree(40)
    reweighted_tree = [
        leaf._replace(weight=3) if leaf.shard == 17 else leaf for leaf in tree
    ]
    reassignments = [
        (old, new)
        for old, new in zip(
            collect_shard_assignments(spark, tree),
            collect_shard_assignments(spark, reweighted_tree),
        )
        if old != new
    ]
    assert 0 < len(reassignments) < 3 * NUM_KEYS * 2 / 42
    for old, new in reassignments:
        divergence_depth = next(
            depth for depth in (1, 2, 3) if old[:depth] != new[:depth]
        )
        assert new[:divergence_depth] == tree[17][:divergence_depth]


@pytest.mark.parametrize("shards", [7, 40])
def test_adding_a_shard_reassigns_only_its_share_of_keys(spark, shards):
    tree = sharding.build_uniform_tree(shards)
    destination_shards = [
        new[2]
        for old, new in zip(
            collect_shard_assignments(spark, tree),
            collect_shard_assignments(spark, sharding.add_shard(tree)),
        )
        if old != new
    ]
    assert set(destination_shards) == {shards}
    assert len(destination_shards) == pytest.approx(NUM_KEYS / (shards + 1), rel=0.1)


def test_job_satisfies_key_based_sharding_invariants(spark):
    manifest = jobs.shard_assignment(spark, data_dir("sf0.01"))
    records = read_records("documents", "doc_id", "text", scale="sf0.01")
    expected = sort_records(
        (doc_id, len(text.encode()) + 16, zlib.crc32(text.encode()), "key")
        for doc_id, text in records
    )
    assert rows(manifest, "doc_id", "size", "text_crc32", "law") == expected
    assert all(
        0 <= shard < 40 and new_shard in (shard, 40)
        for shard, new_shard in rows(manifest, "shard", "grown_shard")
    )
    assert sharding.add_shard(
        sharding.build_uniform_tree(40)
    ) == sharding.build_uniform_tree(41)
    assert_contiguous_slots(manifest)


def test_written_shards_match_manifest_for_edge_case_rows(spark, tmp_path):
    docs = with_conflicting_columns(documents(spark, make_edge_case_records()))
    tree = sharding.build_uniform_tree(3)
    manifest = sharding.build_shard_manifest(docs, tree)
    encoded_records = [
        (doc_id, (text or "").encode()) for doc_id, text in make_edge_case_records()
    ]
    expected = sort_records(
        (doc_id, len(text), zlib.crc32(text)) for doc_id, text in encoded_records
    )
    assert rows(manifest, "doc_id", "text_bytes", "text_crc32") == expected
    assert_contiguous_slots(manifest)
    sharding.write_shards(docs, tree, str(tmp_path / "shards"))
    assert rows(
        spark.read.parquet(str(tmp_path / "shards")), "doc_id", "shard"
    ) == rows(manifest, "doc_id", "shard")


def test_empty_input(spark):
    assert (
        rows(
            sharding.build_shard_manifest(
                documents(spark, []), sharding.build_uniform_tree(4)
            )
        )
        == []
    )


@pytest.mark.parametrize(
    "tree", [[], [Shard(0, 0, 0, -1)], [Shard(0, 0, 0), Shard(1, 0, 0)]]
)
def test_rejects_invalid_trees(spark, tree):
    with pytest.raises(InvalidArgumentError):
        sharding.assign_shard(F.lit(1), tree)
