"""Sharding by weighted rendezvous hashing over a tree of regions, racks and shards (after Weil et al., 2006).

Each key is routed from the root to a leaf. At each node, every child is scored as ``-ln(u) / weight``, with ``u``
hashed from the key and the child's path. The lowest score is selected, so each child is chosen with probability
proportional to its weight. Scores are independent of other children, so when weights change, keys move only into,
out of or within the subtrees whose weights changed.
"""

import json
import math
from collections import Counter
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadbay.errors import InvalidArgumentError
from loadbay.llm.corpus import bind_once, text_bytes
from loadbay.llm.numbering import with_group_row_number


class Shard(NamedTuple):
    """A leaf of the shard tree. Racks are numbered within their region; a node's weight is the sum of its leaf weights."""

    region: int
    rack: int
    shard: int
    weight: float = 1.0


TREE_LEVELS = Shard._fields[:3]


def build_uniform_tree(
    num_shards: int, shards_per_rack: int = 5, racks_per_region: int = 2
) -> list[Shard]:
    """Build equally weighted shards ``0 .. num_shards - 1``, filling racks and regions sequentially."""
    return [
        Shard(*divmod(shard_id // shards_per_rack, racks_per_region), shard_id)
        for shard_id in range(num_shards)
    ]


def add_shard(tree: Sequence[Shard], weight: float = 1.0) -> list[Shard]:
    """Return the tree with a new shard in its own region, so that keys move only into that shard.

    A shard can also be added to an existing rack, but keys then move into the rest of its region as well.
    """
    return [
        *tree,
        Shard(
            max(leaf.region for leaf in tree) + 1,
            0,
            max(leaf.shard for leaf in tree) + 1,
            weight,
        ),
    ]


def _build_children_map(tree: Sequence[Shard], depth: int) -> Column:
    """Build a constant map from the path of each node at ``depth`` to the paths and weights of its children."""
    weights: dict[str, Counter] = {}
    for leaf in tree:
        if leaf.weight:
            parent, child = (
                "/".join(map(str, leaf[:length])) for length in (depth, depth + 1)
            )
            weights.setdefault(parent, Counter())[child] += float(leaf.weight)
    children = {
        parent: [{"path": path, "weight": w} for path, w in totals.items()]
        for parent, totals in weights.items()
    }
    return F.from_json(
        F.lit(json.dumps(children)),
        "map<string, array<struct<path: string, weight: double>>>",
    )


def assign_shard(key: Column, tree: Sequence[Shard], seed: int = 0) -> Column:
    """Return a struct of the ``region``, ``rack`` and ``shard`` assigned to ``key``. Null is a valid key."""
    if not any(leaf.weight for leaf in tree) or not all(
        0 <= leaf.weight < math.inf for leaf in tree
    ):
        raise InvalidArgumentError(
            "weights must be finite and not negative, and one must be positive"
        )
    if len({leaf.shard for leaf in tree}) < len(tree):
        raise InvalidArgumentError("a shard number is used twice")

    def score_child(child: Column) -> Column:
        uniform = (
            F.shiftrightunsigned(F.xxhash64(F.lit(seed), key, child["path"]), 12) + 0.5
        ) / 2.0**52
        return F.struct(
            (-F.log(uniform) / child["weight"]).alias("draw"),
            child["path"].alias("path"),
        )

    def to_struct(path_parts: Column) -> Column:
        return F.struct(
            *(
                path_parts[depth].cast("int").alias(level)
                for depth, level in enumerate(TREE_LEVELS)
            )
        )

    path = F.lit("")
    for depth in range(len(TREE_LEVELS)):
        path = F.array_min(
            F.transform(_build_children_map(tree, depth)[path], score_child)
        )["path"]
    return bind_once(F.split(path, "/"), to_struct)


def _assign_document_shard(tree: Sequence[Shard], seed: int) -> Column:
    return assign_shard(F.col("doc_id").cast("long"), tree, seed)


def build_shard_manifest(
    docs: DataFrame,
    tree: Sequence[Shard],
    next_tree: Sequence[Shard] | None = None,
    seed: int = 0,
) -> DataFrame:
    """Build a manifest of ``doc_id``, ``text_bytes``, ``text_crc32``, ``region``, ``rack``, ``shard`` and ``slot``.

    The id is the only shard key, so rows with the same id (including null) go to the same shard, and a hot source or
    text is spread across all shards. Slots are numbered from 0 within each shard, ordered by id, size and checksum.
    If ``next_tree`` is given, ``next_shard`` holds each document's shard under that tree.
    """
    assignments = docs.select(
        "doc_id",
        F.octet_length(text_bytes()).cast("long").alias("text_bytes"),
        F.crc32(text_bytes()).alias("text_crc32"),
        F.inline(F.array(_assign_document_shard(tree, seed))),
    )
    manifest = with_group_row_number(
        assignments, "shard", ["doc_id", "text_bytes", "text_crc32"], "slot"
    )
    return (
        manifest
        if next_tree is None
        else manifest.withColumn(
            "next_shard", _assign_document_shard(next_tree, seed)["shard"]
        )
    )


def write_shards(
    docs: DataFrame, tree: Sequence[Shard], path: str, seed: int = 0
) -> None:
    """Write the documents as Parquet under ``path/region=R/rack=K/shard=S``. ``path`` must not exist yet.

    A large shard is written by several tasks.
    """
    assignment = _assign_document_shard(tree, seed)
    sharded = docs.withColumns({level: assignment[level] for level in TREE_LEVELS})
    sharded.hint("rebalance", *TREE_LEVELS).write.partitionBy(*TREE_LEVELS).parquet(
        path
    )
