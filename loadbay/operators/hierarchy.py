"""Hierarchy operations: levels, paths, ancestors, and cycle detection and repair.

Nodes have a unique id and a parent that is null for roots. There is no depth limit.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadbay.functions.names import column
from loadbay.operators.joins import lookup
from loadbay.operators.traversal import (
    CYCLIC,
    PathAggregate,
    classify_walks,
    find_ancestor_pairs,
    carry_node_value,
    compute_rooted_paths,
)
from loadbay.sources.scratch import materialize
from loadbay.sources.tables import BATCH_ORDER, CONF_KEY


@dataclass(frozen=True)
class NodeColumns:
    """Names of the id, parent and weight columns in a hierarchy table."""

    id: str = "id"
    parent: str = "prior_id"
    weight: str = "yield"

    def edges(self, nodes: DataFrame) -> DataFrame:
        """Return the edge list with columns ``id`` and ``parent``."""
        return nodes.select(
            column(self.id).alias("id"), column(self.parent).alias("parent")
        )

    def weighted_edges(self, nodes: DataFrame) -> DataFrame:
        """Return the edge list with each node's ``weight``."""
        names = {"id": self.id, "parent": self.parent, "weight": self.weight}
        return nodes.select(
            *(column(name).alias(alias) for alias, name in names.items())
        )


DEFAULT_COLUMNS = NodeColumns()


def traverse_hierarchy(
    nodes: DataFrame, columns: NodeColumns = DEFAULT_COLUMNS, with_path: bool = True
) -> DataFrame:
    """Return the level, root and path (``/1/2/3``) of every node reachable from a root.

    Path size grows with depth; pass ``with_path=False`` if only levels and roots are needed.
    """
    path = PathAggregate(
        F.concat(F.lit("/"), F.col("id").cast("string")), F.concat, grows=True
    )
    return compute_rooted_paths(
        columns.edges(nodes), **({"path": path} if with_path else {})
    )


def ancestors(
    nodes: DataFrame,
    columns: NodeColumns = DEFAULT_COLUMNS,
    start: DataFrame | None = None,
) -> DataFrame:
    """Return distinct node-ancestor pairs, including self-pairs, for all nodes or each ``id`` in ``start``."""
    return find_ancestor_pairs(columns.edges(nodes), start)


def _cycle_members(walks: DataFrame) -> DataFrame:
    return (
        walks.filter(F.col("status") == CYCLIC)
        .select(F.col("next").alias("id"), "cycle_id")
        .distinct()
    )


def find_cycles(nodes: DataFrame, columns: NodeColumns = DEFAULT_COLUMNS) -> DataFrame:
    """Return each node that is on a cycle, with the cycle's smallest id and its length."""
    members = _cycle_members(classify_walks(columns.edges(nodes), keep_circling=True))
    cycle_lengths = members.groupBy("cycle_id").agg(F.count("*").alias("cycle_length"))
    return lookup(members, cycle_lengths, ["cycle_id"])


def _detach_cycle_members(
    nodes: DataFrame, members: DataFrame, columns: NodeColumns
) -> DataFrame:
    members = members.select(F.col("id").alias("_member"))
    on_cycle = F.col("_member").isNotNull()
    joined = nodes.join(members, column(columns.id) == F.col("_member"), "left")
    updates = {
        columns.parent: F.when(~on_cycle, column(columns.parent)),
        "was_on_cycle": on_cycle,
    }
    return joined.withColumns(updates).drop("_member")


def break_cycles(nodes: DataFrame, columns: NodeColumns = DEFAULT_COLUMNS) -> DataFrame:
    """Break cycles by making every cycle member a root, flagged with ``was_on_cycle``."""
    return _detach_cycle_members(
        nodes,
        _cycle_members(classify_walks(columns.edges(nodes), keep_circling=True)),
        columns,
    )


def classify_nodes(
    nodes: DataFrame, columns: NodeColumns = DEFAULT_COLUMNS
) -> DataFrame:
    """Return the first root, orphan or cycle member (``top_id``) on each node's upward path, and its distance.

    The status is ``rooted``, ``orphaned``, ``on_cycle`` or ``below_cycle``.
    """
    walks = classify_walks(
        columns.edges(nodes),
        keep_circling=True,
        parent=carry_node_value(F.col("parent")),
    )
    acyclic_paths = walks.filter(F.col("status") != CYCLIC).select(
        "id", "status", "top", "lvl"
    )
    # Only nodes on or below a cycle are traversed again, with the cycle members as roots.
    cyclic_edges = walks.filter(F.col("status") == CYCLIC).select("id", "parent")
    repaired_edges = materialize(
        _detach_cycle_members(
            cyclic_edges, _cycle_members(walks), NodeColumns("id", "parent")
        )
    )
    status = F.when(F.col("lvl") == 1, "on_cycle").otherwise("below_cycle")
    cyclic_paths = compute_rooted_paths(repaired_edges).select(
        "id", status, "root_id", "lvl"
    )
    return acyclic_paths.union(cyclic_paths).select(
        "id",
        "status",
        F.col("top").alias("top_id"),
        (F.col("lvl") - 1).cast("int").alias("distance"),
    )


def load_lineage(conf: DataFrame) -> DataFrame:
    """Return each load's transitive upstream loads, flagging those scheduled to run after it.

    Each entry has one source, so entries form a hierarchy in which the parent is the entry that
    loads that source. An entry on a cycle is its own upstream at a distance equal to the cycle length.
    """
    entries = conf.select(
        F.to_json(F.array(CONF_KEY)).alias("id"),
        F.when(
            F.col("source_db").isNull(), F.to_json(F.array("source_own", "source_obj"))
        ).alias("prior_id"),
        F.struct(BATCH_ORDER).alias("turn"),
        "is_active",
    )
    ancestor_pairs = ancestors(entries).withColumnRenamed("id", "prior_id")
    upstream = entries.select(
        F.col("id").alias("ancestor_id"), F.col("turn").alias("upstream"), "is_active"
    )
    dependencies = lookup(
        entries.select("prior_id", "turn"), ancestor_pairs, ["prior_id"], "inner"
    )
    return lookup(dependencies, upstream, ["ancestor_id"], "inner").select(
        "turn.target_own",
        "turn.target_obj",
        F.col("upstream.target_own").alias("upstream_own"),
        F.col("upstream.target_obj").alias("upstream_obj"),
        (F.col("distance") + 1).alias("distance"),
        F.col("is_active").alias("upstream_active"),
        (F.col("upstream") > F.col("turn")).alias("runs_later"),
    )
