"""Aggregations over parent-child hierarchies of any depth, using pointer jumping.

Each node holds the aggregates of its upward walk and a pointer to the next node to visit. A pass
extends each unfinished walk with the walks of the nodes it points to, multiplying its length, so
the number of passes is logarithmic in the depth. Each pass is materialized to scratch space, and
finished walks are not rewritten. When many walks converge on one node, adaptive query execution
splits the skewed join, since both sides come directly from a shuffle.

All functions take ``edges`` with a unique ``id`` and a ``parent`` that is null for roots.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadbay.errors import InvalidArgumentError
from loadbay.operators.joins import lookup
from loadbay.sources.scratch import materialize, materialize_with_metrics

ROOTED = "rooted"
ORPHANED = "orphaned"
CYCLIC = "cyclic"

# Each pass multiplies the walk length by this factor, using STRIDE - 1 joins that share their right side.
STRIDE = 8
# Once unresolved walks exceed this many steps per input node, it is cheaper to filter out the unrooted ones first.
MAX_GROWTH_FACTOR = 16
# Whole-stage codegen compiles consecutive broadcast joins into one method, which the JVM will not
# optimize if it is too long. A no-op coalesce starts a new method.
_JOINS_PER_METHOD = 4
_MAX_INT = 2**31 - 1


@dataclass(frozen=True)
class PathAggregate:
    """An associative aggregate over a path.

    ``start`` is the value for a single node, and ``join(upper, lower)`` merges two adjacent paths.
    ``shrink`` optionally compacts a value to a smaller equivalent, once per pass. Set ``grows`` if the
    value's size grows with path length, so that walks that reach no root can be pruned early.
    """

    start: Column
    join: Callable[[Column, Column], Column]
    shrink: Callable[[Column], Column] | None = None
    grows: bool = False


class _TraversalPass(NamedTuple):
    """The result of one pass: the extended walks, their previous length, and whether a cycle was detected."""

    walks: DataFrame
    step: int
    has_cycles: bool = False


def carry_node_value(value: Column) -> PathAggregate:
    """Return an aggregate that passes through the value of the path's lowest node."""
    return PathAggregate(value, lambda upper, lower: lower)


def _has_next() -> Column:
    return F.col("next").isNotNull()


def _upper_col(name: str) -> Column:
    return F.col(f"up_{name}")


def _join_next_hop(
    df: DataFrame, hop_targets: DataFrame, columns: list[Column]
) -> DataFrame:
    """Join each row to the target of its ``next`` pointer and select ``columns``, ``STRIDE - 1`` times.

    Rows without a pointer use their own id as the join key, to avoid skew from null keys.
    """
    upper_df = hop_targets.toDF(*(f"up_{name}" for name in hop_targets.columns))
    join_condition = (F.coalesce("next", "id") == _upper_col("id")) & _has_next()
    for num_joins in range(STRIDE - 1):
        if num_joins and num_joins % _JOINS_PER_METHOD == 0:
            df = df.coalesce(_MAX_INT)
        df = df.join(upper_df, join_condition, "left").select(columns)
    return df


def _count_nodes(edges: DataFrame) -> int:
    """Count the nodes, rejecting null or duplicate ids. Duplicates would fan out in every join."""
    num_rows, num_ids = edges.agg(F.count("*"), F.count_distinct("id")).first()
    if num_ids < num_rows:
        raise InvalidArgumentError(
            f"the ids of a hierarchy must be unique, but {num_rows - num_ids} are repeats or null"
        )
    return num_rows


def _init_walks(edges: DataFrame, aggregates: Mapping[str, PathAggregate]) -> DataFrame:
    columns = {
        "id": F.col("id"),
        "next": F.col("parent"),
        "top": F.col("id"),
        "lvl": F.lit(1).cast("long"),
        "status": F.when(F.col("parent").isNull(), ROOTED),
        "low": F.col("id"),
        "last_low": F.col("id"),
        "cycle_id": F.lit(None).cast(edges.schema["id"].dataType),
        **{name: agg.start for name, agg in aggregates.items()},
    }
    return edges.select(*(value.alias(name) for name, value in columns.items()))


def _extend_walk_columns(
    aggregates: Mapping[str, PathAggregate], keep_circling: bool
) -> list[Column]:
    """Build the columns that merge a walk with the walk above it, if there is one."""
    has_upper = _upper_col("id").isNotNull()
    # If two segments of a walk have the same minimum id, both contain that node. The walk has then
    # completed a cycle, and that id is the cycle's minimum.
    repeated_id = F.when(
        (_upper_col("low") == F.col("low")) | (_upper_col("low") == F.col("last_low")),
        _upper_col("low"),
    )
    cycle_id = F.coalesce("cycle_id", _upper_col("cycle_id"), repeated_id)
    columns = {
        "id": F.col("id"),
        "next": (
            _upper_col("next")
            if keep_circling
            else F.when(cycle_id.isNull(), _upper_col("next"))
        ),
        "top": F.coalesce(_upper_col("top"), "top"),
        "lvl": F.col("lvl") + F.coalesce(_upper_col("lvl"), F.lit(0)),
        "status": F.when(has_upper, _upper_col("status")).otherwise(
            F.coalesce("status", F.lit(ORPHANED))
        ),
        "low": F.least("low", _upper_col("low")),
        "last_low": _upper_col("low"),
        "cycle_id": cycle_id,
    }
    for name, agg in aggregates.items():
        columns[name] = F.when(
            has_upper, agg.join(_upper_col(name), F.col(name))
        ).otherwise(F.col(name))
    return [value.alias(name) for name, value in columns.items()]


def _filter_rooted_walks(
    walks: DataFrame, finished: DataFrame, num_nodes: int
) -> DataFrame:
    """Return the walks that will reach a root, found by completing the traversal without aggregates."""
    candidates = finished.union(walks).filter(_has_next() | (F.col("status") == ROOTED))
    passes = _traverse_upward(
        candidates.select("id", F.col("next").alias("parent")),
        num_nodes,
        {},
        rooted_only=True,
    )
    rooted = _union_final_walks(passes).filter(F.col("status") == ROOTED)
    return materialize(walks.join(rooted, "id", "left_semi"))


def _traverse_upward(
    edges: DataFrame,
    num_nodes: int,
    aggregates: Mapping[str, PathAggregate],
    rooted_only: bool = False,
    keep_circling: bool = False,
    restart_folds: bool = False,
) -> list[_TraversalPass]:
    """Return the initial single-node walks followed by each pass. ``restart_folds`` resets aggregates between passes."""
    extended_cols = _extend_walk_columns(aggregates, keep_circling)
    reset_cols = {name: agg.start for name, agg in aggregates.items() if restart_folds}
    post_pass_cols = {
        name: agg.shrink(F.col(name)) for name, agg in aggregates.items() if agg.shrink
    }
    post_pass_cols["status"] = F.when(F.col("cycle_id").isNotNull(), CYCLIC).otherwise(
        F.col("status")
    )
    can_prune = rooted_only and any(agg.grows for agg in aggregates.values())

    walks = hop_targets = _init_walks(edges, aggregates)
    passes, max_length = [_TraversalPass(walks, 0)], 1
    while True:
        walks, metrics = materialize_with_metrics(
            _join_next_hop(
                walks.filter(_has_next()), hop_targets, extended_cols
            ).withColumns(post_pass_cols),
            cyclic=F.count_if(F.col("status") == CYCLIC),
            undecided=F.count_if(F.col("status").isNull()),
            longest_rooted=F.max(F.when(F.col("status") == ROOTED, F.col("lvl"))),
        )
        passes.append(_TraversalPass(walks, max_length, metrics["cyclic"] > 0))
        max_length *= STRIDE
        # Levels are contiguous: if no rooted walk has the current maximum length, no longer one exists.
        if not metrics["undecided"] or (
            rooted_only and metrics["longest_rooted"] != max_length
        ):
            return passes
        finished = hop_targets.filter(~_has_next())
        if (
            can_prune
            and metrics["undecided"] * max_length > MAX_GROWTH_FACTOR * num_nodes
        ):
            walks = _filter_rooted_walks(walks, finished, num_nodes)
            can_prune = False
        walks = walks.withColumns(reset_cols)
        hop_targets = finished.union(walks)


def _union_final_walks(passes: list[_TraversalPass]) -> DataFrame:
    return reduce(
        DataFrame.union,
        (result.walks.filter(~_has_next()) for result in passes[:-1]),
        passes[-1].walks,
    )


def compute_rooted_paths(edges: DataFrame, **aggregates: PathAggregate) -> DataFrame:
    """Return ``id``, ``lvl`` (1 for a root), ``root_id`` and each aggregate for the nodes reachable from a root."""
    rooted = _union_final_walks(
        _traverse_upward(edges, _count_nodes(edges), aggregates, rooted_only=True)
    ).filter(F.col("status") == ROOTED)
    return rooted.select(
        "id", F.col("lvl").cast("int"), F.col("top").alias("root_id"), *aggregates
    )


def classify_walks(
    edges: DataFrame, keep_circling: bool = False, **aggregates: PathAggregate
) -> DataFrame:
    """Classify each node's upward walk with a ``status`` of ``rooted``, ``orphaned`` or ``cyclic``.

    For a finite walk, ``top`` is its last node and ``lvl`` its node count. A cyclic walk has completed
    its cycle at least once, and ``cycle_id`` is the minimum id on that cycle. With ``keep_circling``,
    all cyclic walks take the same number of steps, so their ``next`` nodes are exactly the nodes
    that lie on cycles.
    """
    passes = _traverse_upward(
        edges, _count_nodes(edges), aggregates, keep_circling=keep_circling
    )
    return _union_final_walks(passes).drop("low", "last_low")


def find_ancestor_pairs(
    edges: DataFrame, start_nodes: DataFrame | None = None
) -> DataFrame:
    """Pair each ``id``, optionally limited to ``start_nodes``, with every ``ancestor_id`` and its ``distance``.

    Long paths are never collected into a single row. Each pass records only the few hops it added
    to a walk, and replaying the passes in reverse expands each hop into the hops it covers.
    """
    route = PathAggregate(F.array("id"), lambda upper, lower: F.concat(lower, upper))
    passes = _traverse_upward(
        edges, _count_nodes(edges), {"route": route}, restart_folds=True
    )
    walks = (
        _union_final_walks(passes)
        if start_nodes is None
        else _union_final_walks(passes).join(start_nodes, "id", "left_semi")
    )
    num_partitions = int(edges.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def expand_walks(condition: Column) -> DataFrame:
        # The longest walks all finish in the last pass, so repartition before exploding to avoid skew.
        pairs = walks.filter(condition).select("id").repartition(num_partitions, "id")
        pairs = pairs.withColumns(
            {"ancestor_id": F.col("id"), "distance": F.lit(0).cast("long")}
        )
        for pass_walks, step, _ in reversed(passes[1:]):
            with_routes = lookup(
                pairs, pass_walks.select("id", "route"), {"id": F.col("ancestor_id")}
            )
            hops = F.posexplode(F.coalesce("route", F.array("ancestor_id"))).alias(
                "hop", "stop"
            )
            pairs = with_routes.select("id", "distance", hops).select(
                "id",
                F.col("stop").alias("ancestor_id"),
                (F.col("distance") + F.col("hop") * step).alias("distance"),
            )
        return pairs

    pairs = expand_walks(F.col("status") != CYCLIC)
    if any(result.has_cycles for result in passes):
        pairs = pairs.union(
            expand_walks(F.col("status") == CYCLIC)
            .groupBy("id", "ancestor_id")
            .min("distance")
        )
    return pairs.withColumn("distance", F.col("distance").cast("int"))


def aggregate_subtrees(
    forest: DataFrame, **aggregates: Callable[[str], Column]
) -> DataFrame:
    """Aggregate columns over each node's subtree. ``forest`` must have no cycles or missing parents.

    Each aggregate must be able to merge its partial results, like ``sum``, ``min`` and ``max``. In each
    pass, a node sends its totals to a few evenly spaced ancestors, so nodes are never paired with all
    their ancestors, and map-side aggregation handles the skew from nodes with many descendants.
    """
    agg_exprs = [agg_func(name).alias(name) for name, agg_func in aggregates.items()]
    receivers = F.array_append("receivers", F.col("next")).alias("receivers")
    hop_cols = [
        F.col("id"),
        _upper_col("next").alias("next"),
        *map(F.col, aggregates),
        receivers,
    ]
    next_pointer = F.max(F.when(F.col("hop") == 0, F.col("next"))).alias("next")

    totals = forest.select("id", F.col("parent").alias("next"), *aggregates)
    finished = []
    while True:
        current, metrics = materialize_with_metrics(
            totals, senders=F.count_if(_has_next())
        )
        if not metrics["senders"]:
            return (
                reduce(DataFrame.union, finished, current).groupBy("id").agg(*agg_exprs)
            )
        finished.append(current.filter(~_has_next()))
        senders = current.filter(_has_next())
        with_receivers = _join_next_hop(
            senders.withColumn("receivers", F.array("id")),
            senders.select("id", "next"),
            hop_cols,
        )
        messages = with_receivers.select(
            F.posexplode_outer("receivers").alias("hop", "id"), "next", *aggregates
        )
        totals = (
            messages.filter(F.col("id").isNotNull())
            .groupBy("id")
            .agg(next_pointer, *agg_exprs)
        )
