"""Cumulative products of weights down a hierarchy: the fraction of a lot remaining after each step.

There are three rounding strategies, which give different results: no rounding, rounding once at
the end, and rounding at every step. All cover only the nodes reachable from a root, and a null
weight makes the result null for that node and its descendants.
"""

import operator
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from loadbay.errors import InvalidArgumentError
from loadbay.functions.names import column
from loadbay.functions.numbers import round_half_away
from loadbay.operators.hierarchy import DEFAULT_COLUMNS, NodeColumns
from loadbay.operators.joins import lookup
from loadbay.operators.loads import overwrite_keys
from loadbay.operators.traversal import (
    PathAggregate,
    carry_node_value,
    aggregate_subtrees,
    compute_rooted_paths,
)
from loadbay.sources.scratch import materialize
from loadbay.sources.store import StoredTable

# ``eval`` and ``with`` leave the product unrounded, ``mult`` rounds it once and ``cte`` at every step.
METHODS = ("eval", "with", "mult", "cte")

# A product within this tolerance of a rounding midpoint is treated as the midpoint.
MIDPOINT_TOLERANCE = 1e-12
MAX_PRECISION = 38
# Weight arrays up to this length are not worth pruning.
_SHORT_LIST_LENGTH = 16


def _product_aggregate(weight: Column) -> PathAggregate:
    return PathAggregate(weight.cast("double"), operator.mul)


def _any_aggregate(condition: Column) -> PathAggregate:
    return PathAggregate(F.coalesce(condition, F.lit(False)), operator.or_)


def _log_aggregates() -> dict[str, PathAggregate]:
    weight = F.col("weight")
    return {
        "log_yield": PathAggregate(F.log(weight.cast("double")), operator.add),
        "no_log": _any_aggregate(weight <= 0),
    }


def _round_final_yield(scale: int) -> Column:
    return round_half_away(F.exp("log_yield"), scale, MIDPOINT_TOLERANCE)


def _cast_decimal_or_fail(
    value: Column, has_value: Column, data_type: DecimalType
) -> Column:
    """Cast a value to a decimal type, failing the job on overflow regardless of ANSI mode."""
    overflow = F.raise_error(f"a path product does not fit {data_type.simpleString()}")
    return F.coalesce(value.try_cast(data_type), F.when(has_value, overflow))


class _FixedPointArithmetic:
    """Exact decimal arithmetic that rounds to ``scale`` places after every multiplication by a weight."""

    def __init__(self, edges: DataFrame, scale: int):
        weight_type = edges.schema["weight"].dataType
        if not isinstance(weight_type, DecimalType):
            raise InvalidArgumentError(
                f"a stepwise product needs decimal weights, not {weight_type.simpleString()}"
            )
        # Use the widest accumulator type that Spark can multiply by a weight without precision loss.
        acc_precision = MAX_PRECISION - 1 - weight_type.precision
        acc_scale = max(weight_type.scale, scale)
        if acc_precision <= acc_scale:
            raise InvalidArgumentError(
                f"products of {weight_type.simpleString()} cannot be exact to {acc_scale} places"
            )
        self._scale = scale
        self._type = DecimalType(acc_precision, acc_scale)

    def value(self, number: Column) -> Column:
        return _cast_decimal_or_fail(number, number.isNotNull(), self._type)

    def step(self, value: Column, weight: Column) -> Column:
        return _cast_decimal_or_fail(
            F.round(value * weight, self._scale),
            value.isNotNull() & weight.isNotNull(),
            self._type,
        )

    def product(self, initial: Column, weights: Column) -> Column:
        """Multiply ``initial``, which replaces the first weight, by each remaining weight in order."""
        return F.aggregate(F.slice(weights, 2, F.size(weights)), initial, self.step)

    def felt_shares(self, weights: Column) -> Column:
        """Prune weights that cannot affect the rounded product. All weights must be between 0 and 1.

        A weight that leaves the running product's upper bound unchanged also leaves every smaller value unchanged,
        so it can be dropped. Each retained weight lowers the bound, which can happen at most ``10**scale`` times.
        """

        def append_if_significant(acc: Column, weight: Column) -> Column:
            new_bound = self.step(acc["ceiling"], weight)
            updated = F.struct(
                new_bound.alias("ceiling"),
                F.array_append(acc["weights"], weight).alias("weights"),
            )
            return F.when(new_bound.eqNullSafe(acc["ceiling"]), acc).otherwise(updated)

        # Always keep the first two weights: the first may be a root's unrounded value, which the second step rounds.
        initial = F.struct(
            F.lit(1).cast(self._type).alias("ceiling"),
            F.slice(weights, 1, 2).alias("weights"),
        )
        pruned = F.aggregate(
            F.slice(weights, 3, F.size(weights)), initial, append_if_significant
        )["weights"]
        return F.when(F.size(weights) > _SHORT_LIST_LENGTH, pruned).otherwise(weights)


def _stepwise_paths(
    edges: DataFrame, scale: int, **aggregates: PathAggregate
) -> DataFrame:
    """Return the output of ``compute_rooted_paths`` with the ``stepwise`` product added.

    The rounded product is not associative, but concatenating weight arrays is. Arrays are pruned as far as
    a path's first weight outside [0, 1]. Only the subtrees rooted at such weights are traversed again, using
    unpruned arrays and starting from the product at the subtree root.
    """
    arithmetic = _FixedPointArithmetic(edges, scale)
    weight = F.col("weight")
    weights = F.col("weights")
    out_of_range = ~weight.between(0, 1)
    pruned_weights = PathAggregate(
        F.array(F.when(~out_of_range, weight)),
        F.concat,
        arithmetic.felt_shares,
        grows=True,
    )
    paths = compute_rooted_paths(
        edges,
        weights=pruned_weights,
        irregular=_any_aggregate(out_of_range),
        **aggregates,
    )
    regular = paths.filter(~F.col("irregular")).withColumn(
        "stepwise", arithmetic.product(arithmetic.value(weights[0]), weights)
    )
    irregular = paths.filter("irregular")
    if irregular.isEmpty():
        return regular

    parent_products = regular.select(
        F.col("id").alias("parent"), F.struct("stepwise").alias("above")
    )
    has_regular_parent = F.col("above").isNotNull()
    initial = F.when(
        has_regular_parent, arithmetic.step(F.col("above.stepwise"), weight)
    ).otherwise(arithmetic.value(weight))
    subtrees = lookup(
        edges.join(irregular, "id", "left_semi"),
        parent_products,
        {"parent": F.coalesce("parent", "id")},
    )
    subtrees = subtrees.withColumns(
        {"parent": F.when(~has_regular_parent, F.col("parent")), "own": initial}
    )
    all_weights = PathAggregate(F.array(weight), F.concat)
    root_value = PathAggregate(F.col("own"), lambda upper, _: upper)
    recomputed = compute_rooted_paths(
        materialize(subtrees), weights=all_weights, first=root_value
    )
    recomputed = recomputed.select(
        "id", arithmetic.product(F.col("first"), weights).alias("stepwise")
    )
    return regular.unionByName(irregular.join(recomputed, "id"))


def path_product(nodes: DataFrame, columns: NodeColumns = DEFAULT_COLUMNS) -> DataFrame:
    """Compute the unrounded product of the weights from the root to each node, inclusive."""
    paths = compute_rooted_paths(
        columns.weighted_edges(nodes), yield_to_step=_product_aggregate(F.col("weight"))
    )
    return paths.select("id", "root_id", "lvl", "yield_to_step")


def path_product_log(
    nodes: DataFrame,
    columns: NodeColumns = DEFAULT_COLUMNS,
    scale: int = 2,
    precision: int = MAX_PRECISION,
) -> DataFrame:
    """Compute each path product as a sum of logarithms, which avoids underflow, and as a value rounded once.

    ``status`` explains a null result: a weight is either ``not_positive`` or null (``unknown``). The
    job fails if a product does not fit in ``precision`` digits.
    """
    status = F.when(F.col("no_log"), "not_positive").when(
        F.col("log_yield").isNull(), "unknown"
    )
    product = _cast_decimal_or_fail(
        _round_final_yield(scale),
        F.col("log_yield").isNotNull(),
        DecimalType(precision, scale),
    )
    return compute_rooted_paths(
        columns.weighted_edges(nodes), **_log_aggregates()
    ).select(
        "id",
        status.otherwise("ok").alias("status"),
        "log_yield",
        product.alias("yield_to_step"),
    )


def path_product_stepwise(
    nodes: DataFrame,
    columns: NodeColumns = DEFAULT_COLUMNS,
    scale: int = 2,
    precision: int = MAX_PRECISION,
) -> DataFrame:
    """Compute each path product in exact decimal arithmetic, rounding after every step.

    Weights must be decimals and keep their full scale. The job fails if a product does not fit in ``precision`` digits.
    """
    product = _cast_decimal_or_fail(
        F.col("stepwise"), F.col("stepwise").isNotNull(), DecimalType(precision, scale)
    )
    return _stepwise_paths(columns.weighted_edges(nodes), scale).select(
        "id", "lvl", product.alias("yield_to_step")
    )


def path_formulas(
    nodes: DataFrame, columns: NodeColumns = DEFAULT_COLUMNS
) -> DataFrame:
    """Return each node's product as ``result``, with a ``formula`` such as ``0.95*0.40`` showing its derivation."""
    factor = F.col("weight").cast("string")
    formula = PathAggregate(
        factor, lambda upper, lower: F.concat(upper, F.lit("*"), lower), grows=True
    )
    paths = compute_rooted_paths(
        columns.weighted_edges(nodes),
        formula=formula,
        result=_product_aggregate(F.col("weight")),
    )
    return paths.drop("root_id")


def validate_methods(methods: Sequence[str]) -> list[str]:
    """Return the requested methods, deduplicated. Raise if there are none or any is unknown."""
    if not methods or not set(methods) <= set(METHODS):
        raise InvalidArgumentError(
            f"the methods are {', '.join(METHODS)}, not >>{', '.join(methods)}<<"
        )
    return list(dict.fromkeys(methods))


def path_product_summary(
    nodes: DataFrame,
    methods: Sequence[str] = METHODS,
    columns: NodeColumns = DEFAULT_COLUMNS,
    scale: int = 2,
) -> DataFrame:
    """Compute the mean product over all reachable nodes for each requested method, in one shared traversal."""
    methods = validate_methods(methods)
    edges = columns.weighted_edges(nodes)
    aggregates = {"product": _product_aggregate(F.col("weight")), **_log_aggregates()}
    paths = (
        _stepwise_paths(edges, scale, **aggregates)
        if "cte" in methods
        else compute_rooted_paths(edges, **aggregates)
    )
    method_exprs = {
        "eval": F.col("product"),
        "with": F.col("product"),
        "mult": _round_final_yield(scale),
        "cte": F.col("stepwise").cast("double"),
    }
    paths = paths.select(*(method_exprs[method].alias(method) for method in methods))
    summaries = (
        F.struct(
            F.lit(method).alias("method"),
            F.count("*").alias("num_nodes"),
            F.count(method).alias("num_values"),
            F.avg(method).alias("mean_yield"),
        )
        for method in methods
    )
    return paths.agg(F.array(*summaries).alias("summaries")).select(
        F.inline("summaries")
    )


def subtree_rollup(
    nodes: DataFrame, columns: NodeColumns = DEFAULT_COLUMNS
) -> DataFrame:
    """Compute the size and height of each node's subtree, and the minimum and mean product at its leaves."""
    edges = columns.weighted_edges(nodes)
    paths = compute_rooted_paths(
        edges,
        product=_product_aggregate(F.col("weight")),
        parent=carry_node_value(F.col("parent")),
    )
    internal_nodes = paths.select(
        F.col("parent").alias("id"), F.lit(True).alias("has_children")
    ).distinct()
    is_leaf = F.col("has_children").isNull()
    leaf_yield = F.when(is_leaf, F.col("product"))
    forest = paths.join(internal_nodes, "id", "left").select(
        "id",
        "parent",
        F.lit(1).cast("long").alias("num_nodes"),
        is_leaf.cast("long").alias("num_leaves"),
        F.col("lvl").alias("own_lvl"),
        F.col("lvl").alias("deepest_lvl"),
        leaf_yield.alias("min_end_yield"),
        leaf_yield.alias("sum_end_yield"),
        leaf_yield.isNotNull().cast("long").alias("num_end_yields"),
    )
    subtrees = aggregate_subtrees(
        forest,
        num_nodes=F.sum,
        num_leaves=F.sum,
        own_lvl=F.min,
        deepest_lvl=F.max,
        min_end_yield=F.min,
        sum_end_yield=F.sum,
        num_end_yields=F.sum,
    )
    return subtrees.select(
        "id",
        "num_nodes",
        "num_leaves",
        (F.col("deepest_lvl") - F.col("own_lvl")).alias("height"),
        "min_end_yield",
        F.try_divide("sum_end_yield", "num_end_yields").alias("avg_end_yield"),
    )


def update_path_products(
    products: StoredTable,
    nodes: DataFrame,
    corrections: DataFrame,
    columns: NodeColumns = DEFAULT_COLUMNS,
) -> DataFrame:
    """Update stored ``path_product`` rows with corrected weights and return the affected nodes.

    ``corrections`` has one row per corrected node, with its id and new weight. Trees containing a correction
    are fully recomputed, because scaling by a ratio would fail wherever an old weight was 0 or null.
    """
    new_weights = corrections.select(
        column(columns.id).alias("id"), F.struct(column(columns.weight)).alias("new")
    )
    stored = products.read().select(
        "id", "root_id", F.col("yield_to_step").alias("old_product")
    )
    affected_roots = (
        stored.join(new_weights, "id", "left_semi").select("root_id").distinct()
    )
    edges = columns.weighted_edges(nodes).join(
        lookup(stored, affected_roots, ["root_id"], "left_semi"), "id"
    )
    is_corrected = F.col("new").isNotNull()
    paths = compute_rooted_paths(
        materialize(edges.join(new_weights, "id", "left")),
        yield_to_step=_product_aggregate(
            F.when(is_corrected, F.col("new")[columns.weight]).otherwise(
                F.col("weight")
            )
        ),
        num_corrected=PathAggregate(is_corrected.cast("long"), operator.add),
        old_product=carry_node_value(F.col("old_product")),
    )
    affected = paths.filter(F.col("num_corrected") > 0)
    overwrite_keys(products, affected, ["id"])
    return affected.select(
        "id",
        "num_corrected",
        "old_product",
        F.col("yield_to_step").alias("new_product"),
    )
