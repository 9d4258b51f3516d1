"""Tests comparing hierarchy operators with a reference traversal on edge-case graphs."""

import math
import random
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from loadbay.errors import InvalidArgumentError
from loadbay.operators import hierarchy, yields
from loadbay.sources.scratch import CHECKPOINT_SETTING
from loadbay.sources.tables import SCHEMAS, create_local_df
from tests.support import entry, make_plant_df, rows, values


def make_nodes_df(spark, parents: dict, weights: dict):
    return create_local_df(
        spark,
        [(node, parents[node], weights[node]) for node in parents],
        SCHEMAS["yield_nodes"],
    )


def make_chain_df(spark, weights: list[str]):
    parents = {node: node - 1 if node else None for node in range(len(weights))}
    return make_nodes_df(spark, parents, dict(enumerate(map(Decimal, weights))))


def stepwise(weights: list[Decimal]) -> Decimal:
    product = weights[0]
    for weight in weights[1:]:
        product = (product * weight).quantize(Decimal("0.01"), ROUND_HALF_UP)
    return product


class EdgeCaseGraph:
    """Test graph with random edges, a deep chain, a long orphaned chain, and cycles of varying length with descendants."""

    def __init__(self):
        rng = random.Random(3)
        unused_ids = rng.sample(range(-5_000, 5_000), 1_500)
        self.parents = {}

        def add_chain(length: int, parent: int | None) -> list[int]:
            nodes = [unused_ids.pop() for _ in range(length)]
            self.parents.update(zip(nodes, [parent, *nodes], strict=False))
            return nodes

        deep_chain = add_chain(330, None)
        add_chain(64, 99_999)
        for length in (1, 2, 3, 8, 9, 64, 70):
            cycle = add_chain(length, None)
            self.parents[cycle[0]] = cycle[-1]
            add_chain(rng.randint(0, 20), rng.choice(cycle))
        for _ in range(300):
            add_chain(1, rng.choice([None, *self.parents]))
        weight_choices = [None, Decimal(0), *(Decimal(n) / 100 for n in range(50, 101))]
        self.weights = {node: rng.choice(weight_choices) for node in self.parents}
        self.weights.update(
            {
                node: Decimal(rng.choice(["1", "1", "1", "0.99", "0.98"]))
                for node in deep_chain
            }
        )
        self.walks = {node: self._walk(node) for node in self.parents}
        self.on_cycle = {
            node for node, walk in self.walks.items() if self.parents[walk[-1]] == node
        }
        self.paths = {
            node: walk[::-1]
            for node, walk in sorted(self.walks.items())
            if self.parents[walk[-1]] is None
        }

    def _walk(self, node: int) -> list[int]:
        visited = {}
        while node in self.parents and node not in visited:
            visited[node] = None
            node = self.parents[node]
        return list(visited)

    def product(self, node: int, multiply=math.prod):
        weights = [self.weights[ancestor] for ancestor in self.paths[node]]
        return None if None in weights else multiply(weights)


def approx_or_none(value):
    return None if value is None else pytest.approx(float(value), rel=1e-12)


@pytest.fixture(scope="module")
def tangle():
    return EdgeCaseGraph()


@pytest.fixture
def nodes(spark, tangle):
    return make_nodes_df(spark, tangle.parents, tangle.weights)


@pytest.fixture(params=["small", "large"])
def any_size(request, configure):
    """Run a test twice: with default settings, and with automatic broadcast joins disabled to simulate large tables."""
    if request.param == "large":
        configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})


def test_traverse_hierarchy(nodes, tangle, any_size):
    expected = [
        (node, len(path), path[0], "".join(f"/{n}" for n in path))
        for node, path in tangle.paths.items()
    ]
    assert rows(hierarchy.traverse_hierarchy(nodes)) == expected


def test_ancestors(nodes, tangle, any_size):
    expected = [
        (node, ancestor, hops)
        for node, walk in tangle.walks.items()
        for hops, ancestor in enumerate(walk)
    ]
    assert rows(hierarchy.ancestors(nodes)) == sorted(expected)


def test_find_cycles(nodes, tangle, any_size):
    expected = [
        (node, min(tangle.walks[node]), len(tangle.walks[node]))
        for node in sorted(tangle.on_cycle)
    ]
    assert rows(hierarchy.find_cycles(nodes)) == expected


def test_break_cycles_removes_all_cycles_and_preserves_other_nodes(
    nodes, tangle, table
):
    repaired_df = table.save(hierarchy.break_cycles(nodes)).read()
    expected = [
        (
            node,
            None if node in tangle.on_cycle else parent,
            tangle.weights[node],
            node in tangle.on_cycle,
        )
        for node, parent in sorted(tangle.parents.items())
    ]
    assert rows(repaired_df) == expected
    assert hierarchy.find_cycles(repaired_df).isEmpty()


def test_classify_nodes(nodes, tangle):
    expected = []
    for node, walk in sorted(tangle.walks.items()):
        top_node = next(
            (ancestor for ancestor in walk if ancestor in tangle.on_cycle), walk[-1]
        )
        if top_node in tangle.on_cycle:
            status = "on_cycle" if top_node == node else "below_cycle"
        else:
            status = "rooted" if tangle.parents[top_node] is None else "orphaned"
        expected.append((node, status, top_node, walk.index(top_node)))
    assert rows(hierarchy.classify_nodes(nodes)) == expected


def test_unrounded_product(nodes, tangle):
    expected = [(node, approx_or_none(tangle.product(node))) for node in tangle.paths]
    assert rows(yields.path_product(nodes), "id", "yield_to_step") == expected


def test_stepwise_product(nodes, tangle):
    expected = [(node, tangle.product(node, stepwise)) for node in tangle.paths]
    assert rows(yields.path_product_stepwise(nodes), "id", "yield_to_step") == expected


def test_stepwise_product_with_weights_outside_unit_interval(spark):
    weights = ["0.50", "-1.99", "0.99", "1.02"] * 40
    expected = [
        (n, stepwise(list(map(Decimal, weights[: n + 1])))) for n in range(len(weights))
    ]
    assert (
        rows(
            yields.path_product_stepwise(make_chain_df(spark, weights)),
            "id",
            "yield_to_step",
        )
        == expected
    )


def test_subtree_rollup(nodes, tangle, any_size):
    subtrees = defaultdict(list)
    for node, path in tangle.paths.items():
        for ancestor in path:
            subtrees[ancestor].append(node)
    expected = []
    for node, path in tangle.paths.items():
        leaves = [
            descendant
            for descendant in subtrees[node]
            if len(subtrees[descendant]) == 1
        ]
        leaf_yields = [
            value for leaf in leaves if (value := tangle.product(leaf)) is not None
        ]
        height = max(len(tangle.paths[leaf]) for leaf in leaves) - len(path)
        min_yield, mean_yield = (
            (
                approx_or_none(min(leaf_yields)),
                approx_or_none(sum(leaf_yields) / len(leaf_yields)),
            )
            if leaf_yields
            else (None, None)
        )
        expected.append(
            (node, len(subtrees[node]), len(leaves), height, min_yield, mean_yield)
        )
    assert rows(yields.subtree_rollup(nodes)) == expected


def test_mean_yield_depends_on_rounding_method(spark):
    parents = {1: None, 2: 1, 3: 2, 4: 3, 5: 1, 6: None}
    weights = dict.fromkeys(parents, Decimal("0.95")) | {
        5: Decimal("0.40"),
        6: Decimal("0.50"),
    }
    means = dict(
        rows(
            yields.path_product_summary(make_nodes_df(spark, parents, weights)),
            "method",
            "mean_yield",
        )
    )
    assert means == pytest.approx(
        {"eval": 0.734064, "with": 0.734064, "mult": 0.733333, "cte": 0.735}, abs=1e-6
    )
    with pytest.raises(InvalidArgumentError):
        yields.path_product_summary(make_nodes_df(spark, parents, weights), ["guess"])


def test_log_product_rounds_half_up_and_flags_null_and_zero_weights(spark):
    parents = {1: None, 2: 1, 3: 2, 4: 3}
    weights = {1: Decimal("0.95"), 2: Decimal("0.50"), 3: None, 4: Decimal(0)}
    assert rows(
        yields.path_product_log(make_nodes_df(spark, parents, weights)),
        "id",
        "status",
        "yield_to_step",
    ) == [
        (1, "ok", Decimal("0.95")),
        (2, "ok", Decimal("0.48")),
        (3, "unknown", None),
        (4, "not_positive", None),
    ]


def test_log_product_avoids_underflow_on_deep_chain(spark):
    chain_df = spark.range(5_000).selectExpr(
        "id", "nullif(id - 1, -1) AS prior_id", "0.01 AS yield"
    )
    stats = (
        yields.path_product_log(chain_df).agg(F.count("*"), F.min("log_yield")).first()
    )
    assert tuple(stats) == (5_000, pytest.approx(5_000 * math.log(0.01)))


def test_incremental_update_matches_full_recomputation(spark, table):
    before_df = make_chain_df(spark, ["0.9", "0", "0.5", "0.5"])
    after_df = make_chain_df(spark, ["0.9", "0.5", "0.5", "0.4"])
    table.save(yields.path_product(before_df))
    report_df = yields.update_path_products(
        table, before_df, after_df.filter("id IN (1, 3)")
    )
    assert rows(report_df) == [
        (1, 1, 0, approx_or_none(0.45)),
        (2, 1, 0, approx_or_none(0.225)),
        (3, 2, 0, approx_or_none(0.09)),
    ]
    assert rows(table.read()) == rows(yields.path_product(after_df))


def test_supports_custom_column_names_and_string_ids(spark):
    staff_df = create_local_df(
        spark, [("a", None), ("b", "a"), ("c", "b")], "name string, boss string"
    )
    columns = hierarchy.NodeColumns(id="name", parent="boss")
    start_df = create_local_df(spark, [("b",)], "id string")
    assert rows(hierarchy.ancestors(staff_df, columns, start_df)) == [
        ("b", "a", 1),
        ("b", "b", 0),
    ]
    assert values(
        hierarchy.traverse_hierarchy(staff_df, columns, with_path=False), "lvl"
    ) == [1, 2, 3]


def test_traversal_does_not_materialize_long_paths_for_cycles(spark):
    def get_checkpoint_bytes() -> int:
        return sum(
            file.stat().st_size
            for file in Path(spark.conf.get(CHECKPOINT_SETTING)).rglob("*.parquet")
        )

    bytes_before = get_checkpoint_bytes()
    parent_expr = "CASE WHEN id < 600 THEN nullif(id - 1, -1) WHEN id < 9999 THEN id + 1 ELSE 600 END AS prior_id"
    assert (
        hierarchy.traverse_hierarchy(
            spark.range(10_000).selectExpr("id", parent_expr)
        ).count()
        == 600
    )
    assert get_checkpoint_bytes() - bytes_before < 5_000_000


def test_rejects_duplicate_ids(spark):
    duplicates_df = create_local_df(
        spark, [(1, None), (2, 1), (2, 2)], "id int, prior_id int"
    )
    with pytest.raises(InvalidArgumentError, match="unique"):
        hierarchy.traverse_hierarchy(duplicates_df)


def test_lineage_follows_local_sources_through_cycles(spark):
    entries = [
        entry("A", 1, source_obj="B"),
        entry("B", 2, source_obj="A", is_active="N"),
        entry("REMOTE", 3, source_obj="A", source_db="FAR"),
        entry("LOWER", 4, source_obj="a"),
    ]
    lineage_df = hierarchy.load_lineage(
        make_plant_df(spark, "load_conf", entries)
    ).drop("target_own", "upstream_own")
    assert rows(lineage_df) == [
        ("A", "A", 2, "Y", False),
        ("A", "B", 1, "N", True),
        ("B", "A", 1, "Y", False),
        ("B", "B", 2, "N", False),
    ]


def make_typed_chain_df(spark, weight_type: str, *weights: str):
    records = [
        (node, node - 1 if node else None, Decimal(weight))
        for node, weight in enumerate(weights)
    ]
    return create_local_df(
        spark, records, f"id bigint, prior_id bigint, yield {weight_type}"
    )


@pytest.mark.parametrize(("scale", "expected"), [(2, "0.00"), (12, "0.004999999999")])
def test_stepwise_product_uses_full_weight_precision(spark, scale, expected):
    products_df = yields.path_product_stepwise(
        make_typed_chain_df(spark, "decimal(13,12)", "1", "0.004999999999"), scale=scale
    )
    assert values(products_df, "yield_to_step") == [Decimal(expected), 1]


def test_rejects_decimal_type_too_wide_for_exact_product(spark):
    with pytest.raises(InvalidArgumentError, match="cannot be exact"):
        yields.path_product_stepwise(make_typed_chain_df(spark, "decimal(38,18)", "1"))


@pytest.mark.parametrize(
    "product", [yields.path_product_stepwise, yields.path_product_log]
)
def test_product_overflow_raises_with_ansi_mode_disabled(spark, configure, product):
    configure({"spark.sql.ansi.enabled": "false"})
    assert values(product(make_chain_df(spark, ["4", "3"])), "yield_to_step") == [4, 12]
    with pytest.raises(Exception, match="does not fit"):
        product(make_chain_df(spark, ["4", "3"]), precision=3).collect()


def test_weight_above_one_does_not_disable_pruning_of_other_paths(spark):
    weights = ["0.99"] * 400 + ["1.50", "0.33"]
    paths_df = yields._stepwise_paths(
        hierarchy.DEFAULT_COLUMNS.weighted_edges(make_chain_df(spark, weights)), 2
    )
    assert rows(paths_df, "id", "stepwise")[-1] == (
        401,
        stepwise(list(map(Decimal, weights))),
    )
    assert paths_df.agg(F.max(F.size("weights"))).first()[0] < 110


def test_path_formulas_returns_expressions_and_results(spark):
    assert rows(
        yields.path_formulas(make_chain_df(spark, ["0.50", "0.25", "0.00"]))
    ) == [
        (0, 1, "0.50", 0.5),
        (1, 2, "0.50*0.25", 0.125),
        (2, 3, "0.50*0.25*0.00", 0),
    ]
