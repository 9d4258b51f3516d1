"""Tests for formula evaluation, using Python arithmetic as the reference."""

import ast
import itertools
import operator
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from loadbay.operators.formulas import evaluate_formulas
from loadbay.plans import hierarchies
from loadbay.sources.tables import create_local_df
from tests.support import data_dir, connect_duckdb, rows

BINARY_OPERATORS = {
    ast.Add: operator.add,
    ast.Sub: operator.sub,
    ast.Mult: operator.mul,
    ast.Div: operator.truediv,
}
UNARY_OPERATORS = {ast.UAdd: operator.pos, ast.USub: operator.neg}
ALLOWED_NODE_TYPES = (
    ast.BinOp,
    ast.UnaryOp,
    ast.Constant,
    *BINARY_OPERATORS,
    *UNARY_OPERATORS,
)


def evaluate_node(node: ast.expr) -> float:
    if isinstance(node, ast.BinOp):
        return BINARY_OPERATORS[type(node.op)](
            evaluate_node(node.left), evaluate_node(node.right)
        )
    if isinstance(node, ast.UnaryOp):
        return UNARY_OPERATORS[type(node.op)](evaluate_node(node.operand))
    return node.value


def expected_outcome(formula: str) -> tuple[str, float | None]:
    """Compute the expected (status, result) in Python, parsing numbers as floats and rejecting repeated unary signs."""
    if re.search(r"[^-+*/(). 0-9]|(^|[-+*/(]) *[-+] *[-+]", formula):
        return "invalid", None
    try:
        float_formula = re.sub(
            r"[0-9.]+", lambda match: f" {float(match[0])!r} ", formula
        )
        tree = ast.parse(float_formula.strip(), mode="eval").body
    except (SyntaxError, ValueError):
        return "invalid", None
    if not all(isinstance(node, ALLOWED_NODE_TYPES) for node in ast.walk(tree)):
        return "invalid", None
    try:
        return "ok", evaluate_node(tree)
    except ZeroDivisionError:
        return "division_by_zero", None


def collect_outcomes(spark, formulas) -> list[tuple]:
    return rows(
        evaluate_formulas(
            create_local_df(
                spark, [(formula,) for formula in formulas], "formula string"
            )
        )
    )


def assert_agrees_with_python(spark, formulas):
    assert collect_outcomes(spark, formulas) == [
        (formula, *expected_outcome(formula)) for formula in sorted(formulas)
    ]


def test_all_short_formulas_match_python(spark):
    formulas = [
        "".join(chars)
        for length in range(6)
        for chars in itertools.product("20.-+*/() ", repeat=length)
    ]
    assert_agrees_with_python(spark, formulas)


operands = st.from_regex(r"[-+]?([0-9]{1,3}\.?[0-9]{0,2}|\.[0-9]{1,2})", fullmatch=True)
expressions = st.recursive(
    operands,
    lambda inner: st.one_of(
        st.tuples(inner, st.sampled_from(["+", "-", "*", " / "]), inner),
        st.tuples(st.sampled_from(["(", "-(", "+ ( "]), inner, st.just(")")),
    ).map("".join),
)


@settings(
    max_examples=8,
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=list(HealthCheck),
)
@given(st.lists(expressions, min_size=30, max_size=60))
def test_nested_formulas_match_python_exactly(spark, formulas):
    assert_agrees_with_python(spark, formulas)


def test_invalid_formulas_are_not_executed(spark):
    # Synthetic code injection attempts and unsupported notation.
    formulas = [
        "raise_error('ran')",
        "1;2",
        "1e3",
        "n",
        "1\n",
        "1\t+2",
        "٣",
        "1--2--",
        "/*1*/2",
    ]
    assert {status for _, status, _ in collect_outcomes(spark, formulas)} == {"invalid"}
    assert collect_outcomes(spark, [None]) == [(None, None, None)]


def test_evaluates_long_and_deeply_nested_formulas(spark):
    nested_formula = "-(" * 1_001 + "2" + ")" * 1_001
    long_formula = "+".join(["1"] * 20_000)
    assert [
        result
        for _, _, result in collect_outcomes(spark, [nested_formula, long_formula])
    ] == [-2, 20_000]


def test_job_evaluates_all_source_formulas(spark):
    folder = data_dir("sf0.01")
    counts = (
        connect_duckdb(folder)
        .sql(
            "SELECT formula, count(*) FROM source_rows WHERE formula NOTNULL GROUP BY 1"
        )
        .fetchall()
    )
    expected = [
        (formula, count, *expected_outcome(formula))
        for formula, count in sorted(counts)
    ]
    assert rows(hierarchies.eval_formulas(spark, folder)) == expected
