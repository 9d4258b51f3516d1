"""Column expressions that validate and evaluate arithmetic strings such as ``.5*(1-.25)``.

Formulas are parsed with regexes and folded, never executed, so the data cannot inject code. They may
contain numbers, ``+ - * /``, parentheses and spaces, with at most one unary sign per operand.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_NUMBER_PATTERN = r"[0-9]+\.?[0-9]*|\.[0-9]+"
# These two patterns apply to the normalized formula: numbers replaced with ``n`` and spaces removed.
_UNARY_SIGN_PATTERN = r"(?<![n)])[-+](?=[n(])"
_INVALID_SYNTAX_PATTERN = r"\A\z|\A[-+*/)]|[-+*/(]\z|[-+*/(][-+*/)]|[n)][n(]|\."
# A token is a number or opening parenthesis with any preceding operator and sign, or a closing parenthesis.
_TOKEN_PATTERN = r"[-+*/]?[-+]?(?:[0-9.]+|\()|\)"
_STACK_SCHEMA = "array<struct<total:double,term:double,step:string>>"


def is_valid_formula(text: Column) -> Column:
    """Return whether the text is a well-formed formula."""
    normalized = F.regexp_replace(
        F.translate(F.regexp_replace(text, _NUMBER_PATTERN, "n"), " ", ""),
        _UNARY_SIGN_PATTERN,
        "",
    )

    def update_depth(depth: Column, paren: Column) -> Column:
        return F.when(paren == "(", depth + 1).when(depth > 0, depth - 1)

    depth = F.aggregate(
        F.regexp_extract_all(text, F.lit("[()]"), 0), F.lit(0), update_depth
    )
    return (
        ~text.rlike(r"[^-+*/(). 0-9]")
        & ~normalized.rlike(_INVALID_SYNTAX_PATTERN)
        & depth.eqNullSafe(0)
    )


def _build_eval_state(total: Column, term: Column, frames: Column) -> Column:
    """Build the evaluator state: sum of completed terms, current term and a stack frame per open parenthesis."""
    return F.struct(total.alias("total"), term.alias("term"), frames.alias("frames"))


def _apply_operand(
    frame: Column, step: Column, operand: Column, frames: Column
) -> Column:
    total, term = frame["total"], frame["term"]
    value = F.when(step.contains("-") & ~step.contains("--"), -operand).otherwise(
        operand
    )
    return (
        F.when(step.startswith("*"), _build_eval_state(total, term * value, frames))
        .when(
            step.startswith("/"),
            _build_eval_state(total, F.try_divide(term, value), frames),
        )
        .otherwise(_build_eval_state(total + term, value, frames))
    )


def _process_token(state: Column, step: Column) -> Column:
    frames, zero = state["frames"], F.lit(0.0)
    outer_frame = F.struct(
        state["total"].alias("total"), state["term"].alias("term"), step.alias("step")
    )
    pushed_state = _build_eval_state(zero, zero, F.array_prepend(frames, outer_frame))
    inner_value = state["total"] + state["term"]
    popped_state = _apply_operand(
        frames[0], frames[0]["step"], inner_value, F.slice(frames, 2, F.size(frames))
    )
    number_state = _apply_operand(
        state, step, F.ltrim(step, F.lit("+-*/")).cast("double"), frames
    )
    return (
        F.when(step.endswith("("), pushed_state)
        .when(step == ")", popped_state)
        .otherwise(number_state)
    )


def evaluate_formula(formula: Column) -> Column:
    """Evaluate a well-formed formula in one left-to-right pass using doubles; return null on division by zero."""
    tokens = F.regexp_extract_all(
        F.translate(formula, " ", ""), F.lit(_TOKEN_PATTERN), 0
    )
    initial_state = _build_eval_state(
        F.lit(0.0), F.lit(0.0), F.array().cast(_STACK_SCHEMA)
    )
    return F.aggregate(
        tokens,
        initial_state,
        _process_token,
        lambda state: state["total"] + state["term"],
    )
