"""Evaluation of arithmetic formulas stored in a DataFrame column."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadbay.functions.arithmetic import evaluate_formula, is_valid_formula
from loadbay.functions.names import column


def evaluate_formulas(df: DataFrame, formula_column: str = "formula") -> DataFrame:
    """Add each formula's ``status`` (``ok``, ``invalid`` or ``division_by_zero``) and ``result``."""
    formula = column(formula_column)
    outcome = F.when(
        is_valid_formula(formula), F.struct(evaluate_formula(formula).alias("value"))
    )
    # Use explode so the formula is evaluated once; a plain projection would be inlined into each reference.
    evaluated_df = df.withColumn("_outcome", F.explode(F.array(outcome)))
    result = F.col("_outcome.value")
    status = F.when(F.col("_outcome").isNull(), "invalid").when(
        result.isNull(), "division_by_zero"
    )
    status = F.when(formula.isNotNull(), status.otherwise("ok"))
    return evaluated_df.withColumns({"status": status, "result": result}).drop(
        "_outcome"
    )


def build_formula_report(df: DataFrame, formula_column: str = "formula") -> DataFrame:
    """Evaluate each distinct formula once and return it with its row count."""
    grouped_by_formula = df.filter(column(formula_column).isNotNull()).groupBy(
        column(formula_column)
    )
    return evaluate_formulas(
        grouped_by_formula.agg(F.count("*").alias("num_rows")), formula_column
    )
