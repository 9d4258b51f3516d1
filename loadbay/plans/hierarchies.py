"""Jobs on the plant's hierarchy of production steps and their yields."""

from pyspark.sql import DataFrame, SparkSession

from loadbay.operators import formulas, hierarchy, yields
from loadbay.plans.workspace import create_scratch_table
from loadbay.sources.tables import read_table


def _read_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "yield_nodes")


def hierarchy_walk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the level, root and path of every step reachable from a root."""
    return hierarchy.traverse_hierarchy(_read_steps(spark, data_dir))


def hierarchy_ancestors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair each step with itself and all its ancestors using a cycle-safe traversal."""
    return hierarchy.ancestors(_read_steps(spark, data_dir))


def hierarchy_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each step is reachable from a root and, if not, the missing parent or cycle responsible."""
    return hierarchy.classify_nodes(_read_steps(spark, data_dir))


def find_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the steps whose parent links form a cycle, grouped by cycle."""
    return hierarchy.find_cycles(_read_steps(spark, data_dir))


def break_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert every step in a cycle to a root, save the hierarchy and read it back."""
    return (
        create_scratch_table(spark)
        .save(hierarchy.break_cycles(_read_steps(spark, data_dir)))
        .read()
    )


def path_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the unrounded cumulative yield from the root to each step."""
    return yields.path_product(_read_steps(spark, data_dir))


def path_product_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cumulative yield by summing logarithms, rounding only the final result."""
    return yields.path_product_log(_read_steps(spark, data_dir), precision=3)


def path_product_stepwise(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cumulative yield, rounding to two decimal places at each step."""
    return yields.path_product_stepwise(_read_steps(spark, data_dir), precision=3)


def path_product_formulas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each step's cumulative yield formula and its value."""
    return yields.path_formulas(_read_steps(spark, data_dir))


def path_product_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean cumulative yield for each method without repairing the hierarchy."""
    return yields.path_product_summary(_read_steps(spark, data_dir))


def hierarchy_yield_summary(
    spark: SparkSession, data_dir: str, method: str | None = None
) -> DataFrame:
    """Break cycles and save the hierarchy, then compute the mean cumulative yield for one or all methods."""
    methods = yields.validate_methods(yields.METHODS if method is None else [method])
    return yields.path_product_summary(break_cycles(spark, data_dir), methods)


def subtree_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size, height, and minimum and mean end-to-end yield of each step's subtree."""
    return yields.subtree_rollup(_read_steps(spark, data_dir))


def eval_formulas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each distinct formula in the source rows and return its value or failure reason."""
    return formulas.build_formula_report(read_table(spark, data_dir, "source_rows"))
