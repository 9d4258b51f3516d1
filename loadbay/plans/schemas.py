"""Jobs that analyze the plant's data dictionary and stored table schemas."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadbay.operators import dictionary, retyping, type_consistency
from loadbay.plans.workspace import create_scratch_table
from loadbay.sources import inventory
from loadbay.sources.tables import RELATION_KEY, read_table, read_tables, table_path

LAKE_TABLES = (
    "source_rows",
    "target_rows",
    "run_log",
    "sys_metrics",
    "yield_nodes",
    "customer",
    "orders",
    "lineitem",
    "embeddings",
)
# The saved searches that ``find_tables`` runs, numbered from 1.
SEARCHES = (
    {"names": ["LOT_ID", "CREATED_ON", "TOOL_ID"]},
    {"names": ["lot_id", "Created_On", "LOT_ID"], "owner": "mart", "kind": "t"},
    {"names": ["state_code"], "prefix": "v_", "kind": "view"},
    {"names": ['"lot_id"']},
)
# Proposed narrower data types for the move columns.
PROPOSED_TYPES = {
    "qty": "smallint",
    "unit_cost": "decimal(4,1)",
    "reading": "decimal(8,2)",
    "note": "varchar(100)",
}


def _read_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return type_consistency.build_dictionary_catalog(
        *read_tables(spark, data_dir, "dict_columns", "dict_objects")
    )


def column_catalog(
    spark: SparkSession, data_dir: str, table_names: Sequence[str] = LAKE_TABLES
) -> DataFrame:
    """Build and save a catalog from the tables' file schemas, with one row per column."""
    catalog_df = inventory.build_column_catalog(
        spark, [table_path(data_dir, name) for name in table_names]
    )
    return create_scratch_table(spark).save(catalog_df).read()


def type_specs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full data type of every column in the data dictionary."""
    columns_df = type_consistency.with_full_data_type(
        read_table(spark, data_dir, "dict_columns")
    )
    return columns_df.select(*RELATION_KEY, "column_name", "full_data_type")


def type_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count tables by column name and data type."""
    return type_consistency.type_usage(_read_catalog(spark, data_dir))


def type_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find same-named columns with conflicting types, pairing each type with every less common one."""
    return type_consistency.find_type_conflicts(_read_catalog(spark, data_dir))


def type_fix_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propose a target type for each column with a type conflict, or flag it for manual review."""
    return type_consistency.type_fix_plan(_read_catalog(spark, data_dir))


def retype_loss_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count target values that would be preserved, be rounded or fail when cast to the proposed types."""
    return retyping.check_cast_loss(
        read_table(spark, data_dir, "target_rows"), PROPOSED_TYPES
    )


def find_tables(
    spark: SparkSession, data_dir: str, searches: Sequence[dict] = SEARCHES
) -> DataFrame:
    """For each saved search, find the tables and views that contain all the requested columns."""
    dictionary_dfs = read_tables(spark, data_dir, "dict_columns", "dict_objects")
    result_dfs = (
        dictionary.find_tables(*dictionary_dfs, **search).select(
            F.lit(search_no).alias("search_no"), "*"
        )
        for search_no, search in enumerate(searches, start=1)
    )
    return reduce(DataFrame.unionByName, result_dfs)


def find_sources_for_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each configured target, find the tables and views that contain all its columns."""
    return dictionary.find_sources_for_targets(
        *read_tables(spark, data_dir, "load_conf", "dict_columns")
    )


def approx_similar_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of tables or views with near-identical sets of column names, such as stale copies."""
    return dictionary.find_similar_tables(read_table(spark, data_dir, "dict_columns"))
