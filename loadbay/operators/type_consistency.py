"""Detect columns that share a name but differ in type, and plan how to fix them.

The functions operate on a *catalog*: one row per ``owner``, ``table_name`` and ``column_name``, with
its ``full_data_type`` and an ``is_custom`` flag. A catalog can describe a database's data
dictionary (``build_dictionary_catalog``), a data lake (``build_lake_catalog``) or stored tables
(``retyping.build_stored_catalog``).
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loadbay.functions.type_specs import format_data_type
from loadbay.operators.dictionary import filter_local_objects
from loadbay.operators.joins import blocked_join, lookup
from loadbay.sources.scratch import materialize
from loadbay.sources.tables import RELATION_KEY

# Owners with these prefixes are the database's system schemas.
SYSTEM_OWNERS = "^(SYS|XDB)"
TYPE_PARTS = ("data_type", "data_length", "data_precision", "data_scale", "char_used")

_NAME_AND_TYPE = ["column_name", "full_data_type"]


def with_full_data_type(columns: DataFrame) -> DataFrame:
    """Add ``full_data_type`` to the data dictionary's column metadata."""
    return columns.withColumn("full_data_type", format_data_type())


def build_dictionary_catalog(
    columns: DataFrame, objects: DataFrame, exclude_owners: str = SYSTEM_OWNERS
) -> DataFrame:
    """Build a catalog of the dictionary's local tables, excluding views and owners matching ``exclude_owners``."""
    local_objects = filter_local_objects(objects)
    tables = local_objects.filter(F.col("object_type").startswith("TABLE"))
    tables = tables.select("owner", F.col("object_name").alias("table_name")).distinct()
    custom_types = local_objects.filter(F.col("object_type") == "TYPE").select(
        "object_name", F.lit(True).alias("is_custom")
    )
    catalog = lookup(
        columns.filter(~F.col("owner").rlike(exclude_owners)),
        tables,
        RELATION_KEY,
        "left_semi",
    )
    catalog = lookup(
        with_full_data_type(catalog),
        custom_types.distinct(),
        {"object_name": F.col("full_data_type")},
    )
    return catalog.fillna({"is_custom": False})


def build_lake_catalog(inventory: DataFrame, owner: str = "LAKE") -> DataFrame:
    """Build a catalog of Parquet tables from the output of ``inventory.build_column_catalog``."""
    precision_suffix = F.concat(
        F.lit("("), "data_precision", F.lit(","), "data_scale", F.lit(")")
    )
    return inventory.withColumns(
        {
            "owner": F.lit(owner),
            "full_data_type": F.concat_ws("", "data_type", precision_suffix),
        }
    )


def type_usage(catalog: DataFrame) -> DataFrame:
    """Count the tables per column name and type, and the distinct types per column name."""
    usage = catalog.groupBy(_NAME_AND_TYPE).agg(F.count("*").alias("num_tabs"))
    return usage.withColumn(
        "num_types", F.count("*").over(Window.partitionBy("column_name"))
    )


def find_type_conflicts(catalog: DataFrame) -> DataFrame:
    """Pair each type of a column name with every less common type (the ``alt_`` columns).

    Each type is represented by its first table, ordered by owner and name; that table's name also breaks ties.
    Tables are aggregated before the join, so it pairs types rather than individual tables.
    """
    type_cols = [name for name in TYPE_PARTS if name in catalog.columns]
    types = catalog.groupBy(_NAME_AND_TYPE).agg(
        F.min(F.struct(*RELATION_KEY, *type_cols)).alias("first"),
        F.count("*").alias("num_tabs"),
    )
    output_cols = [*RELATION_KEY, "full_data_type", *type_cols, "num_tabs"]
    types = materialize(
        types.select(*_NAME_AND_TYPE, "first.*", "num_tabs").select(
            "column_name", *output_cols
        )
    )
    alt_types = types.withColumnsRenamed({name: f"alt_{name}" for name in output_cols})

    def sort_key(prefix: str) -> Column:
        return F.struct(
            -F.col(f"{prefix}num_tabs"),
            F.array(f"{prefix}table_name", f"{prefix}owner"),
        )

    return blocked_join(types, alt_types, ["column_name"]).filter(
        sort_key("") < sort_key("alt_")
    )


def type_fix_plan(catalog: DataFrame) -> DataFrame:
    """Assign a ``fix_action`` to each column with a type conflict.

    ``retype`` converts the column to the most common type for its name. ``custom`` (either type is user-defined)
    and ``tie`` (no single most common type; applies to every column with that name) need manual review.
    """
    types = catalog.groupBy(_NAME_AND_TYPE).agg(
        F.count("*").alias("num_tabs"), F.bool_or("is_custom").alias("to_custom")
    )
    # The first and last of the most common types differ only when there is a tie.
    top_types = types.groupBy("column_name").agg(
        F.max(F.struct("num_tabs", "full_data_type", "to_custom")).alias("last"),
        F.min(F.struct(-F.col("num_tabs"), "full_data_type")).alias("first"),
        F.count("*").alias("num_types"),
    )
    top_type = F.col("last.full_data_type")
    conflicts = top_types.filter(F.col("num_types") > 1).select(
        "column_name",
        F.when(top_type == F.col("first.full_data_type"), top_type).alias("to_type"),
        "last.to_custom",
    )
    action = F.when(F.col("to_type").isNull(), "tie").when(
        F.col("is_custom") | F.col("to_custom"), "custom"
    )
    is_mismatch = ~F.col("full_data_type").eqNullSafe(F.col("to_type"))
    plan = lookup(catalog, conflicts, ["column_name"], "inner").filter(is_mismatch)
    return plan.select(
        *RELATION_KEY,
        "column_name",
        F.col("full_data_type").alias("from_type"),
        "to_type",
        action.otherwise("retype").alias("fix_action"),
    )
