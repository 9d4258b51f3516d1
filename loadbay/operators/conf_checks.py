"""Load configuration validation: row-level rules and checks against the data dictionary."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadbay.functions.purge_rules import COMPARISON_OPERATORS
from loadbay.functions.type_specs import format_data_type
from loadbay.operators.dictionary import filter_local_objects, filter_visible_columns
from loadbay.operators.joins import lookup
from loadbay.operators.validation import ReferenceCheck, Rules, max_bytes, not_null
from loadbay.sources.tables import CONF_KEY, RELATION_KEY

# Allowed values and length limits for configuration entries.
ACTIVE_FLAGS = ("Y", "N")
LOAD_METHODS = ("REF", "APD")
LOAD_CATEGORIES = ("MASTER", "SNAPSHOT", "TRACE")
MAX_NAME_BYTES = 30
MAX_PURGE_VALUE_BYTES = 100

_OBJECT_NAME_COLUMNS = ("source_own", "source_obj", "target_own", "target_obj")
_PURGE_COLUMNS = ("archive_col_name", "archive_col_oper", "archive_col_value")


def build_conf_rules() -> Rules:
    """Build the validation rules that every configuration entry must satisfy."""
    method = F.col("load_method")
    num_purge_values = sum(
        F.col(name).isNotNull().cast("int") for name in _PURGE_COLUMNS
    )
    names_within_limit = max_bytes(
        MAX_NAME_BYTES, "source_db", *_OBJECT_NAME_COLUMNS, "archive_col_name"
    )
    return {
        "required": not_null(
            *_OBJECT_NAME_COLUMNS,
            "load_order",
            "load_method",
            "load_category",
            "is_active",
        ),
        "length": names_within_limit
        & max_bytes(MAX_PURGE_VALUE_BYTES, "archive_col_value"),
        "active": F.col("is_active").isin(*ACTIVE_FLAGS),
        "method": method.isin(*LOAD_METHODS),
        "category": F.col("load_category").isin(*LOAD_CATEGORIES),
        "operator": F.col("archive_col_oper").isin(*COMPARISON_OPERATORS),
        "purge": ((method == "APD") & (num_purge_values == 3))
        | (method.isin(*LOAD_METHODS) & (num_purge_values == 0)),
    }


def _build_source_join_keys() -> dict[str, Column]:
    return {
        "owner": F.upper("source_own"),
        "object_name": F.upper("source_obj"),
        "db_link": F.upper("source_db"),
    }


def build_conf_lookups(
    objects_df: DataFrame, when: Column | None = None
) -> dict[str, ReferenceCheck]:
    """Build checks that a new entry's database link, source and target exist in the object dictionary."""
    when = F.lit(True) if when is None else when
    db_link = F.upper("source_db")
    db_links_df = filter_local_objects(objects_df).filter(
        F.col("object_type") == "DATABASE LINK"
    )
    target_join_keys = {
        "owner": F.upper("target_own"),
        "object_name": F.upper("target_obj"),
    }
    return {
        "link": ReferenceCheck(
            db_links_df,
            {"object_name": db_link},
            when & db_link.isNotNull(),
            prefix="object_name",
        ),
        "source": ReferenceCheck(
            objects_df, _build_source_join_keys(), when, null_matches=["db_link"]
        ),
        "target": ReferenceCheck(
            filter_local_objects(objects_df), target_join_keys, when
        ),
    }


def check_sources(conf_df: DataFrame, objects_df: DataFrame) -> DataFrame:
    """Report whether each entry's source exists and is valid, and whether it would block a batch."""
    sources_df = (
        objects_df.filter(F.col("object_type").isin("TABLE", "VIEW"))
        .groupBy("owner", "object_name", "db_link")
        .agg(F.bool_or(F.col("status") == "VALID").alias("valid"))
    )
    status = (
        F.when(F.col("valid").isNull(), "missing")
        .when(F.col("valid"), "valid")
        .when(F.col("source_db").isNull(), "invalid_local")
        .otherwise("invalid_remote")
    )
    return lookup(
        conf_df, sources_df, _build_source_join_keys(), null_matches=["db_link"]
    ).select(
        *CONF_KEY,
        "source_db",
        "source_own",
        "source_obj",
        status.alias("source_status"),
        ((F.col("is_active") == "Y") & (status != "valid")).alias("blocks_batch"),
    )


def check_columns(conf_df: DataFrame, columns_df: DataFrame) -> DataFrame:
    """For each local entry, report target columns that are missing from the source or differ in type."""
    local_conf_df = conf_df.filter(F.col("source_db").isNull())
    types_df = filter_visible_columns(columns_df).select(
        *RELATION_KEY, "column_name", "column_id", format_data_type().alias("type")
    )

    def build_join_keys(side: str) -> dict[str, Column]:
        return {"owner": F.upper(f"{side}_own"), "table_name": F.upper(f"{side}_obj")}

    target_df = lookup(local_conf_df, types_df, build_join_keys("target"), "inner")
    source_df = types_df.select(
        *RELATION_KEY, "column_name", F.col("type").alias("source_type")
    )
    joined_df = lookup(
        target_df,
        source_df,
        build_join_keys("source") | {"column_name": F.col("column_name")},
    )

    def format_column_list(condition: Column) -> Column:
        sort_key = F.struct(F.col("column_id").isNull(), "column_id", "column_name")
        sorted_columns = F.sort_array(F.collect_list(F.when(condition, sort_key)))
        return F.when(
            F.size(sorted_columns) > 0, F.array_join(sorted_columns["column_name"], ",")
        )

    column_lists_df = joined_df.groupBy(CONF_KEY).agg(
        format_column_list(F.lit(True)).alias("column_list"),
        format_column_list(F.col("source_type").isNull()).alias("missing_columns"),
        format_column_list(F.col("source_type") != F.col("type")).alias(
            "retyped_columns"
        ),
    )
    report_df = local_conf_df.select(CONF_KEY).join(column_lists_df, CONF_KEY, "left")
    return report_df.withColumn(
        "can_load", F.col("column_list").isNotNull() & F.col("missing_columns").isNull()
    )
