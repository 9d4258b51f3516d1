"""Schemas for the plant tables, and helpers to read them from a data directory."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

MOVE_SCHEMA = (
    "move_id bigint, revision int, moved_at timestamp_ntz, lot_id bigint, step_id bigint, "
    "move_state string, qty bigint, unit_cost decimal(12,2), reading string, note string"
)
CONF_SCHEMA = (
    "source_db string, source_own string, source_obj string, target_own string, target_obj string, "
    "load_order bigint, load_method string, load_category string, is_active string, "
    "archive_col_name string, archive_col_oper string, archive_col_value string"
)
SCHEMAS = {
    "source_rows": (
        "move_id bigint, revision int, source_own string, source_obj string, move_state string, qty int, "
        "unit_cost decimal(12,2), step_id bigint, lot_id bigint, note string, reading string, "
        "moved_at timestamp_ntz, sent_at timestamp_ntz, formula string"
    ),
    "target_rows": f"target_own string, target_obj string, {MOVE_SCHEMA}",
    "load_conf": CONF_SCHEMA,
    "batch_conf": CONF_SCHEMA,
    "conf_edits": (
        f"edit_id bigint, edited_at timestamp_ntz, edit_type string, {CONF_SCHEMA}, "
        "db_user string, os_user string, host_name string, module_name string"
    ),
    "conf_log": (
        "target_own string, target_obj string, modified_on timestamp_ntz, modified_by string, "
        "modified_through string, modification_type string, modifications string"
    ),
    "run_log": (
        "load_inst timestamp_ntz, load_owner string, load_object string, num_inserted bigint, "
        "num_deleted bigint, is_success string, elapsed_us bigint"
    ),
    "error_log": (
        "created_on timestamp_ntz, created_by string, code bigint, message string, description string, "
        "call_stack string, error_stack string, error_trace string, session_id bigint, session_usr string, "
        "application string, ip_address string, auth_method string"
    ),
    "sys_metrics": (
        "db_id bigint, instance_number bigint, begin_time timestamp_ntz, metric_name string, average double"
    ),
    "yield_nodes": "id bigint, prior_id bigint, yield decimal(3,2)",
    "dict_objects": (
        "owner string, object_name string, object_type string, status string, comments string, db_link string"
    ),
    "dict_columns": (
        "owner string, table_name string, column_name string, column_id int, data_type string, "
        "data_length int, data_precision int, data_scale int, char_used string, hidden_column string"
    ),
}

MOVE_COLUMNS = [declaration.split()[0] for declaration in MOVE_SCHEMA.split(", ")]
CONF_COLUMNS = [declaration.split()[0] for declaration in CONF_SCHEMA.split(", ")]
CONF_KEY = ["target_own", "target_obj"]
BATCH_ORDER = ["load_category", "load_order", *CONF_KEY]
RUN_TARGET = ["load_owner", "load_object"]
RUN_KEY = ["load_inst", *RUN_TARGET]
SNAPSHOT_KEY = ["db_id", "instance_number", "begin_time"]
RELATION_KEY = ["owner", "table_name"]


def table_path(data_dir: str, name: str) -> str:
    """Return the table path, ``<data_dir>/<name>.parquet``, which may be a file or a directory."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table, using its declared schema if available to avoid a schema inference job."""
    reader = spark.read.schema(SCHEMAS[name]) if name in SCHEMAS else spark.read
    return reader.parquet(table_path(data_dir, name))


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read multiple tables in the given order."""
    return [read_table(spark, data_dir, name) for name in names]


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a small DataFrame of control rows, using Arrow so the plan does not need Python workers."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
