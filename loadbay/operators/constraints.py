"""Constraint checks for the loader's control tables, which other tools may also write to."""

import operator
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadbay.operators.conf_checks import MAX_NAME_BYTES, build_conf_rules
from loadbay.operators.conf_history import CHANGE_ORDER
from loadbay.operators.validation import Rules, count_violations, max_bytes, not_null
from loadbay.sources.tables import CONF_KEY, RUN_KEY

_CHANGE_KEY = [*CONF_KEY, *CHANGE_ORDER, "modification_type"]

UNIQUE_KEYS = {
    "load_conf": {"key": CONF_KEY, "order": ["load_method", "load_order"]},
    "run_log": {"key": RUN_KEY},
    "conf_log": {"key": _CHANGE_KEY},
    "error_log": {},
}


# Maximum byte length of each string column in the log tables, and the maximum logged row count.
MAX_BYTES = {
    "run_log": {"load_owner": MAX_NAME_BYTES, "load_object": MAX_NAME_BYTES},
    "conf_log": {
        "target_own": MAX_NAME_BYTES,
        "target_obj": MAX_NAME_BYTES,
        "modified_by": 100,
        "modified_through": 100,
        "modifications": 4000,
    },
    "error_log": {
        "created_by": 100,
        "message": 500,
        "description": 2000,
        "call_stack": 4000,
        "error_stack": 4000,
        "session_usr": 100,
        "application": 100,
        "ip_address": 100,
        "auth_method": 100,
    },
}
MAX_COUNT = 9_999_999_999


def _within_byte_limits(table_name: str) -> Column:
    return reduce(
        operator.and_,
        (max_bytes(limit, name) for name, limit in MAX_BYTES[table_name].items()),
    )


def build_row_rules() -> dict[str, Rules]:
    """Build the row-level validation rules for the configuration table and each log table."""
    return {
        "load_conf": build_conf_rules(),
        "run_log": {
            "required": not_null(*RUN_KEY, "num_inserted", "num_deleted", "is_success"),
            "outcome": F.col("is_success").isin("Y", "N"),
            "length": _within_byte_limits("run_log"),
            "counts": F.col("num_inserted").between(0, MAX_COUNT)
            & F.col("num_deleted").between(0, MAX_COUNT),
        },
        "conf_log": {
            "required": not_null(*_CHANGE_KEY),
            "length": _within_byte_limits("conf_log"),
            "type": F.col("modification_type").isin("INSERT", "UPDATE", "DELETE"),
        },
        "error_log": {
            "required": not_null("created_on", "created_by", "code"),
            "length": _within_byte_limits("error_log"),
        },
    }


def check_constraints(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count the rows that violate each constraint, per table. Table names must be keys of ``UNIQUE_KEYS``."""
    rules = build_row_rules()
    reports = (
        count_violations(df, rules[name], UNIQUE_KEYS[name]).select(
            F.lit(name).alias("table_name"), "*"
        )
        for name, df in tables.items()
    )
    return reduce(DataFrame.unionByName, reports)
