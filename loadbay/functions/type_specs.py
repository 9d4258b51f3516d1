"""Build full column types such as ``NUMBER(10,2)`` from data dictionary metadata, and map them to Spark SQL."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_UROWID_LENGTH = 4000

# Data dictionary types that have a different name in Spark SQL.
_SPARK_TYPE_MAPPINGS = {
    r"NUMBER(\(.+\))": r"decimal\1",
    r"NUMBER": "decimal(38,10)",
    r"VARCHAR2\((\d+)(?: BYTE)?\)": r"varchar(\1 byte)",
    r"CHAR\((\d+) BYTE\)": r"varchar(\1 byte)",
    r"(?:N?VARCHAR2|N?CHAR)\((\d+)(?: CHAR)?\)": r"varchar(\1)",
    r"N?CLOB": "string",
    r"RAW\(\d+\)|BLOB": "binary",
    r"FLOAT\(\d+\)|BINARY_DOUBLE": "double",
    r"BINARY_FLOAT": "float",
    r"TIMESTAMP\(\d*\)": "timestamp_ntz",
    r"TIMESTAMP\(\d*\) WITH TIME ZONE": "timestamp",
}


def spark_type(full_type_text: str) -> str:
    """Map a full data dictionary type to Spark SQL. Unrecognized types are returned unchanged."""
    for pattern, template in _SPARK_TYPE_MAPPINGS.items():
        if match := re.fullmatch(pattern, full_type_text):
            return match.expand(template)
    return full_type_text


def _concat_parts(*parts: str | Column) -> Column:
    """Concatenate strings and numbers, skipping nulls."""
    return F.concat_ws("", *(F.lit(part).cast("string") for part in parts))


def format_data_type() -> Column:
    """Build the full type from ``data_type``, ``data_length``, ``data_precision``, ``data_scale`` and ``char_used``."""
    base_type = F.regexp_replace("data_type", r"\([0-9]+\)", "")
    length = F.col("data_length")
    precision = F.col("data_precision")
    scale = F.col("data_scale")
    unit = F.when(F.col("char_used") == "C", " CHAR").otherwise(" BYTE")
    precision_suffix = F.when(
        precision.isNotNull(),
        _concat_parts("(", precision, F.concat(F.lit(","), scale), ")"),
    )
    length_suffix = _concat_parts("(", length, ")")
    type_formats = {
        "CHAR": _concat_parts("CHAR(", length, unit, ")"),
        "VARCHAR2": _concat_parts("VARCHAR2", length_suffix),
        "NVARCHAR2": _concat_parts("NVARCHAR2", length_suffix),
        "NCHAR": _concat_parts("NCHAR", length_suffix),
        "RAW": _concat_parts("RAW", length_suffix),
        "NUMBER": _concat_parts("NUMBER", precision_suffix),
        "FLOAT": _concat_parts("FLOAT", F.concat(F.lit("("), precision, F.lit(")"))),
        "TIMESTAMP": _concat_parts("TIMESTAMP(", scale, ")"),
        "TIMESTAMP WITH TIME ZONE": _concat_parts(
            "TIMESTAMP(", scale, ") WITH TIME ZONE"
        ),
        "INTERVAL YEAR TO MONTH": _concat_parts(
            "INTERVAL YEAR(", precision, ") TO MONTH"
        ),
        "INTERVAL DAY TO SECOND": _concat_parts(
            "INTERVAL DAY(", precision, ") TO SECOND(", scale, ")"
        ),
        "UROWID": _concat_parts(
            "UROWID", F.when(~length.eqNullSafe(DEFAULT_UROWID_LENGTH), length_suffix)
        ),
    }
    full_type = F.when(base_type.isNull(), None)
    for type_name, type_format in type_formats.items():
        full_type = full_type.when(base_type == type_name, type_format)
    return full_type.otherwise(base_type)
