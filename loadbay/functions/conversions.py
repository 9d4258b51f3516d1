"""Strict type conversions, and checks for whether a conversion would fail or lose precision."""

import math
import re
from collections.abc import Iterator
from contextlib import contextmanager

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    CharType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    FractionalType,
    IntegralType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
    VarcharType,
)

from loadbay.errors import ValueConversionError

# Field metadata keys for the maximum length of a string column.
MAX_BYTES = "max_bytes"
MAX_CHARS = "max_chars"

PLAIN_DECIMAL_PATTERN = r"\A-?[0-9]+(\.[0-9]+)?\z"
_CONVERSION_ERROR_PATTERN = re.compile(
    r"a value does not fit column >>.*?<< \([^\n]*?\)\."
)


def with_length_metadata(schema: StructType | str) -> StructType:
    """Replace ``varchar(n)`` and ``char(n)``, which Parquet cannot store, with strings plus length metadata."""

    def convert_field(field: StructField) -> StructField:
        if isinstance(field.dataType, VarcharType | CharType):
            metadata = {**field.metadata, MAX_CHARS: field.dataType.length}
            return StructField(field.name, StringType(), metadata=metadata)
        return field

    fields = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return StructType([convert_field(field) for field in fields]).toNullable()


def build_field_from_sql_type(name: str, sql_type: str) -> StructField:
    """Build a field from a SQL type such as ``decimal(8,2)`` or ``varchar(100)``, or from ``varchar(100 byte)``."""
    if byte_length_match := re.fullmatch(r"(?i)varchar\((\d+) byte\)", sql_type):
        return StructField(
            name, StringType(), metadata={MAX_BYTES: int(byte_length_match[1])}
        )
    return with_length_metadata(
        StructType([StructField(name, DataType.fromDDL(sql_type))])
    )[0]


def _is_nested(data_type: DataType) -> bool:
    return isinstance(data_type, ArrayType | MapType | StructType)


def _scale(data_type: DataType) -> int | None:
    """Return the scale of a decimal or integral type, or None for any other type."""
    if isinstance(data_type, DecimalType):
        return data_type.scale
    return 0 if isinstance(data_type, IntegralType) else None


def try_convert(
    value: Column, source_type: DataType, target_field: StructField
) -> Column:
    """Cast a value to the target field's type, rounding half away from zero; return null if it does not fit."""
    if isinstance(target_field.dataType, IntegralType) and isinstance(
        source_type, FractionalType | StringType
    ):
        value = value.try_cast("decimal(38,0)")
    # ``try_cast`` would silently replace an invalid array element with null; ``cast`` raises instead.
    converted = (
        value.cast(target_field.dataType)
        if _is_nested(target_field.dataType)
        else value.try_cast(target_field.dataType)
    )
    if isinstance(target_field.dataType, FloatType | DoubleType):
        # Casting an out-of-range number overflows to infinity.
        converted = F.when(
            (F.abs(converted) != math.inf) | value.cast("string").ilike("%inf%"),
            converted,
        )
    for limit_key, length_fn in ((MAX_BYTES, F.octet_length), (MAX_CHARS, F.length)):
        if limit_key in target_field.metadata:
            converted = F.when(
                length_fn(converted) <= target_field.metadata[limit_key], converted
            )
    return converted


def _raise_if_invalid(
    is_invalid: Column, value: Column, target_field: StructField
) -> Column:
    limits = "".join(
        f", {key} {target_field.metadata[key]}"
        for key in (MAX_BYTES, MAX_CHARS)
        if key in target_field.metadata
    )
    message = f"a value does not fit column >>{target_field.name}<< ({target_field.dataType.simpleString()}{limits})."
    return F.when(is_invalid, F.raise_error(message)).otherwise(value)


def convert(value: Column, source_type: DataType, target_field: StructField) -> Column:
    """Convert like ``try_convert``, but fail the job instead of returning null if a value does not fit."""
    if (
        source_type == target_field.dataType
        and not {MAX_BYTES, MAX_CHARS} & target_field.metadata.keys()
    ):
        return value
    converted = try_convert(value, source_type, target_field)
    return _raise_if_invalid(
        value.isNotNull() & converted.isNull(), converted, target_field
    )


def _loses_precision(text: Column, converted: Column, data_type: DataType) -> Column:
    """Return whether parsing a string as a float, date or timestamp loses precision; assume so if undetermined."""
    if isinstance(data_type, TimestampType | TimestampNTZType):
        return text.rlike(r"\.[0-9]{6}0*[1-9]")
    if not isinstance(data_type, FloatType | DoubleType | DateType):
        return F.lit(False)
    comparison_type = (
        "timestamp_ntz" if isinstance(data_type, DateType) else "decimal(38,18)"
    )
    return F.coalesce(
        converted.cast("string").try_cast(comparison_type)
        != text.try_cast(comparison_type),
        F.lit(True),
    )


def classify_conversion(
    value: Column, source_type: DataType, target_field: StructField
) -> Column:
    """Classify the outcome of converting a value as ``null``, ``failed``, ``rounded`` or ``exact``.

    For decimal and integral targets, a string must be in plain decimal notation after trimming spaces.
    """
    converted = try_convert(value, source_type, target_field)
    is_failed = converted.isNull()
    if (
        isinstance(source_type, StringType)
        and (scale := _scale(target_field.dataType)) is not None
    ):
        is_failed |= ~F.trim(value).rlike(PLAIN_DECIMAL_PATTERN)
        is_rounded = value.rlike(rf"\.[0-9]{{{scale}}}0*[1-9]")
    elif isinstance(source_type, StringType):
        is_rounded = _loses_precision(value, converted, target_field.dataType)
    elif isinstance(target_field.dataType, StringType):
        is_rounded = F.lit(False)
    else:
        is_rounded = ~converted.try_cast(source_type).eqNullSafe(value)
    return (
        F.when(value.isNull(), "null")
        .when(is_failed, "failed")
        .when(is_rounded, "rounded")
        .otherwise("exact")
    )


def convert_lossless(
    value: Column, source_type: DataType, target_field: StructField
) -> Column:
    """Convert like ``convert``, but also fail the job if a value would be rounded."""
    is_lossy = classify_conversion(value, source_type, target_field).isin(
        "failed", "rounded"
    )
    return _raise_if_invalid(
        is_lossy, try_convert(value, source_type, target_field), target_field
    )


@contextmanager
def reporting_bad_values() -> Iterator[None]:
    """Re-raise Spark job failures caused by a strict conversion as ``ValueConversionError``."""
    try:
        yield
    except (PySparkException, Py4JJavaError) as error:
        if match := _CONVERSION_ERROR_PATTERN.search(str(error)):
            raise ValueConversionError(match.group()) from error
        raise
