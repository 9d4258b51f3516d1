"""Format and parse the change descriptions stored in change logs.

Inserts and deletes are logged as the full comma-separated row. Updates are logged as comma-separated
``COLUMN: old>new`` items, one per changed column. Nulls are written as ``NULL`` and nothing is escaped.
"""

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, TimestampNTZType, TimestampType

NULL_TEXT = "NULL"
MAX_ACTOR_LENGTH = 100


def _field_to_string(row: Column, field: StructField) -> Column:
    text = row[field.name].cast("string")
    is_timestamp = isinstance(field.dataType, TimestampType | TimestampNTZType)
    return F.substring_index(text, ".", 1) if is_timestamp else text


def _format_field(row: Column, field: StructField) -> Column:
    return F.coalesce(_field_to_string(row, field), F.lit(NULL_TEXT))


def _field_changed(old: Column, new: Column, field: StructField) -> Column:
    return ~old[field.name].eqNullSafe(new[field.name])


def format_row(row: Column, fields: Sequence[StructField]) -> Column:
    """Format a struct's values as a comma-separated string."""
    return F.concat_ws(",", *(_format_field(row, field) for field in fields))


def format_update(old: Column, new: Column, fields: Sequence[StructField]) -> Column:
    """Format the fields that differ between two structs as update items; return null if none differ."""
    items = []
    for field in fields:
        item = F.concat(
            F.lit(f"{field.name.upper()}: "),
            _format_field(old, field),
            F.lit(">"),
            _format_field(new, field),
        )
        items.append(F.when(_field_changed(old, new, field), item))
    return F.nullif(F.concat_ws(",", *items), F.lit(""))


def classify_change(old: Column, new: Column) -> Column:
    """Return ``INSERT`` if the old row is null, ``DELETE`` if the new row is null, otherwise ``UPDATE``."""
    return (
        F.when(old.isNull(), "INSERT").when(new.isNull(), "DELETE").otherwise("UPDATE")
    )


def format_change(old: Column, new: Column, fields: Sequence[StructField]) -> Column:
    """Format an insert, update or delete as change log text."""
    is_update = old.isNotNull() & new.isNotNull()
    return F.when(is_update, format_update(old, new, fields)).otherwise(
        format_row(F.coalesce(new, old), fields)
    )


def diff_fields(old: Column, new: Column, fields: Sequence[StructField]) -> Column:
    """Return an array of each field's name, position and old and new string values; unchanged fields are null."""
    diffs = []
    for position, field in enumerate(fields, start=1):
        diff = F.struct(
            F.lit(field.name.upper()).alias("column_name"),
            F.lit(position).alias("column_no"),
            _field_to_string(old, field).alias("old_value"),
            _field_to_string(new, field).alias("new_value"),
        )
        diffs.append(F.when(_field_changed(old, new, field), diff))
    return F.array(*diffs)


def format_actor(first: Column, second: Column) -> Column:
    """Format the actor that made a change as ``user: os_user`` or ``host: module``."""
    parts = (F.coalesce(part, F.lit("")) for part in (first, second))
    return F.substring(F.concat_ws(": ", *parts), 1, MAX_ACTOR_LENGTH)


def parse_logged_value(text: Column) -> Column:
    """Parse a logged value, converting the string ``NULL`` to null."""
    return F.nullif(text, F.lit(NULL_TEXT))


def _build_item_pattern(
    target_columns: Sequence[str], column_names: Sequence[str]
) -> str:
    """Build a regex matching an item up to the comma before the next known column, so values may contain commas."""
    target_pattern, next_pattern = (
        "|".join(re.escape(name.upper()) for name in group)
        for group in (target_columns, column_names)
    )
    return rf"(?s)(?:\A|,)((?:{target_pattern}): .*?)(?=,(?:{next_pattern}): |\z)"


def extract_update_items(text: Column, column_names: Sequence[str]) -> Column:
    """Extract all update items in order, given the table's column names."""
    return F.regexp_extract_all(
        text, F.lit(_build_item_pattern(column_names, column_names)), 1
    )


def extract_update_item(
    text: Column, target_column: str, column_names: Sequence[str]
) -> Column:
    """Extract the update item for one column, or null if it is absent."""
    return F.nullif(
        F.regexp_extract(text, _build_item_pattern([target_column], column_names), 1),
        F.lit(""),
    )


def extract_item_column(item: Column) -> Column:
    """Extract the uppercase column name from an update item."""
    return F.substring_index(item, ":", 1)


def split_item_values(
    item: Column, allowed_values: Mapping[str, Sequence[str]]
) -> Column:
    """Split an update item into an ``[old, new]`` string array; return null if it cannot be split.

    Items are split at the first ``>`` by default. Columns in ``allowed_values`` may have values that
    contain ``>``, so they are split where both sides are allowed values for the column.
    """
    item_column = extract_item_column(item)
    body = F.substr(item, F.length(item_column) + 3)
    parts = F.split(body, ">", 2)
    for column_name, values in allowed_values.items():
        value_pattern = "|".join(map(re.escape, [NULL_TEXT, *values]))
        separator_pattern = rf"(?<=\A(?:{value_pattern}))>(?=(?:{value_pattern})\z)"
        parts = F.when(
            item_column == column_name.upper(), F.split(body, separator_pattern, 2)
        ).otherwise(parts)
    return F.when(F.size(parts) == 2, parts)
