"""Column expressions and row helpers shared by the corpus operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loadbay.functions.names import column

WHITESPACE_PATTERN = r"[\x20\x09-\x0D]"
NON_WHITESPACE_PATTERN = r"[^\x20\x09-\x0D]"

_TIMESTAMP_MICROS_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"


def text_or_empty() -> Column:
    """Return the ``text`` column, treating null as an empty string."""
    return F.coalesce(F.col("text"), F.lit(""))


def text_bytes() -> Column:
    """Return the ``text`` column as UTF-8 bytes, treating null as empty."""
    return text_or_empty().cast("binary")


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once per row even with repeated or nested references to it."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def total(array_col: Column) -> Column:
    """Return the sum of an array column as a double."""
    return F.aggregate(array_col, F.lit(0.0), lambda acc, x: acc + x)


def row_digest(docs: DataFrame) -> Column:
    """Return a SHA-256 of all columns, used to join results back to rows even if ids are null or duplicated.

    Unlike a generated row number, it is deterministic across scans and task retries.
    """
    metadata_cols = [column(name) for name in docs.columns if name.lower() != "text"]
    formats = {
        "timestampFormat": f"{_TIMESTAMP_MICROS_FORMAT}XXX",
        "timestampNTZFormat": _TIMESTAMP_MICROS_FORMAT,
    }
    metadata_json = F.to_json(
        F.struct(F.col("text").isNull().alias("text"), *metadata_cols), formats
    )
    return F.unhex(F.sha2(F.concat(metadata_json, text_or_empty()), 256))


def pack_rows(df: DataFrame, *extra_cols: Column) -> DataFrame:
    """Nest the input columns in a ``row`` struct to avoid name collisions with ``extra_cols``."""
    return df.select(F.struct("*").alias("row"), *extra_cols)


def unpack_rows(df: DataFrame, *extra_cols: str) -> DataFrame:
    """Flatten the struct from ``pack_rows`` and keep ``extra_cols``, which replace input columns of the same name."""
    extra_names = {name.lower() for name in extra_cols}
    input_names = [
        name
        for name in df.schema["row"].dataType.names
        if name.lower() not in extra_names
    ]
    return df.select(
        *(F.col("row")[name].alias(name) for name in input_names), *extra_cols
    )


def deduplicate_rows(docs: DataFrame) -> DataFrame:
    """Return each distinct ``row`` with its ``digest``. Each task deduplicates locally before the shuffle."""
    row_number = F.row_number().over(Window.partitionBy("digest").orderBy("digest"))
    ranked = pack_rows(docs, row_digest(docs).alias("digest")).withColumn(
        "copy_no", row_number
    )
    return ranked.filter(F.col("copy_no") == 1).drop("copy_no")


def keep_first_per_group(
    docs: DataFrame, members: DataFrame, *group_cols: str
) -> DataFrame:
    """Keep the row of ``docs`` with the smallest ``doc_id`` per group of ``members``, breaking ties by ``digest``."""
    sort_key = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "digest")
    digests_to_keep = members.groupBy(*group_cols).agg(
        F.min(sort_key)["digest"].alias("digest")
    )
    return unpack_rows(
        deduplicate_rows(docs).join(digests_to_keep, "digest", "left_semi")
    )
