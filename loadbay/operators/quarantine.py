"""Load strategy that quarantines invalid rows instead of failing on them."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadbay.functions.names import column
from loadbay.operators import loads
from loadbay.operators.validation import ReferenceCheck, Rules, with_verdict
from loadbay.sources.scratch import materialize
from loadbay.sources.store import RowCounts, StoredTable

LOADED = "loaded"


def validate_feed(
    feed: DataFrame, rules: Rules, lookups: Mapping[str, ReferenceCheck]
) -> DataFrame:
    """Deduplicate, validate and materialize the feed, adding each row's count (``copies``) and ``verdict``."""
    deduplicated = feed.groupBy(*map(column, feed.columns)).agg(
        F.count("*").alias("copies")
    )
    return materialize(with_verdict(deduplicated, rules, lookups, LOADED))


def load_validated_rows(
    target: StoredTable, quarantine: StoredTable, validated: DataFrame
) -> RowCounts:
    """Append valid rows to the target and invalid rows, with all their columns, to the quarantine table.

    The quarantine write runs first and is idempotent, so a load that fails at either step can be
    retried without losing or duplicating rows.
    """
    is_valid = F.col("verdict") == LOADED
    dedup_keys = validated.drop("copies").columns
    loads.append_new(
        quarantine.ensure(validated.schema), validated.filter(~is_valid), dedup_keys
    )
    return loads.append(target, validated.filter(is_valid))
