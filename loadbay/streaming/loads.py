"""Streaming append, upsert and validation jobs."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from loadbay.operators import loads
from loadbay.operators.conf_edits import ACCEPTED, build_insert_lookups, validate_edits
from loadbay.operators.journal import RunLogger
from loadbay.sources.layouts import partition_by_period
from loadbay.sources.scratch import materialize, scratch_scope
from loadbay.sources.store import MicroBatch, RowCounts, StoredTable
from loadbay.streaming.feeds import StreamConfig


def _with_run_logging(
    run_logger: RunLogger,
    owner: str,
    name: str,
    load_fn: Callable[[StoredTable, DataFrame, MicroBatch], RowCounts],
) -> Callable[[DataFrame, MicroBatch], object]:
    target = run_logger.warehouse.table(owner, name)
    return lambda df, micro_batch: run_logger.record(
        owner, name, lambda: load_fn(target, df, micro_batch), micro_batch
    )


def append_stream(
    stream_df: DataFrame,
    config: StreamConfig,
    run_logger: RunLogger,
    owner: str,
    name: str,
    keys: Sequence[str],
) -> StreamingQuery:
    """Append a stream to a target table, deduplicating by key no matter how late a duplicate arrives.

    Each micro-batch adds one row to the run log.
    """

    def append_batch(
        target: StoredTable, batch_df: DataFrame, micro_batch: MicroBatch
    ) -> RowCounts:
        return loads.append_new(target, batch_df, keys, micro_batch)

    return config.start(
        stream_df, _with_run_logging(run_logger, owner, name, append_batch)
    )


def upsert_stream(
    stream_df: DataFrame,
    config: StreamConfig,
    run_logger: RunLogger,
    owner: str,
    name: str,
    keys: Sequence[str],
    revision_column: str,
) -> StreamingQuery:
    """Upsert a stream into a target table, keeping the highest revision of each key.

    Each micro-batch adds one row to the run log.
    """

    def upsert_batch(
        target: StoredTable, batch_df: DataFrame, micro_batch: MicroBatch
    ) -> RowCounts:
        return loads.upsert(target, batch_df, keys, revision_column, micro_batch)

    return config.start(
        stream_df, _with_run_logging(run_logger, owner, name, upsert_batch)
    )


def route_edits(
    edits_df: DataFrame,
    config: StreamConfig,
    objects_df: DataFrame,
    accepted_table: StoredTable,
    rejected_table: StoredTable,
    period: str = "day",
) -> StreamingQuery:
    """Validate streamed config edits and write each once, with its verdict, to the accepted or rejected table.

    The data dictionary is read once at startup. Deduplication scans only the time partitions of the batch's edits.
    """
    lookups = {
        name: lookup.prepared()
        for name, lookup in build_insert_lookups(objects_df).items()
    }

    def route_batch(batch_df: DataFrame, micro_batch: MicroBatch) -> None:
        is_accepted = F.col("verdict") == ACCEPTED
        with scratch_scope(batch_df.sparkSession):
            validated_df = materialize(validate_edits(batch_df, lookups))
            for table, condition in (
                (accepted_table, is_accepted),
                (rejected_table, ~is_accepted),
            ):
                table.ensure(
                    validated_df.schema, partition_by_period("edited_at", period)
                )
                loads.append_new(
                    table, validated_df.filter(condition), ["edit_id"], micro_batch
                )

    return config.start(edits_df, route_batch)
