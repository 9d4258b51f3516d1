"""Shared streaming utilities: file sources and exactly-once micro-batch writes.

No job uses a watermark, because late rows must never be dropped. State that must be retained
indefinitely is therefore kept in partitioned stored tables instead of the state store. Each
micro-batch reads and rewrites only the affected partitions.
"""

import json
import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from loadbay.sources.files import HadoopFileSystem
from loadbay.sources.scratch import scratch_path, write_parquet
from loadbay.sources.store import MicroBatch, RowCounts, StoredTable

_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"


@dataclass(frozen=True)
class StreamConfig:
    """Checkpoint, trigger and state partitioning settings for a streaming job.

    Without an ``interval`` such as ``"1 minute"``, the job processes all available data and stops.
    Restarting with the same ``checkpoint`` resumes where it left off. For stateful jobs, ``partitions``
    is fixed for the lifetime of the checkpoint. It defaults to the session's shuffle partition count.
    """

    checkpoint: str
    interval: str | None = None
    partitions: int | None = None

    def start(
        self,
        stream_df: DataFrame,
        batch_handler: Callable[[DataFrame, MicroBatch], object],
        output_mode: str = "append",
    ) -> StreamingQuery:
        """Start the query. ``batch_handler`` must pass each ``MicroBatch`` to every table it writes to."""

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            # Batch IDs restart at 0 with each new checkpoint, so qualify them with its unique query ID.
            query_id = json.loads(
                HadoopFileSystem(batch_df.sparkSession).read_text(
                    f"{self.checkpoint}/metadata"
                )
            )["id"]
            batch_df.persist()
            try:
                batch_handler(batch_df, MicroBatch(query_id, batch_id))
                if output_mode != "append":
                    # Force evaluation even if no table needs the batch; otherwise its state is not committed.
                    batch_df.count()
            finally:
                batch_df.unpersist()

        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = stream_df.writeStream.outputMode(output_mode).option(
            "checkpointLocation", self.checkpoint
        )
        # A query copies the session config on start, so the original value can be restored immediately.
        conf = stream_df.sparkSession.conf
        original_partitions = conf.get(_PARTITIONS_SETTING)
        conf.set(_PARTITIONS_SETTING, str(self.partitions or original_partitions))
        try:
            return writer.foreachBatch(process_batch).trigger(**trigger).start()
        finally:
            conf.set(_PARTITIONS_SETTING, original_partitions)


def read_file_stream(
    spark: SparkSession, path: str, schema: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a directory of Parquet files as a stream."""
    options = {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}
    return spark.readStream.schema(schema).options(**options).parquet(path)


def replay_as_stream(
    spark: SparkSession, path: str, schema: str, num_batches: int = 3
) -> DataFrame:
    """Replay an existing table in about ``num_batches`` micro-batches to backfill a streaming job.

    A table with enough files is streamed in place. Otherwise it is first split into scratch files.
    """
    df = spark.read.schema(schema).parquet(path)
    if len(df.inputFiles()) < max(num_batches, 2):
        path = scratch_path(spark)
        write_parquet(
            df, path, maxRecordsPerFile=str(math.ceil(df.count() / num_batches))
        )
        df = spark.read.schema(schema).parquet(path)
    return read_file_stream(
        spark, path, schema, math.ceil(len(df.inputFiles()) / num_batches)
    )


def merge_into_partitions(
    table: StoredTable,
    updates_df: DataFrame,
    merge_fn: Callable[[DataFrame], DataFrame],
    micro_batch: MicroBatch,
) -> RowCounts:
    """Overwrite the affected partitions with ``merge_fn`` applied to the union of their rows and ``updates_df``."""
    base_version = table.version()
    partition_dirs = base_version.folders_for(updates_df)
    combined_df = (
        table.read(base_version, partition_dirs)
        .select(updates_df.columns)
        .unionByName(updates_df)
    )
    return table.exchange(
        base_version, partition_dirs, merge_fn(combined_df), micro_batch
    )
