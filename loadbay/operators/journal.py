"""Warehouse audit logs for runs, errors and configuration changes."""

import logging
import os
import time
import traceback
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path
from typing import NamedTuple

from pyspark.sql import DataFrame

from loadbay.errors import InvalidArgumentError, LoadbayError, LoadNotLoggedError
from loadbay.functions.times import MICROS_PER_SECOND, utc_now
from loadbay.operators.error_reports import LOAD_ERROR_PREFIX
from loadbay.operators.loads import COMPACT_EVERY, retention_purge
from loadbay.sources.layouts import partition_by_period
from loadbay.sources.store import MicroBatch, RowCounts, StoredTable
from loadbay.sources.tables import RUN_KEY, SCHEMAS, create_local_df
from loadbay.sources.warehouse import Warehouse

LOG_OWNER = "LOADER"
# Timestamp column of each log table, in purge order.
LOG_TIMES = {
    "error_log": "created_on",
    "conf_log": "modified_on",
    "run_log": "load_inst",
}
RETENTION_DAYS = 100
LOG_PERIOD = "week"

logger = logging.getLogger(__name__)


class Run(NamedTuple):
    """One row of the run log."""

    load_inst: datetime
    load_owner: str
    load_object: str
    num_inserted: int
    num_deleted: int
    is_success: str
    elapsed_us: int


def _format_traceback(frames: Iterable[traceback.FrameSummary]) -> str:
    """Format frames as the error reports expect: ``at UNIT line N``, innermost first."""
    locations = [
        (f"{Path(frame.filename).stem}.{frame.name}".replace(" ", "_"), frame.lineno)
        for frame in frames
    ]
    return "\n".join(f"at {unit} line {line}" for unit, line in reversed(locations))


@contextmanager
def _warn_on_failure(message: str) -> Iterator[None]:
    """Log and suppress exceptions so that a best-effort step cannot mask the original result or error."""
    try:
        yield
    except Exception:
        logger.exception(message)


class RunLogger:
    """Records every load attempt. The logs are separate tables, so entries persist even when a load fails."""

    def __init__(self, warehouse: Warehouse, clock: Callable[[], datetime] = utc_now):
        self.warehouse = warehouse
        self.clock = clock
        self.runs: list[Run] = []

    def log(self, name: str) -> StoredTable:
        """Get or create a log table named in ``LOG_TIMES``, partitioned by time to keep purges cheap."""
        return self.warehouse.table(LOG_OWNER, name).ensure(
            SCHEMAS[name], partition_by_period(LOG_TIMES[name], LOG_PERIOD)
        )

    @property
    def run_log(self) -> StoredTable:
        """Log table with one row per attempted load or cleanup."""
        return self.log("run_log")

    @property
    def error_log(self) -> StoredTable:
        """Log table with one row per failure."""
        return self.log("error_log")

    @property
    def conf_log(self) -> StoredTable:
        """Log table with one row per change to the load configuration."""
        return self.log("conf_log")

    def record(
        self,
        owner: str,
        name: str,
        load: Callable[[], RowCounts],
        micro_batch: MicroBatch | None = None,
    ) -> Run:
        """Run a load and log its row counts and duration. Failures are logged with zero counts and re-raised.

        If the load succeeds but cannot be logged, ``LoadNotLoggedError`` is raised; ``runs`` still has its row.
        """
        start_time = time.monotonic()
        try:
            counts = load()
        except Exception as error:
            self.record_failure(owner, name, error, time.monotonic() - start_time)
            raise
        try:
            return self._add_run(
                self.clock(),
                owner,
                name,
                counts,
                "Y",
                time.monotonic() - start_time,
                micro_batch,
            )
        except Exception as error:
            summary = f"{counts.inserted} rows inserted, {counts.deleted} deleted"
            raise LoadNotLoggedError(
                f">>{owner}.{name}<< was loaded ({summary}) but not logged: {error}"
            ) from error

    def record_failure(
        self, owner: str, name: str, error: Exception, elapsed_sec: float = 0
    ) -> None:
        """Write a failed load to the run and error logs with the same timestamp, so reports can join the rows."""
        now = self.clock()
        with _warn_on_failure(f"the failed load of {owner}.{name} was not logged"):
            self._add_run(now, owner, name, RowCounts(), "N", elapsed_sec)
        self.record_error(
            error,
            f"{LOAD_ERROR_PREFIX}{owner.upper()}.{name.upper()} was rolled back",
            now,
        )

    def record_error(
        self, error: Exception, description: str, timestamp: datetime | None = None
    ) -> None:
        """Log an exception with its error code, stack traces and session details."""
        context = self.warehouse.spark.sparkContext
        causes = [error, error.__cause__] if error.__cause__ else [error]
        entry = {
            "created_on": (timestamp or self.clock()).replace(microsecond=0),
            "created_by": os.environ.get("USER") or context.sparkUser(),
            "code": (
                error.code if isinstance(error, LoadbayError) else LoadbayError.code
            ),
            "message": str(error).partition("\n")[0],
            "description": description,
            "call_stack": _format_traceback(traceback.extract_stack()),
            "error_stack": "\n".join(
                f"{type(cause).__name__}: {cause}" for cause in causes
            ),
            "error_trace": _format_traceback(traceback.extract_tb(error.__traceback__)),
            "session_id": os.getpid(),
            "session_usr": context.sparkUser(),
            "application": context.appName,
            "ip_address": context.getConf().get("spark.driver.host", None),
            "auth_method": None,
        }
        with _warn_on_failure(f"an error was not logged: {description}"):
            self._append("error_log", tuple(entry.values()))

    def cleanup(
        self,
        owner: str,
        name: str,
        time_column: str,
        as_of: datetime,
        days: float = RETENTION_DAYS,
    ) -> Run:
        """Delete a table's expired rows and log the run as ``<TABLE>/CLEANUP``."""
        table = self.warehouse.target(owner, name)
        return self.record(
            owner,
            f"{name}/CLEANUP",
            lambda: retention_purge(table, time_column, days, as_of),
        )

    def trim_logs(self, as_of: datetime, days: float = RETENTION_DAYS) -> None:
        """Purge expired rows from all three logs. A failed purge is logged and does not stop the others."""
        for name, time_column in LOG_TIMES.items():
            self.log(name)
            try:
                self.cleanup(LOG_OWNER, name, time_column, as_of, days)
            except (InvalidArgumentError, LoadNotLoggedError):
                raise
            except Exception:
                logger.exception("%s was not trimmed", name)

    def own_keys(self) -> DataFrame:
        """Return the run log keys of the runs recorded by this instance, with a 1-based ``step_no``."""
        steps = [
            (step_no, *run[: len(RUN_KEY)])
            for step_no, run in enumerate(self.runs, start=1)
        ]
        schema = "step_no int, load_inst timestamp_ntz, load_owner string, load_object string"
        return create_local_df(self.warehouse.spark, steps, schema)

    def own_runs(self) -> DataFrame:
        """Return the stored run log rows for the runs recorded by this instance."""
        return (
            self.own_keys()
            .join(self.run_log.read(), RUN_KEY)
            .select("step_no", *Run._fields)
        )

    def folders_left_behind(self) -> list[str]:
        """List the superseded folders of tables changed through this instance, for the table owner to delete."""
        table_names = {
            (run.load_owner, run.load_object.removesuffix("/CLEANUP"))
            for run in self.runs
            if run.num_deleted
        }
        return [
            folder
            for name in sorted(table_names)
            for folder in self.warehouse.target(*name).unused_folders()
        ]

    def _add_run(
        self,
        timestamp: datetime,
        owner: str,
        name: str,
        counts: RowCounts,
        outcome: str,
        elapsed_sec: float,
        micro_batch: MicroBatch | None = None,
    ) -> Run:
        run = Run(
            timestamp,
            owner.upper(),
            name.upper(),
            *counts,
            outcome,
            round(elapsed_sec * MICROS_PER_SECOND),
        )
        if micro_batch is None:
            self.runs.append(run)
        self._append("run_log", run, micro_batch)
        return run

    def _append(
        self, name: str, row: tuple, micro_batch: MicroBatch | None = None
    ) -> None:
        log = self.log(name)
        base = log.version()
        log.exchange(
            base, (), create_local_df(log.spark, [row], SCHEMAS[name]), micro_batch
        )
        if (base.number + 1) % COMPACT_EVERY == 0:
            with _warn_on_failure(f"{name} was not compacted"):
                log.compact()
