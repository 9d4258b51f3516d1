"""Load jobs for the plant's moves. Each runs in a scratch warehouse and reads its result back from storage."""

from collections.abc import Callable, Sequence
from contextlib import suppress
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadbay.errors import InvalidArgumentError, InvalidPurgeRuleError
from loadbay.functions.purge_rules import PurgeRule
from loadbay.functions.times import timestamp_ntz_literal
from loadbay.operators import audit, loads, quarantine
from loadbay.operators.joins import lookup
from loadbay.operators.journal import LOG_OWNER, LOG_TIMES, RunLogger, Run
from loadbay.operators.loader import BatchStopped, Entry, Loader
from loadbay.operators.validation import ReferenceCheck, max_bytes, not_null
from loadbay.plans import NOW
from loadbay.plans.workspace import (
    MOVES,
    copy_logs,
    store_latest_moves,
    create_scratch_journal,
)
from loadbay.sources.layouts import partition_by_period
from loadbay.sources.store import RowCounts, StoredTable
from loadbay.sources.tables import (
    CONF_KEY,
    CONF_SCHEMA,
    MOVE_COLUMNS,
    MOVE_SCHEMA,
    RUN_KEY,
    create_local_df,
    read_table,
)
from loadbay.sources.warehouse import Reader

# Target schema with a subset of the move columns and different data types.
MOVE_DIGEST_SCHEMA = (
    "move_id bigint, revision bigint, moved_at date, lot_id string, qty decimal(12,0), "
    "unit_cost decimal(12,1), move_state string"
)
MOVE_STATES = ("DONE", "OPEN", "HELD", "SCRAP")
NOTE_BYTES = 500
# Partitioning for jobs that purge moves. Full refreshes and appends would not benefit from it.
MOVE_MONTHLY_PARTITIONING = partition_by_period("moved_at", "month")

STEPS = ("WORKS", "STEPS")
STEP_DAYS = ("WORKS", "STEP_DAYS")
STEP_DAY_SCHEMA = "step_id bigint, move_day date, num_moves bigint, qty_sum bigint, good_qty decimal(24,2)"
LAYERS = (
    Entry(None, "PLANT", "V_STEPS", *STEPS, 10, "REF", "MASTER"),
    Entry(None, "PLANT", "V_MOVES", *MOVES, 20, "REF", "SNAPSHOT"),
    Entry(None, "WORKS", "V_STEP_DAYS", *STEP_DAYS, 30, "REF", "TRACE"),
)


def align_to_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select, reorder and cast the source columns to match the move digest schema."""
    return loads.align_to_target(
        read_table(spark, data_dir, "source_rows"), MOVE_DIGEST_SCHEMA
    )


def _init_moves_table(
    spark: SparkSession, data_dir: str, partitioning: str | None
) -> tuple[RunLogger, StoredTable]:
    run_logger = create_scratch_journal(spark)
    moves_df = read_table(spark, data_dir, "target_rows").select(MOVE_COLUMNS)
    return run_logger, run_logger.warehouse.table(*MOVES).save(moves_df, partitioning)


def _load_moves(
    spark: SparkSession,
    data_dir: str,
    load: Callable[[StoredTable, DataFrame], RowCounts],
    partitioning: str | None = None,
) -> DataFrame:
    run_logger, target = _init_moves_table(spark, data_dir, partitioning)
    run_logger.record(
        *MOVES, lambda: load(target, read_table(spark, data_dir, "source_rows"))
    )
    return target.read()


def load_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the moves table with the source rows."""
    return _load_moves(spark, data_dir, loads.refresh)


def load_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append all source rows to the moves table."""
    return _load_moves(spark, data_dir, loads.append)


def load_purge_append(
    spark: SparkSession,
    data_dir: str,
    rule: PurgeRule = PurgeRule("moved_at", "<", "SYSDATE-90"),
) -> DataFrame:
    """Delete stored moves matching the purge rule (default: older than 90 days), then append the source rows."""

    def load(target: StoredTable, source_df: DataFrame) -> RowCounts:
        is_stale = rule.condition(target.version().schema, NOW)
        return loads.purge_append(target, source_df, is_stale, rule.threshold_on)

    return _load_moves(spark, data_dir, load, MOVE_MONTHLY_PARTITIONING)


def load_high_water(
    spark: SparkSession, data_dir: str, reload_from: datetime = datetime(2024, 1, 17)
) -> DataFrame:
    """Delete recent moves (default: last two weeks), then append source rows above the resulting high watermark."""

    def load(target: StoredTable, source_df: DataFrame) -> RowCounts:
        is_recent = F.col("moved_at") >= timestamp_ntz_literal(reload_from)
        return loads.purge_append(
            target,
            loads.filter_above_watermark(source_df, "moved_at"),
            is_recent,
            "moved_at",
        )

    return _load_moves(spark, data_dir, load, MOVE_MONTHLY_PARTITIONING)


def load_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the source rows, keeping only the latest revision of each move and recording its merge action."""
    run_logger = create_scratch_journal(spark)
    target = store_latest_moves(run_logger, data_dir, merge_action=F.lit("kept"))
    source_df = read_table(spark, data_dir, "source_rows")
    run_logger.record(
        *MOVES, lambda: loads.upsert(target, source_df, ["move_id"], "revision")
    )
    return target.read()


def retention_purge(
    spark: SparkSession, data_dir: str, days: float = 44.2
) -> DataFrame:
    """Delete stored moves older than ``days`` days, with the cutoff truncated to midnight."""
    run_logger, target = _init_moves_table(spark, data_dir, MOVE_MONTHLY_PARTITIONING)
    run_logger.cleanup(*MOVES, "moved_at", NOW, days)
    return target.read()


def load_with_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load valid source rows, quarantine invalid ones, and return the validation result for each."""
    rules = {
        "no_time": not_null("moved_at"),
        "bad_state": F.col("move_state").isin(*MOVE_STATES),
        "negative_qty": F.col("qty") >= 0,
        "long_note": max_bytes(NOTE_BYTES, "note"),
    }
    step_id = F.col("step_id")
    step_check = ReferenceCheck(
        read_table(spark, data_dir, "yield_nodes"),
        {"id": step_id},
        when=step_id.isNotNull(),
    )
    checked_df = quarantine.validate_feed(
        read_table(spark, data_dir, "source_rows"), rules, {"unknown_step": step_check}
    )
    run_logger = create_scratch_journal(spark)
    target = run_logger.warehouse.table(*MOVES).create(MOVE_SCHEMA)
    quarantine_table = run_logger.warehouse.table(MOVES[0], "REFUSED_MOVES")
    run_logger.record(
        *MOVES,
        lambda: quarantine.load_validated_rows(target, quarantine_table, checked_df),
    )
    return checked_df.select("move_id", "revision", "copies", "verdict")


def _create_batch_loader(
    spark: SparkSession, data_dir: str
) -> tuple[Loader, list[Entry]]:
    """Create a loader whose database links resolve locally, since the source extract includes the remote views."""
    loader = Loader(
        create_scratch_journal(spark), read_table(spark, data_dir, "batch_conf"), NOW
    )
    entries = loader.entries()
    for db_link in {entry.source_db for entry in entries} - {None}:
        loader.warehouse.define_link(db_link, loader.warehouse.source)
    return loader, entries


def create_plant_loader(spark: SparkSession, data_dir: str) -> Loader:
    """Create a loader for the batch configuration and import all its sources and targets into the warehouse."""
    loader, entries = _create_batch_loader(spark, data_dir)
    for side in ("source", "target"):
        owner_col, name_col = f"{side}_own", f"{side}_obj"
        table_names = [
            (getattr(entry, owner_col), getattr(entry, name_col)) for entry in entries
        ]
        loader.warehouse.import_tables(
            read_table(spark, data_dir, f"{side}_rows"),
            owner_col,
            name_col,
            table_names,
        )
    return loader


def run_until_invalid_rule(
    loader: Loader, category: str | None = None, resume_at: int | None = None
) -> tuple[dict[Entry, Run], Entry | None]:
    """Run a batch and return the completed loads and the entry whose invalid purge rule stopped it, if any.

    The jobs report invalid purge rules as configuration issues. All other failures are raised.
    """
    try:
        return loader.run_batch(category, resume_at), None
    except BatchStopped as exc:
        if not isinstance(exc.__cause__, InvalidPurgeRuleError):
            raise
        return exc.done, exc.entry


def compute_target_totals(loader: Loader, entries: Sequence[Entry]) -> DataFrame:
    """Return the row count and total quantity of each entry's target table."""
    spark = loader.warehouse.spark
    zero_rows = [(entry.target_own, entry.target_obj, 0, 0) for entry in entries]
    dfs = [
        create_local_df(
            spark,
            zero_rows,
            "target_own string, target_obj string, one int, qty bigint",
        )
    ]
    for owner, name, *_ in zero_rows:
        dfs.append(
            loader.warehouse.table(owner, name)
            .read()
            .select(*map(F.lit, (owner, name, 1)), "qty")
        )
    grouped_by_target = reduce(DataFrame.union, dfs).groupBy(CONF_KEY)
    return grouped_by_target.agg(
        F.sum("one").alias("rows_after"), F.sum("qty").alias("qty_after")
    )


def load_batch(
    spark: SparkSession,
    data_dir: str,
    category: str | None = None,
    resume_at: int | None = None,
) -> DataFrame:
    """Run the configured batch and return each entry's status, row counts and resulting target totals."""
    loader = create_plant_loader(spark, data_dir)
    completed_runs, failed_entry = run_until_invalid_rule(loader, category, resume_at)

    def get_outcome(entry: Entry) -> tuple[str, int, int]:
        if entry in completed_runs:
            return (
                "loaded",
                completed_runs[entry].num_inserted,
                completed_runs[entry].num_deleted,
            )
        if entry == failed_entry:
            return "failed", 0, 0
        return "not_run" if entry.is_active == "Y" else "inactive", 0, 0

    entries = loader.entries()
    outcomes = [
        (entry.target_own, entry.target_obj, *get_outcome(entry)) for entry in entries
    ]
    schema = "target_own string, target_obj string, status string, num_inserted bigint, num_deleted bigint"
    return create_local_df(spark, outcomes, schema).join(
        compute_target_totals(loader, entries), CONF_KEY
    )


def _read_logged_steps(run_logger: RunLogger) -> DataFrame:
    return run_logger.own_runs().drop("load_inst", "elapsed_us")


def load_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the configured batch and return the row counts recorded in the run log."""
    loader = create_plant_loader(spark, data_dir)
    run_until_invalid_rule(loader)
    return _read_logged_steps(loader.journal)


def load_category(
    spark: SparkSession, data_dir: str, category: str = "snapshot"
) -> DataFrame:
    """Load one category, purge expired rows from the three logs, and return the new run log rows."""
    loader = create_plant_loader(spark, data_dir)
    copy_logs(loader.journal, data_dir)
    run_until_invalid_rule(loader, category)
    return _read_logged_steps(loader.journal)


def load_one_target(
    spark: SparkSession, data_dir: str, owner: str = "works", name: str = "grind_moves"
) -> DataFrame:
    """Load one target, even if inactive. If it has no valid config entry, log the failure and leave it unchanged."""
    loader, entries = _create_batch_loader(spark, data_dir)
    extracts = {
        side: read_table(spark, data_dir, f"{side}_rows")
        for side in ("source", "target")
    }

    def get_table_rows(side: str, table_owner: str, table_name: str) -> DataFrame:
        matches_table = (F.upper(f"{side}_own") == table_owner.upper()) & (
            F.upper(f"{side}_obj") == table_name.upper()
        )
        return extracts[side].filter(matches_table)

    for source in {(entry.source_own, entry.source_obj) for entry in entries}:
        loader.warehouse.define_view(*source, get_table_rows("source", *source))
    target = loader.warehouse.table(owner, name).save(
        get_table_rows("target", owner, name).select(MOVE_COLUMNS)
    )
    with suppress(InvalidArgumentError):
        loader.load_target(owner, name)
    return target.read()


def _aggregate_by_step_and_day(read: Reader) -> DataFrame:
    """Aggregate moves by step and day before joining yields, so a high-volume step joins only one row per day."""
    daily_moves = read(*MOVES).groupBy(
        "step_id", F.col("moved_at").cast("date").alias("move_day")
    )
    daily_moves = daily_moves.agg(
        F.count("*").alias("num_moves"),
        F.coalesce(F.sum("qty"), F.lit(0)).alias("qty_sum"),
    )
    with_yield_df = lookup(
        daily_moves, read(*STEPS).select("id", "yield"), {"id": F.col("step_id")}
    )
    return with_yield_df.withColumn("good_qty", F.col("qty_sum") * F.col("yield"))


def create_layered_loader(spark: SparkSession, data_dir: str) -> Loader:
    """Create a loader for ``LAYERS`` with a populated moves table and empty steps and daily totals tables."""
    run_logger, _ = _init_moves_table(spark, data_dir, None)
    steps_df = read_table(spark, data_dir, "yield_nodes")
    moves_df = read_table(spark, data_dir, "source_rows")
    run_logger.warehouse.table(*STEPS).create(steps_df.schema)
    run_logger.warehouse.table(*STEP_DAYS).create(STEP_DAY_SCHEMA)
    views = (
        steps_df,
        loads.get_latest_revisions(
            moves_df.select(MOVE_COLUMNS), ["move_id"], "revision"
        ),
        _aggregate_by_step_and_day,
    )
    for entry, view in zip(LAYERS, views, strict=True):
        run_logger.warehouse.define_view(entry.source_own, entry.source_obj, view)
    return Loader(run_logger, create_local_df(spark, LAYERS, CONF_SCHEMA), NOW)


def load_warehouse_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the steps, then the moves, then daily totals from a view over both, all in one batch.

    Returns the stored totals per step and day: move count, total quantity and yield-adjusted quantity.
    """
    loader = create_layered_loader(spark, data_dir)
    loader.run_batch()
    return loader.warehouse.table(*STEP_DAYS).read()


def log_cleanup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply 100-day retention to the three logs and summarize the pre-existing rows deleted and retained in each."""
    run_logger = create_scratch_journal(spark)
    copy_logs(run_logger, data_dir)
    runs = {
        name: run_logger.cleanup(LOG_OWNER, name, time_col, NOW)
        for name, time_col in LOG_TIMES.items()
    }

    def summarize_cleanup(name: str) -> DataFrame:
        retained_df = run_logger.warehouse.table(LOG_OWNER, name).read()
        if name == "run_log":
            retained_df = retained_df.join(run_logger.own_keys(), RUN_KEY, "left_anti")
        return retained_df.agg(
            F.lit(runs[name].load_object).alias("load_object"),
            F.lit(runs[name].num_deleted).cast("long").alias("num_deleted"),
            F.count("*").alias("rows_kept"),
            F.min(LOG_TIMES[name]).alias("oldest_kept"),
        )

    return reduce(DataFrame.unionByName, map(summarize_cleanup, LOG_TIMES))


def load_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each configured target with its source at the row level."""
    conf_df = read_table(spark, data_dir, "batch_conf")

    def read_configured_rows(side: str) -> DataFrame:
        join_keys = {suffix: F.upper(f"{side}_{suffix}") for suffix in ("own", "obj")}
        df = (
            read_table(spark, data_dir, f"{side}_rows")
            .withColumns(join_keys)
            .select(*join_keys, *MOVE_COLUMNS)
        )
        return lookup(
            df,
            conf_df.withColumns(join_keys).select(*join_keys, *CONF_KEY),
            list(join_keys),
            "inner",
        ).drop(*join_keys)

    metrics_df = audit.reconcile(
        read_configured_rows("source"),
        read_configured_rows("target"),
        CONF_KEY,
        ["move_id"],
    )
    report_df = conf_df.select(CONF_KEY).join(metrics_df, CONF_KEY, "left").fillna(0)
    return report_df.withColumnRenamed("keys_missing", "moves_missing")
