"""Apply a change feed of inserts, updates and deletes to the load configuration, with an audit trail.

Edits are order-dependent but can be replayed without a loop. An entry always exists after a valid
insert, even one rejected as a duplicate, and never after a delete. The latest preceding insert or
delete therefore determines whether the entry exists, and the latest applied edit provides the old row.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadbay.functions.change_text import format_actor, format_change
from loadbay.operators import loads
from loadbay.operators.conf_checks import build_conf_lookups, build_conf_rules
from loadbay.operators.joins import lookup
from loadbay.operators.journal import LOG_OWNER, RunLogger
from loadbay.operators.timeline import Timeline, max_aggregate
from loadbay.operators.validation import (
    ReferenceCheck,
    check_unique,
    first_failed_rule,
    not_null,
    with_verdict,
)
from loadbay.sources.scratch import materialize
from loadbay.sources.store import MicroBatch, StoredTable
from loadbay.sources.tables import CONF_COLUMNS, CONF_KEY

ACCEPTED = "accepted"
APPLIED = "applied"

# Both columns are null for existing entries, so they sort before every edit.
_EDIT_ORDER = ["edited_at", "edit_id"]
_LOAD_ORDER_KEY = ["load_method", "load_order"]
_FEED_NAME = "conf_edits"


def _is_edit_type(edit_type: str) -> Column:
    return F.col("edit_type") == edit_type


def _entry_after_edit() -> Column:
    return F.when(~_is_edit_type("DELETE"), F.struct(CONF_COLUMNS))


def build_insert_lookups(objects_df: DataFrame) -> dict[str, ReferenceCheck]:
    """Build the reference checks that validate inserted entries against the object dictionary."""
    return build_conf_lookups(objects_df, when=_is_edit_type("INSERT"))


def validate_edits(
    edits_df: DataFrame, reference_checks: Mapping[str, ReferenceCheck]
) -> DataFrame:
    """Deduplicate edits and validate each one independently, adding a ``verdict`` column.

    The verdict is ``no_key``, ``rule``, the reference check that an insert failed (``link``, ``source``
    or ``target``), or ``accepted``.
    """
    rules = {
        "no_key": not_null(*CONF_KEY),
        "rule": _is_edit_type("DELETE")
        | first_failed_rule(build_conf_rules()).isNull(),
    }
    return with_verdict(edits_df.distinct(), rules, reference_checks, ACCEPTED)


def replay_edits(
    conf_df: DataFrame, edits_df: DataFrame, objects_df: DataFrame
) -> DataFrame:
    """Replay distinct edits in order, returning each with its ``verdict`` and the entry's ``before`` image.

    In addition to the rejections from ``validate_edits``, the verdict can be ``applied``, ``exists`` for
    an insert of an existing entry, or ``absent`` for an update or delete of a missing one.
    """
    validated_df = materialize(
        validate_edits(edits_df, build_insert_lookups(objects_df))
    )
    is_accepted = F.col("verdict") == ACCEPTED
    existing_df = conf_df.select(*CONF_COLUMNS, F.lit("INSERT").alias("edit_type"))
    events_df = validated_df.filter(is_accepted).unionByName(
        existing_df, allowMissingColumns=True
    )

    entry_exists = F.col("switch.edit_type").eqNullSafe("INSERT")
    verdict = (
        F.when(entry_exists != _is_edit_type("INSERT"), APPLIED)
        .when(entry_exists, "exists")
        .otherwise("absent")
    )
    state = F.struct(*_EDIT_ORDER, _entry_after_edit().alias("entry"))
    replayed_df = (
        Timeline.of(events_df, CONF_KEY, _EDIT_ORDER)
        .before(
            switch=max_aggregate(
                F.when(~_is_edit_type("UPDATE"), F.struct(*_EDIT_ORDER, "edit_type"))
            )
        )
        .with_columns(verdict=verdict)
        .before(state=max_aggregate(F.when(F.col("verdict") == APPLIED, state)))
        .to_frame()
        .filter(F.col("edit_id").isNotNull())
        .select(*validated_df.columns, F.col("state.entry").alias("before"))
    )
    return replayed_df.unionByName(
        validated_df.filter(~is_accepted), allowMissingColumns=True
    )


def build_edited_conf(conf_df: DataFrame, replayed_df: DataFrame) -> DataFrame:
    """Return the configuration after the applied edits, with each entry's ``last_edit_id``.

    ``order_clash`` flags entries with the same load method and load order. Uniqueness is checked only
    on the final state, so that two entries can swap load orders one edit at a time.
    """
    last_edit_id = (
        F.col("last_edit_id")
        if "last_edit_id" in conf_df.columns
        else F.lit(None).cast("long")
    )
    existing_df = conf_df.select(
        *CONF_KEY, F.struct(CONF_COLUMNS).alias("entry"), last_edit_id.alias("edit_id")
    )
    applied_df = replayed_df.filter(F.col("verdict") == APPLIED)
    applied_df = applied_df.select(
        *CONF_KEY, _entry_after_edit().alias("entry"), *_EDIT_ORDER
    )
    entries_df = (
        applied_df.unionByName(existing_df, allowMissingColumns=True)
        .groupBy(CONF_KEY)
        .agg(
            F.max_by(F.struct("entry", "edit_id"), F.struct(_EDIT_ORDER)).alias("last")
        )
        .filter(F.col("last.entry").isNotNull())
        .select("last.entry.*", F.col("last.edit_id").alias("last_edit_id"))
    )
    checked_df = lookup(
        entries_df, check_unique(entries_df, _LOAD_ORDER_KEY), _LOAD_ORDER_KEY
    )
    return checked_df.select(
        *entries_df.columns, F.col("problem").isNotNull().alias("order_clash")
    )


def build_audit_trail(replayed_df: DataFrame) -> DataFrame:
    """Return one change log row per applied edit, with its key, timestamp, user, client and changes."""
    fields = [replayed_df.schema[name] for name in CONF_COLUMNS]
    return replayed_df.filter(F.col("verdict") == APPLIED).select(
        "edit_id",
        *CONF_KEY,
        F.col("edited_at").alias("modified_on"),
        format_actor(F.col("db_user"), F.col("os_user")).alias("modified_by"),
        format_actor(F.col("host_name"), F.col("module_name")).alias(
            "modified_through"
        ),
        F.col("edit_type").alias("modification_type"),
        format_change(F.col("before"), _entry_after_edit(), fields).alias(
            "modifications"
        ),
    )


def get_edit_ledger(run_logger: RunLogger) -> StoredTable:
    """Return the table that records every processed edit, applied or rejected, with its verdict."""
    return run_logger.warehouse.table(LOG_OWNER, "conf_edit_ledger")


def apply_edits(
    conf_table: StoredTable,
    edits_df: DataFrame,
    objects_df: DataFrame,
    run_logger: RunLogger,
) -> DataFrame:
    """Apply new edits to the stored configuration and the change log; return them with their verdicts.

    Verdicts are first written to the ledger as one numbered batch. Edits already in the ledger are
    skipped, and any batch left incomplete by an earlier call is committed first. Each edit is therefore
    applied and logged exactly once, even after redelivery or a failure at any step. A run logger has
    a single ledger, so it supports only one configuration table.
    """
    ledger = get_edit_ledger(run_logger)
    batch_id = 0
    if ledger.exists() and (last_batch := ledger.version().feeds.get(_FEED_NAME)):
        _commit_edit_batch(conf_table, ledger, run_logger, last_batch[0])
        edits_df = edits_df.join(ledger.read(), "edit_id", "left_anti")
        batch_id = last_batch[0] + 1
    replayed_df = replay_edits(conf_table.read(), edits_df, objects_df).withColumn(
        "intake", F.lit(batch_id)
    )
    ledger.ensure(replayed_df.schema).append(
        replayed_df, MicroBatch(_FEED_NAME, batch_id)
    )
    return _commit_edit_batch(conf_table, ledger, run_logger, batch_id)


def _commit_edit_batch(
    conf_table: StoredTable, ledger: StoredTable, run_logger: RunLogger, batch_id: int
) -> DataFrame:
    replayed_df = ledger.read().filter(F.col("intake") == batch_id).drop("intake")
    micro_batch = MicroBatch(_FEED_NAME, batch_id)
    loads.refresh(
        conf_table, build_edited_conf(conf_table.read(), replayed_df), micro_batch
    )
    loads.append(run_logger.conf_log, build_audit_trail(replayed_df), micro_batch)
    return replayed_df
