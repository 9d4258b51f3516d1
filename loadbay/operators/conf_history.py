"""Reconstruction of configuration history from the change log."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadbay.functions.change_text import (
    extract_item_column,
    split_item_values,
    parse_logged_value,
    extract_update_item,
    extract_update_items,
)
from loadbay.functions.purge_rules import COMPARISON_OPERATORS
from loadbay.functions.times import timestamp_ntz_literal, micros_to_seconds
from loadbay.operators.joins import lookup
from loadbay.operators.run_reports import (
    rename_to_conf_keys,
    rename_to_run_keys,
    filter_timed_successes,
)
from loadbay.operators.timeline import Timeline, min_aggregate, total
from loadbay.sources.scratch import materialize
from loadbay.sources.tables import CONF_COLUMNS, CONF_KEY, RUN_KEY, RUN_TARGET

CHANGE_ORDER = ["modified_on", "modified_by", "modified_through"]
SCHEDULE_COLUMNS = ["load_order", "load_method", "load_category", "is_active"]

_ALLOWED_VALUES = {"archive_col_oper": list(COMPARISON_OPERATORS)}


def _is_modification_type(modification_type: str) -> Column:
    return F.col("modification_type") == modification_type


def _extract_old_new_values(name: str) -> Column:
    """Extract a column's old and new values as strings, or null if the change log row does not update it."""
    return F.when(
        _is_modification_type("UPDATE"),
        split_item_values(
            extract_update_item(F.col("modifications"), name, CONF_COLUMNS), {}
        ),
    )


def parse_changed_fields(changes_df: DataFrame) -> DataFrame:
    """Explode logged updates into one row per changed field, with its name and its old and new values."""
    items_df = changes_df.filter(_is_modification_type("UPDATE")).select(
        *CONF_KEY,
        *CHANGE_ORDER,
        F.posexplode(extract_update_items(F.col("modifications"), CONF_COLUMNS)).alias(
            "place", "item"
        ),
    )
    return items_df.withColumn(
        "sides", split_item_values(F.col("item"), _ALLOWED_VALUES)
    ).select(
        *CONF_KEY,
        *CHANGE_ORDER,
        (F.col("place") + 1).alias("item_no"),
        extract_item_column(F.col("item")).alias("column_name"),
        parse_logged_value(F.col("sides")[0]).alias("old_value"),
        parse_logged_value(F.col("sides")[1]).alias("new_value"),
    )


def get_conf_as_of(
    conf_df: DataFrame, changes_df: DataFrame, as_of: datetime
) -> DataFrame:
    """Return a point-in-time snapshot of the entries with their load order, method, category and active flag.

    A column's value at ``as_of`` is the old value in the first later change to that column, so a single
    aggregation rolls back any number of changes.
    """
    deleted_row = F.when(_is_modification_type("DELETE"), F.split("modifications", ","))
    old_values = {
        name: F.coalesce(
            _extract_old_new_values(name)[0],
            F.get(deleted_row, CONF_COLUMNS.index(name)),
        )
        for name in SCHEDULE_COLUMNS
    }
    later_changes_df = changes_df.filter(
        F.col("modified_on") > timestamp_ntz_literal(as_of)
    ).withColumns(old_values)
    sort_key = F.struct(*CHANGE_ORDER, "modification_type")
    rollback_df = later_changes_df.groupBy(CONF_KEY).agg(
        F.min(sort_key)["modification_type"].alias("first_change"),
        *(
            F.min_by(name, F.when(F.col(name).isNotNull(), sort_key)).alias(
                f"old_{name}"
            )
            for name in old_values
        ),
    )
    current_df = conf_df.select(
        *CONF_KEY, *SCHEDULE_COLUMNS, F.lit(True).alias("still_exists")
    )

    def get_effective_value(name: str) -> Column:
        old_value = F.col(f"old_{name}")
        typed_value = parse_logged_value(old_value).try_cast(
            conf_df.schema[name].dataType
        )
        return (
            F.when(old_value.isNull(), F.col(name)).otherwise(typed_value).alias(name)
        )

    snapshot_df = current_df.join(rollback_df, CONF_KEY, "full").filter(
        ~F.col("first_change").eqNullSafe("INSERT")
    )
    return snapshot_df.select(
        *CONF_KEY,
        *map(get_effective_value, SCHEDULE_COLUMNS),
        F.col("still_exists").isNotNull().alias("still_exists"),
    )


def join_effective_conf(
    conf_df: DataFrame,
    run_log_df: DataFrame,
    changes_df: DataFrame,
    columns: tuple[str, ...] = ("load_method", "is_active"),
) -> DataFrame:
    """Return every run of a configured target with the values of ``columns`` in effect at run time.

    This as-of join sorts runs and changes into one timeline instead of joining them pairwise.
    """
    old_values = [
        _extract_old_new_values(name)[0].alias(f"old_{name}") for name in columns
    ]
    updates_df = rename_to_run_keys(changes_df).select(
        *RUN_TARGET, *CHANGE_ORDER, *old_values
    )
    updates_df = updates_df.dropna("all", subset=[f"old_{name}" for name in columns])
    runs_df = run_log_df.select(
        *RUN_KEY, "is_success", F.col("load_inst").alias("modified_on")
    )
    # A change has a null is_success, so it sorts before a run with the same timestamp and applies to it.
    order_columns = ["modified_on", "is_success", "modified_by", "modified_through"]
    timeline = Timeline.of(
        runs_df.unionByName(updates_df, allowMissingColumns=True),
        RUN_TARGET,
        order_columns,
    )

    def build_change_struct(name: str) -> Column:
        old_value = F.col(f"old_{name}")
        return F.when(
            old_value.isNotNull(), F.struct(*CHANGE_ORDER, old_value.alias("old"))
        )

    def get_effective_value(name: str) -> Column:
        next_change = F.col(f"next_{name}")
        old_value = parse_logged_value(next_change["old"]).try_cast(
            conf_df.schema[name].dataType
        )
        return (
            F.when(next_change.isNull(), F.col(name)).otherwise(old_value).alias(name)
        )

    runs_df = timeline.after(
        **{f"next_{name}": min_aggregate(build_change_struct(name)) for name in columns}
    ).to_frame()
    current_df = rename_to_run_keys(conf_df).select(*RUN_TARGET, *columns)
    runs_df = lookup(
        runs_df.filter(F.col("load_inst").isNotNull()), current_df, RUN_TARGET, "inner"
    )
    return runs_df.select(*RUN_KEY, "is_success", *map(get_effective_value, columns))


def measure_method_change_impact(
    changes_df: DataFrame, run_log_df: DataFrame, num_runs: int = 5
) -> DataFrame:
    """Compare the mean duration of the ``num_runs`` runs before and after each load method change.

    Runs are numbered per target, and each change is joined only to the run numbers around its position.
    """
    method_changes_df = changes_df.select(
        *CONF_KEY,
        *CHANGE_ORDER,
        _extract_old_new_values("load_method").alias("methods"),
    )
    method_changes_df = method_changes_df.filter(F.col("methods").isNotNull())
    runs_df = rename_to_conf_keys(filter_timed_successes(run_log_df)).withColumnRenamed(
        "load_inst", "modified_on"
    )
    runs_df = lookup(
        runs_df, method_changes_df.select(CONF_KEY).distinct(), CONF_KEY, "left_semi"
    )
    events_df = runs_df.select(*CONF_KEY, "modified_on", "elapsed_us").unionByName(
        method_changes_df, allowMissingColumns=True
    )
    # A method change has a null elapsed_us, so it sorts before a run with the same timestamp.
    order_columns = ["modified_on", "elapsed_us", "modified_by", "modified_through"]
    timeline = Timeline.of(materialize(events_df), CONF_KEY, order_columns)
    is_run = F.col("elapsed_us").isNotNull()
    numbered_df = (
        timeline.before(place=total(is_run.cast("int"))).to_frame().fillna({"place": 0})
    )

    offsets_df = numbered_df.filter(~is_run).drop("elapsed_us")
    offsets_df = offsets_df.withColumn(
        "offset", F.explode(F.sequence(F.lit(-num_runs), F.lit(num_runs - 1)))
    )
    durations_df = numbered_df.filter(is_run).select(*CONF_KEY, "place", "elapsed_us")
    adjacent_runs_df = offsets_df.withColumn("place", F.col("place") + F.col("offset"))
    adjacent_runs_df = adjacent_runs_df.join(durations_df, [*CONF_KEY, "place"], "left")
    seconds_before = F.when(F.col("offset") < 0, micros_to_seconds(F.col("elapsed_us")))
    seconds_after = F.when(F.col("offset") >= 0, micros_to_seconds(F.col("elapsed_us")))
    return adjacent_runs_df.groupBy(
        *CONF_KEY,
        *CHANGE_ORDER,
        parse_logged_value(F.col("methods")[0]).alias("old_method"),
        parse_logged_value(F.col("methods")[1]).alias("new_method"),
    ).agg(
        F.count(seconds_before).alias("runs_before"),
        F.count(seconds_after).alias("runs_after"),
        F.avg(seconds_before).alias("avg_sec_before"),
        F.avg(seconds_after).alias("avg_sec_after"),
        F.try_divide(F.avg(seconds_after), F.avg(seconds_before)).alias("ratio"),
    )
