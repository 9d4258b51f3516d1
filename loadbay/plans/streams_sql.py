"""DuckDB reference queries for the streaming jobs' output after all input has been processed."""

from loadbay.plans.configuration_sql import VALIDATED_EDITS
from loadbay.plans.errors_sql import ERROR_RUN_JOIN_CONDITION
from loadbay.plans.loads_sql import LOAD_UPSERT, MOVE_SELECT_LIST

STREAM_APPEND_LOAD = f"SELECT DISTINCT {MOVE_SELECT_LIST} FROM source_rows"

STREAM_UPSERT_LOAD = f"SELECT * EXCLUDE (merge_action) FROM ({LOAD_UPSERT})"

STREAM_CONF_VALIDATION = (
    f"WITH {VALIDATED_EDITS} SELECT edit_id, edit_type, verdict FROM judged"
)

STREAM_RUN_STATS = """
    WITH runs AS (
        SELECT *, if(is_success = 'Y', elapsed_us / 1e6, NULL) AS sec,
               (epoch_us(TIMESTAMP '2024-01-31 15:00') - epoch_us(load_inst)) / 1e6 AS age
        FROM run_log
    )
    SELECT load_owner, load_object, count(*) AS num_runs, count(*) FILTER (is_success = 'N') AS num_failed,
           min(sec) AS min_sec, avg(sec) AS avg_sec, max(sec) AS max_sec,
           if(count(sec) = 1, 0, stddev_samp(sec)) AS std_sec,
           if(count(sec) > 1 AND regr_intercept(sec, age) > 0, regr_intercept(sec, age), avg(sec)) AS pred_sec
    FROM runs GROUP BY ALL"""

STREAM_RECENT_RUNS = """
    WITH runs AS (
        SELECT *, max(load_inst) FILTER (is_success = 'Y') OVER (PARTITION BY load_owner, load_object) AS newest
        FROM run_log
    ),
    board AS (
        SELECT load_owner, load_object, max(load_inst) AS last_run, newest AS last_success,
               count(*) FILTER (newest IS NULL OR load_inst > newest) AS failures_since,
               list(elapsed_us / 1e6 ORDER BY load_inst DESC) FILTER (is_success = 'Y') AS secs
        FROM runs GROUP BY ALL
    )
    SELECT * EXCLUDE (secs), secs[1] AS elapsed_time_sec_1, secs[2] AS elapsed_time_sec_2,
           secs[3] AS elapsed_time_sec_3, secs[4] AS elapsed_time_sec_4, secs[5] AS elapsed_time_sec_5
    FROM board"""

STREAM_ERROR_WINDOWS = """
    SELECT time_bucket(INTERVAL 15 MINUTE, created_on) - to_minutes(back) AS window_start,
           window_start + INTERVAL 1 HOUR AS window_end, code, count(*) AS num_errors,
           count(*) FILTER (starts_with(description, 'Load of ')) AS num_load_errors, max(created_on) AS last_seen
    FROM (SELECT *, unnest([0, 15, 30, 45]) AS back FROM error_log) GROUP BY window_start, code"""


def _metric_sql(name: str) -> str:
    return f"max(average) FILTER (metric_name = '{name}')"


STREAM_METRICS_WIDE = f"""
    SELECT db_id, instance_number, begin_time,
           count(DISTINCT metric_name) FILTER (average IS NOT NULL) AS num_metrics,
           {_metric_sql("host_cpu_util")} AS host_cpu_util,
           {_metric_sql("io_mb_per_sec")} AS io_mb_per_sec,
           {_metric_sql("usr_txn_per_sec")} AS usr_txn_per_sec,
           {_metric_sql("cpu_usg_per_txn")} * 10 AS cpu_usg_per_txn,
           {_metric_sql("resp_time_per_txn")} * 10 AS resp_time_per_txn,
           {_metric_sql("sql_srvc_resp_time")} * 10 AS sql_srvc_resp_time,
           {_metric_sql("px_downgraded_25_per_sec")} + {_metric_sql("px_downgraded_50_per_sec")}
               + {_metric_sql("px_downgraded_75_per_sec")} + {_metric_sql("px_downgraded_99_per_sec")}
               + {_metric_sql("px_downgraded_serial_per_sec")} AS px_ops_downgr_per_sec
    FROM sys_metrics GROUP BY ALL"""

STREAM_UNEXPLAINED_FAILURES = f"""
    SELECT load_inst, load_owner, load_object, elapsed_us FROM run_log WHERE is_success = 'N'
    EXCEPT
    SELECT load_inst, load_owner, load_object, elapsed_us FROM run_log JOIN error_log ON {ERROR_RUN_JOIN_CONDITION}"""
