"""DuckDB reference queries for the run log reports."""

_RUNS_CTE = """
    runs AS (
        SELECT *, elapsed_us / 1e6 AS sec,
               (epoch_us(TIMESTAMP '2024-01-31 15:00') - epoch_us(load_inst)) / 86400e6 AS age
        FROM run_log
    )"""
_TIMED_RUNS_CTE = (
    "timed AS (SELECT * FROM runs WHERE is_success = 'Y' AND sec IS NOT NULL)"
)
_TARGET_WINDOW_SPEC = "PARTITION BY load_owner, load_object ORDER BY load_inst"
_TARGET_JOIN_CONDITION = "load_owner = c.target_own AND load_object = c.target_obj"


def _round_two_places_sql(expr: str) -> str:
    """Build SQL that rounds to two places, casting to DECIMAL first to avoid floating-point error on ties."""
    return f"round(({expr})::DECIMAL(38, 10), 2)::DOUBLE"


_STATS_CTES = f"""{_RUNS_CTE},
    figures AS (
        SELECT load_owner, load_object, is_success, count(*) AS num_entries,
               ceil(avg(num_inserted))::BIGINT AS avg_num_rows_inserted,
               ceil(avg(num_deleted))::BIGINT AS avg_num_rows_deleted,
               {_round_two_places_sql("min(sec)")} AS min_elapsed_time_sec,
               {_round_two_places_sql("avg(sec)")} AS avg_elapsed_time_sec,
               {_round_two_places_sql("max(sec)")} AS max_elapsed_time_sec,
               {_round_two_places_sql("if(count(sec) = 1, 0, stddev_samp(sec))")} AS std_elapsed_time_sec,
               {_round_two_places_sql("avg((num_inserted + num_deleted) / nullif(sec, 0))")} AS avg_rows_per_sec,
               {_round_two_places_sql("if(count(sec) > 1, regr_intercept(sec, age), NULL)")} AS trend,
               max(load_inst) AS last_run
        FROM runs GROUP BY ALL
    ),
    stats AS (
        SELECT *, if(is_success = 'Y', if(trend > 0, trend, avg_elapsed_time_sec), NULL) AS pred_exec_time_sec
        FROM figures
    )"""

RUN_STATS = f"WITH {_STATS_CTES} SELECT * EXCLUDE (trend, last_run) FROM figures"

RUN_FORECAST = f"""
    WITH {_STATS_CTES}
    SELECT * EXCLUDE (trend, last_run, avg_rows_per_sec), avg_rows_per_sec FROM stats"""

RUN_TREND = f"""
    WITH {_RUNS_CTE},
    lines AS (
        SELECT load_owner, load_object, is_success, count(sec) AS num_timed, regr_slope(sec, age) AS slope,
               regr_intercept(sec, age) AS intercept, if(min(sec) = max(sec), 1, corr(sec, age) ^ 2) AS fit
        FROM runs GROUP BY ALL
    )
    SELECT load_owner, load_object, is_success, num_timed,
           {_round_two_places_sql("if(num_timed > 1, slope, NULL)")} AS slope_sec_per_day,
           {_round_two_places_sql("if(num_timed > 1, intercept, NULL)")} AS intercept_sec,
           {_round_two_places_sql("if(num_timed > 1, fit, NULL)")} AS r2
    FROM lines"""

RUN_HISTORY = f"""
    WITH {_STATS_CTES}
    SELECT c.*, last_run AS last_successful_load, avg_elapsed_time_sec, pred_exec_time_sec,
           avg_num_rows_inserted, avg_num_rows_deleted,
           (SELECT max(modified_on) FROM conf_log l
            WHERE l.target_own = c.target_own AND l.target_obj = c.target_obj) AS last_conf_modification
    FROM load_conf c LEFT JOIN stats ON {_TARGET_JOIN_CONDITION} AND is_success = 'Y'"""

RECENT_RUNS = f"""
    WITH {_STATS_CTES},
    latest AS (
        SELECT load_owner, load_object, is_success, list(sec ORDER BY load_inst DESC) AS secs
        FROM runs WHERE is_success = 'Y' GROUP BY ALL
    )
    SELECT c.* EXCLUDE (is_active, archive_col_name, archive_col_oper, archive_col_value),
           last_run AS last_successful_load, min_elapsed_time_sec, max_elapsed_time_sec, avg_elapsed_time_sec,
           pred_exec_time_sec, secs[1] AS elapsed_time_sec_1, secs[2] AS elapsed_time_sec_2,
           secs[3] AS elapsed_time_sec_3, secs[4] AS elapsed_time_sec_4, secs[5] AS elapsed_time_sec_5
    FROM stats JOIN latest USING (load_owner, load_object, is_success) JOIN load_conf c ON {_TARGET_JOIN_CONDITION}"""

BATCH_SCHEDULE_FORECAST = f"""
    WITH {_STATS_CTES},
    steps AS (
        SELECT c.*, pred_exec_time_sec AS pred_sec, coalesce(pred_sec, 0)::DECIMAL(38, 2) AS takes
        FROM load_conf c LEFT JOIN stats ON {_TARGET_JOIN_CONDITION} AND is_success = 'Y' WHERE is_active = 'Y'
    )
    SELECT target_own, target_obj, row_number() OVER w AS step_no, load_category, pred_sec,
           (sum(takes) OVER w - takes)::DOUBLE AS start_offset_sec, (sum(takes) OVER w)::DOUBLE AS end_offset_sec
    FROM steps WINDOW w AS (ORDER BY load_category, load_order, target_own, target_obj)"""

OVERDUE_LOADS = f"""
    WITH successes AS (
        SELECT *, epoch(load_inst - lag(load_inst) OVER ({_TARGET_WINDOW_SPEC})) AS pause FROM run_log WHERE is_success = 'Y'
    ), entries AS (
        SELECT target_own, target_obj, max(load_inst) AS last_successful_load, avg(pause) AS own,
               avg(avg(pause)) OVER (PARTITION BY load_category) AS shared
        FROM load_conf c LEFT JOIN successes ON {_TARGET_JOIN_CONDITION} WHERE is_active = 'Y'
        GROUP BY target_own, target_obj, load_category
    )
    SELECT target_own, target_obj, last_successful_load, coalesce(own, shared) AS usual_interval_sec,
           epoch(TIMESTAMP '2024-01-31 15:00' - last_successful_load) AS idle_sec,
           CASE WHEN idle_sec IS NULL THEN 'never_loaded' WHEN own IS NOT NULL THEN 'own_interval'
                WHEN shared IS NOT NULL THEN 'category_interval' ELSE 'no_interval' END AS reason
    FROM entries WHERE coalesce(idle_sec > 3 * usual_interval_sec, true)"""

RUN_VOLUME_ROLLUP = f"""
    WITH runs AS (
        SELECT r.*, coalesce(c.load_category, 'UNCONFIGURED') AS load_category, load_inst::DATE AS run_day
        FROM run_log r LEFT JOIN load_conf c ON {_TARGET_JOIN_CONDITION}
    )
    SELECT CASE grouping(load_category, load_owner, run_day)
               WHEN 0 THEN 'day' WHEN 1 THEN 'owner' WHEN 3 THEN 'category' ELSE 'all' END AS grain,
           load_category, load_owner, run_day, count(*) AS num_runs,
           count(*) FILTER (is_success = 'N') AS num_failed,
           count(DISTINCT (load_owner, load_object)) AS num_targets, sum(num_inserted)::BIGINT AS rows_inserted,
           sum(num_deleted)::BIGINT AS rows_deleted, coalesce(sum(elapsed_us), 0) / 1e6 AS total_sec
    FROM runs GROUP BY ROLLUP (load_category, load_owner, run_day) HAVING count(*) > 0"""

FORECAST_BACKTEST = f"""
    WITH {_RUNS_CTE}, {_TIMED_RUNS_CTE},
    forecasts AS (
        SELECT *, count(*) OVER w AS history, avg(sec) OVER w AS mean, last(sec) OVER w AS latest,
               regr_intercept(sec, age) OVER w + regr_slope(sec, age) OVER w * age AS line
        FROM timed WINDOW w AS ({_TARGET_WINDOW_SPEC} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
    )
    SELECT load_owner, load_object, count(*) AS num_scored,
           avg(abs(if(line > 0, line, mean) - sec)) AS mae_trend,
           avg(abs(mean - sec)) AS mae_mean, avg(abs(latest - sec)) AS mae_last
    FROM forecasts WHERE history >= 5 GROUP BY ALL"""

FAILURE_STREAKS = f"""
    WITH runs AS (
        SELECT *, count(*) FILTER (is_success = 'Y') OVER w AS successes, lead(load_inst) OVER w AS next_run
        FROM run_log WINDOW w AS ({_TARGET_WINDOW_SPEC})
    )
    SELECT load_owner, load_object, min(load_inst) AS first_failed, max(load_inst) AS last_failed,
           count(*) AS num_failures, last(next_run ORDER BY load_inst) AS recovered_at,
           (epoch_us(recovered_at) - epoch_us(first_failed)) / 1e6 AS outage_sec
    FROM runs WHERE is_success = 'N' GROUP BY load_owner, load_object, successes"""

RUN_DURATION_OUTLIERS = f"""
    WITH {_RUNS_CTE}, {_TIMED_RUNS_CTE},
    judged AS (
        SELECT *, count(*) OVER w AS history, quantile_disc(elapsed_us, 0.5) OVER w AS median_us
        FROM timed WINDOW w AS ({_TARGET_WINDOW_SPEC} ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING)
    )
    SELECT load_inst, load_owner, load_object, sec AS elapsed_sec, median_us / 1e6 AS median_sec,
           elapsed_us / median_us AS slowdown
    FROM judged WHERE history = 5 AND median_us > 0 AND elapsed_us > 3 * median_us"""

RUN_CONCURRENCY = """
    WITH spans AS (
        SELECT load_inst - to_microseconds(elapsed_us) AS began, load_inst AS ended
        FROM run_log WHERE elapsed_us > 0
    ),
    days AS (
        SELECT *, unnest(range(began::DATE::TIMESTAMP, ended, INTERVAL 1 DAY)) AS midnight FROM spans
    ),
    parts AS (
        SELECT midnight::DATE AS run_day, greatest(began, midnight) AS opens,
               least(ended, midnight + INTERVAL 1 DAY) AS closes
        FROM days
    ),
    edges AS (
        SELECT run_day, opens AS moment, 1 AS step, epoch_us(closes) - epoch_us(opens) AS busy FROM parts
        UNION ALL SELECT run_day, closes, -1, 0 FROM parts
    ),
    levels AS (SELECT *, sum(step) OVER (PARTITION BY run_day ORDER BY moment) AS running FROM edges)
    SELECT run_day, count(*) FILTER (step = 1) AS num_runs, max(running)::BIGINT AS peak_runs,
           first(moment ORDER BY running DESC, moment) AS peak_at, sum(busy) / 1e6 AS busy_sec
    FROM levels GROUP BY run_day"""

REFRESH_COUNT_AUDIT = f"""
    SELECT load_inst, load_owner, load_object, lag(load_inst) OVER w AS previous_inst,
           lag(num_inserted) OVER w AS previous_inserted, num_deleted,
           num_deleted - previous_inserted AS unexplained_rows
    FROM run_log JOIN load_conf c ON {_TARGET_JOIN_CONDITION}
    WHERE load_method = 'REF' AND is_success = 'Y' AND NOT EXISTS (
        SELECT 1 FROM conf_log l
        WHERE l.target_own = load_owner AND l.target_obj = load_object
          AND contains(modifications, 'LOAD_METHOD: ') AND modified_on >= load_inst
    )
    WINDOW w AS ({_TARGET_WINDOW_SPEC}) QUALIFY unexplained_rows <> 0"""
