"""DuckDB reference queries for the metric reports."""

from loadbay.plans.metrics import DERIVED_COLUMNS, DOWNGRADE_METRICS, REPORT_COLUMNS

METRIC_VALUES = """
    SELECT db_id, instance_number, begin_time, metric_name, max(average) AS reading
    FROM sys_metrics WHERE average IS NOT NULL GROUP BY ALL"""

_PIVOT_AGGREGATES = (
    f"max(average) FILTER (metric_name = '{name}') AS {name}"
    for name in (*REPORT_COLUMNS, *DOWNGRADE_METRICS)
)
_OUTPUT_COLUMNS = (
    f"{DERIVED_COLUMNS.get(name, name)} AS {name}" for name in REPORT_COLUMNS
)

METRICS_PIVOT = f"""
    WITH wide AS (
        SELECT db_id, instance_number, begin_time, {", ".join(_PIVOT_AGGREGATES)}
        FROM sys_metrics WHERE begin_time > TIMESTAMP '2023-01-31 15:00' GROUP BY db_id, instance_number, begin_time
    )
    SELECT db_id, instance_number, begin_time, {", ".join(_OUTPUT_COLUMNS)} FROM wide"""

METRIC_RATES_PER_SECOND = f"""
    WITH readings AS ({METRIC_VALUES})
    SELECT db_id, begin_time::DATE AS metric_day, m.metric_name, count(*) AS num_snapshots,
           avg(m.reading * pace.reading) AS avg_per_sec, max(m.reading * pace.reading) AS max_per_sec
    FROM readings m JOIN readings pace USING (db_id, instance_number, begin_time)
    WHERE ends_with(m.metric_name, '_per_txn') AND pace.metric_name = 'usr_txn_per_sec' GROUP BY ALL"""

METRIC_CORRELATIONS = f"""
    WITH readings AS ({METRIC_VALUES})
    SELECT a.metric_name AS metric_a, b.metric_name AS metric_b, count(*) AS num_snapshots,
           if(min(a.reading) < max(a.reading) AND min(b.reading) < max(b.reading),
              corr(a.reading, b.reading), NULL) AS correlation
    FROM readings a JOIN readings b USING (db_id, instance_number, begin_time)
    WHERE a.metric_name < b.metric_name GROUP BY ALL"""

METRIC_SPIKES = f"""
    WITH readings AS ({METRIC_VALUES})
    SELECT db_id, instance_number, metric_name, begin_time, reading AS metric_value,
           count(*) OVER w AS baseline_count, avg(reading) OVER w AS baseline_mean,
           greatest(2 * baseline_mean, baseline_mean + 4 * stddev_samp(reading) OVER w) AS spike_limit
    FROM readings
    WINDOW w AS (PARTITION BY db_id, instance_number, metric_name ORDER BY begin_time
                 RANGE BETWEEN INTERVAL 24 HOUR PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING)
    QUALIFY baseline_count >= 2 AND baseline_mean > 0 AND reading > spike_limit * 1.000001"""

METRIC_HOURLY_FILL = """
    WITH hourly AS (
        SELECT db_id, instance_number, metric_name, date_trunc('hour', begin_time) AS began,
               max(average) AS reading
        FROM sys_metrics WHERE average IS NOT NULL GROUP BY ALL
    ),
    steps AS (
        SELECT *, date_diff('hour', began, lead(began) OVER w) AS width, lead(reading) OVER w AS next_reading
        FROM hourly WINDOW w AS (PARTITION BY db_id, instance_number, metric_name ORDER BY began)
    )
    SELECT db_id, instance_number, metric_name, began + to_hours(n) AS hour_start, width - 1 AS gap_hours,
           if(width <= 7, (reading * (width - n) + next_reading * n) / width, NULL) AS filled_value
    FROM (SELECT *, unnest(range(1, width)) AS n FROM steps)"""

RUN_METRIC_CORRELATION = f"""
    WITH runs AS (
        SELECT load_inst, elapsed_us / avg(elapsed_us) OVER (PARTITION BY load_owner, load_object) AS ratio
        FROM run_log WHERE is_success = 'Y' AND elapsed_us > 0
    ),
    slowdowns AS (SELECT date_trunc('hour', load_inst) AS began, avg(ratio) AS slowdown FROM runs GROUP BY ALL),
    levels AS (
        SELECT metric_name, date_trunc('hour', begin_time) AS began, avg(reading) AS height
        FROM ({METRIC_VALUES}) GROUP BY ALL
    )
    SELECT metric_name, count(began) AS num_hours,
           if(max(height) - min(height) > 1e-9 AND max(slowdown) - min(slowdown) > 1e-9,
              corr(height, slowdown), NULL) AS correlation
    FROM (SELECT DISTINCT metric_name FROM sys_metrics)
    LEFT JOIN (SELECT * FROM levels JOIN slowdowns USING (began)) USING (metric_name) GROUP BY ALL"""
