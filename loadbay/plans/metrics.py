"""Reports on the plant's hourly database metrics."""

from pyspark.sql import DataFrame, SparkSession

from loadbay.operators import metric_pairs, metrics
from loadbay.plans import NOW
from loadbay.sources.tables import SNAPSHOT_KEY, read_table, read_tables

# Metric columns of the pivoted report, in alphabetical order.
REPORT_COLUMNS = """
    active_parallel_sessions active_serial_sessions avg_active_sessions avg_sync_blck_r_latency
    bckgrd_chkpts_per_sec branch_node_splits_per_txn buffer_cache_hit_ratio cell_phys_io_iconn_bytes
    cons_r_chg_per_txn cons_r_gets_per_txn cpu_usg_per_txn cr_blck_created_per_txn cr_undo_recs_per_txn
    curr_logons_count curr_open_curs_count curr_os_load curs_cache_hit_ratio db_blck_chg_per_txn
    db_blck_gets_per_txn db_cpu_time_ratio db_wait_time_ratio dbwr_chkpts_per_sec disk_sort_per_txn
    enqueue_reqs_per_txn enqueue_timeouts_per_txn enqueue_waits_per_txn execs_per_txn
    execs_without_parse_ratio full_idx_scans_per_txn hard_parse_count_per_txn host_cpu_util io_mb_per_sec
    io_reqs_per_sec leaf_node_splits_per_txn library_cache_hit_ratio logical_r_per_txn logons_per_txn
    long_tab_scans_per_txn memory_sorts_ratio netw_traffic_vol_per_sec open_curs_per_txn
    parse_fail_count_per_txn pga_cache_hit_ratio phys_r_drct_per_txn phys_r_per_txn phys_r_tot_bytes_per_sec
    phys_w_drct_per_txn phys_w_per_txn phys_w_tot_bytes_per_sec pq_qc_session_count pq_slave_session_count
    px_ops_downgr_per_sec px_ops_not_downgr_per_sec queries_parallelized_per_sec recursive_calls_per_txn
    redo_alloc_hit_ratio redo_generated_per_txn redo_w_per_txn resp_time_per_txn row_cache_hit_ratio
    rows_per_sort session_count shared_pool_free_pct soft_parse_ratio sql_srvc_resp_time temp_space_used
    tot_idx_scans_per_txn tot_parse_count_per_txn tot_pga_alloc tot_pga_sql_workareas tot_tab_scans_per_txn
    txns_per_logon usr_calls_per_txn usr_commits_pct usr_rbck_pct usr_rbck_undo_recs_per_txn usr_txn_per_sec
""".split()
# Metrics stored in centiseconds and reported in milliseconds.
CENTISECOND_METRICS = ("cpu_usg_per_txn", "resp_time_per_txn", "sql_srvc_resp_time")
# Parallel operation rates by downgrade level, summed into a single report column.
DOWNGRADE_METRICS = tuple(
    f"px_downgraded_{level}_per_sec" for level in ("25", "50", "75", "99", "serial")
)
DERIVED_COLUMNS = {
    **{name: f"10 * {name}" for name in CENTISECOND_METRICS},
    "px_ops_downgr_per_sec": " + ".join(DOWNGRADE_METRICS),
}


def metrics_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the last 365 days of metrics to one row per snapshot and one column per metric."""
    metrics_df = read_table(spark, data_dir, "sys_metrics")
    pivoted_df = metrics.pivot_metrics(
        metrics_df,
        [*REPORT_COLUMNS, *DOWNGRADE_METRICS],
        NOW,
        DERIVED_COLUMNS,
        by=SNAPSHOT_KEY,
    )
    return pivoted_df.select(*SNAPSHOT_KEY, *REPORT_COLUMNS)


def metric_rates_per_second(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert per-transaction metrics to per-second rates, aggregated by database and day."""
    return metrics.rates_per_second(read_table(spark, data_dir, "sys_metrics"))


def metric_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations between metrics."""
    return metric_pairs.metric_correlations(read_table(spark, data_dir, "sys_metrics"))


def metric_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect metric spikes relative to each instance's trailing 24-hour baseline."""
    return metrics.detect_metric_spikes(read_table(spark, data_dir, "sys_metrics"))


def metric_hourly_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the missing hours in each metric series, interpolating gaps of up to six hours."""
    return metrics.fill_hourly_gaps(read_table(spark, data_dir, "sys_metrics"))


def run_metric_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate each metric's hourly average with the average load slowdown in the same hour."""
    return metrics.run_metric_correlation(
        *read_tables(spark, data_dir, "run_log", "sys_metrics")
    )
