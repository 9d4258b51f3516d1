"""Model training jobs for the plant's logs and metrics."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loadbay.functions.times import timestamp_ntz_literal, micros_to_seconds
from loadbay.learning import error_families, metric_models, run_models
from loadbay.operators.metrics import get_complete_snapshots
from loadbay.plans.workspace import create_scratch_table
from loadbay.sources.scratch import materialize, scratch_path
from loadbay.sources.tables import RUN_KEY, SNAPSHOT_KEY, read_table, read_tables

# Train/test cutoff for the run models: train on earlier runs and evaluate on the rest.
TRAINING_END = datetime(2024, 1, 1)
RESPONSE_METRIC = "resp_time_per_txn"
RESPONSE_PREDICTORS = (
    "cpu_usg_per_txn",
    "avg_sync_blck_r_latency",
    "enqueue_waits_per_txn",
    "host_cpu_util",
    "usr_txn_per_sec",
)
WORKLOAD_METRICS = (
    "host_cpu_util",
    "usr_txn_per_sec",
    "io_mb_per_sec",
    "avg_active_sessions",
    "avg_sync_blck_r_latency",
    "enqueue_waits_per_txn",
)


def _in_training_period() -> Column:
    return F.col("load_inst") < timestamp_ntz_literal(TRAINING_END)


def learn_run_duration(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Fit and save a duration model, then return test-set predictions with a per-target mean baseline."""
    run_log_df, conf_df = read_tables(spark, data_dir, "run_log", "load_conf")
    runs_df = run_models.filter_measurable_runs(run_log_df)
    model_path = model_path or scratch_path(spark)
    run_models.DurationModel.fit(runs_df.filter(_in_training_period()), conf_df).save(
        model_path
    )
    predictions_df = run_models.DurationModel.load(spark, model_path).predict(
        runs_df.filter(~_in_training_period()), conf_df
    )
    actual_sec = micros_to_seconds(F.col("elapsed_us")).alias("actual_sec")
    evaluation_df = run_models.with_mean_baseline(
        predictions_df, runs_df.filter(_in_training_period())
    )
    return evaluation_df.select(*RUN_KEY, actual_sec, "baseline_sec", "predicted_sec")


def learn_run_failure(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Fit and save a failure model, then return the predicted failure risk for each test-set run."""
    runs_df = materialize(
        run_models.with_run_history(
            *read_tables(spark, data_dir, "run_log", "load_conf")
        )
    )
    model = run_models.FailureModel.fit(runs_df.filter(_in_training_period()))
    model.save(spark, model_path or scratch_path(spark))
    return model.predict(runs_df.filter(~_in_training_period())).select(
        *RUN_KEY, "failed", "risk"
    )


def learn_response_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear regression of response time in milliseconds on CPU, I/O and lock metrics."""
    metrics_df = read_table(spark, data_dir, "sys_metrics")
    snapshots_df = get_complete_snapshots(
        metrics_df, [RESPONSE_METRIC, *RESPONSE_PREDICTORS]
    )
    return metric_models.fit_least_squares(
        snapshots_df, F.col(RESPONSE_METRIC) * 10, RESPONSE_PREDICTORS
    )


def learn_metric_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the top three principal components of the system metrics and their loadings."""
    return metric_models.compute_principal_components(
        read_table(spark, data_dir, "sys_metrics")
    )


def learn_workload_regimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save four workload clusters, then return each snapshot's cluster assignment."""
    snapshots_df = materialize(
        get_complete_snapshots(
            read_table(spark, data_dir, "sys_metrics"), WORKLOAD_METRICS
        )
    )
    model = metric_models.RegimeModel.fit(snapshots_df, WORKLOAD_METRICS)
    model.save(create_scratch_table(spark))
    return model.assign(snapshots_df).select(*SNAPSHOT_KEY, "regime", "distance")


def learn_error_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster errors into families by text and return each error with its family's ID, size and top terms."""
    errors_df = read_table(spark, data_dir, "error_log")
    clustered_df = error_families.ErrorFamilyModel.fit(errors_df).assign(errors_df)
    output_columns = [
        "created_on",
        "created_by",
        "session_id",
        "code",
        "message",
        "family_id",
    ]
    return error_families.describe_families(clustered_df.select(output_columns))
