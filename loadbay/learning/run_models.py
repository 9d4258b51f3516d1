"""Models that predict a load's duration and failure probability."""

from dataclasses import dataclass
from typing import Self

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loadbay.functions.times import micros_to_seconds
from loadbay.learning.linear import (
    LinearPredictor,
    build_conf_features,
    with_conf_columns,
)
from loadbay.operators.joins import lookup
from loadbay.operators.run_reports import succeeded
from loadbay.operators.run_sequences import build_target_timeline
from loadbay.operators.timeline import max_aggregate, total
from loadbay.sources.store import StoredTable
from loadbay.sources.tables import RUN_TARGET

# Pseudo-count of average runs used to shrink each target's intercept towards 0.
PRIOR_RUNS = 0.5
# Pseudo-count of successful runs used to shrink each target's failure rate towards 0.
PRIOR_SUCCESSES = 20
# Clamp predictions to between about a microsecond and a few centuries, regardless of the input.
_LOG_SECONDS_RANGE = (-14.0, 23.0)


def filter_measurable_runs(run_log: DataFrame) -> DataFrame:
    """Return successful runs with a positive duration, as the log transform requires."""
    return run_log.filter(succeeded() & (F.col("elapsed_us") > 0))


def with_mean_baseline(runs: DataFrame, history: DataFrame) -> DataFrame:
    """Add ``baseline_sec``: the target's mean duration in ``history``, falling back to the global mean."""
    mean_duration = F.avg(micros_to_seconds(F.col("elapsed_us"))).alias("baseline_sec")
    joined = lookup(runs, history.groupBy(RUN_TARGET).agg(mean_duration), RUN_TARGET)
    return joined.withColumn(
        "baseline_sec", F.coalesce("baseline_sec", history.agg(mean_duration).scalar())
    )


def _build_duration_features() -> dict[str, Column]:
    log_volume = F.log1p(F.col("num_inserted") + F.col("num_deleted"))
    # Hinge features make the fit piecewise linear: fixed overhead for small loads, per-row cost for large ones.
    hinges = {
        f"volume_over_{knot}": F.greatest(log_volume - knot, F.lit(0.0))
        for knot in (4, 6, 8, 10)
    }
    return {
        "volume": log_volume,
        **hinges,
        "inserted": F.log1p("num_inserted"),
        **build_conf_features(),
    }


@dataclass(frozen=True)
class DurationModel:
    """A linear regression of log-duration on volume, time and configuration, with per-target intercepts.

    The intercepts (``levels``) stay in a DataFrame, so the number of targets is not limited by driver memory.
    """

    shared: LinearPredictor
    levels: DataFrame

    @classmethod
    def fit(cls, run_log: DataFrame, conf: DataFrame) -> Self:
        """Fit the model on all successful runs in ``run_log`` that have a positive duration."""
        runs = with_conf_columns(filter_measurable_runs(run_log), conf)
        features = _build_duration_features()
        label = F.log(micros_to_seconds(F.col("elapsed_us")))
        predictor = LinearPredictor.fit(
            LinearRegression(solver="normal", regParam=1e-4), runs, features, label
        )
        target_intercept = F.sum(label - predictor.of(features)) / (
            F.count("*") + PRIOR_RUNS
        )
        return cls(
            predictor, runs.groupBy(RUN_TARGET).agg(target_intercept.alias("level"))
        )

    def predict(self, runs: DataFrame, conf: DataFrame) -> DataFrame:
        """Add ``predicted_sec`` to runs that have a target, a timestamp and row counts."""
        lower, upper = map(F.lit, _LOG_SECONDS_RANGE)
        log_seconds = self.shared.of(_build_duration_features()) + F.coalesce(
            "level", F.lit(0.0)
        )
        df = lookup(with_conf_columns(runs, conf), self.levels, RUN_TARGET)
        return df.select(
            *runs.columns,
            F.exp(F.greatest(lower, F.least(upper, log_seconds))).alias(
                "predicted_sec"
            ),
        )

    def save(self, path: str) -> None:
        """Save the model to a directory."""
        spark = self.levels.sparkSession
        StoredTable(spark, f"{path}/levels").save(self.levels)
        self.shared.save(StoredTable(spark, f"{path}/coefficients"))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load a model written by ``save``."""
        predictor = LinearPredictor.load(StoredTable(spark, f"{path}/coefficients"))
        return cls(predictor, StoredTable(spark, f"{path}/levels").read())


def with_run_history(run_log: DataFrame, conf: DataFrame) -> DataFrame:
    """Return each run with a ``failed`` label, its configuration, and statistics on its target's earlier runs."""
    failed = ~succeeded()
    timeline = build_target_timeline(run_log, "is_success").before(
        runs_before=total(F.lit(1)),
        failures_before=total(failed.cast("int")),
        previous=max_aggregate(F.struct("load_inst", failed.alias("failed"))),
    )
    failure_flags = {
        "failed": failed,
        "previous_failed": F.col("previous.failed").eqNullSafe(True),
    }
    return with_conf_columns(
        timeline.to_frame().withColumns(failure_flags).drop("previous", "is_success"),
        conf,
    )


def _build_failure_features() -> dict[str, Column]:
    failure_rate = F.coalesce(
        F.col("failures_before") / (F.col("runs_before") + PRIOR_SUCCESSES), F.lit(0.0)
    )
    # New and repeated failures are different risks, so zero out the other features if the previous run failed.
    was_healthy = (~F.col("previous_failed")).cast("double")
    new_failure_features = {"failure_rate": failure_rate, **build_conf_features()}
    return {
        "previous_failed": F.col("previous_failed"),
        **{
            name: value.cast("double") * was_healthy
            for name, value in new_failure_features.items()
        },
    }


@dataclass(frozen=True)
class FailureModel:
    """A logistic regression on ``with_run_history`` rows, using only pre-run features to avoid data leakage."""

    score: LinearPredictor

    @classmethod
    def fit(cls, runs: DataFrame) -> Self:
        """Fit the model on all the given runs."""
        estimator = LogisticRegression(regParam=1e-4, tol=1e-4)
        return cls(
            LinearPredictor.fit(
                estimator, runs, _build_failure_features(), F.col("failed")
            )
        )

    def predict(self, runs: DataFrame) -> DataFrame:
        """Add ``risk``, the probability that the run fails."""
        return runs.withColumn(
            "risk", 1 / (1 + F.exp(-self.score.of(_build_failure_features())))
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model to a directory."""
        self.score.save(StoredTable(spark, f"{path}/coefficients"))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load a model written by ``save``."""
        return cls(LinearPredictor.load(StoredTable(spark, f"{path}/coefficients")))
