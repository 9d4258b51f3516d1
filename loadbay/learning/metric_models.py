"""System metric models: linear regression, principal component analysis and k-means clustering.

Spark aggregates the snapshots into moments or centroids. Only those aggregates, whose size depends on
the number of metrics, are collected to the driver.
"""

import itertools
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadbay.functions.names import column
from loadbay.functions.numbers import varies
from loadbay.learning.clustering import FEATURES_COL, fit_best_kmeans
from loadbay.learning.linear import INTERCEPT
from loadbay.learning.spectrum import compute_top_eigenpairs
from loadbay.operators.joins import lookup
from loadbay.operators.metrics import deduplicate_metrics
from loadbay.sources.scratch import materialize
from loadbay.sources.store import StoredTable
from loadbay.sources.tables import SNAPSHOT_KEY, create_local_df

# Predictors are treated as collinear if their correlation matrix has an eigenvalue below this threshold.
COLLINEARITY_TOLERANCE = 1e-12


def _stable_stddev(value: Column) -> Column:
    """Return the sample standard deviation, forcing 0 for a constant to avoid partial aggregation rounding error."""
    return F.when(varies(value), F.stddev_samp(value)).otherwise(0.0)


def _solve_normal_equations(
    covariance: np.ndarray, means: np.ndarray
) -> tuple[list[float], float] | None:
    """Regress the last variable on the others. Return ([intercept, *slopes], R-squared), or None if collinear."""
    stddevs = np.sqrt(np.diag(covariance))
    correlation = covariance / np.outer(stddevs, stddevs)
    predictor_corr = correlation[:-1, :-1]
    response_corr = correlation[:-1, -1]
    if np.linalg.eigvalsh(predictor_corr)[0] < COLLINEARITY_TOLERANCE:
        return None
    standardised_slopes = np.linalg.solve(predictor_corr, response_corr)
    slopes = standardised_slopes * stddevs[-1] / stddevs[:-1]
    return [float(means[-1] - slopes @ means[:-1]), *slopes.tolist()], float(
        standardised_slopes @ response_corr
    )


def fit_least_squares(
    snapshots: DataFrame, response: Column, predictors: Sequence[str]
) -> DataFrame:
    """Fit ordinary least squares on complete rows. Return one row per term, with the row count and R-squared.

    Coefficients and R-squared are null if the fit is not unique or the response is constant.
    """
    variables = [*map(column, predictors), response]
    index_pairs = list(
        itertools.combinations_with_replacement(range(len(variables)), 2)
    )
    moments = snapshots.agg(
        F.count("*"),
        F.array(*map(varies, variables)),
        F.array(*map(F.avg, variables)),
        F.array(*(F.covar_pop(variables[i], variables[j]) for i, j in index_pairs)),
    )
    num_snapshots, has_variance, means, covariances = moments.first()
    covariance = np.zeros((len(variables), len(variables)))
    for (i, j), value in zip(index_pairs, covariances, strict=True):
        covariance[i, j] = covariance[j, i] = value or 0.0
    solution = (
        _solve_normal_equations(covariance, np.array(means))
        if all(has_variance)
        else None
    )
    coefficients, r2 = solution or ([None] * len(variables), None)
    terms = zip([INTERCEPT, *predictors], coefficients, strict=True)
    rows = [(term, coefficient, num_snapshots, r2) for term, coefficient in terms]
    schema = "term string, coefficient double, num_snapshots bigint, r2 double"
    return create_local_df(snapshots.sparkSession, rows, schema)


def compute_principal_components(
    metrics: DataFrame, num_components: int = 3
) -> DataFrame:
    """Return each non-constant metric's loadings on the top components, with their explained variance ratios.

    Metrics are standardised and missing values are imputed as 0. Each component's sign is chosen so that
    its largest-magnitude loading is positive.
    """
    deduplicated = deduplicate_metrics(metrics)
    stats = deduplicated.groupBy("metric_name").agg(
        F.avg("value").alias("centre"),
        _stable_stddev(F.col("value")).alias("deviation"),
        F.count("*").alias("n"),
    )
    scaling = stats.filter(F.col("deviation") > 0).toArrow().sort_by("metric_name")
    names = scaling["metric_name"].to_pylist()
    indexed_scaling = metrics.sparkSession.createDataFrame(
        scaling.append_column("place", [np.arange(len(names))])
    )
    entry = F.struct(
        "place",
        ((F.col("value") - F.col("centre")) / F.col("deviation")).alias("value"),
    )
    snapshots = lookup(deduplicated, indexed_scaling, ["metric_name"], "inner").groupBy(
        SNAPSHOT_KEY
    )
    matrix = materialize(
        snapshots.agg(F.collect_list(entry).alias("entries")).select("entries")
    )

    rows = []
    for rank, (eigenvalue, vector) in enumerate(
        compute_top_eigenpairs(matrix, len(names), num_components), start=1
    ):
        loadings = vector * np.sign(vector[np.abs(vector).round(10).argmax()])
        variance_share = float(eigenvalue / (scaling["n"].to_numpy() - 1).sum())
        rows += [
            (rank, *loading, variance_share)
            for loading in zip(names, loadings.tolist(), strict=True)
        ]
    schema = "component int, metric_name string, loading double, variance_share double"
    return create_local_df(metrics.sparkSession, rows, schema)


def _euclidean_distance(
    point: Sequence[Column], centroid: Sequence[float | Column]
) -> Column:
    return F.sqrt(sum((x - y) * (x - y) for x, y in zip(point, centroid, strict=True)))


@dataclass(frozen=True)
class RegimeModel:
    """A k-means model that clusters standardised system metrics into operating regimes.

    Each metric is scaled by its mean and standard deviation. A snapshot is assigned to the nearest of
    ``seeds``, the final k-means centroids; ``centres`` holds the mean of the snapshots assigned to each.
    """

    names: Sequence[str]
    means: Sequence[float]
    deviations: Sequence[float]
    seeds: Sequence[Sequence[float]] = ()
    centres: Sequence[Sequence[float]] = ()

    @classmethod
    def fit(
        cls,
        snapshots: DataFrame,
        names: Sequence[str],
        num_regimes: int = 4,
        attempts: int = 4,
    ) -> Self:
        """Cluster complete snapshots, keeping the best of ``attempts`` fits. Regimes are ordered from idle to busy."""
        metric_cols = [column(name) for name in names]
        moments = snapshots.agg(
            F.array(*map(F.avg, metric_cols)),
            F.array(*map(_stable_stddev, metric_cols)),
        ).first()
        means, stddevs = ([value or 0.0 for value in values] for values in moments)
        origin = [[0.0] * len(names)]
        if not any(stddevs):
            return cls(names, means, stddevs, origin, origin)

        scaled_cols = cls(names, means, stddevs).standardised()
        features = snapshots.select(
            array_to_vector(F.array(scaled_cols)).alias(FEATURES_COL)
        )
        best_model = fit_best_kmeans(features, num_regimes, attempts, iterations=50)
        seeds = sorted(
            (centroid.tolist() for centroid in best_model.clusterCenters()), key=sum
        )
        regime = cls(names, means, stddevs, seeds).nearest()
        cluster_means = dict(
            snapshots.groupBy(regime).agg(F.array(*map(F.avg, scaled_cols))).collect()
        )
        return cls(
            names,
            means,
            stddevs,
            seeds,
            [cluster_means.get(i, seed) for i, seed in enumerate(seeds)],
        )

    def standardised(self) -> list[Column]:
        """Return a z-score expression for each metric, or 0 for a constant metric."""
        scaling = zip(self.names, self.means, self.deviations, strict=True)
        return [
            (column(name) - mean) / stddev if stddev else F.lit(0.0)
            for name, mean, stddev in scaling
        ]

    def nearest(self) -> Column:
        """Return the index of the regime whose seed is nearest to the snapshot."""
        point = self.standardised()
        dists = (
            F.struct(_euclidean_distance(point, seed), F.lit(i).alias("n"))
            for i, seed in enumerate(self.seeds)
        )
        return F.array_min(F.array(*dists))["n"]

    def assign(self, snapshots: DataFrame) -> DataFrame:
        """Add each snapshot's ``regime`` and its ``distance`` from that regime's centre."""
        centre = F.lit([list(centre) for centre in self.centres])[F.col("regime")]
        distance = _euclidean_distance(
            self.standardised(), [centre[i] for i in range(len(self.names))]
        )
        return snapshots.withColumn("regime", self.nearest()).withColumn(
            "distance", distance
        )

    def save(self, table: StoredTable) -> None:
        """Save the scaling parameters and centroids as a single row."""
        schema = (
            "names array<string>, means array<double>, deviations array<double>, "
            "seeds array<array<double>>, centres array<array<double>>"
        )
        row = (self.names, self.means, self.deviations, self.seeds, self.centres)
        table.save(create_local_df(table.spark, [row], schema))

    @classmethod
    def load(cls, table: StoredTable) -> Self:
        """Load a model written by ``save``."""
        return cls(*table.read().first())
