"""Linear predictors that are fitted with MLlib, stored as a small table and evaluated as a column expression."""

import math
from collections.abc import Mapping
from dataclasses import dataclass
from typing import Self

from pyspark.ml import Estimator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadbay.operators.joins import lookup
from loadbay.operators.run_reports import rename_to_run_keys
from loadbay.sources.store import StoredTable
from loadbay.sources.tables import RUN_TARGET, create_local_df

INTERCEPT = "intercept"


@dataclass(frozen=True)
class LinearPredictor:
    """A linear model with an intercept and one coefficient per named feature."""

    coefficients: Mapping[str, float]

    @classmethod
    def fit(
        cls,
        estimator: Estimator,
        train_df: DataFrame,
        features: Mapping[str, Column],
        label: Column,
    ) -> Self:
        """Fit a linear or logistic regression on all rows. Empty input yields a predictor that scores 0."""
        feature_vector = array_to_vector(
            F.array(*(value.cast("double") for value in features.values()))
        )
        if train_df.isEmpty():
            return cls(dict.fromkeys([INTERCEPT, *features], 0.0))
        model = estimator.fit(
            train_df.select(
                feature_vector.alias("features"), label.cast("double").alias("label")
            )
        )
        coefficients = zip(features, model.coefficients.toArray().tolist(), strict=True)
        return cls({INTERCEPT: model.intercept, **dict(coefficients)})

    def of(self, features: Mapping[str, Column]) -> Column:
        """Return a column expression for each row's linear score."""
        terms = (
            value.cast("double") * self.coefficients[name]
            for name, value in features.items()
        )
        return sum(terms, F.lit(self.coefficients[INTERCEPT]))

    def save(self, table: StoredTable) -> None:
        """Write the coefficients to a table, one row per term."""
        table.save(
            create_local_df(
                table.spark,
                self.coefficients.items(),
                "term string, coefficient double",
            )
        )

    @classmethod
    def load(cls, table: StoredTable) -> Self:
        """Load a predictor written by ``save``."""
        return cls(dict(table.read().collect()))


def with_conf_columns(runs_df: DataFrame, conf_df: DataFrame) -> DataFrame:
    """Join runs to their configuration to add the columns required by ``build_conf_features``."""
    return lookup(
        runs_df,
        rename_to_run_keys(conf_df).select(*RUN_TARGET, "source_db", "load_method"),
        RUN_TARGET,
    )


def build_conf_features() -> dict[str, Column]:
    """Build the features that depend only on a run's configuration and timestamp."""
    day_angle = (F.hour("load_inst") + F.minute("load_inst") / 60) * (2 * math.pi / 24)
    return {
        "unconfigured": F.col("load_method").isNull(),
        "refresh": F.col("load_method").eqNullSafe("REF"),
        "remote": F.col("source_db").isNotNull(),
        "weekend": F.weekday("load_inst") >= 5,
        "day_sin": F.sin(day_angle),
        "day_cos": F.cos(day_angle),
    }
