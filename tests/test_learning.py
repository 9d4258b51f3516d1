"""Tests validating models against held-out data or NumPy reference implementations."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from loadbay.learning.error_families import ErrorFamilyModel
from loadbay.learning.metric_models import (
    RegimeModel,
    fit_least_squares,
    compute_principal_components,
)
from loadbay.learning.run_models import DurationModel, FailureModel, with_run_history
from loadbay.plans import models
from loadbay.sources.tables import SNAPSHOT_KEY, create_local_df, read_table, table_path
from tests.support import (
    data_dir,
    make_plant_df,
    make_metrics_df,
    rows,
    make_run_record,
    values,
)


@pytest.fixture(scope="module")
def folder():
    return data_dir("sf0.01")


@pytest.fixture(scope="module")
def wide(folder) -> pd.DataFrame:
    metrics_pdf = pd.read_parquet(table_path(folder, "sys_metrics"))
    return metrics_pdf.pivot_table(
        "average", SNAPSHOT_KEY, "metric_name", aggfunc="max"
    )


def test_duration_model_outperforms_per_target_mean_baseline(spark, folder):
    test_pdf = models.learn_run_duration(spark, folder).toPandas()
    runs_pdf = pd.read_parquet(table_path(folder, "run_log")).query(
        "is_success == 'Y' and elapsed_us > 0"
    )
    train_pdf = runs_pdf[runs_pdf.load_inst < models.TRAINING_END]
    means = (
        train_pdf.groupby(["load_owner", "load_object"])
        .elapsed_us.mean()
        .rename("mean_us")
    )
    baseline = test_pdf.join(means, on=["load_owner", "load_object"]).mean_us.fillna(
        train_pdf.elapsed_us.mean()
    )
    assert len(test_pdf) == len(runs_pdf) - len(train_pdf)
    np.testing.assert_allclose(test_pdf.baseline_sec, baseline / 1e6)
    errors = {
        name: np.log(test_pdf[name] / test_pdf.actual_sec).abs().mean()
        for name in ("predicted_sec", "baseline_sec")
    }
    assert errors["predicted_sec"] < 0.5 * errors["baseline_sec"]


@pytest.mark.parametrize("history", [[], [make_run_record(1, 5)]])
def test_duration_model_predicts_with_minimal_history_and_no_label(spark, history):
    conf_df = make_plant_df(spark, "load_conf", [])
    model = DurationModel.fit(make_plant_df(spark, "run_log", history), conf_df)
    planned_df = make_plant_df(
        spark,
        "run_log",
        [make_run_record(0, target="UNSEEN", num_inserted=9_999_999_999)],
    )
    [predicted] = values(
        model.predict(planned_df.drop("elapsed_us"), conf_df), "predicted_sec"
    )
    assert 0 < predicted < float("inf")


def test_failure_model_ranks_failures_higher_and_is_calibrated(spark, folder, tmp_path):
    test_pdf = models.learn_run_failure(spark, folder, str(tmp_path)).toPandas()
    failed_risks = test_pdf.risk[test_pdf.failed].to_numpy()[:, None]
    passed_risks = test_pdf.risk[~test_pdf.failed].to_numpy()
    assert (failed_risks > passed_risks).mean() > 0.8
    assert 0.75 < test_pdf.risk.mean() / test_pdf.failed.mean() < 1.33

    loaded_model = FailureModel.load(spark, str(tmp_path))
    conf_df = make_plant_df(spark, "load_conf", [])
    later_runs = {
        "A": [
            make_run_record(2, ok=False, sec=99, num_inserted=0),
            make_run_record(1, ok=False),
        ],
        "B": [make_run_record(2)],
    }
    records = [
        record | {"load_object": name}
        for name, runs in later_runs.items()
        for record in [make_run_record(3), *runs]
    ]
    risks_df = loaded_model.predict(
        with_run_history(make_plant_df(spark, "run_log", records), conf_df)
    )
    first_risk, second_risk = values(risks_df.where("runs_before = 1"), "risk")
    assert first_risk == second_risk


def test_linear_model_matches_numpy_least_squares(spark, folder, wide):
    samples = (
        wide[[models.RESPONSE_METRIC, *models.RESPONSE_PREDICTORS]].dropna().to_numpy()
    )
    response = samples[:, 0] * 10
    design_matrix = np.c_[np.ones(len(samples)), samples[:, 1:]]
    coefficients, [residual_sum_squares], *_ = np.linalg.lstsq(design_matrix, response)
    fitted_pdf = models.learn_response_drivers(spark, folder).toPandas()
    assert list(fitted_pdf.term) == ["intercept", *models.RESPONSE_PREDICTORS]
    assert set(fitted_pdf.num_snapshots) == {len(samples)}
    np.testing.assert_allclose(fitted_pdf.coefficient, coefficients, rtol=1e-8)
    np.testing.assert_allclose(
        fitted_pdf.r2, 1 - residual_sum_squares / (response.var() * len(response))
    )


@pytest.mark.parametrize(
    ("b", "y", "size"),
    [
        ("a * 3 + 1", "sin(a)", 9),
        ("0.1d", "sin(a)", 9),
        ("a * a", "0.1d", 9),
        ("a * a", "a", 2),
        ("a", "a", 0),
    ],
)
def test_degenerate_fit_returns_null_coefficients(spark, b, y, size):
    snapshots_df = (
        spark.range(size).selectExpr("id / 7 AS a").withColumn("b", F.expr(b))
    )
    assert set(
        rows(fit_least_squares(snapshots_df, F.expr(y), ["a", "b"]).drop("term"))
    ) == {(None, size, None)}


def test_pca_matches_numpy_svd(spark, folder, wide):
    varying_pdf = wide.loc[:, wide.nunique() > 1]
    _, singular_values, vectors = np.linalg.svd(
        ((varying_pdf - varying_pdf.mean()) / varying_pdf.std()).fillna(0),
        full_matrices=False,
    )
    components_pdf = models.learn_metric_components(spark, folder).toPandas()
    assert len(components_pdf) == 3 * varying_pdf.shape[1]
    for component_no, component in components_pdf.groupby("component"):
        vector = vectors[component_no - 1]
        loadings = component.set_index("metric_name").loading[varying_pdf.columns]
        np.testing.assert_allclose(
            loadings, vector * np.sign(vector[np.abs(vector).argmax()]), atol=1e-9
        )
        np.testing.assert_allclose(
            component.variance_share,
            singular_values[component_no - 1] ** 2 / (singular_values**2).sum(),
        )


def test_regime_clusters_are_compact_and_report_centroid_distances(spark, folder, wide):
    features_pdf = wide[list(models.WORKLOAD_METRICS)].dropna()
    scaled_pdf = (features_pdf - features_pdf.mean()) / features_pdf.std()
    regimes_pdf = (
        models.learn_workload_regimes(spark, folder)
        .toPandas()
        .set_index(SNAPSHOT_KEY)
        .sort_index()
    )
    centroids = scaled_pdf.groupby(regimes_pdf.regime.to_numpy()).mean()
    distances = np.linalg.norm(
        scaled_pdf.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    assert list(centroids.index) == [0, 1, 2, 3]
    np.testing.assert_allclose(
        regimes_pdf.distance, distances[np.arange(len(regimes_pdf)), regimes_pdf.regime]
    )
    assert (distances.argmin(axis=1) == regimes_pdf.regime).mean() >= 0.98
    assert (regimes_pdf.distance**2).sum() < 0.25 * (scaled_pdf**2).to_numpy().sum()


def test_regime_model_round_trips_and_handles_constant_metric(spark, table):
    snapshots_df = create_local_df(
        spark, [(0.0, 0.1), (0.0, 0.1), (9.0, 0.1)], "load double, flat double"
    )
    RegimeModel.fit(snapshots_df, ["load", "flat"], attempts=1).save(table)
    assigned_df = RegimeModel.load(table).assign(snapshots_df)
    assert rows(assigned_df, "load", "regime", "distance") == [
        (0, 0, 0),
        (0, 0, 0),
        (9, 1, 0),
    ]


def compute_code_agreement(assigned_df) -> tuple[float, float]:
    """Return the purity and inverse purity of the error families, using error codes as ground truth."""
    errors_pdf = assigned_df.select("family_id", "code").toPandas()
    counts = pd.crosstab(errors_pdf.family_id, errors_pdf.code)
    return counts.max(axis=1).sum() / len(errors_pdf), counts.max(axis=0).sum() / len(
        errors_pdf
    )


def test_error_families_recover_codes_on_held_out_data(spark, folder, tmp_path):
    message_without_code = F.regexp_replace("message", r"(?i)^\s*E[0-9]+:", "")
    errors_df = read_table(spark, folder, "error_log").withColumn(
        "message", message_without_code
    )
    is_training = F.col("created_on") < "2024-01-01"
    ErrorFamilyModel.fit(errors_df.where(is_training).drop("code")).save(
        str(tmp_path / "model")
    )
    assigned_df = ErrorFamilyModel.load(spark, str(tmp_path / "model")).assign(
        errors_df.where(~is_training)
    )
    assert min(compute_code_agreement(assigned_df)) > 0.9


def test_job_assigns_every_error_to_a_family_with_keywords(spark, folder):
    families_df = models.learn_error_families(spark, folder)
    summaries = rows(
        families_df.select("family_size", "family_words", "family_id").distinct()
    )
    assert (
        sum(size for size, *_ in summaries)
        == families_df.count()
        == read_table(spark, folder, "error_log").count()
    )
    assert "key already present" in summaries[-1][1]
    assert min(compute_code_agreement(families_df)) > 0.9


def test_family_count_matches_distinct_cause_count(spark):
    messages = [
        (cause, f"a{cause} b{cause} c{cause} in >>T{table}<<")
        for cause in range(200)
        for table in range(6)
    ]
    messages.append((-1, None))
    errors_df = make_plant_df(
        spark, "error_log", [{"code": code, "message": text} for code, text in messages]
    )
    families = rows(
        ErrorFamilyModel.fit(errors_df)
        .assign(errors_df)
        .select("code", "family_id")
        .distinct()
    )
    assert len(families) == len({family for _, family in families}) == 201


def test_families_match_connected_components_of_similar_messages(spark):
    # Generate messages from a small vocabulary so that dissimilar ones often share a bucket.
    rng = np.random.default_rng(0)
    token_sets = [
        {f"w{token_id}" for token_id in rng.choice(40, rng.integers(3, 9))}
        for _ in range(400)
    ]
    expected = []
    for i, tokens in enumerate(token_sets):
        neighbors = {
            j
            for j in range(i)
            if 2 * len(tokens & token_sets[j]) >= len(tokens | token_sets[j])
        }
        merged_family = {i}.union(
            *(family for family in expected if family & neighbors)
        )
        expected = [
            *(family for family in expected if not family & neighbors),
            merged_family,
        ]
    records = [
        {"code": i, "message": " ".join(sorted(tokens))}
        for i, tokens in enumerate(token_sets)
    ]
    errors_df = make_plant_df(spark, "error_log", records)
    families_df = (
        ErrorFamilyModel.fit(errors_df)
        .assign(errors_df)
        .groupBy("family_id")
        .agg(F.collect_list("code"))
    )
    assert sorted(sorted(codes) for _, codes in families_df.collect()) == sorted(
        map(sorted, expected)
    )


def test_pca_handles_high_dimensional_and_empty_input(spark):
    matrix = np.random.default_rng(1).standard_normal((8, 6_000))
    metrics_df = make_metrics_df(
        spark,
        [(hour, f"m{n:04d}", value) for (hour, n), value in np.ndenumerate(matrix)],
    )
    vectors = np.linalg.svd(
        (matrix - matrix.mean(axis=0)) / matrix.std(axis=0, ddof=1), full_matrices=False
    ).Vh[:3]
    loadings = np.array(
        [row[2] for row in rows(compute_principal_components(metrics_df))]
    ).reshape(3, -1)
    np.testing.assert_allclose(np.abs(loadings @ vectors.T), np.eye(3), atol=1e-8)
    assert rows(compute_principal_components(metrics_df.limit(0))) == []
