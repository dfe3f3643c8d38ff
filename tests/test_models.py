"""Test the models on held-out days and on degenerate inputs with too few rows or little variance."""

from __future__ import annotations

from datetime import date

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import expr

from cropledger.analytics import models
from cropledger.plans.inputs import Inputs
from cropledger.plans.outlook import (
    TRAINING_CUTOFF,
    predict_expiry_risk,
    predict_next_day_harvest,
)
from cropledger.plans.production import cluster_farms_by_mix
from cropledger.tables import FORECAST, HARVEST, MOVEMENTS
from tests.builders import make_df, values

LATER_DAY = "20160420"


@pytest.fixture(scope="module")
def inputs(spark, data_dir):
    return Inputs(spark, str(data_dir / "sf0.01"))


@pytest.fixture(scope="module")
def predictions(spark, inputs):
    return predict_next_day_harvest(spark, inputs.root)


@pytest.fixture(scope="module")
def risks(spark, inputs):
    return predict_expiry_risk(spark, inputs.root)


def perturb_future_rows(df, *columns):
    perturbed_columns = {
        name: expr(f"if(stamp >= '{LATER_DAY}', {name} + 77, {name})")
        for name in columns
    }
    return df.withColumns(perturbed_columns).repartition(3)


def test_predictions_beat_previous_day_baseline(predictions):
    samples = np.array(values(predictions, "actual_kg previous_kg predicted_kg"))
    baseline_errors = abs(samples[:, 1] - samples[:, 0])
    model_errors = abs(samples[:, 2] - samples[:, 0])
    assert (
        len(samples) >= 500
        and np.isfinite(samples).all()
        and (samples[:, 2] >= 0).all()
    )
    assert model_errors.mean() < 0.8 * baseline_errors.mean()
    assert np.median(model_errors) < 0.8 * np.median(baseline_errors)


def test_predictions_have_no_target_leakage_and_ignore_row_order(inputs, predictions):
    harvest_df = perturb_future_rows(inputs.read(HARVEST), "harvest_kg")
    forecast_df = perturb_future_rows(inputs.read(FORECAST), "day_1")
    recomputed_df = models.next_day_harvest(harvest_df, forecast_df, TRAINING_CUTOFF)
    date_filter = "target_date <= '2016-04-20'"
    columns = "farm product_code target_date predicted_kg"
    assert values(recomputed_df.filter(date_filter), columns) == values(
        predictions.filter(date_filter), columns
    )


def test_expiry_risk_meets_minimum_auc(risks):
    samples = np.array(values(risks, "had_loss risk"))
    positive_scores = samples[samples[:, 0] == 1, 1]
    negative_scores = samples[samples[:, 0] == 0, 1]
    assert (
        min(len(positive_scores), len(negative_scores)) >= 100
        and 0 <= samples.min()
        and samples.max() <= 1
    )
    assert (positive_scores[:, None] > negative_scores).mean() >= 0.7


def test_expiry_risk_has_no_target_leakage(inputs, risks):
    outcome_columns = ("expired_loss", "premium_stock", "premium_stock_out")
    movements_df = perturb_future_rows(inputs.read(MOVEMENTS), *outcome_columns)
    recomputed_df = models.expiry_risk(movements_df, inputs.catalogues, TRAINING_CUTOFF)
    date_filter = "report_date <= '2016-04-20'"
    columns = "farm product_code report_date risk"
    assert values(recomputed_df.filter(date_filter), columns) == values(
        risks.filter(date_filter), columns
    )


@pytest.mark.parametrize("cutoff", [TRAINING_CUTOFF, date(2000, 1, 1)])
def test_models_handle_edge_case_rows_and_empty_training_set(spark, odd_folder, cutoff):
    predicted_kg = np.array(
        values(predict_next_day_harvest(spark, odd_folder, cutoff), "predicted_kg")
    )
    probabilities = np.array(
        values(predict_expiry_risk(spark, odd_folder, cutoff), "risk")
    )
    assert np.isfinite(predicted_kg).all() and predicted_kg.min() >= 0
    assert 0 <= probabilities.min() and probabilities.max() <= 1


def test_model_fits_with_ten_training_samples(spark):
    def make_series(product: int, first_day: int) -> list[tuple]:
        return [
            ("北京", str(product), f"201604{first_day + n}08", kg)
            for n, kg in enumerate((9, 29))
        ]

    rows = [
        row for product in range(10) for row in make_series(product, 11)
    ] + make_series(10, 18)
    rows[1] = (*rows[1][:3], 30)
    harvest_df = make_df(spark, HARVEST, rows, "farm product_code stamp harvest_kg")
    predictions_df = models.next_day_harvest(
        harvest_df, make_df(spark, FORECAST, []), date(2016, 4, 15)
    )
    assert values(predictions_df, "predicted_kg") == [(pytest.approx(29.1, abs=0.01),)]


def test_farms_are_assigned_to_nearest_centroid(spark, inputs):
    clusters_df = cluster_farms_by_mix(spark, inputs.root)
    samples = np.array(values(clusters_df.drop("farm")))
    shares = samples[:, :4]
    labels = samples[:, 4].astype(int)
    assert set(labels) == {0, 1, 2, 3} and np.allclose(shares.sum(axis=1), 1)
    centroids = np.array([shares[labels == label].mean(axis=0) for label in range(4)])
    assert (
        np.linalg.norm(shares[:, None] - centroids, axis=2).argmin(axis=1) == labels
    ).all()
    assert values(
        models.cluster_farms(clusters_df.drop("cluster_no").repartition(3))
    ) == values(clusters_df)


def test_category_mix_uses_positive_rows_from_latest_upload(spark, catalogues):
    rows = [
        ("a", "1001", "2016041508", 50),
        ("a", "1001", "2016041521", 1),
        ("a", "1001", "2016041521", -9),
        ("a", "1005", "2016041521", 1),
        ("a", "9999", "2016041521", 2),
        ("b", "1001", "2016041508", 50),
        ("b", "1001", "2016041521", 0),
    ]
    harvest_df = make_df(spark, HARVEST, rows, "farm product_code stamp harvest_kg")
    assert values(models.compute_category_mix(harvest_df, catalogues)) == [
        ("a", 0.25, 0.25, 0, 0.5)
    ]


@pytest.mark.parametrize(
    "roots", [[], [0.5] * 3, [0.0, 1.0, 1.0], [0.0] * 50 + [1e-9, 0.5, 1.0]]
)
def test_each_distinct_mix_gets_own_cluster_when_at_most_k(spark, roots):
    shares = dict.fromkeys(models.SHARE_COLUMNS, pa.array(roots, pa.float64()))
    farm_names = pa.array([f"farm{i}" for i in range(len(roots))], pa.string())
    clusters_df = models.cluster_farms(
        spark.createDataFrame(pa.table({"farm": farm_names, **shares}))
    )
    assignments = set(values(clusters_df, "root_share cluster_no"))
    assert (
        len(assignments)
        == len({cluster_no for _, cluster_no in assignments})
        == len(set(roots))
    )
