"""Evaluate models on held-out outcomes and check for data leakage."""

from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F
from pytest import approx

from tallyframe.jobs import models
from tallyframe.models import sql
from tallyframe.models.classification import compute_roc_auc
from tallyframe.sources.store import Store
from tests.helpers import (
    assert_matches_sql,
    index_by_key,
    make_df,
    read_rows,
    values,
    write_table,
)
from tests.rows import cost_line
from tests.statistics import roc_auc

FEATURE_SQL_BY_MODEL = {
    models.attrition_risk_model: sql.STAFF_AT_CUT_OFF,
    models.repeat_purchase_model: sql.BUYERS_AT_CUT_OFF,
    models.product_demand_forecast: sql.BASELINE_AND_ACTUAL_DEMAND,
    models.customer_segments: sql.BUYER_MEASURES,
    models.project_overrun_warning: sql.NEW_PROJECTS,
}

PREDICTION_RANGES = {
    "risk": (0, 1),
    "probability": (0, 1),
    "forecast_units": (0, 1e9),
    "segment": (1, 4),
}


@pytest.mark.parametrize("folder", ["awkward_dir", "empty_dir"])
@pytest.mark.parametrize(
    "model", FEATURE_SQL_BY_MODEL, ids=lambda model: model.__name__
)
def test_rows_match_sql_and_predictions_are_in_range(spark, request, model, folder):
    data_dir = request.getfixturevalue(folder)
    result_df = model(spark, data_dir)
    (prediction_col,) = set(result_df.columns) & set(PREDICTION_RANGES)
    assert_matches_sql(
        result_df.drop(prediction_col), FEATURE_SQL_BY_MODEL[model], data_dir
    )
    low, high = PREDICTION_RANGES[prediction_col]
    assert all(low <= value <= high for value in values(result_df, prediction_col))


def test_roc_auc_counts_ties_as_half(spark, large_data_plans):
    rng = np.random.default_rng(1)
    scores = rng.integers(0, 20, 400)
    labels = rng.integers(0, 2, 400)
    df = make_df(spark, "score BIGINT, label BIGINT", zip(scores, labels, strict=True))
    auc_df = compute_roc_auc(
        df, "label", {"up": F.col("score"), "down": -F.col("score")}
    )
    expected = roc_auc(scores, labels)
    assert index_by_key(auc_df, "ranking", "auc") == {
        "up": approx(expected),
        "down": approx(1 - expected),
    }


def test_attrition_model_beats_pay_baseline_without_leakage(
    spark, sample_dir, tmp_path
):
    result_df = models.attrition_risk_model(spark, sample_dir, f"{tmp_path}/out")
    scores = result_df.toPandas()
    reported_auc = index_by_key(
        Store(spark, f"{tmp_path}/out").read("evaluation"), "ranking", "auc"
    )
    assert reported_auc["model"] == approx(
        roc_auc(scores.risk, scores.left_voluntarily)
    )
    assert reported_auc["model"] > reported_auc["lowest_pay_first"] + 0.03
    assert scores.risk.mean() == approx(scores.left_voluntarily.mean(), abs=0.02)

    cutoff = models.LAST_YEAR
    employees, reviews, separations = (
        read_rows(sample_dir, name)
        for name in ("employees", "performance_reviews", "separations")
    )
    write_table(
        tmp_path,
        "employees",
        [row | {"employment_status": ""} for row in employees[::-1]],
    )
    write_table(
        tmp_path, "performance_reviews", [r for r in reviews if r["review_year"] < 2023]
    )
    write_table(
        tmp_path,
        "separations",
        [row for row in separations if row["sep_date"] < cutoff],
    )
    point_in_time_df = models.attrition_risk_model(spark, str(tmp_path))
    assert index_by_key(point_in_time_df, "emp_id", "risk") == index_by_key(
        result_df, "emp_id", "risk"
    )


def copy_orders_before(cutoff: date, sample_dir, output_dir):
    orders = read_rows(sample_dir, "shop_orders")
    write_table(
        output_dir,
        "shop_orders",
        [row for row in orders[::-1] if row["order_date"] < cutoff],
    )
    write_table(output_dir, "order_items", read_rows(sample_dir, "order_items")[::-1])


def test_repeat_purchase_model_beats_recency_baseline_without_leakage(
    spark, sample_dir, tmp_path
):
    result_df = models.repeat_purchase_model(spark, sample_dir)
    scores = result_df.toPandas()
    labels = scores.bought_again
    recency_auc = roc_auc(-scores.recency_days, labels)
    assert roc_auc(scores.probability, labels) > recency_auc
    assert ((scores.probability - labels) ** 2).mean() < 0.85 * labels.var(ddof=0)

    copy_orders_before(models.LAST_QUARTER, sample_dir, tmp_path)
    point_in_time_df = models.repeat_purchase_model(spark, str(tmp_path))
    columns = "customer_id", "probability"
    assert index_by_key(point_in_time_df, *columns) == index_by_key(result_df, *columns)


def test_demand_forecast_beats_mean_baseline_without_leakage(
    spark, sample_dir, tmp_path
):
    result_df = models.product_demand_forecast(spark, sample_dir, f"{tmp_path}/out")
    forecasts = result_df.toPandas()
    forecast_error = (forecasts.forecast_units - forecasts.actual_units).abs().sum()
    baseline_error = (forecasts.baseline_units - forecasts.actual_units).abs().sum()
    assert forecast_error < 0.95 * baseline_error
    evaluation_df = Store(spark, f"{tmp_path}/out").read("evaluation")
    assert values(evaluation_df, "error_ratio") == [
        approx(forecast_error / baseline_error)
    ]

    copy_orders_before(models.LAST_FORTNIGHT, sample_dir, tmp_path)
    products = read_rows(sample_dir, "products")
    write_table(tmp_path, "products", [row | {"stock_on_hand": 0} for row in products])
    point_in_time_df = models.product_demand_forecast(spark, str(tmp_path))
    columns = "product_id", "forecast_units"
    assert index_by_key(point_in_time_df, *columns) == index_by_key(result_df, *columns)


def test_segments_are_converged_compact_and_deterministic(spark, sample_dir, tmp_path):
    result_df = models.customer_segments(spark, sample_dir)
    buyers = result_df.toPandas()
    features = np.log1p(buyers[["recency_days", "orders", "revenue"]].clip(lower=0))
    features = (features - features.mean()) / features.std(ddof=0)

    def compute_inertia(labels):
        return (
            ((features - features.groupby(labels).transform("mean")) ** 2)
            .to_numpy()
            .sum()
        )

    centroids = features.groupby(buyers.segment).mean()
    distances = np.linalg.norm(
        features.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    assert list(centroids.index) == [1, 2, 3, 4]
    assert (distances.argmin(axis=1) + 1 == buyers.segment).mean() > 0.995
    assert compute_inertia(buyers.segment) < compute_inertia(
        np.ceil(4 * buyers.revenue.rank(pct=True))
    )
    assert buyers.groupby("segment").revenue.mean().is_monotonic_decreasing

    copy_orders_before(date(2024, 7, 1), sample_dir, tmp_path)
    rerun_df = models.customer_segments(spark, str(tmp_path))
    assert index_by_key(rerun_df, "customer_id", "segment") == index_by_key(
        result_df, "customer_id", "segment"
    )


def test_overrun_model_beats_early_share_baseline_without_leakage(spark, tmp_path):
    rng = np.random.default_rng(3)
    lines = []
    known_lines = []
    for project_id in range(1500):
        start = date(2022, 7, 1) + timedelta(int(rng.integers(540)))
        daily_rate = rng.uniform(0.1, 0.5)
        for day in [0, *rng.integers(120, size=rng.poisson(120 * daily_rate)).tolist()]:
            amount = round(rng.lognormal(6.5, 1), 2)
            cost_date = start + timedelta(day)
            lines.append(
                cost_line(
                    "labour", amount, cost_date, project_id=project_id, budget=40_000
                )
            )
            known_lines += (
                lines[-1:] if day < 28 or cost_date < models.LAST_YEAR else []
            )
    write_table(tmp_path / "all", "cost_lines", lines)
    write_table(tmp_path / "known", "cost_lines", known_lines[::-1])
    result_df = models.project_overrun_warning(
        spark, f"{tmp_path}/all", f"{tmp_path}/out"
    )
    reported_auc = index_by_key(
        Store(spark, f"{tmp_path}/out").read("evaluation"), "ranking", "auc"
    )
    assert reported_auc["model"] > reported_auc["early_share"]
    scores = result_df.toPandas()
    assert ((scores.risk - scores.overran) ** 2).mean() < 0.95 * scores.overran.var(
        ddof=0
    )
    point_in_time_df = models.project_overrun_warning(spark, f"{tmp_path}/known")
    assert index_by_key(point_in_time_df, "project_id", "risk") == index_by_key(
        result_df, "project_id", "risk"
    )
