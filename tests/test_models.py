"""Tests that models beat their baselines on holdout data, avoid data leakage and handle edge cases."""

import json
from collections import Counter, defaultdict
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.support import (
    collect_row_counts,
    create_df,
    line,
    collect_rows,
    create_silver_df,
)
from waybill.models.demand import DEFAULT_FIRST_WEEK, run_demand_forecast
from waybill.models.outcomes import (
    run_fraud_model,
    run_late_delivery_model,
    run_shipping_days_model,
)
from waybill.models.recommendations import PRIOR_PRODUCTS, run_recommendations
from waybill.models.runs import DEFAULT_CUTOFF, areas_under_roc
from waybill.models.segments import RFM_COLUMNS, run_segmentation
from waybill.schema import LATE
from waybill.sources.dataset import silver_lines


@pytest.fixture(scope="module")
def sample(spark, sample_data):
    return silver_lines(spark, sample_data("sf0.1"))


@pytest.fixture(scope="module")
def tangled(spark, datasets):
    return silver_lines(spark, datasets["tangled"])


def to_pandas(df) -> pd.DataFrame:
    return df.toArrow().to_pandas()


def compute_roc_auc(scores: pd.Series, is_positive: pd.Series) -> float:
    return (scores.rank()[is_positive].mean() - (is_positive.sum() + 1) / 2) / (
        ~is_positive
    ).sum()


def test_roc_auc_counts_ties_as_half_and_is_none_for_single_class(spark):
    rows = [(False, 0.1, 0.5), (False, 0.4, 0.5), (True, 0.4, None), (True, 0.8, None)]
    scored_df = create_df(spark, "hit boolean, a double, b double", rows)
    assert areas_under_roc(
        scored_df, {"tied": "a", "one_sided": "b"}, scored_df.hit
    ) == {"tied": 0.875, "one_sided": None}


def test_late_delivery_model_beats_shipping_mode_late_rate_baseline(sample, tmp_path):
    run = run_late_delivery_model(sample, str(tmp_path))
    scored_pdf = to_pandas(run.results.where("late_delivery_risk IN (0, 1)"))
    auc = compute_roc_auc(
        scored_pdf.late_probability, scored_pdf.late_delivery_risk == 1
    )
    assert run.quality["area_under_roc"] == pytest.approx(auc)
    assert auc > run.quality["baseline_area_under_roc"] + 0.02
    assert json.loads((tmp_path / "quality.json").read_text()) == run.quality


def test_shipping_days_model_beats_shipping_mode_mean_baseline(sample, tmp_path):
    run = run_shipping_days_model(sample, str(tmp_path))
    scored_pdf = to_pandas(run.results)
    errors = scored_pdf.predicted_days - scored_pdf.days_shipping_real
    assert run.quality["rmse"] == pytest.approx((errors**2).mean() ** 0.5)
    assert run.quality["rmse"] < run.quality["baseline_rmse"]


def test_fraud_model_meets_minimum_roc_auc(sample, tmp_path):
    scored_pdf = to_pandas(run_fraud_model(sample, str(tmp_path)).results)
    assert compute_roc_auc(scored_pdf.fraud_score, scored_pdf.is_fraud) >= 0.75


@pytest.mark.parametrize(
    "job", [run_late_delivery_model, run_shipping_days_model, run_fraud_model]
)
def test_predictions_are_independent_of_holdout_labels_and_row_order(
    tangled, tmp_path, job
):
    labels = {
        "late_delivery_risk": 1,
        "delivery_status": LATE,
        "order_status": "FRAUD",
        "days_shipping_real": 50,
    }
    is_holdout = F.col("order_date") >= DEFAULT_CUTOFF
    lines_df = tangled.withColumn(
        "order_id", F.col("order_id") * 2 + is_holdout.cast("int")
    )
    relabeled_df = lines_df.withColumns(
        {
            name: F.when(is_holdout, value).otherwise(F.col(name))
            for name, value in labels.items()
        }
    )

    def collect_predictions(silver_df, run_name):
        return collect_row_counts(
            job(silver_df, f"{tmp_path}/{run_name}").results.drop(*labels, "is_fraud")
        )

    expected = collect_predictions(lines_df, "plain")
    assert collect_predictions(relabeled_df.repartition(3), "altered") == expected
    key_columns = (
        ["order_id"] if job is run_fraud_model else ["order_id", "order_item_id"]
    )
    assert Counter(row[:-1] for row in expected.elements()) == collect_row_counts(
        lines_df.where(is_holdout).select(key_columns).distinct()
    )
    assert all(0 <= row[-1] < float("inf") for row in expected)


@pytest.mark.parametrize("job", [run_late_delivery_model, run_shipping_days_model])
def test_lines_are_scored_without_training_data(spark, tmp_path, job):
    ((*_, prediction),) = collect_rows(
        job(
            create_silver_df(spark, line(1, order_date=DEFAULT_CUTOFF)), str(tmp_path)
        ).results
    )
    assert prediction == pytest.approx(0.5)


@pytest.mark.parametrize(
    "job", [run_fraud_model, run_demand_forecast, run_segmentation, run_recommendations]
)
def test_empty_input_returns_empty_results(spark, datasets, tmp_path, job):
    assert (
        job(silver_lines(spark, datasets["empty"]), str(tmp_path)).results.count() == 0
    )


def test_forecast_beats_historical_mean_baseline(sample, tmp_path):
    run = run_demand_forecast(sample, str(tmp_path))
    forecast_pdf = to_pandas(run.results)
    assert run.quality["absolute_error"] == pytest.approx(
        (forecast_pdf.forecast_units - forecast_pdf.actual_units).abs().sum()
    )
    assert run.quality["absolute_error"] < 0.8 * run.quality["baseline_absolute_error"]


@pytest.mark.parametrize("weeks", [40, 52])
def test_forecast_beats_mean_baseline_with_short_history(sample, tmp_path, weeks):
    recent_df = sample.where(
        F.col("order_date") >= DEFAULT_FIRST_WEEK - timedelta(weeks=weeks)
    )
    metrics = run_demand_forecast(recent_df, str(tmp_path)).quality
    assert metrics["absolute_error"] < metrics["baseline_absolute_error"]


def test_forecast_covers_twelve_weeks_per_known_category_without_leakage(
    spark, tmp_path
):
    lines = [
        line(1, order_date=date(2024, 9, 23), category_id=1, order_item_quantity=6),
        line(2, order_date=date(2024, 10, 6), category_id=1, order_item_quantity=10),
        line(2, order_date=date(2024, 10, 6), category_id=2, order_item_quantity=-4),
        line(3, order_date=date(2024, 10, 13), category_id=1, order_item_quantity=900),
        line(4, order_date=DEFAULT_FIRST_WEEK, category_id=3, order_item_quantity=5),
        line(5, order_date=date(2024, 10, 1)),
    ]
    forecast_df = run_demand_forecast(
        create_silver_df(spark, *lines), str(tmp_path)
    ).results
    assert collect_row_counts(forecast_df, "category_id", "actual_units") == {
        (1, 900): 1,
        (1, 0): 11,
        (2, 0): 12,
    }
    assert dict(collect_rows(forecast_df, "category_id", "forecast_units")) == {
        1: pytest.approx(8, rel=0.01),
        2: 0,
    }

    train_only_forecast_df = run_demand_forecast(
        create_silver_df(spark, *lines[:3], lines[-1]), f"{tmp_path}/blind"
    ).results
    columns = "category_id", "week_start", "forecast_units"
    assert collect_row_counts(forecast_df, *columns) == collect_row_counts(
        train_only_forecast_df, *columns
    )


def test_segments_have_low_within_cluster_variance_and_sizes_are_written(
    spark, sample, tmp_path
):
    run = run_segmentation(sample, str(tmp_path))
    customers_pdf = to_pandas(run.results)
    log_rfm = np.log1p(customers_pdf[list(RFM_COLUMNS)].clip(lower=0))
    scaled_rfm = (log_rfm - log_rfm.mean()) / log_rfm.std(ddof=0)
    centroids = scaled_rfm.groupby(customers_pdf.segment_no).mean().to_numpy()
    squared_distances = ((scaled_rfm.to_numpy()[:, None] - centroids) ** 2).sum(axis=2)
    unexplained_variance = (
        squared_distances[customers_pdf.index, customers_pdf.segment_no].sum()
        / (scaled_rfm**2).to_numpy().sum()
    )

    assert (
        len(centroids) == 5
        and (squared_distances.argmin(axis=1) == customers_pdf.segment_no).mean()
        >= 0.95
    )
    assert (
        run.quality["unexplained_variance"] == pytest.approx(unexplained_variance)
        and unexplained_variance <= 0.5
    )
    segment_sizes = collect_rows(
        spark.read.parquet(f"{tmp_path}/segments"), "segment_no", "customers"
    )
    assert dict(segment_sizes) == Counter(customers_pdf.segment_no)


def test_customers_with_identical_features_share_a_segment(spark, tmp_path):
    lines = [
        line(customer_id, customer_id=customer_id, sales=[-5.0, 80.0][customer_id % 2])
        for customer_id in range(6)
    ]
    segments_df = run_segmentation(
        create_silver_df(spark, *lines), str(tmp_path)
    ).results
    assert collect_row_counts(segments_df, "revenue", "segment_no") == {
        (-5.0, 0): 3,
        (80.0, 1): 3,
    }


def test_recommendations_beat_popularity_baseline(sample, tmp_path):
    run = run_recommendations(sample, str(tmp_path))
    holdout_purchases = collect_row_counts(
        sample.where(F.col("order_date") >= DEFAULT_CUTOFF),
        "customer_id",
        "product_card_id",
    )
    hits = sum(
        pair in holdout_purchases
        for pair in collect_rows(run.results, "customer_id", "product_card_id")
    )
    assert hits == run.quality["hits"] > run.quality["baseline_hits"]


def test_recommendations_match_brute_force_scoring(tangled, tmp_path):
    lines_df = tangled.withColumn(
        "product_card_id", F.col("order_id") % 30 + F.col("order_item_id")
    )
    lines_df = lines_df.withColumn(
        "category_id", F.nullif(F.col("product_card_id") % 4, F.lit(0))
    )
    train_df = (
        lines_df.where(F.col("order_date") < DEFAULT_CUTOFF)
        .select("customer_id", "product_card_id")
        .dropna()
    )
    purchases = set(collect_rows(train_df))
    buyer_counts = Counter(product for _, product in purchases)
    category_purchase_counts = Counter(product % 4 for _, product in purchases)

    def compute_expected_top_scores(customer):
        purchased_products = {
            product for buyer, product in purchases if buyer == customer
        }
        customer_category_counts = Counter(
            product % 4 for product in purchased_products if product % 4
        )
        weights = {
            category: customer_category_counts[category] / count
            for category, count in category_purchase_counts.items()
        }
        scores = [
            buyer_counts[product]
            * (weights[product % 4] + PRIOR_PRODUCTS / len(purchases))
            / (len(purchased_products) + PRIOR_PRODUCTS)
            for product in buyer_counts.keys() - purchased_products
        ]
        return pytest.approx(sorted(scores, reverse=True)[:3])

    scores_by_customer = defaultdict(list)
    for customer, _, product, score in sorted(
        collect_rows(run_recommendations(lines_df, str(tmp_path), count=3).results)
    ):
        assert (customer, product) not in purchases
        scores_by_customer[customer].append(score)
    assert all(
        scores_by_customer[customer] == compute_expected_top_scores(customer)
        for customer, _ in purchases
    )
