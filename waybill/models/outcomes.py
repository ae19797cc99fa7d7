"""Predict late delivery, shipping duration and fraud at order time.

All three are linear models over a few categorical features. Rows with the same features and label are therefore
aggregated into one weighted row, and the solver iterates over those rows rather than over silver. Features
are hashed, so null and unseen values need no special handling. Each job writes ``model``, ``predictions``
and ``quality.json`` under its output path, and scores with the saved copy of the model.
"""

from collections.abc import Mapping
from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waybill.functions.dates import parse_hour
from waybill.models.runs import (
    DEFAULT_CUTOFF,
    ModelRun,
    areas_under_roc,
    repartition_deterministically,
    report_model_run,
)
from waybill.schema import LINE_KEY
from waybill.sources.scratch import Scratch
from waybill.sources.tables import write_table

HASHED_FEATURES = 1 << 14
# L2 regularization strength, expressed as a pseudo-count of examples in which a feature has no effect.
PRIOR_EXAMPLES = 5.0
# Predictions are rounded well above the solver's floating-point noise.
DECIMAL_PLACES = 6


def _normalize_label(column_name: str) -> Column:
    return F.lower(F.trim(column_name))


def _shipping_predictors() -> dict[str, Column]:
    return {
        "mode": _normalize_label("shipping_mode"),
        "promised_days": F.col("days_shipping_scheduled"),
        "region": _normalize_label("order_region"),
        "market_and_region": F.concat(
            _normalize_label("market"), F.lit("/"), _normalize_label("order_region")
        ),
        "weekday": F.weekday("order_date"),
        "month": F.month("order_date"),
    }


def _fraud_predictors() -> dict[str, Column]:
    return {
        "payment": _normalize_label("order_type"),
        "quarter_of_day": F.floor(parse_hour(F.col("order_date_raw")) / 6),
        "mode": _normalize_label("shipping_mode"),
        "destination": _normalize_label("market"),
    }


def run_late_delivery_model(
    silver: DataFrame, output_path: str, cutoff: date = DEFAULT_CUTOFF
) -> ModelRun:
    """Train on lines before ``cutoff`` and predict the probability of late delivery for later lines."""
    label = F.col("late_delivery_risk")
    is_labelled = label.isin(0, 1)
    train, test = _train_test_split(silver, cutoff)
    train = train.where(is_labelled)
    model = _fit_and_save_model(
        _build_classifier(), train, _shipping_predictors(), label, output_path
    )
    scored = model.transform(test.withColumns(_shipping_predictors())).select(
        *LINE_KEY,
        label,
        _positive_class_probability().alias("late_probability"),
        "shipping_mode",
    )
    predictions = write_table(
        _with_mode_baseline(scored, train, label), f"{output_path}/predictions"
    )
    score_columns = {
        "area_under_roc": "late_probability",
        "baseline_area_under_roc": "baseline",
    }
    metrics = areas_under_roc(predictions.where(is_labelled), score_columns, label == 1)
    return report_model_run(predictions.drop("baseline"), metrics, output_path)


def run_shipping_days_model(
    silver: DataFrame, output_path: str, cutoff: date = DEFAULT_CUTOFF
) -> ModelRun:
    """Train on lines before ``cutoff`` and predict the number of shipping days for later lines."""
    label = F.col("days_shipping_real")
    train, test = _train_test_split(silver, cutoff)
    train = train.where(label.isNotNull())
    model = _fit_and_save_model(
        LinearRegression(), train, _shipping_predictors(), label, output_path
    )
    predicted_days = F.round(F.greatest("prediction", F.lit(0.0)), DECIMAL_PLACES)
    scored = model.transform(test.withColumns(_shipping_predictors())).select(
        *LINE_KEY, label, predicted_days.alias("predicted_days"), "shipping_mode"
    )
    predictions = write_table(
        _with_mode_baseline(scored, train, label), f"{output_path}/predictions"
    )
    errors = predictions.agg(
        F.sqrt(F.avg((F.col("predicted_days") - label) ** 2)).alias("rmse"),
        F.sqrt(F.avg((F.col("baseline") - label) ** 2)).alias("baseline_rmse"),
    )
    return report_model_run(
        predictions.drop("baseline"), errors.first().asDict(), output_path
    )


def run_fraud_model(
    silver: DataFrame, output_path: str, cutoff: date = DEFAULT_CUTOFF
) -> ModelRun:
    """Train on orders started before ``cutoff`` and predict the probability of fraud for later orders.

    Features come from an order's first line. The order is labelled as fraud if any of its lines is.
    """
    first_line = F.struct(
        "order_date",
        "order_item_id",
        "order_date_raw",
        "order_type",
        "shipping_mode",
        "market",
    )
    label = F.col("is_fraud")
    with Scratch(silver.sparkSession, "fraud") as scratch:
        orders = silver.groupBy("order_id").agg(
            F.bool_or(F.col("order_status").eqNullSafe("FRAUD")).alias("is_fraud"),
            F.min(first_line).alias("first_line"),
        )
        train, test = _train_test_split(
            scratch.stage(orders.select("order_id", label, "first_line.*")), cutoff
        )
        model = _fit_and_save_model(
            _build_classifier(), train, _fraud_predictors(), label, output_path
        )
        scored = model.transform(test.withColumns(_fraud_predictors()))
        scored = scored.select(
            "order_id", label, _positive_class_probability().alias("fraud_score")
        )
        predictions = write_table(scored, f"{output_path}/predictions")
    return report_model_run(
        predictions,
        areas_under_roc(predictions, {"area_under_roc": "fraud_score"}, label),
        output_path,
    )


def _train_test_split(df: DataFrame, cutoff: date) -> tuple[DataFrame, DataFrame]:
    return df.where(F.col("order_date") < cutoff), df.where(
        F.col("order_date") >= cutoff
    )


def _build_classifier() -> LogisticRegression:
    return LogisticRegression(family="binomial")


def _positive_class_probability() -> Column:
    return F.round(vector_to_array(F.col("probability"))[1], DECIMAL_PLACES)


def _fit_and_save_model(
    estimator: LogisticRegression | LinearRegression,
    train: DataFrame,
    predictors: Mapping[str, Column],
    label: Column,
    output_path: str,
) -> PipelineModel:
    """Fit and save the model, then return the reloaded copy.

    A pseudo-count of 0.5 for each of the labels 0 and 1 keeps the model defined when the training set
    is empty or has only one class.
    """
    spark = train.sparkSession
    feature_names = list(predictors)
    observed = (
        train.withColumns(predictors)
        .groupBy(*feature_names, label.cast("double").alias("label"))
        .agg(F.count("*").cast("double").alias("weight"))
    )
    prior = spark.range(2, numPartitions=1).selectExpr(
        "double(id) AS label", "0.5D AS weight"
    )
    with Scratch(spark, "training") as scratch:
        weighted_rows = scratch.stage(
            observed.unionByName(prior, allowMissingColumns=True)
        )
        row_count, total_weight = weighted_rows.agg(
            F.count("*"), F.sum("weight")
        ).first()
        estimator.setParams(
            weightCol="weight",
            regParam=PRIOR_EXAMPLES / total_weight,
            standardization=False,
            tol=1e-5,
        )
        hasher = FeatureHasher(
            numFeatures=HASHED_FEATURES,
            inputCols=feature_names,
            categoricalCols=feature_names,
            outputCol="features",
        )
        model = Pipeline(stages=[hasher, estimator]).fit(
            repartition_deterministically(
                weighted_rows, row_count, weighted_rows.columns
            )
        )
    model.write().overwrite().save(f"{output_path}/model")
    return PipelineModel.load(f"{output_path}/model")


def _with_mode_baseline(
    scored: DataFrame, train: DataFrame, label: Column
) -> DataFrame:
    """Replace ``shipping_mode`` with ``baseline``: the mode's mean training label, falling back to the global mean."""
    mode_means = train.groupBy("shipping_mode").agg(F.avg(label).alias("mode_mean"))
    baseline = F.coalesce("mode_mean", train.agg(F.avg(label)).scalar())
    with_means = scored.join(mode_means, "shipping_mode", "left")
    return with_means.withColumn("baseline", baseline).drop(
        "shipping_mode", "mode_mean"
    )
