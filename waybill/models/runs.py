"""Shared utilities for model jobs: reproducible training, evaluation metrics and run results."""

import logging
import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from waybill.sources import files

log = logging.getLogger(__name__)

DEFAULT_CUTOFF = date(2024, 7, 1)
TRAINING_ROWS_PER_TASK = 100_000


@dataclass(frozen=True)
class ModelRun:
    """A job's saved results and evaluation metrics. A metric is None if it cannot be computed from the data."""

    results: DataFrame
    quality: dict[str, float | None]


def report_model_run(
    results: DataFrame, metrics: dict[str, float | None], output_path: str
) -> ModelRun:
    """Log the quality measures and store them as ``quality.json`` beside the results."""
    files.write_json(results.sparkSession, f"{output_path}/quality.json", metrics)
    log.info("%s: %s", output_path, metrics)
    return ModelRun(results, metrics)


def repartition_deterministically(
    df: DataFrame, row_count: int, key_columns: Sequence[str]
) -> DataFrame:
    """Repartition and sort ``df`` based only on its contents, so that training is reproducible."""
    num_partitions = max(math.ceil(row_count / TRAINING_ROWS_PER_TASK), 1)
    return df.repartition(num_partitions, *key_columns).sortWithinPartitions(
        *key_columns
    )


def areas_under_roc(
    scored: DataFrame, score_columns: Mapping[str, str], is_positive: Column
) -> dict[str, float | None]:
    """Compute the exact ROC AUC for each named score column, or None unless both classes are present.

    The window runs over a histogram of the scores, whose size is bounded because the scores are rounded.
    """
    histogram = (
        scored.select(
            is_positive.alias("is_positive"),
            *(F.col(column).alias(metric) for metric, column in score_columns.items()),
        )
        .unpivot("is_positive", list(score_columns), "measure", "score")
        .dropna()
        .groupBy("measure", "score")
        .agg(
            F.count_if("is_positive").alias("positives"),
            F.count_if(~F.col("is_positive")).alias("negatives"),
        )
    )
    negatives_below = (
        F.sum("negatives").over(Window.partitionBy("measure").orderBy("score"))
        - F.col("negatives") / 2
    )
    pair_count = F.sum("positives").cast("double") * F.sum("negatives")
    auc_by_metric = (
        histogram.withColumn("outranked", negatives_below)
        .groupBy("measure")
        .agg(F.try_divide(F.sum(F.col("positives") * F.col("outranked")), pair_count))
    )
    return dict.fromkeys(score_columns) | dict(auc_by_metric.collect())
