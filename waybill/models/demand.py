"""Forecast weekly unit demand per category.

Category-level series are too noisy to estimate seasonality, but all categories share the same pattern. So the
forecast is top-down: total forecast units multiplied by the category's recency-weighted share.

Weekly totals are modelled as level, trend and smooth yearly seasonality. Trend and seasonality
are shrunk towards zero unless the data supports them, so one method works for any length of history.
"""

from collections.abc import Mapping
from datetime import date

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waybill.functions.lines import units_sum
from waybill.models.runs import ModelRun, report_model_run
from waybill.sources.scratch import Scratch
from waybill.sources.tables import write_table

DEFAULT_FIRST_WEEK = date(2024, 10, 7)
YEAR_WEEKS = 52
SHARE_HALF_LIFE_WEEKS = 52

# Prior scales, as fractions of the mean: annual growth, seasonal amplitude and weekly noise.
# Seasonality is smoothed over roughly _SEASON_WEEKS weeks.
_GROWTH, _SEASON, _NOISE = 0.2, 0.2, 0.1
_SEASON_WEEKS = 3


def run_demand_forecast(
    silver: DataFrame,
    output_path: str,
    first_week: date = DEFAULT_FIRST_WEEK,
    weeks: int = 12,
) -> ModelRun:
    """Forecast ``weeks`` weeks starting at ``first_week`` (a Monday), training only on earlier lines.

    Writes ``forecasts``, including actual units, and ``quality.json``. The evaluation baseline is
    each category's historical weekly mean.
    """
    if first_week.weekday() != 0 or not 0 < weeks < YEAR_WEEKS:
        raise ValueError("a forecast starts on a Monday and covers less than a year")
    week = F.col("week")
    with Scratch(silver.sparkSession, "demand") as scratch:
        week_offset = F.floor(F.datediff("order_date", F.lit(first_week)) / 7).cast(
            "int"
        )
        weekly_units = scratch.stage(
            silver.groupBy("category_id", week_offset.alias("week")).agg(
                units_sum().alias("units")
            )
        )
        history = weekly_units.where(week < 0)
        weekly_totals = dict(history.groupBy("week").agg(F.sum("units")).collect())
        history_weeks = -min(weekly_totals, default=-1)
        decay = 0.5 ** (1 / SHARE_HALF_LIFE_WEEKS)
        weighted_total = sum(
            units * decay**-offset for offset, units in weekly_totals.items()
        )
        factors = _forecast_total_units(weekly_totals, history_weeks, weeks) / max(
            weighted_total, 1
        )
        forecasts = (
            history.where(F.isnotnull("category_id"))
            .groupBy("category_id")
            .agg(
                F.sum((F.col("units") * F.pow(decay, -week)).cast("decimal(28, 9)"))
                .cast("double")
                .alias("level"),
                (F.sum("units") / history_weeks).alias("baseline"),
            )
            .select("*", F.posexplode(F.lit(factors.tolist())).alias("week", "factor"))
            .join(weekly_units, ["category_id", "week"], "left")
            .select(
                "category_id",
                F.date_add(F.lit(first_week), week * 7).alias("week_start"),
                F.coalesce("units", F.lit(0)).alias("actual_units"),
                F.greatest(F.col("level") * F.col("factor"), F.lit(0.0)).alias(
                    "forecast_units"
                ),
                "baseline",
            )
        )
        saved_forecasts = write_table(forecasts, f"{output_path}/forecasts")
    errors = saved_forecasts.agg(
        F.sum(F.abs(F.col("forecast_units") - F.col("actual_units"))).alias(
            "absolute_error"
        ),
        F.sum(F.abs(F.col("baseline") - F.col("actual_units"))).alias(
            "baseline_absolute_error"
        ),
    )
    return report_model_run(
        saved_forecasts.drop("baseline"), errors.first().asDict(), output_path
    )


def _forecast_total_units(
    weekly_totals: Mapping[int, int], history_weeks: int, horizon_weeks: int
) -> np.ndarray:
    """Forecast total weekly units by ridge regression on historical totals, clipping the result at zero.

    The first week of history may be incomplete, so it is down-weighted.
    """
    units = np.array(
        [weekly_totals.get(week, 0) for week in range(-history_weeks, 0)], float
    )
    years = np.arange(-history_weeks, horizon_weeks) * 7 / 365.25
    harmonics = np.arange(1, YEAR_WEEKS // 2)
    amplitudes = np.exp(-((np.pi * harmonics * _SEASON_WEEKS / YEAR_WEEKS) ** 2))
    amplitudes *= _SEASON / np.linalg.norm(amplitudes)
    angles = 2 * np.pi * np.outer(years, harmonics)
    design_matrix = np.column_stack(
        [
            np.ones_like(years),
            _GROWTH * years,
            amplitudes * np.sin(angles),
            amplitudes * np.cos(angles),
        ]
    )

    x_train = design_matrix[:history_weeks]
    x_future = design_matrix[history_weeks:]
    weighted_xt = x_train.T * np.append(0.01, np.ones(history_weeks - 1))
    coefficients = np.linalg.solve(
        weighted_xt @ x_train + _NOISE**2 * np.eye(design_matrix.shape[1]),
        weighted_xt @ (units - units.mean()),
    )
    return np.maximum(units.mean() + x_future @ coefficients, 0)
