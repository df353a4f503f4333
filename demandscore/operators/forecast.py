"""A statistical demand model trained on actuals history, published as the model side.

Two candidate models are fitted per (product group, BU) series with window functions over
the series' months, and the better one by recent error is marked recommended:

* ``TREND_MA``: the mean of the last three months plus their trend (the change against the
  three months before, per month), projected to the target month;
* ``SEASONAL_NAIVE``: the value of the same month a year earlier.

Every forecast for month t uses only actuals before t (rolling origin), and the choice
between candidates uses only their errors before t, so in-history forecasts are honest
backtests.  Forecasts for the ``horizon`` months after each series' last month extend the
trend.  Windows are partitioned by series and bounded by the calendar, so no task sees more
than one series' months.  The output has the model library's shape and feeds the fact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from demandscore.operators.conform import actuals_rollup
from demandscore.rules import DEFAULT_RULES, Rules

TREND = "TREND_MA"
SEASONAL = "SEASONAL_NAIVE"
MODEL_COLUMNS = ["product", "bu", "month", "model_type", "forecast_value", "recommended_model", "run_id"]


def _series(actuals_load: DataFrame, rules: Rules) -> DataFrame:
    rolled = actuals_rollup(actuals_load, None, rules)
    return rolled.withColumn("idx", F.year("month") * 12 + F.month("month") - 1)


def _not_negative(forecast: Column) -> Column:
    return F.when(forecast < 0, F.lit(0.0)).otherwise(forecast)


def demand_forecast(actuals_load: DataFrame, horizon: int = 3, error_span: int = 12,
                    run_id: str = "DS-TREND-1", rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Forecast rows (two candidates per series and month) in the model library's shape."""
    s = _series(actuals_load, rules)
    by_series = Window.partitionBy("product_key", "bu_key").orderBy("idx")
    recent = F.avg("actuals").over(by_series.rangeBetween(-3, -1))
    older = F.avg("actuals").over(by_series.rangeBetween(-6, -4))
    slope = F.coalesce((recent - older) / F.lit(3.0), F.lit(0.0))
    year_ago = F.max("actuals").over(by_series.rangeBetween(-12, -12))
    fitted = s.select(
        "product_key", "bu_key", "month", "idx", "actuals",
        # The three-month mean sits two months before t; project the trend over that gap.
        _not_negative(recent + F.lit(2.0) * slope).alias("f_trend"),
        _not_negative(year_ago).alias("f_seasonal"),
    )
    err = fitted.select(
        "*",
        F.abs(F.col("actuals") - F.col("f_trend")).alias("e_trend"),
        F.abs(F.col("actuals") - F.col("f_seasonal")).alias("e_seasonal"),
    )
    past = by_series.rangeBetween(-error_span, -1)
    scored = err.select(
        "*",
        F.avg("e_trend").over(past).alias("mae_trend"),
        F.avg("e_seasonal").over(past).alias("mae_seasonal"),
    )
    # A candidate without a forecast is never recommended while the other has one.
    seasonal_wins = F.col("f_seasonal").isNotNull() & (
        F.col("f_trend").isNull() | F.coalesce(F.col("mae_seasonal") < F.col("mae_trend"), F.lit(False)))
    in_history = scored.select(
        F.col("product_key").alias("product"), F.col("bu_key").alias("bu"), "month",
        F.inline(F.array(
            F.struct(F.lit(TREND).alias("model_type"), F.col("f_trend").alias("forecast_value"),
                     (~seasonal_wins).alias("recommended_model")),
            F.struct(F.lit(SEASONAL).alias("model_type"), F.col("f_seasonal").alias("forecast_value"),
                     seasonal_wins.alias("recommended_model")),
        )),
    ).where(F.col("forecast_value").isNotNull())
    # Beyond the last month: extend the trend measured at the last month.
    last_recent = F.avg("actuals").over(by_series.rangeBetween(-2, 0))
    last_older = F.avg("actuals").over(by_series.rangeBetween(-5, -3))
    tail = s.select(
        "product_key", "bu_key", "month", "idx",
        last_recent.alias("lvl"),
        F.coalesce((last_recent - last_older) / F.lit(3.0), F.lit(0.0)).alias("slp"),
        F.max("idx").over(Window.partitionBy("product_key", "bu_key")).alias("last_idx"),
    ).where(F.col("idx") == F.col("last_idx"))
    ahead = tail.select(
        "product_key", "bu_key", "month", "lvl", "slp",
        F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("h"),
    ).select(
        F.col("product_key").alias("product"), F.col("bu_key").alias("bu"),
        F.add_months(F.col("month"), F.col("h")).alias("month"),
        F.lit(TREND).alias("model_type"),
        _not_negative(F.col("lvl") + F.col("slp") * (F.col("h") + F.lit(1.0))).alias("forecast_value"),
        F.lit(True).alias("recommended_model"),
    ) if horizon > 0 else None
    out = in_history if ahead is None else in_history.unionByName(ahead)
    return out.withColumn("run_id", F.lit(run_id)).select(*MODEL_COLUMNS)


def backtest_wape(forecasts: DataFrame, actuals_load: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """WAPE of each model type against actuals over the months both cover."""
    actual = actuals_rollup(actuals_load, None, rules).select(
        F.col("product_key").alias("product"), F.col("bu_key").alias("bu"), "month", "actuals")
    joined = forecasts.join(actual, ["product", "bu", "month"], "inner")
    return joined.groupBy("model_type").agg(
        (F.sum(F.abs(F.col("actuals") - F.col("forecast_value"))) / F.sum("actuals")).alias("wape"),
        F.count(F.lit(1)).alias("rows"),
    )
