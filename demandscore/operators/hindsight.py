"""Looking back: how corrected actuals, earlier plans and past errors change the picture.

Each analysis scores many cases in one pass, with the case (a delivery, a plan snapshot, a model type) as one
more key, instead of running the monthly report once for each.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from demandscore.functions.dates import first_of_month, in_months
from demandscore.functions.keys import alias_bu, norm
from demandscore.functions.labels import winner_label
from demandscore.functions.numbers import safe_ratio
from demandscore.operators.conform import _model_keyed, actuals_rollup, model_preference, plan_rollup
from demandscore.operators.score import reportable
from demandscore.rules import DEFAULT_RULES, Rules
from demandscore.sources.tables import Inputs

KEY = ["month", "product_key", "bu_key"]


def _with_totals(rows: DataFrame, keys: list[str], sums: list[Column]) -> DataFrame:
    """Sums per ``keys`` and business unit, and over all units with the code 'ALL' and the name 'Total'."""
    every = [*keys, "bu_code", "bu_name"]
    summed = rows.groupingSets([every, keys], *every).agg(*sums, F.grouping_id().alias("_gid"))
    total = F.col("_gid") != 0
    return summed.withColumns({
        "bu_code": F.when(total, F.lit("ALL")).otherwise(F.col("bu_code")),
        "bu_name": F.when(total, F.lit("Total")).otherwise(F.col("bu_name")),
    }).drop("_gid")


def first_and_current_actuals(actuals_load: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Actuals per month, product group and BU as first delivered and as they are now, from one grouping."""
    values = ["load_batch_id", "actuals", "bookings", "source_file"]
    age = F.expr("timestamp_ntz'1970-01-01' - load_dtm")  # greatest for the earliest delivery
    keyed = actuals_load.where(in_months("month", None) & F.col("product").isNotNull() & F.col("bu").isNotNull())
    delivered = keyed.groupBy("product", "bu", "month").agg(
        F.max(F.struct(age.alias("age"), *values)).alias("first"), F.max(F.struct("load_dtm", *values)).alias("now"))
    return delivered.groupBy(
        first_of_month("month").alias("month"), norm("product").alias("product_key"), alias_bu(norm("bu"), rules).alias("bu_key")
    ).agg(*[F.coalesce(F.sum(f"{which}.actuals"), F.lit(0.0)).alias(f"actuals_{which}") for which in ("first", "now")])


def accuracy_restatement(inputs: Inputs, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Both forecasts' accuracy with the first delivered and with the current actuals.

    One row per month, unit and BU and a total per month and unit; ``winner_changed`` marks results that corrected
    actuals have turned over since they were first reported.
    """
    rollup = reportable(plan_rollup(inputs.plan, inputs.catalog, None, rules), rules)
    keyed = rollup.withColumns({"product_key": norm("group_key"), "bu_key": norm("bu_code")})
    rows = keyed.join(first_and_current_actuals(inputs.actuals, rules), KEY, "left").join(
        model_preference(inputs.model, None, rules).drop("source"), KEY, "left")
    rows = rows.na.fill(0.0, ["actuals_first", "actuals_now", "stats_fcast", "marketing_fcast"])
    sides = ("stats", "marketing")
    sums = [F.sum(c).alias(c) for c in ("actuals_first", "actuals_now", "stats_fcast", "marketing_fcast")]
    sums += [F.sum(F.abs(F.col(f"actuals_{w}") - F.col(f"{side}_fcast"))).alias(f"{side}_error_{w}") for side in sides for w in ("first", "now")]
    scored = _with_totals(rows, ["month", "units"], sums)
    for side in sides:
        for w in ("first", "now"):
            scored = scored.withColumn(f"{side}_ratio_{w}", safe_ratio(F.col(f"actuals_{w}"), F.col(f"{side}_fcast")))
            scored = scored.withColumn(f"{side}_wape_{w}", safe_ratio(F.col(f"{side}_error_{w}"), F.col(f"actuals_{w}")))
    for w in ("first", "now"):
        scored = scored.withColumn(f"winner_{w}", winner_label(F.col(f"stats_ratio_{w}"), F.col(f"marketing_ratio_{w}"), "closest_to_one"))
    pairs = [f"{c}_{w}" for c in ("actuals", "stats_ratio", "marketing_ratio", "stats_wape", "marketing_wape", "winner") for w in ("first", "now")]
    return scored.select("month", "units", "bu_code", "bu_name", *pairs,
                         (~F.col("winner_first").eqNullSafe(F.col("winner_now"))).alias("winner_changed"))


def plan_lead_time_accuracy(snapshots: DataFrame, catalog: DataFrame, actuals_load: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """How accurate the marketing plan was at each of its snapshots, by months ahead.

    Every snapshot is scored as if it were the plan, all in one pass.  Months without any actuals are left out.
    """
    plan = reportable(plan_rollup(snapshots, catalog, None, rules, by=["snapshot_month"]), rules)
    actuals = actuals_rollup(actuals_load, None, rules)
    rows = plan.withColumns({"product_key": norm("group_key"), "bu_key": norm("bu_code")}).join(actuals, KEY, "left")
    rows = rows.join(actuals.select("month").distinct(), "month", "left_semi").na.fill(0.0, ["actuals", "marketing_fcast"])
    sums = [F.sum("actuals").alias("actuals_sum"), F.sum("marketing_fcast").alias("forecast_sum"),
            F.sum(F.abs(F.col("actuals") - F.col("marketing_fcast"))).alias("abs_error_sum")]
    lead = (F.year("month") - F.year("snapshot_month")) * 12 + F.month("month") - F.month("snapshot_month")
    return _with_totals(rows, ["month", "snapshot_month", "units"], sums).select(
        "month", "snapshot_month", lead.cast("int").alias("lead_months"), "units", "bu_code", "bu_name",
        "actuals_sum", "forecast_sum", "abs_error_sum",
        safe_ratio(F.col("actuals_sum"), F.col("forecast_sum")).alias("accuracy_ratio"),
        safe_ratio(F.col("abs_error_sum"), F.col("actuals_sum")).alias("wape"))


def model_champion_selection(model: DataFrame, actuals_load: DataFrame, months_back: int = 12, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Per month, product group and BU: the model type that erred least in the ``months_back`` months before.

    Only earlier months count, so the choice could have been made when the month was forecast.  Months in which
    a type had no forecast, or the group no actuals, are gaps.  Ties go to the type with more scored months, then
    to the first by name.
    """
    forecasts = _model_keyed(model, None, rules).where("model_type is not null").groupBy(*KEY, "model_type").agg(F.sum("value").alias("fcast"))
    actuals = actuals_rollup(actuals_load, None, rules)
    error = F.abs(F.col("actuals") - F.col("fcast"))
    before = W.partitionBy("product_key", "bu_key", "model_type").orderBy(F.year("month") * 12 + F.month("month")).rangeBetween(-months_back, -1)
    scored = forecasts.join(actuals, KEY, "left").select(
        *KEY, "model_type", "fcast", "actuals", F.avg(error).over(before).alias("error"), F.count(error).over(before).cast("int").alias("scored"))
    order = F.struct(F.round("error", 6), -F.col("scored"), "model_type")
    best = scored.where("scored > 0").groupBy(*KEY).agg(F.min_by(F.struct("*"), order).alias("best"))
    return best.join(model_preference(model, None, rules), KEY, "left").select(
        *KEY, "best.model_type", F.col("best.scored").alias("scored_months"), F.col("best.error").alias("mean_abs_error"),
        F.col("best.fcast").alias("champion_fcast"), F.col("stats_fcast").alias("library_fcast"), "best.actuals")
