"""What planners act on: lasting bias, the best mix of both forecasts, the year's end, and effects of a master-data sync."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from demandscore.functions.keys import norm
from demandscore.functions.labels import winner_label
from demandscore.functions.numbers import safe_ratio
from demandscore.operators import masterdata
from demandscore.operators.conform import BUDGET, FORECAST, accuracy_fact, actuals_rollup, catalog_with_bu_names, model_preference, plan_rollup
from demandscore.operators.forecast import demand_forecast
from demandscore.operators.hindsight import KEY, _with_totals
from demandscore.operators.score import reportable
from demandscore.rules import DEFAULT_RULES, Rules
from demandscore.sources.tables import Inputs

#: Amounts below this are rounding noise of sums.
NOISE = 1e-6
FAMILY = ["units", "bu_code", "bu_name", "prod_fam"]
SERIES = ["units", "bu_code", "bu_name", "product"]


def _month_number() -> Column:
    return F.year("month") * 12 + F.month("month")


def _without_noise(amount: Column) -> Column:
    return F.when(F.abs(amount) < NOISE, 0.0).otherwise(amount)


def _months_with_actuals(actuals_load: DataFrame, rules: Rules) -> DataFrame:
    return actuals_rollup(actuals_load, None, rules).select("month").distinct()


def _keyed(rollup: DataFrame) -> DataFrame:
    return rollup.withColumns({"product_key": norm("group_key"), "bu_key": norm("bu_code")})


def persistent_bias(inputs: Inputs, least_months: int = 6, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Product groups that a forecast has missed in the same direction for at least ``least_months`` months in a row.

    Months without any actuals are left out.  A month in which the forecast was exact, or the group had no plan, ends
    a run.  ``ongoing`` marks runs that reach the latest month.
    """
    fact = reportable(accuracy_fact(inputs, None, rules), rules).join(_months_with_actuals(inputs.actuals, rules), "month", "left_semi")
    monthly = fact.groupBy("month", *SERIES).agg(*[F.sum(c).alias(c) for c in ("actuals", "stats_fcast", "marketing_fcast")])
    sides = [F.struct(F.lit(side).alias("model_side"), F.col(c).alias("forecast")) for side, c in (("stats_model", "stats_fcast"), ("marketing", "marketing_fcast"))]
    missed = monthly.select("month", *SERIES, "actuals", F.inline(F.array(*sides))).withColumn("error", _without_noise(F.col("forecast") - F.col("actuals"))).where("error != 0")
    run = [*SERIES, "model_side", "direction"]
    # Within a run, the month and its place among the months of the same direction rise together.
    numbered = missed.withColumn("direction", F.when(F.col("error") > 0, "over").otherwise("under")).withColumn(
        "start", _month_number() - F.row_number().over(W.partitionBy(*run).orderBy("month")))
    runs = numbered.groupBy(*run, "start").agg(
        F.min("month").alias("first_month"), F.max("month").alias("last_month"), F.count("*").cast("int").alias("months"),
        F.sum("error").alias("error_sum"), F.sum("forecast").alias("forecast_sum"), F.sum("actuals").alias("actuals_sum"))
    return runs.where(F.col("months") >= least_months).select(
        *SERIES, "model_side", "first_month", "last_month", "months", "direction", "error_sum", "forecast_sum", "actuals_sum",
        (F.col("last_month") == fact.agg(F.max("month")).scalar()).alias("ongoing"))


def combined_rows(fact: DataFrame, actuals_load: DataFrame, months_back: int = 12, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """The fact's rows with ``combined_fcast``, both forecasts mixed by the weight that fitted their family best before.

    The weight of a month is the least-squares one over the family's rows of the ``months_back`` months before it,
    so it could have been known then; without such rows, or if both forecasts agree on all, each counts half.
    """
    fact = reportable(fact, rules)
    closed = _months_with_actuals(actuals_load, rules).withColumn("closed", F.lit(True))
    apart, off = F.col("stats_fcast") - F.col("marketing_fcast"), F.col("actuals") - F.col("marketing_fcast")
    sums = fact.join(closed, "month", "left").groupBy("month", *FAMILY).agg(
        F.count("closed").alias("rows"), F.max(F.when(F.col("closed"), F.abs(apart))).alias("most_apart"),
        F.sum(F.when(F.col("closed"), apart * apart)).alias("squares"), F.sum(F.when(F.col("closed"), apart * off)).alias("products"))
    before = W.partitionBy(*FAMILY).orderBy(_month_number()).rangeBetween(-months_back, -1)
    fitted = F.greatest(F.lit(0.0), F.least(F.lit(1.0), F.try_divide(F.sum("products").over(before), F.sum("squares").over(before))))
    weights = sums.select(
        F.struct("month", *FAMILY).alias("family"), F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("training_rows"),
        F.when(F.max("most_apart").over(before) >= NOISE, fitted).otherwise(0.5).alias("stats_weight"))
    same = F.struct(*[fact[c] for c in ("month", *FAMILY)]).eqNullSafe(weights["family"])
    return fact.join(weights, same).drop("family").withColumn(
        "combined_fcast", F.col("stats_weight") * F.col("stats_fcast") + (1 - F.col("stats_weight")) * F.col("marketing_fcast"))


def combined_accuracy(rows: DataFrame) -> DataFrame:
    """WAPE of the combined forecast beside that of each forecast alone, per month and family."""
    errors = {"stats": F.col("stats_abs_error"), "marketing": F.col("marketing_abs_error"), "combined": F.abs(F.col("actuals") - F.col("combined_fcast"))}
    return rows.groupBy("month", *FAMILY, "training_rows", "stats_weight").agg(
        F.sum("combined_fcast").alias("combined_fcast"), *[safe_ratio(F.sum(e), F.sum("actuals")).alias(f"{side}_wape") for side, e in errors.items()])


def year_end_outlook(snapshots: DataFrame, catalog: DataFrame, actuals_load: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Where each year will end as seen from each plan snapshot: actuals of its closed months plus the plan for the rest.

    A month is closed for a snapshot if it came before it and has actuals.  ``previous_outlook`` is what the snapshot
    before said.  All snapshots are worked out in one pass.
    """
    plan = reportable(plan_rollup(snapshots.where("snapshot_month is not null"), catalog, None, rules, ["snapshot_month"], FORECAST | BUDGET), rules)
    closed = _months_with_actuals(actuals_load, rules).withColumn("has_actuals", F.lit(True))
    rows = _keyed(plan).join(actuals_rollup(actuals_load, None, rules), KEY, "left").join(closed, "month", "left")
    is_closed = F.col("has_actuals").isNotNull() & (F.col("month") < F.col("snapshot_month"))
    none = F.lit(0.0)
    year = _with_totals(rows.withColumn("year", F.year("month")), ["snapshot_month", "year", "units"], [
        F.sum(F.when(is_closed, F.coalesce("actuals", none)).otherwise(none)).alias("actuals_to_date"),
        F.sum(F.when(is_closed, none).otherwise(F.col("marketing_fcast"))).alias("forecast_to_go"), F.sum("budget").alias("budget")])
    # One short list: the months in which a plan was stored.
    stored = snapshots.agg(F.sort_array(F.collect_set("snapshot_month")).alias("all")).select(F.explode(F.transform(
        "all", lambda m, i: F.struct(m.alias("snapshot_month"), F.get("all", i - 1).alias("before")))).alias("s")).select("s.*")
    earlier = W.partitionBy("year", "units", "bu_code", "bu_name").orderBy("snapshot_month")
    outlook = year.withColumn("outlook", F.col("actuals_to_date") + F.col("forecast_to_go")).join(stored, "snapshot_month")
    return outlook.select(
        "snapshot_month", "year", "units", "bu_code", "bu_name", "actuals_to_date", "forecast_to_go", "outlook", "budget",
        _without_noise(F.col("outlook") - F.col("budget")).alias("budget_gap"),
        F.when(F.lag("snapshot_month").over(earlier) == F.col("before"), F.lag("outlook").over(earlier)).alias("previous_outlook"))


def demand_model_vs_library(inputs: Inputs, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """The model library and the in-house demand model, scored on the same plan and actuals.

    One row per month, unit and BU and a total per month and unit.  ``library_rows`` and ``model_rows`` tell on how many
    of the ``fact_rows`` each had a forecast; where it had none it counts as 0.  There is no winner if one had none at all.
    """
    ours = model_preference(demand_forecast(inputs.actuals, rules=rules), None, rules).select(*KEY, F.col("stats_fcast").alias("model"))
    library = model_preference(inputs.model, None, rules).select(*KEY, F.col("stats_fcast").alias("library"))
    rows = _keyed(reportable(plan_rollup(inputs.plan, inputs.catalog, None, rules), rules))
    rows = rows.join(actuals_rollup(inputs.actuals, None, rules), KEY, "left").join(library, KEY, "left").join(ours, KEY, "left")
    actuals, sides = F.coalesce("actuals", F.lit(0.0)), ("library", "model")
    sums = [F.count("*").alias("fact_rows"), F.sum(actuals).alias("actuals_sum")]
    for side in sides:
        forecast = F.coalesce(side, F.lit(0.0))
        sums += [F.count(side).alias(f"{side}_rows"), F.sum(forecast).alias(f"{side}_sum"), F.sum(F.abs(actuals - forecast)).alias(f"{side}_error")]
    scored = _with_totals(rows, ["month", "units"], sums)
    for side in sides:
        scored = scored.withColumns({
            f"{side}_ratio": safe_ratio(F.col("actuals_sum"), F.col(f"{side}_sum")), f"{side}_wape": safe_ratio(F.col(f"{side}_error"), F.col("actuals_sum"))})
    both = F.least("library_rows", "model_rows") > 0
    winners = [F.when(both, winner_label(F.col(f"library_{metric}"), F.col(f"model_{metric}"), mode, ("library", "demand_model"))).alias(f"{metric}_winner")
               for metric, mode in (("ratio", "closest_to_one"), ("wape", "lower"))]
    return scored.select("month", "units", "bu_code", "bu_name", "fact_rows", "library_rows", "model_rows",
                         "library_ratio", "model_ratio", "library_wape", "model_wape", *winners)


def sync_impact(inputs: Inputs, run_time: dt.datetime, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Family results of reports that use the product dimension, before and after the approved master-data updates.

    Nothing is written.  Both versions of the catalog are scored in one pass against the same plan, model and actuals.
    """
    approval = masterdata.sync_approval(masterdata.sync_triage(inputs.catalog, inputs.dim_product), inputs.sync_exclusion)
    versions = {"before": inputs.dim_product, "after": masterdata.sync_apply(inputs.dim_product, approval, run_time)}
    before, after = (plan_rollup(inputs.plan, catalog_with_bu_names(dim, inputs.dim_bu), None, rules).withColumn("version", F.lit(v)) for v, dim in versions.items())
    rows = _keyed(reportable(before.unionByName(after), rules)).join(actuals_rollup(inputs.actuals, None, rules), KEY, "left").join(
        model_preference(inputs.model, None, rules), KEY, "left").na.fill(0.0, ["actuals", "stats_fcast", "marketing_fcast"])
    measures = ("actuals", "stats_fcast", "marketing_fcast")
    # First per product, so that counting products needs no distinct.
    products = rows.groupBy("month", *FAMILY, "group_key").agg(
        *[F.count_if(F.col("version") == v).alias(f"rows_{v}") for v in versions],
        *[F.sum(F.when(F.col("version") == v, F.col(c))).alias(f"{c}_{v}") for v in versions for c in measures])
    families = products.groupBy("month", *FAMILY).agg(
        *[F.sum(f"rows_{v}").alias(f"rows_{v}") for v in versions],
        *[F.count_if((F.col(f"rows_{v}") > 0) & F.col("group_key").isNotNull()).alias(f"products_{v}") for v in versions],
        *[F.sum(f"{c}_{v}").alias(f"{c}_{v}") for v in versions for c in measures])
    for v in versions:
        families = families.withColumns({
            f"products_{v}": F.when(F.col(f"rows_{v}") > 0, F.col(f"products_{v}")),
            f"stats_ratio_{v}": safe_ratio(F.col(f"actuals_{v}"), F.col(f"stats_fcast_{v}")),
            f"marketing_ratio_{v}": safe_ratio(F.col(f"actuals_{v}"), F.col(f"marketing_fcast_{v}"))})
    same, pairs = F.col("presence") == "both", []
    for c in ("products", "actuals", "stats_ratio", "marketing_ratio"):
        b, a = F.col(f"{c}_before"), F.col(f"{c}_after")
        same &= b.eqNullSafe(a) | F.coalesce(F.abs(b - a) <= 1e-9 * F.greatest(F.abs(b), F.abs(a)), F.lit(False))
        pairs += [b, a]
    presence = F.when(F.col("rows_after") == 0, "before_only").when(F.col("rows_before") == 0, "after_only").otherwise("both")
    return families.withColumn("presence", presence).select("month", *FAMILY, "presence", *pairs, (~same).alias("changed"))
