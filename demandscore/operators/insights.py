"""Analyses built on the conformed data: outliers, conflicts, history and approximate profiles.

These answer the questions a planning team asks after the monthly report: which inputs
repeat keys, which plan rows the filters drop, which model runs were added together, how each
model type would have scored, and how both forecasts fared over the whole history.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from demandscore.functions.keys import norm, pack_key, strip
from demandscore.functions.labels import MARKETING, STATS, TIE, winner_label
from demandscore.functions.numbers import clean_double, safe_ratio
from demandscore.operators.conform import (
    _bridge_with_group_key,
    _model_keyed,
    actuals_rollup,
    sku_bridge,
)
from demandscore.operators.score import kernel_sums, reportable
from demandscore.rules import DEFAULT_RULES, Rules


# --------------------------------------------------------------------------------------
# Input profiles
# --------------------------------------------------------------------------------------
def duplicate_key_report(plan: DataFrame, actuals_load: DataFrame, model: DataFrame) -> DataFrame:
    """Every input key that occurs more than once, with its rows and distinct whole rows.

    Two aggregation levels (whole row, then key) replace a per-key distinct count, so both
    steps combine map-side.
    """
    specs = [
        ("plan_forecast", plan, ["bu", "location", "geography", "product"]),
        ("actuals_load", actuals_load, ["product", "bu"]),
        ("model_forecast", model, ["product", "bu", "model_type", "run_id"]),
    ]
    parts = []
    for name, df, key in specs:
        whole = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
        per_key = whole.groupBy(*key, "month").agg(
            F.sum("_n").alias("rows"), F.count(F.lit(1)).alias("distinct_rows")
        ).where(F.col("rows") > 1)
        parts.append(per_key.select(
            F.lit(name).alias("input_name"), pack_key(*key).alias("key_text"), "month",
            F.col("rows").cast("bigint").alias("rows"), F.col("distinct_rows").cast("bigint").alias("distinct_rows"),
        ))
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def geography_outliers(plan: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Plan rows the geography filter drops, per month and raw geography value."""
    trimmed_ok = F.upper(strip("geography")) == F.lit(rules.geography)
    untrimmed_ok = F.upper(F.col("geography")) == F.lit(rules.geography)
    dropped = plan.where(~F.coalesce(untrimmed_ok, F.lit(False)))
    return dropped.groupBy(
        "month", "geography", F.coalesce(trimmed_ok, F.lit(False)).alias("padded_only")
    ).agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(clean_double("forecast_dollars")).alias("forecast_dollars"),
    )


def approx_distinct_skus(plan: DataFrame, relative_sd: float = 0.01) -> DataFrame:
    """Approximate distinct normalised SKUs per month and BU (HyperLogLog++)."""
    keyed = plan.where(F.col("product").isNotNull() & F.col("bu").isNotNull() & F.col("month").isNotNull())
    return keyed.groupBy("month", norm("bu").alias("bu")).agg(
        F.approx_count_distinct(norm("product"), relative_sd).alias("distinct_skus")
    )


def approx_wape_quantiles(fact: DataFrame, rules: Rules = DEFAULT_RULES, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of row-level WAPE per month, unit and BU."""
    rows = reportable(fact, rules).where(F.col("actuals") != 0).select(
        "month", "units", "bu_code", "bu_name",
        (F.col("stats_abs_error") / F.col("actuals")).alias("sw"),
        (F.col("marketing_abs_error") / F.col("actuals")).alias("mw"),
    )
    q = F.array(F.lit(0.5), F.lit(0.9))
    agg = rows.groupBy("month", "units", "bu_code", "bu_name").agg(
        F.count(F.lit(1)).alias("rows"),
        F.percentile_approx("sw", q, accuracy).alias("_s"),
        F.percentile_approx("mw", q, accuracy).alias("_m"),
    )
    return agg.select(
        "month", "units", "bu_code", "bu_name", "rows",
        F.col("_s")[0].alias("stats_p50"), F.col("_s")[1].alias("stats_p90"),
        F.col("_m")[0].alias("marketing_p50"), F.col("_m")[1].alias("marketing_p90"),
    )


# --------------------------------------------------------------------------------------
# Model output
# --------------------------------------------------------------------------------------
def model_type_leaderboard(fact: DataFrame, model: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Score every model type as its own forecast against the fact's actuals."""
    per_type = _model_keyed(model, None, rules).groupBy("month", "product_key", "bu_key", "model_type").agg(
        F.sum("value").alias("F")
    )
    rows = reportable(fact, rules).select(
        "month", "units", "bu_code", "bu_name", "actuals",
        norm("product").alias("product_key"), norm("bu_code").alias("bu_key"),
    )
    joined = rows.join(per_type, ["month", "product_key", "bu_key"], "inner")
    sums = joined.groupBy("month", "units", "bu_code", "bu_name", "model_type").agg(
        F.count(F.lit(1)).alias("fact_rows"),
        F.sum("actuals").alias("actuals_sum"),
        F.sum("F").alias("forecast_sum"),
        F.sum(F.abs(F.col("actuals") - F.col("F"))).alias("_err"),
    )
    return sums.select(
        "month", "units", "bu_code", "bu_name", "model_type", "fact_rows", "actuals_sum", "forecast_sum",
        safe_ratio(F.col("actuals_sum"), F.col("forecast_sum")).alias("ratio"),
        safe_ratio(F.col("_err"), F.col("actuals_sum")).alias("wape"),
    )


def stats_run_conflicts(model: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Keys whose preferred forecast adds several runs or several recommended rows."""
    keyed = _model_keyed(model, None, rules).where(F.col("month").isNotNull())
    is_pref = F.col("model_type") == F.lit(rules.preferred_model)
    sums = keyed.groupBy("month", "product_key", "bu_key").agg(
        F.count_if(is_pref).alias("n_pref"),
        F.count_distinct(F.when(is_pref, F.col("run_id"))).alias("pref_runs"),
        F.sum(F.when(is_pref, F.col("value"))).alias("pref_sum"),
        F.count_if(F.col("recommended")).alias("n_rec"),
        F.count_distinct(F.when(F.col("recommended"), F.col("run_id"))).alias("rec_runs"),
        F.sum(F.when(F.col("recommended"), F.col("value"))).alias("rec_sum"),
    )
    pref = F.col("n_pref") > 0
    out = sums.where(pref | (F.col("n_rec") > 0)).select(
        "month", "product_key", "bu_key",
        F.when(pref, F.lit("blend")).otherwise(F.lit("recommended")).alias("source"),
        F.when(pref, F.col("pref_runs")).otherwise(F.col("rec_runs")).cast("int").alias("runs"),
        F.when(pref, F.col("n_pref")).otherwise(F.col("n_rec")).cast("bigint").alias("counted_rows"),
        F.when(pref, F.col("pref_sum")).otherwise(F.col("rec_sum")).alias("stats_fcast"),
    )
    return out.where((F.col("runs") > 1) | ((F.col("source") == "recommended") & (F.col("counted_rows") > 1)))


# --------------------------------------------------------------------------------------
# Catalog and fact coverage
# --------------------------------------------------------------------------------------
def catalog_fanout(catalog: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Join keys that match more than one bridge row, with the groups behind them."""
    bridge = sku_bridge(catalog, rules).where(F.col("sku_key").isNotNull() & F.col("bu_key").isNotNull())
    return bridge.groupBy("sku_key", "bu_key").agg(
        F.count(F.lit(1)).alias("bridge_rows"),
        F.sort_array(F.collect_set("group_key")).alias("groups"),
    ).where(F.col("bridge_rows") > 1)


def unscored_actuals(fact: DataFrame, actuals_load: DataFrame, catalog: DataFrame,
                     rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Actuals that reach no fact row because no plan row maps to their group and BU."""
    rolled = actuals_rollup(actuals_load, None, rules).where(F.col("actuals") != 0)
    scored = fact.select("month", norm("product").alias("product_key"), norm("bu_code").alias("bu_key"))
    missing = rolled.join(scored, ["month", "product_key", "bu_key"], "left_anti")
    groups = _bridge_with_group_key(catalog, rules).select(
        F.col("group_norm").alias("product_key"), "bu_key", F.lit(True).alias("in_catalog")
    ).where(F.col("product_key").isNotNull() & F.col("bu_key").isNotNull()).distinct()
    return missing.join(groups, ["product_key", "bu_key"], "left").select(
        "month", "product_key", "bu_key", "actuals", F.coalesce(F.col("in_catalog"), F.lit(False)).alias("in_catalog")
    )


def negative_forecasts(fact: DataFrame) -> DataFrame:
    """Fact rows whose forecast is negative, or zero while actuals exist."""
    def bad(side: str):
        return (F.col(side) < 0) | ((F.col(side) == 0) & (F.col("actuals") != 0))

    flagged = fact.where(bad("stats_fcast") | bad("marketing_fcast"))
    flags = F.array_compact(F.array(
        F.when(bad("stats_fcast"), F.lit("stats")), F.when(bad("marketing_fcast"), F.lit("marketing"))
    ))
    return flagged.select(
        "month", "product", "bu_code", "bu_name", "prod_fam", "manager", "units",
        "actuals", "stats_fcast", "marketing_fcast", flags.alias("side_flags"),
    )


# --------------------------------------------------------------------------------------
# History
# --------------------------------------------------------------------------------------
def accuracy_history(fact: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Both metrics of both sides at total, BU, family and manager level for every month."""
    cols = ["month", "units", "bu_code", "bu_name", "prod_fam", "manager"]
    sets = [
        ["month", "units"],
        ["month", "units", "bu_code", "bu_name"],
        ["month", "units", "bu_code", "bu_name", "prod_fam"],
        ["month", "units", "bu_code", "bu_name", "manager"],
    ]
    sums = reportable(fact, rules).groupingSets(sets, *cols).agg(*kernel_sums(), F.grouping_id().alias("_gid"))
    gid = F.col("_gid")
    # Bits, most significant first: bu_code, bu_name, prod_fam, manager.
    level = (F.when(gid == 15, F.lit("total")).when(gid == 3, F.lit("bu"))
             .when(gid == 1, F.lit("prod_fam")).otherwise(F.lit("manager")))
    lv = F.col("level")
    label = F.when(lv == "prod_fam", F.col("prod_fam")).when(lv == "manager", F.col("manager"))
    out = sums.withColumn("level", level)
    return out.select(
        "month", "units", "level",
        F.when(lv == "total", F.lit("ALL")).otherwise(F.col("bu_code")).alias("bu_code"),
        F.when(lv == "total", F.lit("Total")).otherwise(F.col("bu_name")).alias("bu_name"),
        label.alias("label"),
        (lv.isin("prod_fam", "manager") & label.isNull()).alias("is_null_label"),
        F.col("A").alias("actuals_sum"),
        safe_ratio(F.col("A"), F.col("S")).alias("stats_ratio"),
        safe_ratio(F.col("A"), F.col("M")).alias("marketing_ratio"),
        safe_ratio(F.col("ES"), F.col("A")).alias("stats_wape"),
        safe_ratio(F.col("EM"), F.col("A")).alias("marketing_wape"),
    )


def trailing_accuracy(fact: DataFrame, span: int = 12, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Both sides' ratio and WAPE per month and BU over the ``span`` months ending there.

    Monthly sums per BU (and the all-BU total) are exploded to the ``span`` end months they
    contribute to and re-aggregated: ``span`` times a small aggregate, with no self-join and
    no unbounded window.  End months are those that have fact rows.
    """
    base = reportable(fact, rules)
    monthly = base.groupingSets(
        [["month", "units", "bu_code", "bu_name"], ["month", "units"]], "month", "units", "bu_code", "bu_name"
    ).agg(*kernel_sums(), F.grouping_id().alias("_gid"))
    is_total = F.col("_gid") != 0
    monthly = monthly.select(
        "month", "units",
        F.when(is_total, F.lit("ALL")).otherwise(F.col("bu_code")).alias("bu_code"),
        F.when(is_total, F.lit("Total")).otherwise(F.col("bu_name")).alias("bu_name"),
        "A", "S", "M", "ES", "EM",
    )
    shifted = monthly.withColumn(
        "end_month", F.explode(F.sequence(F.lit(0), F.lit(span - 1)))
    ).withColumn("end_month", F.add_months(F.col("month"), F.col("end_month")))
    # End months with fact rows: one row per month, a small set.
    ends = base.select(F.col("month").alias("end_month")).distinct()
    windowed = shifted.join(ends, "end_month", "left_semi").groupBy("end_month", "units", "bu_code", "bu_name").agg(
        F.count_distinct("month").cast("int").alias("months_present"),
        F.sum("A").alias("A"), F.sum("S").alias("S"), F.sum("M").alias("M"),
        F.sum("ES").alias("ES"), F.sum("EM").alias("EM"),
    )
    return windowed.select(
        "end_month", "units", "bu_code", "bu_name", "months_present",
        safe_ratio(F.col("A"), F.col("S")).alias("stats_ratio"),
        safe_ratio(F.col("A"), F.col("M")).alias("marketing_ratio"),
        safe_ratio(F.col("ES"), F.col("A")).alias("stats_wape"),
        safe_ratio(F.col("EM"), F.col("A")).alias("marketing_wape"),
    )


def _winner_counts(df: DataFrame, keys: list[str]) -> DataFrame:
    w = F.col("winner")
    return df.groupBy(*keys).agg(
        F.count_if(w == STATS).cast("int").alias("stats_wins"),
        F.count_if(w == MARKETING).cast("int").alias("marketing_wins"),
        F.count_if(w == TIE).cast("int").alias("ties"),
        F.count_if(w.isNull()).cast("int").alias("undecided"),
    )


def winner_history(totals_view: DataFrame, bu_view: DataFrame) -> DataFrame:
    """Months each side wins on accuracy ratio per BU and unit over a trend window."""
    totals = totals_view.select(
        "month", "units", F.lit("ALL").alias("bu_code"), F.lit("Total").alias("bu_name"),
        "stats_model_acc", "marketing_acc",
    )
    rows = totals.unionByName(bu_view.select(
        "month", "units", "bu_code", "bu_name", "stats_model_acc", "marketing_acc"))
    labelled = rows.withColumn(
        "winner", winner_label(F.col("stats_model_acc"), F.col("marketing_acc"), "closest_to_one")
    )
    counts = _winner_counts(labelled, ["units", "bu_code", "bu_name"])
    return counts.withColumn(
        "months",
        (F.col("stats_wins") + F.col("marketing_wins") + F.col("ties") + F.col("undecided")).cast("int"),
    )


def family_winner_counts(family_ranked: DataFrame, family_wape_ranked: DataFrame) -> DataFrame:
    """Per month, unit and BU: families each side wins on accuracy ratio and on WAPE."""
    keys = ["month", "units", "bu_code", "bu_name"]
    ratio = family_ranked.select(*keys, F.lit("accuracy_ratio").alias("metric"), "winner")
    wape = family_wape_ranked.select(*keys, F.lit("wape").alias("metric"), "winner")
    return _winner_counts(ratio.unionByName(wape), keys + ["metric"])


def error_contributors(fact: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Product groups ranked by the error they cause in each forecast, to show what to correct first.

    One row per month, unit, BU, forecast side and product: its absolute error, its bias (above 0
    when too much was forecast), its share of the group's error and the share up to its rank.
    """
    group = ["month", "units", "bu_code", "bu_name", "model_side"]
    sides = F.inline(F.array(*[
        F.struct(F.lit(side).alias("model_side"), F.col(f"{name}_abs_error").alias("error"),
                 (F.col(f"{name}_fcast") - F.col("actuals")).alias("over"))
        for side, name in (("stats_model", "stats"), ("marketing", "marketing"))
    ]))
    per_product = reportable(fact, rules).select(*group[:-1], "product", sides).groupBy(*group, "product").agg(
        F.sum("error").alias("abs_error"), F.sum("over").alias("bias"))
    everyone = W.partitionBy(*group)
    ranked = everyone.orderBy(F.round("abs_error", 6).desc(), F.col("product").asc_nulls_last())
    total = F.sum("abs_error").over(everyone)
    shared = per_product.select(
        *group, "product", F.row_number().over(ranked).alias("error_rank"), "abs_error",
        F.when(F.abs("bias") < 1e-6, F.lit(0.0)).otherwise(F.col("bias")).alias("bias"),
        safe_ratio(F.col("abs_error"), total).alias("share"))
    so_far = everyone.orderBy("error_rank").rowsBetween(W.unboundedPreceding, W.currentRow)
    return shared.withColumn("cumulative_share", F.sum("share").over(so_far))


def plan_revision_drift(snapshots: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """How each plan snapshot's forecast moved against the snapshot before it, per month, BU and SKU.

    Every summed row counts once as its own snapshot's and once as the next one's previous row, so
    one grouping pairs the two without a join of the plan with itself.
    """
    # One row per load; the window sees no more than that.
    loads = snapshots.select("snapshot_month").distinct().select(
        "snapshot_month", *[f(F.col("snapshot_month")).over(W.orderBy("snapshot_month")).alias(name)
                            for f, name in ((F.lag, "before"), (F.lead, "after"))])
    key = ["month", "bu", "product"]
    sums = snapshots.where(F.upper("geography") == rules.geography).groupBy(
        "snapshot_month", "month", norm("bu").alias("bu"), norm("product").alias("product")
    ).agg(F.sum("forecast_quantity").alias("quantity"), F.sum("forecast_dollars").alias("dollars"))
    sums = sums.join(F.broadcast(loads), "snapshot_month")
    both = sums.select(*key, "quantity", "dollars", F.inline(F.array(
        F.struct(F.col("snapshot_month"), F.col("before").alias("previous_snapshot"), F.lit(True).alias("now")),
        F.struct(F.col("after").alias("snapshot_month"), F.col("snapshot_month").alias("previous_snapshot"), F.lit(False).alias("now")),
    ))).where("snapshot_month is not null")
    paired = both.groupBy("snapshot_month", "previous_snapshot", *key).agg(
        F.bool_or("now").alias("present"), F.bool_or(~F.col("now")).alias("was_present"),
        *[F.max(F.when(when, F.col(v))).alias(name) for v in ("quantity", "dollars")
          for when, name in ((F.col("now"), f"forecast_{v}"), (~F.col("now"), f"previous_{v}"))])
    status = (F.when(F.col("previous_snapshot").isNull(), "first").when(~F.col("was_present"), "added")
              .when(~F.col("present"), "removed").otherwise("kept"))

    def change(v: str) -> Column:
        moved = F.coalesce(f"forecast_{v}", F.lit(0.0)) - F.coalesce(f"previous_{v}", F.lit(0.0))
        return F.when(F.col("previous_snapshot").isNotNull(), F.when(F.abs(moved) < 1e-6, F.lit(0.0)).otherwise(moved))

    lead = (F.year("month") - F.year("snapshot_month")) * 12 + F.month("month") - F.month("snapshot_month")
    return paired.select(
        "snapshot_month", "previous_snapshot", *key, lead.cast("int").alias("lead_months"),
        status.alias("status"),
        "forecast_quantity", "previous_quantity", change("quantity").alias("quantity_change"),
        "forecast_dollars", "previous_dollars", change("dollars").alias("dollar_change"))
