"""Reconciliation: diff two versions of a table on their non-metric columns.

One grouping by the keys of both sides, stacked, serves the dashboard diff, the fact diff and
the trend tie-out.  Grouping treats NULL keys as equal and sums up each side before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from demandscore.functions.dates import MonthLike, parse_month
from demandscore.functions.keys import pack_key
from demandscore.operators import score
from demandscore.operators.conform import accuracy_fact
from demandscore.operators.trend import trend_long
from demandscore.rules import DEFAULT_RULES, Rules
from demandscore.schemas import FACT_KEY
from demandscore.sources.tables import Inputs

BOTH, LEFT_ONLY, RIGHT_ONLY = "both", "left_only", "right_only"


def compare(
    left: DataFrame, right: DataFrame, keys: Sequence[str], values: Sequence[str],
    suffixes: tuple[str, str] = ("source", "baseline"),
) -> DataFrame:
    """Match two frames on ``keys`` (NULL equal to NULL), which must be unique on each side.

    Returns the keys, ``presence`` ('both', 'left_only', 'right_only'), each value with a side
    suffix, and ``<value>_delta`` = left - right (NULL if either is NULL).
    """
    ls, rs = suffixes
    stacked = left.select(*keys, *values, F.lit(True).alias("_left")).unionByName(
        right.select(*keys, *values, F.lit(False).alias("_left")))
    on_left = F.col("_left")
    matched = stacked.groupBy(*keys).agg(
        F.bool_or(on_left).alias("_in_l"), F.bool_or(~on_left).alias("_in_r"),
        *[F.max(F.when(side, F.col(v))).alias(f"{v}_{s}") for v in values for s, side in ((ls, on_left), (rs, ~on_left))],
    )
    presence = F.when(F.col("_in_l") & F.col("_in_r"), F.lit(BOTH)).when(F.col("_in_l"), F.lit(LEFT_ONLY)).otherwise(F.lit(RIGHT_ONLY))
    value_cols = [F.col(f"{v}_{s}") for v in values for s in (ls, rs)]
    deltas = [(F.col(f"{v}_{ls}") - F.col(f"{v}_{rs}")).alias(f"{v}_delta") for v in values]
    return matched.select(*keys, presence.alias("presence"), *value_cols, *deltas)


def _dashboard_key_text() -> Column:
    """Each dashboard's own key columns other than month, packed as text."""
    d = F.col("dashboard")
    expr = None
    for name, keys in score.DASHBOARD_KEYS.items():
        packed = pack_key(*[F.col(k) for k in keys if k != "month"])
        expr = F.when(d == name, packed) if expr is None else expr.when(d == name, packed)
    return expr


def dashboard_diff_from_facts(source_fact: DataFrame, baseline_fact: DataFrame,
                              rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Row-by-row diff of the five dashboards built from two facts.

    Each side's dashboards come from one grouping-sets aggregate in long form, and one
    grouping matches them all.
    """
    diff = compare(score.dashboards_long(source_fact, rules), score.dashboards_long(baseline_fact, rules),
                   score.LONG_KEYS, ["stats_model", "marketing"])
    return diff.select(
        "dashboard", "month", _dashboard_key_text().alias("key_text"), "presence",
        F.col("stats_model_source").alias("stats_source"),
        F.col("marketing_source").alias("marketing_source"),
        F.col("stats_model_baseline").alias("stats_baseline"),
        F.col("marketing_baseline").alias("marketing_baseline"),
        F.col("stats_model_delta").alias("stats_delta"),
        F.col("marketing_delta").alias("marketing_delta"),
    )


def dashboard_diff(source: Inputs, baseline: Inputs, months=None, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Diff the dashboards of two plan sources over the same catalog, model and actuals.

    """
    return dashboard_diff_from_facts(accuracy_fact(source, months, rules), accuracy_fact(baseline, months, rules),
                                     rules)


def diff_summary(diff: DataFrame) -> DataFrame:
    """Per dashboard: rows matched, rows on one side only, and matched rows that changed."""
    presence = F.col("presence")
    one_null = (
        (F.col("stats_source").isNull() != F.col("stats_baseline").isNull())
        | (F.col("marketing_source").isNull() != F.col("marketing_baseline").isNull())
    )
    moved = ((F.col("stats_delta").isNotNull() & (F.col("stats_delta") != 0))
             | (F.col("marketing_delta").isNotNull() & (F.col("marketing_delta") != 0)))
    return diff.groupBy("dashboard").agg(
        F.count_if(presence == BOTH).alias("rows_both"),
        F.count_if(presence == LEFT_ONLY).alias("rows_left_only"),
        F.count_if(presence == RIGHT_ONLY).alias("rows_right_only"),
        F.count_if((presence == BOTH) & (moved | one_null)).alias("rows_changed"),
    )


def fact_diff_from_facts(source_fact: DataFrame, baseline_fact: DataFrame) -> DataFrame:
    diff = compare(source_fact, baseline_fact, FACT_KEY, ["actuals", "stats_fcast", "marketing_fcast"])
    return diff.select(
        *FACT_KEY, "presence",
        F.col("actuals_source"), F.col("stats_fcast_source").alias("stats_source"),
        F.col("marketing_fcast_source").alias("marketing_source"),
        F.col("actuals_baseline"), F.col("stats_fcast_baseline").alias("stats_baseline"),
        F.col("marketing_fcast_baseline").alias("marketing_baseline"),
        F.col("actuals_delta"), F.col("stats_fcast_delta").alias("stats_delta"),
        F.col("marketing_fcast_delta").alias("marketing_delta"),
    )


def fact_diff(source: Inputs, baseline: Inputs, months=None, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Fact rows of two plan sources side by side at the fact grain."""
    return fact_diff_from_facts(accuracy_fact(source, months, rules), accuracy_fact(baseline, months, rules))


def trend_tie_out(inputs: Inputs, anchor: MonthLike, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Check that the trend's anchor month agrees with the monthly dashboards."""
    a = parse_month(anchor)
    keys = ["units", "level", "bu_code", "bu_name", "prod_fam", "model_side"]
    trend = trend_long(inputs, a, 1, rules).where(F.col("view_level").isin("total", "bu", "prod_fam")).select(
        "units", F.col("view_level").alias("level"), "bu_code", "bu_name", "prod_fam", "model_side",
        F.col("metric_value").alias("value"),
    )
    fact = accuracy_fact(inputs, [a], rules)
    sides = F.inline(F.array(
        F.struct(F.lit("stats_model").alias("model_side"), F.col("stats_model").alias("value")),
        F.struct(F.lit("marketing").alias("model_side"), F.col("marketing").alias("value")),
    ))
    totals = score.totals_dashboard(fact, rules).where(F.col("metric") == "accuracy_ratio").select(
        "units",
        F.when(F.col("scope") == "Total", F.lit("total")).otherwise(F.lit("bu")).alias("level"),
        "bu_code", "bu_name", F.lit("").alias("prod_fam"), sides,
    )
    family = score.family_accuracy_dashboard(fact, rules).select(
        "units", F.lit("prod_fam").alias("level"), "bu_code", "bu_name", "prod_fam", sides,
    )
    dashboards = totals.unionByName(family)
    diff = compare(trend, dashboards, keys, ["value"], ("trend", "dashboard"))
    t, d = F.col("value_trend"), F.col("value_dashboard")
    agrees = (t.isNull() & d.isNull()) | (
        F.abs(t - d) <= F.lit(1e-9) * F.greatest(F.lit(1.0), F.abs(d))
    )
    return diff.select(
        *keys, "presence", t.alias("trend_value"), d.alias("dashboard_value"),
        F.coalesce(agrees, F.lit(False)).alias("agrees"),
    )
