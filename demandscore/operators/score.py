"""Scoring: accuracy ratio and WAPE of both forecasts over groups of fact rows.

With A the actuals and F one side's forecast, summed over a group's fact rows:

* accuracy ratio = sum(A) / sum(F), unbounded and best at 1;
* WAPE = sum(|A - F|) / sum(A), best at 0, with the absolute error taken per fact row.

Each metric is NULL exactly when its denominator is 0.  Only units 'quantity' and 'dollars'
reach the dashboards; they are never added together, so ``units`` is in every key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from demandscore.functions.numbers import safe_ratio
from demandscore.rules import DEFAULT_RULES, Rules


def reportable(fact: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    return fact.where(F.col("units").isin(*rules.reportable_units))


def kernel_sums() -> list[Column]:
    """The five sums every metric is built from."""
    return [
        F.sum("actuals").alias("A"),
        F.sum("stats_fcast").alias("S"),
        F.sum("marketing_fcast").alias("M"),
        F.sum("stats_abs_error").alias("ES"),
        F.sum("marketing_abs_error").alias("EM"),
    ]


def stats_ratio() -> Column:
    return safe_ratio(F.col("A"), F.col("S"))


def marketing_ratio() -> Column:
    return safe_ratio(F.col("A"), F.col("M"))


def stats_wape() -> Column:
    return safe_ratio(F.col("ES"), F.col("A"))


def marketing_wape() -> Column:
    return safe_ratio(F.col("EM"), F.col("A"))


def _metric_rows(ratio: bool = True, wape: bool = True) -> Column:
    rows = []
    if ratio:
        rows.append(F.struct(F.lit("accuracy_ratio").alias("metric"), stats_ratio().alias("stats_model"),
                             marketing_ratio().alias("marketing")))
    if wape:
        rows.append(F.struct(F.lit("wape").alias("metric"), stats_wape().alias("stats_model"),
                             marketing_wape().alias("marketing")))
    return F.inline(F.array(*rows))


def totals_dashboard(fact: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Both metrics per month, unit and BU, plus an all-BU total (scope 'Total', code 'ALL').

    One grouping-sets aggregate computes the BU rows and the total in a single pass.
    """
    keys = ["month", "units", "bu_code", "bu_name"]
    sums = reportable(fact, rules).groupingSets(
        [["month", "units", "bu_code", "bu_name"], ["month", "units"]], *keys
    ).agg(*kernel_sums(), F.grouping_id().alias("_gid"))
    is_total = F.col("_gid") != 0
    return sums.select(
        "month", "units",
        F.when(is_total, F.lit("Total")).otherwise(F.lit("BU")).alias("scope"),
        F.when(is_total, F.lit("ALL")).otherwise(F.col("bu_code")).alias("bu_code"),
        F.when(is_total, F.lit("Total")).otherwise(F.col("bu_name")).alias("bu_name"),
        _metric_rows(),
    )


def family_accuracy_dashboard(fact: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Accuracy ratio of both forecasts per month, unit, BU and product family."""
    keys = ["month", "units", "bu_code", "bu_name", "prod_fam"]
    sums = reportable(fact, rules).groupBy(*keys).agg(*kernel_sums())
    return sums.select(*keys, stats_ratio().alias("stats_model"), marketing_ratio().alias("marketing"))


def family_wape_dashboard(fact: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """WAPE of both forecasts per month, unit, BU and product family."""
    keys = ["month", "units", "bu_code", "bu_name", "prod_fam"]
    sums = reportable(fact, rules).groupBy(*keys).agg(*kernel_sums())
    return sums.select(*keys, stats_wape().alias("stats_model"), marketing_wape().alias("marketing"))


def manager_dashboard(fact: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Both metrics per month, unit, BU and marketing manager."""
    keys = ["month", "units", "bu_code", "bu_name", "manager"]
    sums = reportable(fact, rules).groupBy(*keys).agg(*kernel_sums())
    return sums.select(*keys, _metric_rows())


def product_dashboard(fact: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Accuracy ratio per month, unit, BU, product group and manager."""
    keys = ["month", "units", "bu_code", "bu_name", "product", "manager"]
    sums = reportable(fact, rules).groupBy(*keys).agg(*kernel_sums())
    return sums.select(*keys, stats_ratio().alias("stats_model"), marketing_ratio().alias("marketing"))


DASHBOARDS = {
    "totals": totals_dashboard,
    "family_accuracy": family_accuracy_dashboard,
    "family_wape": family_wape_dashboard,
    "manager": manager_dashboard,
    "product": product_dashboard,
}

# Non-metric columns of each dashboard, in output order.
DASHBOARD_KEYS = {
    "totals": ["month", "units", "scope", "bu_code", "bu_name", "metric"],
    "family_accuracy": ["month", "units", "bu_code", "bu_name", "prod_fam"],
    "family_wape": ["month", "units", "bu_code", "bu_name", "prod_fam"],
    "manager": ["month", "units", "bu_code", "bu_name", "manager", "metric"],
    "product": ["month", "units", "bu_code", "bu_name", "product", "manager"],
}


def all_dashboards(fact: DataFrame, rules: Rules = DEFAULT_RULES) -> dict[str, DataFrame]:
    return {name: build(fact, rules) for name, build in DASHBOARDS.items()}


# Long form of all five dashboards: one grouping-sets aggregate over the fact, one row per
# dashboard row.  Columns a dashboard does not have are NULL, so rows of two sources match
# with null-safe equality on every key column.
LONG_KEYS = ["dashboard", "month", "units", "scope", "bu_code", "bu_name", "prod_fam", "manager", "product", "metric"]


def dashboards_long(fact: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    cols = ["month", "units", "bu_code", "bu_name", "prod_fam", "manager", "product"]
    sets = [
        ["month", "units"],
        ["month", "units", "bu_code", "bu_name"],
        ["month", "units", "bu_code", "bu_name", "prod_fam"],
        ["month", "units", "bu_code", "bu_name", "manager"],
        ["month", "units", "bu_code", "bu_name", "product", "manager"],
    ]
    g = reportable(fact, rules).groupingSets(sets, *cols).agg(*kernel_sums(), F.grouping_id().alias("_gid"))
    null = F.lit(None).cast("string")

    def row(dashboard, scope, bu_code, bu_name, prod_fam, manager, product, metric, s, m):
        return F.struct(
            F.lit(dashboard).alias("dashboard"), scope.alias("scope"), bu_code.alias("bu_code"),
            bu_name.alias("bu_name"), prod_fam.alias("prod_fam"), manager.alias("manager"),
            product.alias("product"), metric.alias("metric"), s.alias("stats_model"), m.alias("marketing"),
        )

    bu, name = F.col("bu_code"), F.col("bu_name")
    ratio, wape = F.lit("accuracy_ratio"), F.lit("wape")

    def totals(scope, code, label):
        return [row("totals", F.lit(scope), code, label, null, null, null, ratio, stats_ratio(), marketing_ratio()),
                row("totals", F.lit(scope), code, label, null, null, null, wape, stats_wape(), marketing_wape())]

    # grouping_id bits, most significant first: bu_code, bu_name, prod_fam, manager, product.
    gid = F.col("_gid")
    rows = (
        F.when(gid == 31, F.array(*totals("Total", F.lit("ALL"), F.lit("Total"))))
        .when(gid == 7, F.array(*totals("BU", bu, name)))
        .when(gid == 3, F.array(
            row("family_accuracy", null, bu, name, F.col("prod_fam"), null, null, null, stats_ratio(),
                marketing_ratio()),
            row("family_wape", null, bu, name, F.col("prod_fam"), null, null, null, stats_wape(), marketing_wape())))
        .when(gid == 5, F.array(
            row("manager", null, bu, name, null, F.col("manager"), null, ratio, stats_ratio(), marketing_ratio()),
            row("manager", null, bu, name, null, F.col("manager"), null, wape, stats_wape(), marketing_wape())))
        .otherwise(F.array(
            row("product", null, bu, name, null, F.col("manager"), F.col("product"), null, stats_ratio(),
                marketing_ratio())))
    )
    long = g.select("month", "units", F.inline(rows))
    return long.select(*LONG_KEYS, "stats_model", "marketing")
