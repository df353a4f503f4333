"""Ranking: winner labels, section order and positions for presenting the dashboards.

Positions are ``row_number`` values over small partitions (one month, BU and unit), so no
window ever sees more than one dashboard section.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from demandscore.functions.keys import strip
from demandscore.functions.labels import winner_label, winner_rank
from demandscore.rules import DEFAULT_RULES, Rules

# Stand-in sort key that places blank managers and products last.
BLANK_SORTS_AS = "ZZZZZZ"


def _bu_section(rules: Rules) -> Column:
    section = None
    for code, order in rules.bu_order:
        section = (F.when(F.col("bu_code") == F.lit(code), F.lit(order)) if section is None
                   else section.when(F.col("bu_code") == F.lit(code), F.lit(order)))
    return section.otherwise(F.lit(rules.other_bu_order))


def totals_ranked(totals: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Totals dashboard with winners, fixed section order and a position per month."""
    label = F.when(
        F.col("metric") == F.lit("accuracy_ratio"),
        winner_label(F.col("stats_model"), F.col("marketing"), "closest_to_one"),
    ).otherwise(winner_label(F.col("stats_model"), F.col("marketing"), "lower"))
    section = F.when(F.col("scope") == F.lit("Total"), F.lit(0)).otherwise(_bu_section(rules))
    labelled = totals.withColumn("winner", label).withColumn(
        "winner_rank", winner_rank(F.col("winner"))
    ).withColumn("section", section.cast("int"))
    unit_order = F.when(F.col("units") == F.lit(rules.quantity_unit), 0).otherwise(1)
    metric_order = F.when(F.col("metric") == F.lit("accuracy_ratio"), 0).otherwise(1)
    w = Window.partitionBy("month").orderBy(
        F.col("section"), F.col("bu_code").asc_nulls_last(), unit_order, metric_order,
        F.col("bu_name").asc_nulls_last(),
    )
    return labelled.select(
        "month", "units", "scope", "bu_code", "bu_name", "metric", "stats_model", "marketing",
        "winner", "winner_rank", "section",
        F.row_number().over(w).cast("int").alias("position"),
        (F.col("metric") == F.lit("wape")).alias("hidden"),
    )


def _ranked(df: DataFrame, mode: str, label_col: str, order: list[Column]) -> DataFrame:
    labelled = df.withColumn("winner", winner_label(F.col("stats_model"), F.col("marketing"), mode))
    labelled = labelled.withColumn("winner_rank", winner_rank(F.col("winner")))
    w = Window.partitionBy("month", "bu_code", "bu_name", "units").orderBy(F.col("winner_rank"), *order)
    return labelled.select(
        "month", "units", "bu_code", "bu_name", label_col, "stats_model", "marketing",
        "winner", "winner_rank", F.row_number().over(w).cast("int").alias("position"),
    )


def family_ranked(family_accuracy: DataFrame) -> DataFrame:
    """Families by who wins on accuracy ratio, then by trimmed lower-cased name."""
    return _ranked(
        family_accuracy.where(F.col("prod_fam").isNotNull()), "closest_to_one", "prod_fam",
        [F.lower(strip("prod_fam")), F.col("prod_fam")],
    )


def family_wape_ranked(family_wape: DataFrame) -> DataFrame:
    """Families by who has the lower WAPE, then by name as stored (case-sensitive)."""
    return _ranked(
        family_wape.where(F.col("prod_fam").isNotNull()), "lower", "prod_fam", [F.col("prod_fam")]
    )


def manager_ranked(manager: DataFrame) -> DataFrame:
    """Managers by who wins on accuracy ratio, then by manager as stored."""
    ratios = manager.where(
        (F.col("metric") == F.lit("accuracy_ratio")) & F.col("manager").isNotNull()
    ).drop("metric")
    return _ranked(ratios, "closest_to_one", "manager", [F.col("manager")])


def blank(c: str) -> Column:
    """NULL, or nothing but white space."""
    return F.col(c).isNull() | (strip(c) == F.lit(""))


def _blank_last(c: str) -> Column:
    trimmed = strip(c)
    return F.when(F.col(c).isNull() | (trimmed == F.lit("")), F.lit(BLANK_SORTS_AS)).otherwise(trimmed)


def product_ranked(product: DataFrame) -> DataFrame:
    """One row per product group (smallest manager, NULL last), ranked, with a hidden flag."""
    keep = Window.partitionBy("month", "units", "bu_code", "bu_name", "product").orderBy(
        F.col("manager").asc_nulls_last()
    )
    one = product.where(F.col("product").isNotNull()).withColumn("_k", F.row_number().over(keep)).where(
        F.col("_k") == 1
    )
    labelled = one.withColumn(
        "winner", winner_label(F.col("stats_model"), F.col("marketing"), "closest_to_one")
    ).withColumn("winner_rank", winner_rank(F.col("winner")))
    hidden = (
        blank("product") | blank("manager")
        | F.col("stats_model").isNull() | F.col("marketing").isNull()
        | ((F.col("stats_model") == 0) & (F.col("marketing") == 0))
    )
    w = Window.partitionBy("month", "bu_code", "bu_name", "units").orderBy(
        F.col("winner_rank"), _blank_last("manager"), _blank_last("product"), F.col("product")
    )
    return labelled.select(
        "month", "units", "bu_code", "bu_name", "product", "manager", "stats_model", "marketing",
        "winner", "winner_rank", hidden.alias("hidden"),
        F.row_number().over(w).cast("int").alias("position"),
    )
