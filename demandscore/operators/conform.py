"""Conformance: four inputs into one fact at product group x business unit x month.

The plan drives the fact.  Plan rows join the catalog through its exploded SKU list (the
bridge), actuals and model output join on the product group, and every measure is summed
before it is joined, so that a repeated key never multiplies another input's values by
accident.  Month is a key throughout, so a multi-month run is the union of single months.

Scale notes.  The plan is by far the largest input and its umbrella product can hold a large
share of all rows.  ``plan_rollup`` therefore aggregates the plan per (month, SKU key, BU key,
route) *before* the bridge join; the partial aggregation runs map-side, so the hot key
reaches the join as a handful of rows instead of a third of the table.  Per-row outputs
(``mapped_plan_detail``, ``skipped_plan_rows``) keep the row-level join, with the umbrella
key salted: its plan rows are spread over ``Rules.hot_key_salts`` partitions and its few
bridge rows repeated once per salt.  The bridge is never force-broadcast because the catalog
grows with the business; AQE broadcasts it when its measured size is small.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from demandscore.functions.dates import MonthLike, first_of_month, in_months
from demandscore.functions.keys import alias_bu, norm, strip
from demandscore.functions.numbers import clean_double
from demandscore.rules import DEFAULT_RULES, Rules
from demandscore.schemas import FACT_COLUMNS
from demandscore.sources.tables import Inputs

Months = Iterable[MonthLike] | None

BRIDGE_COLUMNS = [
    "group_key", "bu_code", "bu_name", "prod_fam", "manager", "units", "sku", "sku_key", "bu_key",
]
ATTRIBUTES = ["group_key", "bu_code", "bu_name", "prod_fam", "manager", "units"]
# Measures of the plan, each by name with its quantity and its dollar column.
FORECAST = {"marketing_fcast": ("forecast_quantity", "forecast_dollars")}
BUDGET = {"budget": ("budget_quantity", "budget_dollars")}


# --------------------------------------------------------------------------------------
# Catalog bridge
# --------------------------------------------------------------------------------------
def _bridge_with_group_key(catalog: DataFrame, rules: Rules) -> DataFrame:
    is_alias = F.col("bu_code") == F.lit(rules.bu_alias_from)
    aliased = catalog.select(
        "group_key",
        F.when(is_alias, F.lit(rules.bu_alias_to)).otherwise(F.col("bu_code")).alias("bu_code"),
        F.when(is_alias, F.lit(rules.bu_alias_to)).otherwise(F.col("bu_name")).alias("bu_name"),
        "prod_fam",
        "manager",
        F.lower(strip("units")).alias("units"),
        F.explode_outer(F.split(F.col("sku_list"), "[|]")).alias("_piece"),
    )
    keyed = aliased.select(
        *ATTRIBUTES,
        strip("_piece").alias("sku"),
        norm("bu_code").alias("bu_key"),
        norm("group_key").alias("group_norm"),
    ).withColumn("_sku_key", norm("sku"))
    # Members of the umbrella group also answer to the umbrella key: one extra row each,
    # produced in the same pass by exploding a one- or two-element array.
    is_member = (F.col("bu_key") == F.lit(rules.umbrella_bu)) & F.col("group_norm").isin(
        *rules.umbrella_members
    )
    keys = F.when(is_member, F.array(F.col("_sku_key"), F.lit(rules.umbrella_key))).otherwise(
        F.array(F.col("_sku_key"))
    )
    return keyed.select(
        *ATTRIBUTES, "sku", F.explode(keys).alias("sku_key"), "bu_key", "group_norm"
    )


def sku_bridge(catalog: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """One row per catalog row and SKU piece, with normalised join keys.

    Nothing is deduplicated: a repeated catalog row gives repeated bridge rows, which is
    what makes the plan count several times downstream.  Members of the routed umbrella
    groups get one extra row under the umbrella key.
    """
    return _bridge_with_group_key(catalog, rules).select(*BRIDGE_COLUMNS)


# --------------------------------------------------------------------------------------
# Actuals
# --------------------------------------------------------------------------------------
def current_actuals(actuals_load: DataFrame) -> DataFrame:
    """The latest delivered row per (product, bu, month) exactly as delivered.

    Latest means greatest load time, then batch id; within one batch the greatest actuals
    (NULL lowest), then bookings.  A max over a struct is an aggregate, so repeated
    deliveries of a key collapse map-side before the shuffle.
    """
    best = (
        actuals_load.where(
            F.col("product").isNotNull() & F.col("bu").isNotNull() & F.col("month").isNotNull()
        )
        .groupBy("product", "bu", "month")
        .agg(
            F.max(
                F.struct(
                    "load_dtm", "load_batch_id", "actuals", "bookings", "source_file"
                )
            ).alias("r")
        )
    )
    return best.select(
        "product", "bu", "month",
        F.col("r.actuals").alias("actuals"),
        F.col("r.bookings").alias("bookings"),
        F.col("r.source_file").alias("source_file"),
        F.col("r.load_batch_id").alias("load_batch_id"),
        F.col("r.load_dtm").alias("load_dtm"),
    )


def actuals_rollup(actuals_load: DataFrame, months: Months = None, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Current actuals summed per month, normalised product group and aliased BU."""
    current = current_actuals(actuals_load.where(in_months("month", months)))
    keyed = current.select(
        first_of_month("month").alias("month"),
        norm("product").alias("product_key"),
        alias_bu(norm("bu"), rules).alias("bu_key"),
        "actuals",
    ).where(F.col("product_key").isNotNull() & F.col("bu_key").isNotNull())
    return keyed.groupBy("month", "product_key", "bu_key").agg(
        F.coalesce(F.sum("actuals"), F.lit(0.0)).alias("actuals")
    )


# --------------------------------------------------------------------------------------
# Statistical model
# --------------------------------------------------------------------------------------
def _model_keyed(model: DataFrame, months: Months, rules: Rules) -> DataFrame:
    return model.where(in_months("month", months)).select(
        first_of_month("month").alias("month"),
        norm("product").alias("product_key"),
        alias_bu(norm("bu"), rules).alias("bu_key"),
        norm("model_type").alias("model_type"),
        F.coalesce(clean_double("forecast_value"), F.lit(0.0)).alias("value"),
        F.coalesce(F.col("recommended_model"), F.lit(False)).alias("recommended"),
        "run_id",
    ).where(F.col("product_key").isNotNull() & F.col("bu_key").isNotNull())


def model_preference(model: DataFrame, months: Months = None, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Preferred statistical forecast per month, group and BU.

    The preferred model's rows win by being present (an all-NULL preferred model sums to
    0); otherwise the recommended candidates are added up.  Several runs add together.
    """
    is_pref = F.col("model_type") == F.lit(rules.preferred_model)
    sums = _model_keyed(model, months, rules).groupBy("month", "product_key", "bu_key").agg(
        F.count_if(is_pref).alias("n_pref"),
        F.sum(F.when(is_pref, F.col("value"))).alias("pref_sum"),
        F.count_if(F.col("recommended")).alias("n_rec"),
        F.sum(F.when(F.col("recommended"), F.col("value"))).alias("rec_sum"),
    )
    return sums.where((F.col("n_pref") > 0) | (F.col("n_rec") > 0)).select(
        "month", "product_key", "bu_key",
        F.when(F.col("n_pref") > 0, F.col("pref_sum")).otherwise(F.col("rec_sum")).alias("stats_fcast"),
        F.when(F.col("n_pref") > 0, F.lit("blend")).otherwise(F.lit("recommended")).alias("source"),
    )


# --------------------------------------------------------------------------------------
# Plan
# --------------------------------------------------------------------------------------
def _route(rules: Rules) -> Column:
    """Umbrella plan rows at a routed location belong to one member group only."""
    loc = norm("location")
    target = None
    for location, group in rules.location_routes:
        target = (F.when(loc == F.lit(location), F.lit(group)) if target is None
                  else target.when(loc == F.lit(location), F.lit(group)))
    is_umbrella = (F.col("bu_key") == F.lit(rules.umbrella_bu)) & (
        F.col("sku_key") == F.lit(rules.umbrella_key)
    )
    return F.when(is_umbrella, target)


def plan_keyed(plan: DataFrame, months: Months = None, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Plan rows of the report months in the kept geography, with join keys and route."""
    bu_key = norm("bu")
    if rules.alias_plan_bu:
        bu_key = alias_bu(bu_key, rules)
    filtered = plan.where(
        in_months("month", months) & (F.upper(F.col("geography")) == F.lit(rules.geography))
    )
    keyed = filtered.select(
        "*", norm("product").alias("sku_key"), bu_key.alias("bu_key")
    )
    return keyed.withColumn("route", _route(rules))


def _joinable_bridge(catalog: DataFrame, rules: Rules) -> DataFrame:
    return _bridge_with_group_key(catalog, rules).where(
        F.col("sku_key").isNotNull() & F.col("bu_key").isNotNull()
    )


def _measure_by_unit(quantity: Column, dollars: Column, rules: Rules) -> Column:
    return F.when(F.col("units") == F.lit(rules.quantity_unit), quantity).otherwise(dollars)


def _is_umbrella(rules: Rules) -> Column:
    return (F.col("sku_key") == F.lit(rules.umbrella_key)) & (F.col("bu_key") == F.lit(rules.umbrella_bu))


def _salt_plan(p: DataFrame, rules: Rules) -> DataFrame:
    """Spread umbrella plan rows over ``hot_key_salts`` join partitions.

    The salt is a hash of the row's own values, so a recomputed task (after an executor is
    lost) assigns every row the same salt again.
    """
    row_hash = F.xxhash64(*[F.col(c) for c in p.columns])
    salt = F.when(_is_umbrella(rules), F.pmod(row_hash, F.lit(rules.hot_key_salts))).otherwise(F.lit(0))
    return p.withColumn("_salt", salt.cast("int"))


def _salt_bridge(b: DataFrame, rules: Rules) -> DataFrame:
    """Repeat the umbrella key's few bridge rows once per salt; other rows keep salt 0."""
    salts = F.when(_is_umbrella(rules), F.sequence(F.lit(0), F.lit(rules.hot_key_salts - 1))).otherwise(
        F.array(F.lit(0)))
    return b.withColumn("_salt", F.explode(salts))


def mapped_plan_detail(
    plan: DataFrame, catalog: DataFrame, months: Months = None, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Every (plan row, bridge row) match that survives routing, with its measure.

    The umbrella key is salted on both sides so its plan rows are joined by many tasks.
    """
    p = _salt_plan(plan_keyed(plan, months, rules), rules)
    b = _salt_bridge(_joinable_bridge(catalog, rules).drop("sku"), rules)
    joined = p.join(b, ["sku_key", "bu_key", "_salt"], "inner").where(
        F.col("route").isNull() | (F.col("route") == F.col("group_norm")))
    measure = _measure_by_unit(
        F.coalesce(clean_double("forecast_quantity"), F.lit(0.0)),
        F.coalesce(clean_double("forecast_dollars"), F.lit(0.0)),
        rules,
    )
    return joined.select("bu", "product", "month", *ATTRIBUTES, measure.alias("marketing_fcast"))


def skipped_plan_rows(
    plan: DataFrame, catalog: DataFrame, months: Months = None, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Plan rows that match no bridge row, each listed with the fixed reason.

    Routing is not considered, and NULL keys never match, so such rows are always listed.
    """
    p = _salt_plan(plan_keyed(plan, months, rules), rules)
    keys = _salt_bridge(_joinable_bridge(catalog, rules).select("sku_key", "bu_key"), rules)
    return p.join(keys, ["sku_key", "bu_key", "_salt"], "left_anti").select(
        "bu", "product", "month", F.lit(rules.skip_reason).alias("reason")
    )


def plan_rollup(
    plan: DataFrame, catalog: DataFrame, months: Months = None, rules: Rules = DEFAULT_RULES, by: Sequence[str] = (),
    measures: Mapping[str, tuple[str, str]] = FORECAST,
) -> DataFrame:
    """Plan measures per month and catalog attribute combination, and per value of the plan's columns ``by``.

    The marketing forecast equals the sum of ``mapped_plan_detail``, but is computed by first summing both
    plan columns per (month, SKU key, BU key, route): each bridge match then adds the pre-summed value
    instead of one value per plan row.
    """
    columns = [c for pair in measures.values() for c in pair]
    p = plan_keyed(plan, months, rules)
    pre = p.groupBy(first_of_month("month").alias("month"), *by, "sku_key", "bu_key", "route").agg(
        *[F.sum(F.coalesce(clean_double(c), F.lit(0.0))).alias(f"_{c}") for c in columns])
    joined = pre.join(_joinable_bridge(catalog, rules), ["sku_key", "bu_key"], "inner").where(
        F.col("route").isNull() | (F.col("route") == F.col("group_norm"))
    )
    return joined.groupBy("month", *by, *ATTRIBUTES).agg(*[
        F.sum(_measure_by_unit(F.col(f"_{quantity}"), F.col(f"_{dollars}"), rules)).alias(name)
        for name, (quantity, dollars) in measures.items()])


# --------------------------------------------------------------------------------------
# Fact
# --------------------------------------------------------------------------------------
def fact_from_parts(rollup: DataFrame, actuals: DataFrame, stats: DataFrame) -> DataFrame:
    """Attach summed actuals and stats to the plan rollup and compute absolute errors."""
    keyed = rollup.withColumn("product_key", norm("group_key")).withColumn("bu_key", norm("bu_code"))
    joined = keyed.join(actuals, ["month", "product_key", "bu_key"], "left").join(
        stats.select("month", "product_key", "bu_key", "stats_fcast"),
        ["month", "product_key", "bu_key"],
        "left",
    )
    a = F.coalesce(F.col("actuals"), F.lit(0.0))
    s = F.coalesce(F.col("stats_fcast"), F.lit(0.0))
    m = F.coalesce(F.col("marketing_fcast"), F.lit(0.0))
    return joined.select(
        "month",
        F.col("group_key").alias("product"),
        "bu_code", "bu_name", "prod_fam", "manager", "units",
        a.alias("actuals"),
        s.alias("stats_fcast"),
        m.alias("marketing_fcast"),
        F.abs(a - s).alias("stats_abs_error"),
        F.abs(a - m).alias("marketing_abs_error"),
    )


def accuracy_fact(inputs: Inputs, months: Months = None, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """The conformed fact for the report months (all months when ``months`` is None)."""
    months = None if months is None else list(months)
    rollup = plan_rollup(inputs.plan, inputs.catalog, months, rules)
    return fact_from_parts(
        rollup,
        actuals_rollup(inputs.actuals, months, rules),
        model_preference(inputs.model, months, rules),
    ).select(*FACT_COLUMNS)


@dataclass(frozen=True)
class Conformed:
    """All outputs of one conformance run, sharing their sub-plans."""

    fact: DataFrame
    skipped: DataFrame
    detail: DataFrame
    plan_rollup: DataFrame
    actuals_rollup: DataFrame
    model_preference: DataFrame


def conform(inputs: Inputs, months: Months = None, rules: Rules = DEFAULT_RULES) -> Conformed:
    months = None if months is None else list(months)
    rollup = plan_rollup(inputs.plan, inputs.catalog, months, rules)
    actuals = actuals_rollup(inputs.actuals, months, rules)
    stats = model_preference(inputs.model, months, rules)
    return Conformed(
        fact=fact_from_parts(rollup, actuals, stats).select(*FACT_COLUMNS),
        skipped=skipped_plan_rows(inputs.plan, inputs.catalog, months, rules),
        detail=mapped_plan_detail(inputs.plan, inputs.catalog, months, rules),
        plan_rollup=rollup,
        actuals_rollup=actuals,
        model_preference=stats,
    )


def catalog_with_bu_names(dim_product: DataFrame, dim_bu: DataFrame) -> DataFrame:
    """Build the catalog at product x BU grain from the product and BU dimensions.

    The BU name comes from an exact code match and defaults to the code itself.  The BU
    dimension is one row per business unit; AQE broadcasts it by its measured size.
    """
    bu = dim_bu.select(F.col("bu_code").alias("_code"), F.col("bu_name").alias("_name"))
    joined = dim_product.join(bu, dim_product["bu_code"] == bu["_code"], "left")
    return joined.select(
        F.col("product_code").alias("group_key"),
        "bu_code",
        F.coalesce(F.col("_name"), F.col("bu_code")).alias("bu_name"),
        "sku_list", "prod_fam", "manager", "units",
    )
