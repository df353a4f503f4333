"""Planner analyses on small inputs, made up here, whose results were worked out by hand."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from demandscore import schemas
from demandscore.operators import planner, score
from demandscore.operators.conform import accuracy_fact
from demandscore.plans import tables
from demandscore.plans.monthly import run_combined_forecast
from demandscore.sources.tables import Inputs

from tests.fixtures import  edge_inputs, frame

STAMP = dt.datetime(2026, 2, 1)


def month(n):
    return dt.date(2024 + (n - 1) // 12, (n - 1) % 12 + 1, 1)


def one_group(spark, actuals, stats, marketing):
    """Inputs of one product group; each argument maps month numbers to amounts."""
    return Inputs(
        plan=frame(spark, [("D1", "L", "Americas", "S1", month(n), v, 0.0, 100.0, 0.0) for n, v in marketing.items()], schemas.PLAN_FORECAST),
        catalog=frame(spark, [("G", "D1", "North", "S1", "Tools", "M", "dollars")], schemas.PRODUCT_CATALOG),
        model=frame(spark, [("G", "D1", month(n), "BLEND", v, True, "r") for n, v in stats.items()], schemas.MODEL_FORECAST),
        actuals=frame(spark, [("G", "D1", month(n), v, 0.0, "f", "b", STAMP) for n, v in actuals.items()], schemas.ACTUALS_LOAD))


def test_bias_runs_end_at_exact_forecasts_and_changes_of_direction(spark):
    months = range(1, 10)
    stats = {n: 110.0 if n < 4 else 100.0 if n == 4 else 120.0 for n in months}
    marketing = {n: 90.0 if n < 7 else 130.0 for n in months}
    # Month 10 has a plan but no actuals yet, so it doesn't count.
    inputs = one_group(spark, {n: 100.0 for n in months}, stats, marketing | {10: 90.0})
    runs = {(r.model_side, r.first_month): (r.months, r.direction, r.error_sum, r.ongoing) for r in planner.persistent_bias(inputs, 3).collect()}
    assert runs == {
        ("stats_model", month(1)): (3, "over", 30.0, False), ("stats_model", month(5)): (5, "over", 100.0, True),
        ("marketing", month(1)): (6, "under", -60.0, False), ("marketing", month(7)): (3, "over", 90.0, True)}
    assert planner.persistent_bias(inputs).count() == 1


def test_combined_forecast_learns_from_earlier_months_only(spark, scratch_dir):
    # Actuals lie a quarter of the way from marketing to the model, from month 5 on exactly at the model.
    actuals = {n: 125.0 if n < 5 else 200.0 for n in range(1, 7)}
    inputs = one_group(spark, actuals, {n: 200.0 for n in range(1, 8)}, {n: 100.0 for n in range(1, 8)})
    found = {r.month: r for r in run_combined_forecast(inputs, scratch_dir).collect()}
    assert [found[month(n)].stats_weight for n in (1, 2, 5)] == [0.5, 0.25, 0.25]
    assert found[month(6)].stats_weight == pytest.approx((4 * 0.25 + 1) / 5)
    assert (found[month(5)].combined_fcast, found[month(5)].combined_wape, found[month(4)].combined_wape) == (125.0, 75 / 200, 0.0)
    assert (found[month(7)].training_rows, found[month(7)].combined_wape) == (6, None)
    assert tables.read(spark, f"{scratch_dir}/combined_forecast").count() == 7


def test_outlook_adds_closed_actuals_and_the_open_plan(spark):
    inputs = one_group(spark, {1: 80.0, 2: 90.0, 4: 70.0}, {}, {n: 110.0 for n in range(1, 13)})
    # Seen from April: January and February are closed; March has no actuals; April's don't count yet.
    plans = [inputs.plan.withColumn("snapshot_month", F.lit(month(n))) for n in (1, 4)]
    raised = plans[1].withColumn("forecast_dollars", F.lit(120.0))
    found = {(r.snapshot_month, r.bu_code): r for r in planner.year_end_outlook(plans[0].union(raised), inputs.catalog, inputs.actuals).collect()}
    assert set(found) == {(month(n), bu) for n in (1, 4) for bu in ("D1", "ALL")}
    for bu in ("D1", "ALL"):
        first, second = found[month(1), bu], found[month(4), bu]
        assert (first.actuals_to_date, first.outlook, first.budget, first.budget_gap, first.previous_outlook) == (0.0, 1320.0, 1200.0, 120.0, None)
        assert (second.actuals_to_date, second.forecast_to_go, second.outlook, second.previous_outlook) == (170.0, 1200.0, 1370.0, 1320.0)


def test_both_models_are_scored_on_the_same_rows(spark):
    # The demand model repeats the level of 100; the library is 20 off and has no forecast for month 6.
    inputs = one_group(spark, {n: 100.0 for n in range(1, 7)}, {n: 120.0 for n in range(1, 6)}, {n: 100.0 for n in range(1, 7)})
    rows = {r.month: r for r in planner.demand_model_vs_library(inputs).where("bu_code = 'ALL'").collect()}
    assert (rows[month(5)].library_wape, rows[month(5)].model_wape, rows[month(5)].wape_winner, rows[month(5)].ratio_winner) == (0.2, 0.0, "demand_model", "demand_model")
    assert [(rows[month(n)].library_rows, rows[month(n)].model_rows, rows[month(n)].wape_winner) for n in (1, 6)] == [(1, 0, None), (0, 1, None)]
    edge = edge_inputs(spark)
    library = {(r.month, r.units, r.bu_code): r.library_ratio for r in planner.demand_model_vs_library(edge).collect()}
    totals = score.totals_dashboard(accuracy_fact(edge)).where("metric = 'accuracy_ratio'").collect()
    assert library == {(r.month, r.units, r.bu_code): r.stats_model for r in totals}


def test_sync_impact_shows_moved_families_and_leaves_the_rest(spark):
    inputs = one_group(spark, {1: 100.0}, {1: 80.0}, {1: 50.0})
    dims = {"dim_bu": frame(spark, [("D1", "North")], schemas.DIM_BU), "sync_exclusion": frame(spark, [], schemas.SYNC_EXCLUSION)}
    for family, expected in (("Tools", {("Tools", "both", False)}), ("Old", {("Old", "before_only", True), ("Tools", "after_only", True)})):
        dim = frame(spark, [("G", "D1", family, "M", "dollars", "S1", None)], schemas.DIM_PRODUCT)
        rows = planner.sync_impact(inputs.with_(dim_product=dim, **dims), STAMP).collect()
        assert {(r.prod_fam, r.presence, r.changed) for r in rows} == expected
        assert all(r.stats_ratio_after == (None if r.presence == "before_only" else 1.25) for r in rows)
