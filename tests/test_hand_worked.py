"""Small inputs, made up here, whose results were worked out by hand."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from demandscore import schemas
from demandscore.operators import conform, hindsight, insights, reconcile

from tests.fixtures import FEB, JAN, edge_inputs, frame

MAR = dt.date(2026, 3, 1)
TREND = ("month date, units string, view_level string, bu_code string, bu_name string, prod_fam string, product string, "
         "manager string, model_side string, metric_value double, forecast_sum double")
COUNTS = "month date, complete boolean"


def trend_row(month, product="P", value=1.0, forecast=10.0):
    return (month, "dollars", "product", "D1", "North", "F", product, "M", "marketing", value, forecast)


def test_fact_diff_shows_what_one_plan_changed(spark):
    inputs = edge_inputs(spark)
    product = F.col("product")
    other = inputs.plan.where(product != "G1").withColumn("forecast_quantity", F.col("forecast_quantity") + F.when(product == "B1", 5.0).otherwise(0.0))
    rows = {r["product"]: r for r in reconcile.fact_diff(inputs, inputs.with_plan(other), [JAN]).collect()}
    assert {p: r.presence for p, r in rows.items() if r.presence != "both"} == {"Gadget": "left_only"}
    assert (rows["Gadget"].marketing_source, rows["Gadget"].marketing_baseline, rows["Gadget"].marketing_delta) == (200.0, None, None)
    assert {p: r.marketing_delta for p, r in rows.items() if r.marketing_delta} == {"Bolt": -5.0}
    assert {r.actuals_delta for r in rows.values()} == {0.0, None}


def test_trend_tie_out_finds_a_trend_that_differs(spark, monkeypatch):
    inputs = edge_inputs(spark)
    january = reconcile.trend_tie_out(inputs, JAN).collect()
    assert january and all(r.agrees and r.presence == "both" for r in january)
    total = {(r.units, r.model_side): r.trend_value for r in january if r.level == "total"}
    assert total["quantity", "marketing"] == pytest.approx(130 / 120) and total["dollars", "marketing"] == pytest.approx(650 / 1200)
    right = reconcile.trend_long
    off = F.when(F.col("view_level") == "total", F.col("metric_value") * 1.001).otherwise(F.col("metric_value"))
    monkeypatch.setattr(reconcile, "trend_long", lambda *a: right(*a).withColumn("metric_value", off).where("view_level != 'bu'"))
    found = reconcile.trend_tie_out(inputs, JAN).collect()
    assert {(r.level, r.presence, r.agrees) for r in found if r.dashboard_value is not None} == {("total", "both", False), ("bu", "right_only", False), ("prod_fam", "both", True)}


def test_a_correction_can_turn_the_winner(spark):
    inputs = edge_inputs(spark)
    # Widget: the model said 90, marketing 100.  First 80 were reported, later 105.
    late = frame(spark, [("Widget", "D100", JAN, 105.0, 0.0, "rev.xlsx", "b2", dt.datetime(2026, 3, 5))], schemas.ACTUALS_LOAD)
    only = inputs.with_(catalog=inputs.catalog.where("group_key = 'Widget'"), actuals=inputs.actuals.union(late))
    row = {r.bu_code: r for r in hindsight.accuracy_restatement(only).where(F.col("month") == JAN).collect()}
    assert set(row) == {"D100", "ALL"}
    for r in row.values():
        assert (r.actuals_first, r.actuals_now, r.winner_first, r.winner_now, r.winner_changed) == (80.0, 105.0, "Stats Model", "Marketing", True)
        assert (r.stats_wape_first, r.marketing_wape_now) == (10 / 80, 5 / 105)
    unchanged = hindsight.accuracy_restatement(inputs)
    assert unchanged.where("winner_changed or not (actuals_first <=> actuals_now)").count() == 0


def test_each_plan_snapshot_is_scored_alone(spark):
    inputs, early = edge_inputs(spark), dt.date(2025, 11, 1)
    first = inputs.plan.withColumn("snapshot_month", F.lit(early))
    second = inputs.plan.where("product != 'B1'").withColumn("snapshot_month", F.lit(FEB))
    both = hindsight.plan_lead_time_accuracy(first.union(second), inputs.catalog, inputs.actuals).collect()
    for snapshot, month in ((first, early), (second, FEB)):
        alone = hindsight.plan_lead_time_accuracy(snapshot, inputs.catalog, inputs.actuals).collect()
        assert sorted(map(str, alone)) == sorted(str(r) for r in both if r.snapshot_month == month)
    total = {(r.snapshot_month, r.lead_months): (r.actuals_sum, r.forecast_sum, r.abs_error_sum) for r in both if r.bu_code == "ALL" and r.units == "quantity"}
    assert total == {(early, 2): (130.0, 120.0, 50.0), (FEB, -1): (90.0, 100.0, 30.0)}
    assert {r.month for r in both} == {JAN}  # February has no actuals


def month(n):
    return dt.date(2024 + (n - 1) // 12, (n - 1) % 12 + 1, 1)


def test_the_champion_is_chosen_from_earlier_months_only(spark):
    stamp = dt.datetime(2026, 2, 1)
    # Actuals are always 100.  ETS is 10 off; ARIMA is 50 off in month 1 and exact from month 3 on; it misses month 2.
    actuals = [("G", "D1", month(n), 100.0, 0.0, "f", "b", stamp) for n in range(1, 15) if n != 5]
    model = [("G", "D1", month(n), "ETS", 110.0, True, "r") for n in range(1, 16)]
    model += [("G", "D1", month(n), "arima ", 150.0 if n == 1 else 100.0, False, "r") for n in range(1, 16) if n != 2]

    def chosen(actual_rows):
        found = hindsight.model_champion_selection(frame(spark, model, schemas.MODEL_FORECAST), frame(spark, actual_rows, schemas.ACTUALS_LOAD))
        return {r.month: (r.model_type, r.scored_months, r.mean_abs_error) for r in found.collect()}

    rows = chosen(actuals)
    assert month(1) not in rows
    assert rows[month(2)] == ("ETS", 1, 10.0) and rows[month(3)] == ("ETS", 2, 10.0)
    assert rows[month(7)] == ("ETS", 5, 10.0)  # ARIMA: 50 over 4 months, 12.5
    assert rows[month(8)] == ("ETS", 6, 10.0)  # ARIMA ties with 10, over 5 months
    assert rows[month(14)] == ("ARIMA", 10, 0.0)  # month 1 is out of the year before; months 2 and 5 are gaps
    changed = [(*r[:3], 999.0, *r[4:]) if r[2] >= month(9) else r for r in actuals]
    after = chosen(changed)
    assert {m: r for m, r in after.items() if m <= month(9)} == {m: r for m, r in rows.items() if m <= month(9)}
    assert after != rows


def test_approximate_profiles_are_close(spark):
    plan = frame(spark, [("D1", "L", "Americas", f" s{i % 700} ", JAN, 1.0, 1.0, None, None) for i in range(2000)], schemas.PLAN_FORECAST)
    assert insights.approx_distinct_skus(plan).first().distinct_skus == pytest.approx(700, rel=0.05)
    fact = conform.accuracy_fact(edge_inputs(spark), [JAN])
    rows = [fact.where("product = 'Bolt'").withColumns({"actuals": F.lit(100.0), "stats_abs_error": F.lit(float(i)), "marketing_abs_error": F.lit(2.0 * i)}) for i in range(1, 11)]
    stacked = rows[0]
    for r in rows[1:]:
        stacked = stacked.union(r)
    r = insights.approx_wape_quantiles(stacked).first()
    assert (r.rows, r.stats_p50, r.stats_p90, r.marketing_p50, r.marketing_p90) == (10, 0.05, 0.09, 0.1, 0.18)
