import datetime as dt
import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from demandscore import reports, schemas
from demandscore.operators import conform
from demandscore.plans import backfill, tables
from demandscore.plans.monthly import run_monthly_report
from demandscore.sources.tables import read_inputs

from tests.compare import mismatches
from tests.fixtures import FEB, JAN, edge_inputs, frame


def _sorted(df):
    return sorted(tuple(r) for r in df.collect())


def test_monthly_warn_publishes_and_rerun_keeps_other_months(spark, scratch_dir):
    inputs = edge_inputs(spark)
    fact = run_monthly_report(inputs, JAN, scratch_dir, gate_mode="warn").collect()
    assert mismatches(fact, conform.accuracy_fact(inputs, [JAN]).collect()) == []
    run_monthly_report(inputs, FEB, scratch_dir)
    feb_before = _sorted(tables.read(spark, os.path.join(scratch_dir, "fact")).where(F.col("month") == FEB))
    run_monthly_report(inputs, JAN, scratch_dir)
    stored = tables.read(spark, os.path.join(scratch_dir, "fact"))
    assert _sorted(stored.where(F.col("month") == FEB)) == feb_before
    assert stored.where(F.col("month") == JAN).count() == len(fact)
    for name in ("totals_ranked", "family_ranked", "manager_ranked", "product_ranked", "skipped_rows"):
        assert tables.exists(spark, os.path.join(scratch_dir, name))


def test_backfill_resumes_and_matches_fresh_run(spark, sf_small, scratch_dir):
    inputs = read_inputs(spark, sf_small, reports.CORE)
    first, last = dt.date(2025, 1, 1), dt.date(2025, 6, 1)
    stopped = os.path.join(scratch_dir, "stopped")
    backfill.run_fact_backfill(inputs, first, dt.date(2025, 2, 1), stopped, months_per_commit=1)
    resumed = backfill.run_fact_backfill(inputs, first, last, stopped, months_per_commit=2)
    fresh = conform.accuracy_fact(inputs, [dt.date(2025, m, 1) for m in range(1, 7)])
    assert mismatches(resumed.collect(), fresh.collect()) == []
    assert backfill.committed_months(spark, stopped) == {dt.date(2025, m, 1) for m in range(1, 7)}


def _stream_folder(folder, table):
    return reports._table_path(folder, table)


def test_actuals_stream_fact_equals_batch(spark, sf_small, scratch_dir):
    from demandscore.streaming.jobs import run_actuals_stream_fact

    static = read_inputs(spark, sf_small, ["plan_forecast", "product_catalog", "model_forecast"])
    streamed = run_actuals_stream_fact(spark, _stream_folder(sf_small, "actuals_load"), static, scratch_dir)
    batch = conform.accuracy_fact(read_inputs(spark, sf_small, reports.CORE))
    assert mismatches(streamed.collect(), batch.collect()) == []
    # A restart with nothing new changes nothing.
    again = run_actuals_stream_fact(spark, _stream_folder(sf_small, "actuals_load"), static, scratch_dir)
    assert _sorted(again) == _sorted(streamed)


def test_stream_skipped_rows_equal_batch_over_all_months(spark, sf_small, scratch_dir):
    from demandscore.streaming.jobs import run_stream_skipped_plan_rows

    i = read_inputs(spark, sf_small, ["plan_forecast", "product_catalog"])
    streamed = run_stream_skipped_plan_rows(spark, _stream_folder(sf_small, "plan_forecast"), i.catalog, scratch_dir)
    batch = conform.skipped_plan_rows(i.plan, i.catalog)
    null_month = conform.skipped_plan_rows(i.plan.where(F.col("month").isNull()).withColumn(
        "month", F.lit(JAN)), i.catalog).count()
    assert streamed.count() == batch.count() + null_month
    again = run_stream_skipped_plan_rows(spark, _stream_folder(sf_small, "plan_forecast"), i.catalog, scratch_dir)
    assert again.count() == streamed.count()


def test_stream_source_quality_equals_brute_force(spark, sf_small, scratch_dir):
    from demandscore.streaming.jobs import run_stream_source_quality

    got = {r["month"]: tuple(r)[1:] for r in
           run_stream_source_quality(spark, _stream_folder(sf_small, "plan_forecast"), scratch_dir).collect()}
    import pyarrow.parquet as pq

    rows = pq.read_table(os.path.join(sf_small, "plan_forecast.parquet")).to_pylist()
    expected: dict = {}
    seen: dict = {}
    for r in rows:
        m = r["month"]
        e = expected.setdefault(m, [0, 0, 0, 0, 0])
        e[0] += 1
        if r["bu"] is None or r["location"] is None or r["product"] is None or m is None:
            e[1] += 1
        key = (r["bu"], r["location"], r["geography"], r["product"], m)
        if key in seen:
            e[2] += 1
        seen[key] = True
        g = r["geography"]
        if g is None or g.strip().upper() != "AMERICAS":
            e[3] += 1
        fd = r["forecast_dollars"]
        if fd is None or fd != fd:
            e[4] += 1
    assert got == {m: tuple(v) for m, v in expected.items()}


GRID_LINES = [
    "Title", "Subtitle", "", "Header", "Header2",
    "FY26, D100 ,Loc1,Americas,W1,Jan,900,1000,,50,60",
    "fy25,D100,Loc1,Americas,W1,feb,1,#Missing,,1,2",
    ",D100,Loc1,Americas,W1,Mar,1,2,,3,4,extra",
    "FY2026,D100,Loc1,Americas,W1,Apr,1,2,,3,4",
    "FY26,D100,Loc1,Americas,W1,Q1,1,2,,3,4",
] + [f"FY26,D100,Loc1,Americas,W2,{m},1,2,,3,4" for m in
     ["May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec", "Jan", "Feb", "Mar", "Apr"]]


def test_grid_rows_parse_by_position(spark):
    from demandscore.sources import grid

    lines = frame(spark, [("g.csv", i + 1, line) for i, line in enumerate(GRID_LINES)], schemas.PLAN_GRID)
    lines = lines.unionByName(frame(spark, [("short.csv", 6, "FY26,D100,Loc1")], schemas.PLAN_GRID))
    outcome = {r.source_file: r.reason for r in grid.grid_contract(lines).collect()}
    assert outcome == {"g.csv": None, "short.csv": "too few columns"}
    rows = {r.row_num: r for r in grid.grid_ingest(lines).collect()}
    assert rows[6].month == dt.date(2026, 1, 1) and rows[6].bu == "D100"
    assert rows[6].forecast_dollars == 1000.0 and rows[6].forecast_quantity == 60.0
    assert rows[7].month == dt.date(2025, 2, 1) and rows[7].forecast_dollars is None
    assert rows[8].month == dt.date(2026, 3, 1)
    assert rows[9].month == dt.date(2020, 4, 1)
    assert 10 not in rows


def test_demand_model_beats_naive_on_held_out_trend(spark):
    from demandscore.operators.forecast import TREND, backtest_wape, demand_forecast

    t = dt.datetime(2026, 1, 5)
    rows = []
    for g in range(20):
        for k in range(30):
            month = dt.date(2024 + k // 12, k % 12 + 1, 1)
            rows.append((f"G{g}", "D100", month, 100.0 + g + 5.0 * k, None, "f", "b", t))
    actuals = frame(spark, rows, schemas.ACTUALS_LOAD)
    fc = demand_forecast(actuals, horizon=2)
    held_out = fc.where(F.col("month") >= dt.date(2025, 7, 1))
    scores = {r.model_type: r.wape for r in backtest_wape(held_out, actuals).collect()}
    # Naive baseline: last observed value (one month behind on a 5-per-month trend).
    naive = sum(5.0 for _ in range(20) for _ in range(18)) / sum(100.0 + g + 5.0 * k for g in range(20)
                                                                for k in range(12, 30))
    assert scores[TREND] < naive
    ahead = fc.where(F.col("month") > dt.date(2026, 6, 1)).collect()
    assert len(ahead) == 40 and all(r.recommended_model for r in ahead)


def test_bu_label(spark):
    from demandscore.functions import bu_label

    row = spark.createDataFrame([("North", "D100")], "n string, c string").select(
        bu_label(F.col("n"), F.col("c")).alias("l")).first()
    assert row.l == "North (D100)"


def _write_in_arrival_order(spark, df, order_col, parts, folder):
    """Split a table into ``parts`` files by ``order_col`` quantiles, written oldest first."""
    import time

    ranked = df.withColumn("_part", F.ntile(parts).over(Window.orderBy(order_col)))
    for p in range(1, parts + 1):
        ranked.where(F.col("_part") == p).drop("_part").coalesce(1).write.mode("append").parquet(folder)
        time.sleep(1.1)
    return folder


def test_a_partition_that_became_empty_loses_its_rows(spark, scratch_dir):
    path = os.path.join(scratch_dir, "t")
    rows = spark.createDataFrame([(1, JAN), (2, FEB)], "x int, month date")
    tables.write_and_read(rows, path, "month", [JAN, FEB])
    again = tables.write_and_read(rows.where(F.col("month") == FEB), path, "month", [JAN])
    assert again.count() == 0
    assert [tuple(r) for r in tables.read(spark, path, ["x", "month"]).collect()] == [(2, FEB)]


def test_every_forecast_month_has_one_recommendation(spark, sf_small):
    from demandscore.operators.forecast import demand_forecast

    forecasts = demand_forecast(read_inputs(spark, sf_small, ["actuals_load"]).actuals)
    chosen = forecasts.groupBy("product", "bu", "month").agg(F.count_if("recommended_model").alias("n"), F.min("forecast_value").alias("least"))
    assert chosen.where("n != 1 or least < 0").count() == 0
