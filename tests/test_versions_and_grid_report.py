"""Stopped and repeated loads, streams on stored sums, the grid report and database reads; all rows are made up."""

import datetime as dt
import os

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql import functions as F

from demandscore import reports, schemas
from demandscore.functions.dates import month_label, previous_month
from demandscore.plans import tables
from demandscore.plans.comparison import run_source_comparison
from demandscore.plans.monthly import run_grid_report
from demandscore.sources.tables import month_predicates, read_catalog_or_dimensions, read_inputs
from tests.fixtures import FEB, JAN, edge_inputs, frame

MAR = dt.date(2026, 3, 1)
MONTHS = ["Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]


class Stopped(Exception):
    pass


def delivery(spark, batch, *rows):
    made = [(p, "D100", month, value, 0.0, f"{batch}.xlsx", batch, dt.datetime(2026, 4, int(batch[1:]))) for p, month, value in rows]
    return frame(spark, made, schemas.ACTUALS_LOAD)


def rows_of(df):
    return sorted(map(tuple, df.collect()), key=str)


def grid_lines(name, key, months, dollars=100):
    return [(name, 6 + i, f"FY26,D100,Loc1,Americas,{key},{m},0,{dollars},,0,{dollars}") for i, m in enumerate(months)]


def test_grid_report_lists_rejected_files_and_incomplete_keys(spark, scratch_dir):
    lines = grid_lines("whole.csv", "W1", MONTHS) + [("whole.csv", 50 + i, line) for i, (_, _, line) in enumerate(grid_lines("", "B1", MONTHS[:11]))]
    lines += grid_lines("short.csv", "W1", MONTHS[:5])
    inputs = edge_inputs(spark).with_(plan=None, plan_grid=frame(spark, lines, schemas.PLAN_GRID))
    fact = {r["product"]: r.marketing_fcast for r in run_grid_report(inputs, scratch_dir, JAN).collect()}
    assert fact == {"Widget": 100.0, "Bolt": 100.0}
    assert [(r.source_file, r.reason) for r in tables.read(spark, f"{scratch_dir}/rejected_files").collect()] == [("short.csv", "incomplete months")]
    checks = {r.name: (r.passed, r.bad_rows) for r in tables.read(spark, f"{scratch_dir}/dq_checks").collect()}
    assert checks["marketing_12_month_completeness_per_key"] == (False, 1)
    assert spark.read.json(f"{scratch_dir}/dq_log").first().title == "Jan"


def test_a_diff_that_became_empty_replaces_the_old_one(spark, scratch_dir):
    inputs = edge_inputs(spark)
    changed = inputs.with_plan(inputs.plan.withColumn("forecast_dollars", F.col("forecast_dollars") * 2))
    empty = inputs.with_plan(inputs.plan.limit(0))
    assert run_source_comparison({"a": inputs, "b": changed}, JAN, "a", "b", scratch_dir).count() == 5
    assert run_source_comparison({"a": empty, "b": empty}, JAN, "a", "b", scratch_dir).count() == 0


def test_month_predicates_cover_every_row_once(spark):
    days = [None, "2025-12-31", "2026-01-01", "2026-01-31", "2026-02-01", "2026-03-31", "2026-04-01"]
    rows = spark.createDataFrame([(d,) for d in days], "d string").select(F.col("d").cast("date").alias("month"))
    counts = [rows.where(p).count() for p in month_predicates("month", JAN, MAR)]
    assert counts == [2, 1, 1, 2, 1]


@pytest.mark.parametrize("state, falls_back", [("42P01", True), ("42S02", True), ("28000", False), (None, False)])
def test_only_a_missing_catalog_leads_to_the_dimensions(spark, state, falls_back):
    cause = spark._jvm.java.lang.RuntimeException("wrapped", spark._jvm.java.sql.SQLException("made-up database error", state))
    dims = {"dim_product": frame(spark, [("G", "D1", "F", "M", "dollars", "S1", None)], schemas.DIM_PRODUCT),
            "dim_bu": frame(spark, [("D1", "North")], schemas.DIM_BU)}

    def read(name):
        if name == "product_catalog":
            raise Py4JJavaError("made-up failure", cause)
        return dims[name]

    if falls_back:
        assert [(r.group_key, r.bu_name) for r in read_catalog_or_dimensions(read).collect()] == [("G", "North")]
    else:
        with pytest.raises(Py4JJavaError):
            read_catalog_or_dimensions(read)


def test_default_report_month_and_its_label(spark):
    assert previous_month(dt.date(2026, 1, 31)) == dt.date(2025, 12, 1)
    assert spark.range(1).select(month_label(F.lit(MAR))).first()[0] == "Mar"
    assert reports.latest_month(edge_inputs(spark)) == FEB and read_inputs(spark, "/no/such/folder").plan is None
