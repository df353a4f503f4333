"""Ready-made reports over a folder of input tables.

Each function takes a SparkSession and a folder holding the input tables as
``<table>.parquet`` and returns one lazy DataFrame.  Reports run over the whole history in
the folder: month-keyed results cover every month, trend windows span from the first to the
last plan month, and single-month reports use the latest plan month.  Jobs that write
tables put them under the session's checkpoint folder (``spark.checkpoint.dir``).
"""

from __future__ import annotations

import datetime as dt
import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandscore.functions.dates import months_between_inclusive
from demandscore.operators import conform, hindsight, insights, masterdata, planner, quality, rank, reconcile, score, trend
from demandscore.rules import Rules
from demandscore.sources import grid
from demandscore.sources.tables import Inputs, read_inputs, read_table

CORE = ["plan_forecast", "product_catalog", "model_forecast", "actuals_load"]
TOP_N = 10
# Run time stamped on dimension rows by the sync reports (a parameter of the sync itself).
SYNC_RUN_TIME = dt.datetime(2027, 1, 1, 0, 0, 0)


def _inputs(spark: SparkSession, folder: str, tables: list[str] | None = None) -> Inputs:
    return read_inputs(spark, folder, tables or CORE)


def history_span(inputs: Inputs) -> tuple[dt.date, dt.date]:
    """First and last month of the plan (one tiny aggregate)."""
    row = inputs.plan.agg(F.min(F.trunc("month", "MM")).alias("a"), F.max(F.trunc("month", "MM")).alias("b")).first()
    if row is None or row["b"] is None:
        raise ValueError("the plan has no dated rows")
    return row["a"], row["b"]


def history_window(inputs: Inputs) -> tuple[dt.date, int]:
    """Anchor (latest plan month) and length of a window covering the whole plan history."""
    first, last = history_span(inputs)
    return last, len(months_between_inclusive(first, last))


def latest_month(inputs: Inputs) -> dt.date:
    return history_span(inputs)[1]


def work_folder(spark: SparkSession, name: str) -> str:
    """A new folder for one run's tables, under the cluster's shared checkpoint folder."""
    root = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    return os.path.join(root, "demandscore", f"{name}-{uuid.uuid4().hex[:12]}")


def _grid_inputs(spark: SparkSession, folder: str) -> tuple[Inputs, Inputs]:
    """(plan-table inputs, grid-as-plan inputs) sharing catalog, model and actuals."""
    inputs = read_inputs(spark, folder, CORE + ["plan_grid"])
    parsed = grid.grid_ingest(inputs.plan_grid)
    return inputs, inputs.with_plan(grid.grid_as_plan(parsed))


# -- conformance ------------------------------------------------------------------------
def sku_bridge(spark: SparkSession, folder: str) -> DataFrame:
    return conform.sku_bridge(_inputs(spark, folder, ["product_catalog"]).catalog)


def current_actuals(spark: SparkSession, folder: str) -> DataFrame:
    return conform.current_actuals(_inputs(spark, folder, ["actuals_load"]).actuals)


def actuals_rollup(spark: SparkSession, folder: str) -> DataFrame:
    return conform.actuals_rollup(_inputs(spark, folder, ["actuals_load"]).actuals)


def model_preference(spark: SparkSession, folder: str) -> DataFrame:
    return conform.model_preference(_inputs(spark, folder, ["model_forecast"]).model)


def mapped_plan_detail(spark: SparkSession, folder: str) -> DataFrame:
    i = _inputs(spark, folder, ["plan_forecast", "product_catalog"])
    return conform.mapped_plan_detail(i.plan, i.catalog)


def skipped_plan_rows(spark: SparkSession, folder: str) -> DataFrame:
    i = _inputs(spark, folder, ["plan_forecast", "product_catalog"])
    return conform.skipped_plan_rows(i.plan, i.catalog)


def plan_rollup(spark: SparkSession, folder: str) -> DataFrame:
    i = _inputs(spark, folder, ["plan_forecast", "product_catalog"])
    return conform.plan_rollup(i.plan, i.catalog)


def accuracy_fact(spark: SparkSession, folder: str) -> DataFrame:
    return conform.accuracy_fact(_inputs(spark, folder))


def accuracy_fact_plan_alias(spark: SparkSession, folder: str) -> DataFrame:
    return conform.accuracy_fact(_inputs(spark, folder), None, Rules(alias_plan_bu=True))


def catalog_with_bu_names(spark: SparkSession, folder: str) -> DataFrame:
    i = _inputs(spark, folder, ["dim_product", "dim_bu"])
    return conform.catalog_with_bu_names(i.dim_product, i.dim_bu)


# -- dashboards and ranking ---------------------------------------------------------------
def _fact(spark: SparkSession, folder: str) -> DataFrame:
    return conform.accuracy_fact(_inputs(spark, folder))


def totals_dashboard(spark: SparkSession, folder: str) -> DataFrame:
    return score.totals_dashboard(_fact(spark, folder))


def family_accuracy_dashboard(spark: SparkSession, folder: str) -> DataFrame:
    return score.family_accuracy_dashboard(_fact(spark, folder))


def family_wape_dashboard(spark: SparkSession, folder: str) -> DataFrame:
    return score.family_wape_dashboard(_fact(spark, folder))


def manager_dashboard(spark: SparkSession, folder: str) -> DataFrame:
    return score.manager_dashboard(_fact(spark, folder))


def product_dashboard(spark: SparkSession, folder: str) -> DataFrame:
    return score.product_dashboard(_fact(spark, folder))


def totals_ranked(spark: SparkSession, folder: str) -> DataFrame:
    return rank.totals_ranked(totals_dashboard(spark, folder))


def family_ranked(spark: SparkSession, folder: str) -> DataFrame:
    return rank.family_ranked(family_accuracy_dashboard(spark, folder))


def family_wape_ranked(spark: SparkSession, folder: str) -> DataFrame:
    return rank.family_wape_ranked(family_wape_dashboard(spark, folder))


def manager_ranked(spark: SparkSession, folder: str) -> DataFrame:
    return rank.manager_ranked(manager_dashboard(spark, folder))


def product_ranked(spark: SparkSession, folder: str) -> DataFrame:
    return rank.product_ranked(product_dashboard(spark, folder))


# -- trend -----------------------------------------------------------------------------------
def source_counts(spark: SparkSession, folder: str) -> DataFrame:
    i = _inputs(spark, folder)
    return trend.source_counts(i, *history_window(i))


def complete_months(spark: SparkSession, folder: str) -> DataFrame:
    i = _inputs(spark, folder)
    return trend.complete_months(i, *history_window(i))


def _trend_long(spark: SparkSession, folder: str) -> tuple[DataFrame, dt.date, int, Inputs]:
    i = _inputs(spark, folder)
    anchor, n = history_window(i)
    return trend.trend_long(i, anchor, n), anchor, n, i


def trend_long(spark: SparkSession, folder: str) -> DataFrame:
    return _trend_long(spark, folder)[0]


def trend_totals_view(spark: SparkSession, folder: str) -> DataFrame:
    return trend.trend_totals_view(trend_long(spark, folder))


def trend_bu_view(spark: SparkSession, folder: str) -> DataFrame:
    return trend.trend_bu_view(trend_long(spark, folder))


def trend_family_view(spark: SparkSession, folder: str) -> DataFrame:
    return trend.trend_family_view(trend_long(spark, folder))


def trend_top_products(spark: SparkSession, folder: str) -> DataFrame:
    long, anchor, _, _ = _trend_long(spark, folder)
    return trend.trend_top_products(long, anchor, TOP_N)


def trend_tie_out(spark: SparkSession, folder: str) -> DataFrame:
    i = _inputs(spark, folder)
    return reconcile.trend_tie_out(i, latest_month(i))


def winner_history(spark: SparkSession, folder: str) -> DataFrame:
    long = trend_long(spark, folder)
    return insights.winner_history(trend.trend_totals_view(long), trend.trend_bu_view(long))


# -- history and analyses ---------------------------------------------------------------------
def accuracy_history(spark: SparkSession, folder: str) -> DataFrame:
    return insights.accuracy_history(_fact(spark, folder))


def trailing_12m_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    return insights.trailing_accuracy(_fact(spark, folder), 12)


def family_winner_counts(spark: SparkSession, folder: str) -> DataFrame:
    fact = _fact(spark, folder)
    return insights.family_winner_counts(
        rank.family_ranked(score.family_accuracy_dashboard(fact)),
        rank.family_wape_ranked(score.family_wape_dashboard(fact)),
    )


def approx_distinct_skus(spark: SparkSession, folder: str) -> DataFrame:
    return insights.approx_distinct_skus(_inputs(spark, folder, ["plan_forecast"]).plan)


def approx_wape_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return insights.approx_wape_quantiles(_fact(spark, folder))


def model_type_leaderboard(spark: SparkSession, folder: str) -> DataFrame:
    i = _inputs(spark, folder)
    return insights.model_type_leaderboard(conform.accuracy_fact(i), i.model)


def stats_run_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    return insights.stats_run_conflicts(_inputs(spark, folder, ["model_forecast"]).model)


def catalog_fanout(spark: SparkSession, folder: str) -> DataFrame:
    return insights.catalog_fanout(_inputs(spark, folder, ["product_catalog"]).catalog)


def unscored_actuals(spark: SparkSession, folder: str) -> DataFrame:
    i = _inputs(spark, folder)
    return insights.unscored_actuals(conform.accuracy_fact(i), i.actuals, i.catalog)


def negative_forecasts(spark: SparkSession, folder: str) -> DataFrame:
    return insights.negative_forecasts(_fact(spark, folder))


def geography_outliers(spark: SparkSession, folder: str) -> DataFrame:
    return insights.geography_outliers(_inputs(spark, folder, ["plan_forecast"]).plan)


def error_contributors(spark: SparkSession, folder: str) -> DataFrame:
    return insights.error_contributors(conform.accuracy_fact(_inputs(spark, folder)))


def _snapshots(spark: SparkSession, folder: str) -> DataFrame:
    from demandscore.plans.loads import SNAPSHOT_SCHEMA

    return read_table(spark, os.path.join(folder, "plan_snapshot.parquet"), SNAPSHOT_SCHEMA)


def plan_revision_drift(spark: SparkSession, folder: str) -> DataFrame:
    return insights.plan_revision_drift(_snapshots(spark, folder))


def plan_lead_time_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    i = _inputs(spark, folder, ["product_catalog", "actuals_load"])
    return hindsight.plan_lead_time_accuracy(_snapshots(spark, folder), i.catalog, i.actuals)


def accuracy_restatement(spark: SparkSession, folder: str) -> DataFrame:
    return hindsight.accuracy_restatement(_inputs(spark, folder))


def model_champion_selection(spark: SparkSession, folder: str) -> DataFrame:
    i = _inputs(spark, folder, ["model_forecast", "actuals_load"])
    return hindsight.model_champion_selection(i.model, i.actuals)


def persistent_bias(spark: SparkSession, folder: str) -> DataFrame:
    return planner.persistent_bias(_inputs(spark, folder))


def year_end_outlook(spark: SparkSession, folder: str) -> DataFrame:
    i = _inputs(spark, folder, ["product_catalog", "actuals_load"])
    return planner.year_end_outlook(_snapshots(spark, folder), i.catalog, i.actuals)


def duplicate_key_report(spark: SparkSession, folder: str) -> DataFrame:
    i = _inputs(spark, folder)
    return insights.duplicate_key_report(i.plan, i.actuals, i.model)


# -- data quality ---------------------------------------------------------------------------
def dq_monthly(spark: SparkSession, folder: str) -> DataFrame:
    i = _inputs(spark, folder)
    return quality.dq_monthly(i, latest_month(i))


def dq_trend(spark: SparkSession, folder: str) -> DataFrame:
    long, anchor, n, i = _trend_long(spark, folder)
    return quality.dq_trend(long, trend.source_counts(i, anchor, n), trend.trend_top_products(long, anchor, TOP_N),
                            TOP_N)


def dq_summary(spark: SparkSession, folder: str) -> DataFrame:
    i = _inputs(spark, folder)
    month = latest_month(i)
    return quality.dq_summary(quality.dq_monthly(i, month), "monthly", month)


def dq_gate(spark: SparkSession, folder: str) -> DataFrame:
    return quality.dq_gate(dq_summary(spark, folder), "warn")


# -- planning grid ------------------------------------------------------------------------------
def _grid(spark: SparkSession, folder: str) -> DataFrame:
    return _inputs(spark, folder, ["plan_grid"]).plan_grid


def grid_contract(spark: SparkSession, folder: str) -> DataFrame:
    return grid.grid_contract(_grid(spark, folder))


def grid_ingest(spark: SparkSession, folder: str) -> DataFrame:
    from demandscore.plans.loads import load_grid

    return load_grid(_grid(spark, folder), work_folder(spark, "grid_ingest"))


def grid_profile(spark: SparkSession, folder: str) -> DataFrame:
    return grid.grid_profile(grid.grid_ingest(_grid(spark, folder)))


def grid_month_completeness(spark: SparkSession, folder: str) -> DataFrame:
    return grid.grid_month_completeness(grid.grid_ingest(_grid(spark, folder)))


def plan_vs_budget(spark: SparkSession, folder: str) -> DataFrame:
    return grid.plan_vs_budget(grid.grid_ingest(_grid(spark, folder)))


# -- reconciliation ---------------------------------------------------------------------------
def dashboard_diff(spark: SparkSession, folder: str) -> DataFrame:
    source, baseline = _grid_inputs(spark, folder)
    return reconcile.dashboard_diff(source, baseline)


def fact_diff(spark: SparkSession, folder: str) -> DataFrame:
    source, baseline = _grid_inputs(spark, folder)
    return reconcile.fact_diff(source, baseline)


# -- master data --------------------------------------------------------------------------------
def _md(spark: SparkSession, folder: str) -> Inputs:
    return read_inputs(spark, folder, ["product_catalog", "dim_product", "sync_exclusion"])


def multi_bu_products(spark: SparkSession, folder: str) -> DataFrame:
    return masterdata.multi_bu_products(_md(spark, folder).catalog)


def dim_missing_keys(spark: SparkSession, folder: str) -> DataFrame:
    i = _md(spark, folder)
    return masterdata.dim_missing_keys(i.catalog, i.dim_product)


def attribute_mismatches(spark: SparkSession, folder: str) -> DataFrame:
    i = _md(spark, folder)
    return masterdata.attribute_mismatches(i.catalog, i.dim_product)


def sync_triage(spark: SparkSession, folder: str) -> DataFrame:
    i = _md(spark, folder)
    return masterdata.sync_triage(i.catalog, i.dim_product)


def sync_approval(spark: SparkSession, folder: str) -> DataFrame:
    i = _md(spark, folder)
    return masterdata.sync_approval(masterdata.sync_triage(i.catalog, i.dim_product), i.sync_exclusion)


def sync_apply(spark: SparkSession, folder: str) -> DataFrame:
    i = _md(spark, folder)
    approval = masterdata.sync_approval(masterdata.sync_triage(i.catalog, i.dim_product), i.sync_exclusion)
    return masterdata.sync_apply(i.dim_product, approval, SYNC_RUN_TIME)


def sync_summary(spark: SparkSession, folder: str) -> DataFrame:
    i = _md(spark, folder)
    return masterdata.sync_summary(i.catalog, i.dim_product, i.sync_exclusion)



def sync_impact_report(spark: SparkSession, folder: str) -> DataFrame:
    return planner.sync_impact(_inputs(spark, folder, [*CORE, "dim_product", "dim_bu", "sync_exclusion"]), SYNC_RUN_TIME)


# -- writing jobs: each run writes its tables to a new folder and returns its main result ----------
def monthly_accuracy_report(spark: SparkSession, folder: str) -> DataFrame:
    from demandscore.plans.monthly import run_monthly_report

    i = _inputs(spark, folder)
    return run_monthly_report(i, latest_month(i), work_folder(spark, "monthly_report"), "warn")


def grid_accuracy_report(spark: SparkSession, folder: str) -> DataFrame:
    """The monthly report of the latest plan month, with the plan taken from the planning-grid exports."""
    from demandscore.plans.monthly import run_grid_report

    i = read_inputs(spark, folder, ["plan_grid", "product_catalog", "model_forecast", "actuals_load"])
    month = grid.grid_ingest(i.plan_grid).agg(F.max("month")).first()[0]
    return run_grid_report(i, work_folder(spark, "grid_report"), month, "warn")


def warehouse_accuracy_report(spark: SparkSession, folder: str) -> DataFrame:
    """The monthly report of the latest month in the latest plan snapshot, for a warehouse without a catalog table."""
    from demandscore.plans.monthly import run_warehouse_report

    i = _inputs(spark, folder, ["model_forecast", "actuals_load", "dim_product", "dim_bu"])
    snapshots = _snapshots(spark, folder)
    month = snapshots.agg(F.max(F.struct("snapshot_month", "month"))["month"]).first()[0]
    return run_warehouse_report(i, snapshots, work_folder(spark, "warehouse_report"), month, "warn")


def combined_forecast(spark: SparkSession, folder: str) -> DataFrame:
    from demandscore.plans.monthly import run_combined_forecast

    return run_combined_forecast(_inputs(spark, folder), work_folder(spark, "combined_forecast"))


def rolling_trend_report(spark: SparkSession, folder: str) -> DataFrame:
    from demandscore.plans.trend_job import run_trend_report

    i = _inputs(spark, folder)
    anchor, n = history_window(i)
    return run_trend_report(i, anchor, work_folder(spark, "trend_report"), n, TOP_N, "warn")


def source_comparison_report(spark: SparkSession, folder: str) -> DataFrame:
    from demandscore.plans.comparison import run_source_comparison

    source, baseline = _grid_inputs(spark, folder)
    return run_source_comparison({"table": source, "grid": baseline}, latest_month(source), "table", "grid",
                                 work_folder(spark, "source_comparison"))


def fact_backfill(spark: SparkSession, folder: str) -> DataFrame:
    from demandscore.plans.backfill import run_fact_backfill

    i = _inputs(spark, folder)
    first, last = history_span(i)
    return run_fact_backfill(i, first, last, work_folder(spark, "fact_backfill"))


def actuals_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Merge every delivered batch into an empty actuals table."""
    from demandscore.plans.loads import upsert_actuals

    actuals = _inputs(spark, folder, ["actuals_load"]).actuals
    return upsert_actuals(actuals, work_folder(spark, "actuals_upsert"))


def plan_snapshot_load(spark: SparkSession, folder: str) -> DataFrame:
    from demandscore.plans.loads import load_plan_snapshot

    i = read_inputs(spark, folder, ["plan_forecast", "plan_grid"])
    return load_plan_snapshot(grid.grid_ingest(i.plan_grid), latest_month(i), work_folder(spark, "plan_snapshots"))


def catalog_load(spark: SparkSession, folder: str) -> DataFrame:
    from demandscore.plans.loads import load_catalog

    return load_catalog(_inputs(spark, folder, ["product_catalog"]).catalog, work_folder(spark, "catalog_load"))


def model_output_load(spark: SparkSession, folder: str) -> DataFrame:
    from demandscore.plans.loads import load_model_output, months_present

    model = _inputs(spark, folder, ["model_forecast"]).model
    return load_model_output(model, months_present(model), work_folder(spark, "model_output"))


def monthly_run_chain(spark: SparkSession, folder: str) -> DataFrame:
    from demandscore.plans.runbook import run_monthly_chain

    i = read_inputs(spark, folder, CORE + ["plan_grid"])
    return run_monthly_chain(i, latest_month(i), work_folder(spark, "monthly_chain"))


def dim_product_sync(spark: SparkSession, folder: str) -> DataFrame:
    from demandscore.plans.sync_job import run_dim_product_sync

    return run_dim_product_sync(_md(spark, folder), work_folder(spark, "dim_product_sync"), SYNC_RUN_TIME)


# -- streams ----------------------------------------------------------------------------------------
def _table_path(folder: str, table: str) -> str:
    """Stream source path of a table: its folder, or a one-file glob when it is a single file."""
    path = os.path.join(folder, f"{table}.parquet")
    return os.path.join(folder, "{" + f"{table}.parquet" + "}") if os.path.isfile(path) else path


def actuals_stream_fact(spark: SparkSession, folder: str) -> DataFrame:
    from demandscore.streaming.jobs import run_actuals_stream_fact

    static = _inputs(spark, folder, ["plan_forecast", "product_catalog", "model_forecast"])
    return run_actuals_stream_fact(spark, _table_path(folder, "actuals_load"), static,
                                   work_folder(spark, "actuals_stream"))


def stream_source_quality(spark: SparkSession, folder: str) -> DataFrame:
    from demandscore.streaming.jobs import run_stream_source_quality

    return run_stream_source_quality(spark, _table_path(folder, "plan_forecast"), work_folder(spark, "plan_quality"))


def stream_skipped_plan_rows(spark: SparkSession, folder: str) -> DataFrame:
    from demandscore.streaming.jobs import run_stream_skipped_plan_rows

    catalog = _inputs(spark, folder, ["product_catalog"]).catalog
    return run_stream_skipped_plan_rows(spark, _table_path(folder, "plan_forecast"), catalog,
                                        work_folder(spark, "skipped_stream"))


# -- model ------------------------------------------------------------------------------------------
def demand_forecast_model(spark: SparkSession, folder: str) -> DataFrame:
    from demandscore.operators.forecast import demand_forecast

    return demand_forecast(_inputs(spark, folder, ["actuals_load"]).actuals)


def demand_model_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Totals dashboard with the in-house demand model as the statistical side.

    The model is trained on the folder's actuals; its recommended candidate per group, BU and
    month replaces the model library's output, so the two statistical sources can be compared
    against the same plan.
    """
    from demandscore.operators.forecast import demand_forecast

    i = _inputs(spark, folder)
    return score.totals_dashboard(conform.accuracy_fact(i.with_(model=demand_forecast(i.actuals))))


def demand_model_vs_library(spark: SparkSession, folder: str) -> DataFrame:
    return planner.demand_model_vs_library(_inputs(spark, folder))
