"""The monthly job: check and gate the inputs, conform the fact, publish fact and dashboards.

Order matters: the check log is written first, the gate decides next, and only then are the
report tables written, so a stopped run leaves nothing for the month but its log.  The
fact is written once and read back; every dashboard is then built from that small table
instead of recomputing the conformance.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandscore.functions.dates import MonthLike, month_label, parse_month, previous_month
from demandscore.operators import planner, quality, rank, score
from demandscore.operators.conform import accuracy_fact, catalog_with_bu_names, conform
from demandscore.plans import tables
from demandscore.rules import DEFAULT_RULES, Rules
from demandscore.schemas import FACT_COLUMNS, PLAN_FORECAST
from demandscore.sources import grid
from demandscore.sources.tables import Inputs

RANKERS = {
    "totals": ("totals_ranked", lambda d, rules: rank.totals_ranked(d, rules)),
    "family_accuracy": ("family_ranked", lambda d, rules: rank.family_ranked(d)),
    "family_wape": ("family_wape_ranked", lambda d, rules: rank.family_wape_ranked(d)),
    "manager": ("manager_ranked", lambda d, rules: rank.manager_ranked(d)),
    "product": ("product_ranked", lambda d, rules: rank.product_ranked(d)),
}


def write_check_log(checks: DataFrame, summary: DataFrame, path: str, tag_col: str, tag,
                    extra: dict | None = None, extra_frames: dict[str, DataFrame] | None = None) -> None:
    """One JSON record per run: the checks, their summary and other run facts.

    ``extra`` holds literal columns; ``extra_frames`` one-row frames whose single column
    becomes a field.  The parts are stacked and folded into one row (no cross join).
    """
    frames = {
        "checks": checks.agg(F.collect_list(F.struct(*checks.columns)).alias("checks")),
        "summary": summary.select(F.struct(*summary.columns).alias("summary")),
        **(extra_frames or {}),
    }
    types = {name: df.schema[0].dataType for name, df in frames.items()}
    stacked = None
    for name, df in frames.items():
        part = df.select(*[
            (F.col(df.columns[0]) if other == name else F.lit(None).cast(types[other])).alias(other)
            for other in frames
        ])
        stacked = part if stacked is None else stacked.unionByName(part)
    record = stacked.agg(*[F.first(name, ignorenulls=True).alias(name) for name in frames])
    for name, col in (extra or {}).items():
        record = record.withColumn(name, col)
    tables.write_partitions(record.withColumn(tag_col, F.lit(tag)).coalesce(1), path, [tag_col], fmt="json")


def run_monthly_report(
    inputs: Inputs, report_month: MonthLike, out: str, gate_mode: str = "warn", rules: Rules = DEFAULT_RULES,
    grid_rows: DataFrame | None = None,
) -> DataFrame:
    """Run the monthly report for one month into ``out`` and return the month's fact.

    ``grid_rows`` are the plan's rows of all months when it comes from planning-grid exports; they are also
    checked for keys that lack some of the twelve months.
    """
    r = parse_month(report_month)
    # 1. Checks, logged as JSON before any decision.
    checks_path = tables.sub(out, "dq_checks")
    checks = tables.write_and_read(quality.dq_monthly(inputs, r, rules, grid_rows).withColumn("report_month", F.lit(r))
                                   .coalesce(1), checks_path, "report_month", [r]).select(*quality.CHECK_COLUMNS)
    summary = quality.dq_summary(checks, "monthly", r)
    write_check_log(checks, summary, tables.sub(out, "dq_log"), "report_month", r, {"title": month_label(F.lit(r))},
                    {"rows_outside_geography": quality.foreign_plan_rows(inputs.plan, r, rules)})
    # 2. Gate before any report output.
    gate = quality.dq_gate(summary, gate_mode).first()
    quality.enforce_gate(gate)
    # 3. Conform; write the fact and read it back for the dashboards.
    c = conform(inputs, [r], rules)
    fact_path = tables.sub(out, "fact")
    fact = tables.write_and_read(c.fact, fact_path, "month", [r]).select(*FACT_COLUMNS)
    for name, df, order in (("skipped_rows", c.skipped, ["bu", "product"]), ("mapped_detail", c.detail, []),
                            ("plan_rollup", c.plan_rollup, []), ("actuals_rollup", c.actuals_rollup, []),
                            ("model_preference", c.model_preference, [])):
        rows = df.where(F.trunc("month", "MM") == F.lit(r)).withColumn("month", F.lit(r))
        # Exported files keep the presentation order within each month.
        tables.write_partitions(rows.sortWithinPartitions(*order) if order else rows, tables.sub(out, name), ["month"],
                                values=[r])
    # 4. Dashboards and their ranked forms.
    for name, dash in score.all_dashboards(fact, rules).items():
        dash_path = tables.sub(out, f"{name}_dashboard")
        written = tables.write_and_read(dash, dash_path, "month", [r])
        ranked_name, ranker = RANKERS[name]
        tables.write_partitions(ranker(written, rules), tables.sub(out, ranked_name), ["month"], values=[r])
    tables.write_partitions(summary, tables.sub(out, "dq_summary"), ["report_month"])
    return fact


def run_grid_report(
    inputs: Inputs, out: str, report_month: MonthLike | None = None, gate_mode: str = "warn",
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Run the monthly report straight from planning-grid exports (``inputs.plan_grid``).

    The report month is the month before the run date unless given.  Files that break the grid contract are
    listed with the reason in ``out/rejected_files`` and give no plan rows; rows of several files add up.  In
    mode 'fail', a failed critical check leaves only that list and the check log for the month.
    """
    r = parse_month(report_month or previous_month())
    rejected = grid.rejected_files(inputs.plan_grid).withColumn("report_month", F.lit(r))
    tables.write_partitions(rejected, tables.sub(out, "rejected_files"), ["report_month"], values=[r])
    # Checks, fact, skipped rows and detail all read the parsed rows: parse them once.
    parsed = grid.grid_ingest(inputs.plan_grid, rules).checkpoint()
    return run_monthly_report(inputs.with_plan(grid.grid_as_plan(parsed)), r, out, gate_mode, rules, parsed)


def run_warehouse_report(
    inputs: Inputs, snapshots: DataFrame, out: str, report_month: MonthLike | None = None, gate_mode: str = "warn",
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Run the monthly report from warehouse tables: the plan is the latest of the stored plan snapshots.

    The report month is the month before the run date unless given.  Without ``inputs.catalog`` the catalog is
    built from the product and BU dimensions.
    """
    latest = snapshots.agg(F.max("snapshot_month")).first()[0]
    plan = snapshots.where(F.col("snapshot_month") == F.lit(latest)).select(*PLAN_FORECAST.names)
    catalog = catalog_with_bu_names(inputs.dim_product, inputs.dim_bu) if inputs.catalog is None else inputs.catalog
    return run_monthly_report(inputs.with_(plan=plan, catalog=catalog), report_month or previous_month(), out, gate_mode, rules)


def run_combined_forecast(inputs: Inputs, out: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Write the combined forecast of every fact row to ``out/combined_forecast`` and return its accuracy by family."""
    fact = accuracy_fact(inputs, None, rules).checkpoint()  # read for the weights and for the rows
    months = [row.month for row in fact.select("month").distinct().collect()]
    rows = planner.combined_rows(fact, inputs.actuals, rules=rules)
    return planner.combined_accuracy(tables.write_and_read(rows, tables.sub(out, "combined_forecast"), "month", months))
