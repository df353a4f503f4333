"""Source comparison: one report month's dashboards from two plan sources, diffed.

The baseline gets no quality checks.  Nothing is done when the baseline is 'none' or the
same source.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandscore.functions.dates import MonthLike, parse_month
from demandscore.operators import reconcile
from demandscore.operators.conform import accuracy_fact
from demandscore.plans import tables
from demandscore.rules import DEFAULT_RULES, Rules
from demandscore.sources.tables import Inputs

SUMMARY_SCHEMA = "dashboard string, rows_both bigint, rows_left_only bigint, rows_right_only bigint, rows_changed bigint"


def run_source_comparison(
    sources: dict[str, Inputs], report_month: MonthLike, source: str, baseline: str, root: str,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Write five diff tables and a summary for one month; return the summary."""
    any_inputs = next(iter(sources.values()))
    spark = any_inputs.plan.sparkSession
    if baseline == "none" or baseline == source:
        return spark.createDataFrame([], SUMMARY_SCHEMA)
    r = parse_month(report_month)
    diff = reconcile.dashboard_diff_from_facts(
        accuracy_fact(sources[source], [r], rules), accuracy_fact(sources[baseline], [r], rules), rules
    ).withColumn("report_month", F.lit(r))
    # The month is one partition, so a dashboard whose diff became empty loses its old rows too.
    written = tables.write_and_read(diff, tables.sub(root, "dashboard_diffs"), "report_month", [r])
    summary = reconcile.diff_summary(written)
    return tables.write_and_read(summary.withColumn("report_month", F.lit(r)), tables.sub(root, "summary"),
                                 "report_month", [r]).drop("report_month")
