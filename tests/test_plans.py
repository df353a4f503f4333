"""Physical-plan checks: the reports stay JVM-side, never pair rows wholesale, and push filters."""

import datetime as dt
import inspect
import os
import re

import pytest

from demandscore import reports
from demandscore.operators import conform
from demandscore.sources.tables import read_inputs

# Reports that only read: their plans can be inspected without running a job.
READ_ONLY = [
    name for name, fn in inspect.getmembers(reports, inspect.isfunction)
    if fn.__module__ == "demandscore.reports" and not name.startswith("_")
    and list(inspect.signature(fn).parameters) == ["spark", "folder"]
    and "work_folder" not in inspect.getsource(fn)
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", READ_ONLY)
def test_plan_has_no_python_cartesian_or_unpartitioned_window(spark, data_root, name):
    plan = _plan(getattr(reports, name)(spark, os.path.join(data_root, "sf0.001")))
    for node in ("EvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert node not in plan, f"{name} plans {node}"
    for line in plan.splitlines():
        if re.search(r"\bWindow(GroupLimit)? \[", line):
            assert "], [], [" not in line, f"{name} has an unpartitioned window: {line.strip()}"


def _scan_sections(df) -> list[str]:
    """The per-scan sections of the formatted plan ('(n) Scan parquet' and its details)."""
    text = df.sparkSession._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")
    return [b for b in text.split("\n\n") if re.match(r"^\(\d+\) Scan parquet", b.strip())]


def _field(section: str, name: str) -> str:
    return [line for line in section.splitlines() if line.startswith(name)][0]


def test_month_filter_reaches_every_scan(spark, data_root):
    inputs = read_inputs(spark, os.path.join(data_root, "sf0.001"), reports.CORE)
    scans = [s for s in _scan_sections(conform.accuracy_fact(inputs, [dt.date(2026, 1, 1)]))
             if "product_catalog" not in s]
    assert len(scans) == 3
    for section in scans:
        pushed = _field(section, "PushedFilters")
        assert "GreaterThanOrEqual(month,2026-01-01)" in pushed and "LessThan(month,2026-02-01)" in pushed, pushed


def test_scans_read_only_needed_columns(spark, data_root):
    inputs = read_inputs(spark, os.path.join(data_root, "sf0.001"), reports.CORE)
    section = [s for s in _scan_sections(conform.accuracy_fact(inputs)) if "plan_forecast" in s][0]
    schema = _field(section, "ReadSchema")
    assert "month" in schema and "budget_dollars" not in schema and "budget_quantity" not in schema
