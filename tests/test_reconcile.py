import os

from demandscore import reports
from demandscore.functions.keys import pack_key
from demandscore.operators import conform, reconcile, score
from pyspark.sql import functions as F

from tests.compare import mismatches


def _brute_force_diff(src_fact, base_fact):
    """Match each dashboard's rows of both sides in Python, key by key."""
    out = []
    for name, build in score.DASHBOARDS.items():
        keys = score.DASHBOARD_KEYS[name]
        packed = pack_key(*[F.col(k) for k in keys if k != "month"]).alias("key_text")
        left = {(r.month, r.key_text): (r.stats_model, r.marketing)
                for r in build(src_fact).select("month", packed, "stats_model", "marketing").collect()}
        right = {(r.month, r.key_text): (r.stats_model, r.marketing)
                 for r in build(base_fact).select("month", packed, "stats_model", "marketing").collect()}
        for key in set(left) | set(right):
            ls, lm = left.get(key, (None, None))
            rs, rm = right.get(key, (None, None))
            presence = "both" if key in left and key in right else ("left_only" if key in left else "right_only")
            out.append((name, key[0], key[1], presence, ls, lm, rs, rm,
                        None if ls is None or rs is None else ls - rs,
                        None if lm is None or rm is None else lm - rm))
    return out


def test_dashboard_diff_equals_brute_force(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    source, baseline = reports._grid_inputs(spark, folder)
    src_fact, base_fact = conform.accuracy_fact(source), conform.accuracy_fact(baseline)
    got = reconcile.dashboard_diff_from_facts(src_fact, base_fact).collect()
    assert mismatches(got, _brute_force_diff(src_fact, base_fact)) == []


def test_self_diff_is_all_both_with_zero_deltas(spark, data_root):
    fact = conform.accuracy_fact(reports._inputs(spark, os.path.join(data_root, "sf0.001")))
    rows = reconcile.dashboard_diff_from_facts(fact, fact).collect()
    assert rows and all(r.presence == "both" for r in rows)
    assert all(r.stats_delta in (None, 0.0) and r.marketing_delta in (None, 0.0) for r in rows)
    summary = {r.dashboard: r for r in reconcile.diff_summary(spark.createDataFrame(rows)).collect()}
    assert set(summary) == set(score.DASHBOARDS)
    assert all(r.rows_changed == 0 and r.rows_left_only == 0 for r in summary.values())


def test_dashboards_long_equals_individual_dashboards(spark, data_root):
    fact = conform.accuracy_fact(reports._inputs(spark, os.path.join(data_root, "sf0.001")))
    long = score.dashboards_long(fact)
    for name, build in score.DASHBOARDS.items():
        keys = score.DASHBOARD_KEYS[name]
        part = long.where(F.col("dashboard") == name).select(*keys, "stats_model", "marketing")
        assert mismatches(part.collect(), build(fact).collect()) == [], name


def test_bu_rows_add_up_to_totals(spark, data_root):
    fact = conform.accuracy_fact(reports._inputs(spark, os.path.join(data_root, "sf0.001")))
    per_bu = fact.groupBy("month", "units").agg(F.sum("actuals").alias("a"))
    by_bu = fact.groupBy("month", "units", "bu_code", "bu_name").agg(F.sum("actuals").alias("a")).groupBy(
        "month", "units").agg(F.sum("a").alias("a"))
    assert mismatches(per_bu.collect(), by_bu.collect()) == []


def test_multi_month_run_equals_single_months(spark, data_root):
    import datetime as dt

    inputs = reports._inputs(spark, os.path.join(data_root, "sf0.001"))
    months = [dt.date(2025, 11, 1), dt.date(2025, 12, 1), dt.date(2026, 1, 1)]
    together = conform.accuracy_fact(inputs, months).collect()
    alone = [r for m in months for r in conform.accuracy_fact(inputs, [m]).collect()]
    assert mismatches(together, alone) == []
