import datetime as dt

import pytest
from pyspark.sql import functions as F

from demandscore.operators import conform, score
from demandscore.rules import Rules

from tests.fixtures import EXPECTED_FACT, JAN, edge_inputs


def _fact_map(df):
    return {
        (r.product, r.bu_code, r.bu_name, r.units): (r.actuals, r.stats_fcast, r.marketing_fcast)
        for r in df.collect()
    }


def test_fact_matches_hand_worked_values(spark):
    fact = conform.accuracy_fact(edge_inputs(spark), [JAN])
    rows = fact.collect()
    assert _fact_map(fact) == EXPECTED_FACT
    for r in rows:
        assert r.stats_abs_error == abs(r.actuals - r.stats_fcast)
        assert r.marketing_abs_error == abs(r.actuals - r.marketing_fcast)


def test_rollup_equals_sum_of_mapped_detail(spark):
    inputs = edge_inputs(spark)
    detail = conform.mapped_plan_detail(inputs.plan, inputs.catalog, [JAN])
    keys = ["month", "group_key", "bu_code", "bu_name", "prod_fam", "manager", "units"]
    from_detail = {
        tuple(r[:-1]): r[-1]
        for r in detail.groupBy(*keys).agg(F.sum("marketing_fcast")).collect()
    }
    rollup = {tuple(r[:-1]): r[-1] for r in conform.plan_rollup(inputs.plan, inputs.catalog, [JAN]).collect()}
    assert from_detail == rollup


def test_skipped_rows(spark):
    inputs = edge_inputs(spark)
    skipped = sorted(
        (r.bu, r.product, r.reason) for r in conform.skipped_plan_rows(inputs.plan, inputs.catalog, [JAN]).collect()
    )
    assert skipped == [
        ("D100", "ZZ", "Not in product catalog master"),
        ("Division", "L1", "Not in product catalog master"),
    ]


def test_plan_alias_rule_maps_division_rows(spark):
    fact = conform.accuracy_fact(edge_inputs(spark), [JAN], Rules(alias_plan_bu=True))
    got = _fact_map(fact)
    # The Division plan row now maps to the D200 lamp: quantity 7 joins the null-as-0 row.
    assert got[("Lamp", "D200", "D200", "quantity")] == (10.0, 8.0, 7.0)


def test_model_preference_blend_present_and_fallback(spark):
    inputs = edge_inputs(spark)
    pref = {
        (r.product_key, r.bu_key): (r.stats_fcast, r.source)
        for r in conform.model_preference(inputs.model, [JAN]).collect()
    }
    assert pref[("WIDGET", "D100")] == (90.0, "blend")
    assert pref[("BOLT", "D100")] == (30.0, "blend")
    assert pref[("GADGET", "D100")] == (125.0, "recommended")
    assert pref[("ARTISAN CASEWORK", "D200")] == (0.0, "blend")
    assert pref[("LAMP", "D200")] == (8.0, "blend")


def test_current_actuals_keeps_latest_then_greatest(spark):
    from demandscore import schemas
    from tests.fixtures import frame

    t1, t2 = dt.datetime(2026, 2, 1), dt.datetime(2026, 3, 1)
    rows = [
        ("P", "D1", JAN, 1.0, 1.0, "f", "b1", t1),
        ("P", "D1", JAN, 5.0, 1.0, "f_rev1", "b2", t2),
        ("P", "D1", JAN, None, 9.0, "f_rev1", "b2", t2),
        ("Q", "D1", JAN, 3.0, None, "f", "b1", t1),
        ("Q", "D1", JAN, 3.0, None, "f", "b1", t1),
        (None, "D1", JAN, 3.0, None, "f", "b1", t1),
    ]
    got = {
        r.product: (r.actuals, r.load_batch_id)
        for r in conform.current_actuals(frame(spark, rows, schemas.ACTUALS_LOAD)).collect()
    }
    assert got == {"P": (5.0, "b2"), "Q": (3.0, "b1")}


def test_bridge_explodes_and_aliases(spark):
    inputs = edge_inputs(spark)
    rows = conform.sku_bridge(inputs.catalog).collect()
    widget = sorted(r.sku for r in rows if r.group_key == "Widget")
    assert widget == ["W1", "W2"]
    lamp = [r for r in rows if r.group_key == "Lamp"]
    assert [(r.bu_code, r.bu_name, r.bu_key) for r in lamp] == [("D200", "D200", "D200")]
    umbrella = sorted(r.group_key for r in rows if r.sku_key == "TOTAL CASEWORK")
    assert umbrella == ["Artisan Casework", "Synthesis Casework"]
    gadget = [r for r in rows if r.group_key == "Gadget"][0]
    assert gadget.units == "dollars"


def test_totals_dashboard_values(spark):
    fact = conform.accuracy_fact(edge_inputs(spark), [JAN])
    rows = {
        (r.units, r.bu_code, r.metric): (r.stats_model, r.marketing)
        for r in score.totals_dashboard(fact).collect()
    }
    assert rows[("quantity", "ALL", "accuracy_ratio")] == pytest.approx((130 / 128, 130 / 120))
    assert rows[("quantity", "D100", "accuracy_ratio")] == (1.0, 1.0)
    assert rows[("quantity", "D200", "accuracy_ratio")] == (1.25, None)
    assert rows[("dollars", "ALL", "accuracy_ratio")] == pytest.approx((5.2, 650 / 1200))
    assert rows[("dollars", "D200", "accuracy_ratio")] == (None, 0.4)
    assert rows[("quantity", "ALL", "wape")] == pytest.approx((22 / 130, 50 / 130))
    assert rows[("dollars", "D200", "wape")] == (1.0, 1.5)


def test_salted_join_spreads_the_umbrella_key_and_keeps_results(spark, data_root):
    import os

    from demandscore import reports
    from demandscore.reports_sql import MAPPED_PLAN_DETAIL, SKIPPED_PLAN_ROWS
    from tests.compare import duckdb_rows, mismatches

    folder = os.path.join(data_root, "sf0.01")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        detail = reports.mapped_plan_detail(spark, folder)
        assert mismatches(detail.collect(), duckdb_rows(folder, MAPPED_PLAN_DETAIL)[1]) == []
        skipped = reports.skipped_plan_rows(spark, folder)
        assert mismatches(skipped.collect(), duckdb_rows(folder, SKIPPED_PLAN_ROWS)[1]) == []
        umbrella = detail.where(F.upper(F.trim("product")) == "TOTAL CASEWORK").select(
            F.spark_partition_id().alias("p")).distinct().count()
        assert umbrella > 1
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.set("spark.sql.adaptive.enabled", "true")
