"""Small hand-built inputs with hand-worked expected results.

All rows are invented for the tests.  Measures are multiples of 1/8 or whole numbers so
sums are exact in any order.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession

from demandscore import schemas
from demandscore.sources.tables import Inputs, conform_schema

JAN = dt.date(2026, 1, 1)
FEB = dt.date(2026, 2, 1)

CATALOG = [
    ("Widget", "D100", "North", "W1| W2", "Tools", "M1", "quantity"),
    ("Bolt", "D100", "North", "B1", "Tools", "M1", "quantity"),
    ("Gadget", "D100", "North", "G1", "Tools", None, " Dollars"),
    ("Orphan", "D100", "North", "O1", "Tools", "M1", "quantity"),
    ("Artisan Casework", "D200", "Central", "A1", "Cabinets", "M2", "dollars"),
    ("Synthesis Casework", "D200", "Central", "S1", "Cabinets", "M2", "dollars"),
    ("Lamp", "Division", "Division", "L1", "Lights", "M2", "quantity"),
]


def _plan(bu, loc, product, dollars, quantity, geography="Americas", month=JAN):
    return (bu, loc, geography, product, month, dollars, quantity, None, None)


PLAN = [
    _plan("D100", "Loc1", " w1 ", 1000.0, 60.0),
    _plan("d100", "Loc1", "W2", 900.0, 40.0),
    _plan("D100", "Loc1", "W1", 500.0, 50.0, geography="EMEA"),
    _plan("D100", "Loc1", "W1", 500.0, 50.0, month=FEB),
    _plan("D100", "Loc1", "B1", 5.0, 20.0),
    _plan("D100", "Loc1", "G1", 200.0, 2.0),
    _plan("D200", "Loc1020", "Total Casework", 300.0, 0.0),
    _plan("D200", "Loc1080", "Total Casework", 500.0, 0.0),
    _plan("D200", "Loc9", "Total Casework", 100.0, 0.0),
    _plan("D200", "Loc1", "L1", 70.0, None),
    _plan("Division", "Loc1", "L1", 70.0, 7.0),
    _plan("D100", "Loc1", "ZZ", 10.0, 1.0),
]


def _act(product, bu, actuals, month=JAN, batch="b1", ts=dt.datetime(2026, 2, 5, 6, 0, 0)):
    return (product, bu, month, actuals, actuals, f"actuals_{month:%Y_%m}.xlsx", batch, ts)


ACTUALS = [
    _act("Widget", "D100", 80.0),
    _act("Bolt", "D100", 40.0),
    _act("Gadget", "D100", 250.0),
    _act("Orphan", "D100", 99.0),
    _act("Artisan Casework", "D200", 400.0),
    _act("Lamp", "Division", 6.0),
    _act("Lamp", "D200", 4.0),
]

MODEL = [
    ("Widget", "D100", JAN, " blend", 90.0, False, "r1"),
    ("Widget", "D100", JAN, "ETS", 70.0, True, "r1"),
    ("Bolt", "D100", JAN, "BLEND", 10.0, False, "r1"),
    ("Bolt", "D100", JAN, "BLEND", 20.0, False, "r2"),
    ("Gadget", "D100", JAN, "ETS", 125.0, True, "r1"),
    ("Gadget", "D100", JAN, "ARIMA", 999.0, False, "r1"),
    ("Artisan Casework", "D200", JAN, "BLEND", None, False, "r1"),
    ("Artisan Casework", "D200", JAN, "ETS", 350.0, True, "r1"),
    ("Lamp", "Division", JAN, "BLEND", 8.0, False, "r1"),
]

# Expected fact: (product, bu_code, bu_name, units, actuals, stats, marketing)
EXPECTED_FACT = {
    ("Widget", "D100", "North", "quantity"): (80.0, 90.0, 100.0),
    ("Bolt", "D100", "North", "quantity"): (40.0, 30.0, 20.0),
    ("Lamp", "D200", "D200", "quantity"): (10.0, 8.0, 0.0),
    ("Gadget", "D100", "North", "dollars"): (250.0, 125.0, 200.0),
    ("Artisan Casework", "D200", "Central", "dollars"): (400.0, 0.0, 400.0),
    ("Synthesis Casework", "D200", "Central", "dollars"): (0.0, 0.0, 600.0),
}


def frame(spark: SparkSession, rows, schema):
    return conform_schema(spark.createDataFrame(rows, schema), schema)


def edge_inputs(spark: SparkSession) -> Inputs:
    return Inputs(
        plan=frame(spark, PLAN, schemas.PLAN_FORECAST),
        catalog=frame(spark, CATALOG, schemas.PRODUCT_CATALOG),
        model=frame(spark, MODEL, schemas.MODEL_FORECAST),
        actuals=frame(spark, ACTUALS, schemas.ACTUALS_LOAD),
    )
