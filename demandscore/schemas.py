"""Declared schemas of every input table.

Inputs are always read with these schemas rather than inferred ones, so that numeric-looking
product codes stay text and a drifted file fails at the boundary.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


S, D, F, B = StringType(), DateType(), DoubleType(), BooleanType()

PLAN_FORECAST = _schema(
    ("bu", S), ("location", S), ("geography", S), ("product", S), ("month", D),
    ("forecast_dollars", F), ("forecast_quantity", F), ("budget_dollars", F), ("budget_quantity", F),
)
PRODUCT_CATALOG = _schema(
    ("group_key", S), ("bu_code", S), ("bu_name", S), ("sku_list", S),
    ("prod_fam", S), ("manager", S), ("units", S),
)
MODEL_FORECAST = _schema(
    ("product", S), ("bu", S), ("month", D), ("model_type", S), ("forecast_value", F),
    ("recommended_model", B), ("run_id", S),
)
ACTUALS_LOAD = _schema(
    ("product", S), ("bu", S), ("month", D), ("actuals", F), ("bookings", F),
    ("source_file", S), ("load_batch_id", S), ("load_dtm", TimestampNTZType()),
)
DIM_PRODUCT = _schema(
    ("product_code", S), ("bu_code", S), ("prod_fam", S), ("manager", S), ("units", S),
    ("sku_list", S), ("updated_at", TimestampNTZType()),
)
DIM_BU = _schema(("bu_code", S), ("bu_name", S))
SYNC_EXCLUSION = _schema(("product_code", S), ("reason", S))
PLAN_GRID = _schema(("source_file", S), ("row_num", IntegerType()), ("line", S))

TABLES: dict[str, StructType] = {
    "plan_forecast": PLAN_FORECAST,
    "product_catalog": PRODUCT_CATALOG,
    "model_forecast": MODEL_FORECAST,
    "actuals_load": ACTUALS_LOAD,
    "dim_product": DIM_PRODUCT,
    "dim_bu": DIM_BU,
    "sync_exclusion": SYNC_EXCLUSION,
    "plan_grid": PLAN_GRID,
}

FACT_COLUMNS = [
    "month", "product", "bu_code", "bu_name", "prod_fam", "manager", "units",
    "actuals", "stats_fcast", "marketing_fcast", "stats_abs_error", "marketing_abs_error",
]
FACT_KEY = ["month", "product", "bu_code", "bu_name", "prod_fam", "manager", "units"]
