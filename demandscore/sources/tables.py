"""Input tables with declared schemas.

``Inputs`` bundles the DataFrames a job reads.  The readers never infer a schema; doubles
are cleaned so that NaN becomes NULL on ingest, and everything stays lazy.
"""

from __future__ import annotations

import datetime as dt
import os
from collections.abc import Callable
from dataclasses import dataclass, replace

from py4j.java_gateway import is_instance_of
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructType

from demandscore import schemas
from demandscore.functions.dates import add_months, months_between_inclusive
from demandscore.functions.numbers import clean_double


def clean_frame(df: DataFrame) -> DataFrame:
    """Turn NaN into NULL in every double column; other columns pass unchanged."""
    cols = [
        clean_double(F.col(f.name)).alias(f.name) if isinstance(f.dataType, DoubleType) else F.col(f.name)
        for f in df.schema.fields
    ]
    return df.select(*cols)


def conform_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select and cast a DataFrame to a declared schema; missing columns and unreadable values become NULL."""
    present = set(df.columns)
    cols = [
        (F.col(f.name) if f.name in present else F.lit(None)).try_cast(f.dataType).alias(f.name)
        for f in schema.fields
    ]
    return clean_frame(df.select(*cols))


def read_table(spark: SparkSession, path: str, schema: StructType, fmt: str = "parquet") -> DataFrame:
    """Read one input with its declared schema; NaN becomes NULL."""
    reader = spark.read.schema(schema)
    if fmt == "csv":
        reader = reader.option("header", "true").option("mode", "PERMISSIVE")
    return clean_frame(reader.format(fmt).load(path))


def month_predicates(column: str, first: dt.date, last: dt.date) -> list[str]:
    """Conditions that split a table into one part per month, and two for all rows outside and without a month.

    Every row meets exactly one of them.
    """
    edges = [*months_between_inclusive(first, last), add_months(last, 1)]
    inside = [f"{column} >= '{a}' AND {column} < '{b}'" for a, b in zip(edges, edges[1:])]
    return [*inside, f"{column} < '{edges[0]}' OR {column} >= '{edges[-1]}'", f"{column} IS NULL"]


def read_jdbc_table(
    spark: SparkSession, url: str, table: str, schema: StructType, properties: dict[str, str] | None = None,
    span: tuple[dt.date, dt.date] | None = None,
) -> DataFrame:
    """Read a database table through Spark's JDBC source and conform it to a schema.

    With ``span``, the first and last month expected in its column ``month``, the table is read by one task and
    connection per month.  Month filters applied afterwards are pushed to the database as a WHERE clause.
    """
    parts = {"predicates": month_predicates("month", *span)} if span and "month" in schema.names else {}
    return conform_schema(spark.read.jdbc(url=url, table=table, properties=properties or {}, **parts), schema)


#: SQLSTATE of a missing table: standard and ODBC, Postgres, and SQL Server's older form; Oracle's error number.
MISSING_TABLE_STATES, MISSING_TABLE_CODES = {"42S02", "42P01", "S0002"}, {942}


def is_missing_table(error: Exception) -> bool:
    """Whether a database error says that a table doesn't exist, rather than that it can't be read."""
    cause = getattr(error, "java_exception", None) or getattr(error, "_origin", None)
    gateway = SparkSession.active().sparkContext._gateway
    while cause is not None:
        if is_instance_of(gateway, cause, "java.sql.SQLException"):
            return cause.getSQLState() in MISSING_TABLE_STATES or cause.getErrorCode() in MISSING_TABLE_CODES
        cause = cause.getCause()
    return False


@dataclass(frozen=True)
class Inputs:
    """The DataFrames one scoring run reads.  Any of them may be absent for jobs that skip it."""

    plan: DataFrame | None = None
    catalog: DataFrame | None = None
    model: DataFrame | None = None
    actuals: DataFrame | None = None
    dim_product: DataFrame | None = None
    dim_bu: DataFrame | None = None
    sync_exclusion: DataFrame | None = None
    plan_grid: DataFrame | None = None

    def with_plan(self, plan: DataFrame) -> "Inputs":
        return replace(self, plan=plan)

    def with_(self, **frames: DataFrame) -> "Inputs":
        return replace(self, **frames)


_FIELD_OF_TABLE = {
    "plan_forecast": "plan",
    "product_catalog": "catalog",
    "model_forecast": "model",
    "actuals_load": "actuals",
    "dim_product": "dim_product",
    "dim_bu": "dim_bu",
    "sync_exclusion": "sync_exclusion",
    "plan_grid": "plan_grid",
}


def read_inputs(spark: SparkSession, folder: str, tables: list[str] | None = None, fmt: str = "parquet") -> Inputs:
    """Read the input tables stored as ``<folder>/<table>.parquet`` (or another format).

    Only the named tables are opened; tables missing from the folder are left out.
    """
    frames: dict[str, DataFrame] = {}
    for table in tables or list(schemas.TABLES):
        path = os.path.join(folder, f"{table}.{fmt}")
        if "://" not in folder and not os.path.exists(path):
            continue
        frames[_FIELD_OF_TABLE[table]] = read_table(spark, path, schemas.TABLES[table], fmt)
    return Inputs(**frames)


def read_catalog_or_dimensions(read: Callable[[str], DataFrame]) -> DataFrame:
    """The catalog as ``read("product_catalog")`` gives it, or built from the dimensions if that table is missing.

    Any other error, such as a refused login, is raised: the dimensions must not stand in for a catalog that exists.
    """
    from demandscore.operators.conform import catalog_with_bu_names

    try:
        return read("product_catalog")
    except Exception as error:
        if not is_missing_table(error):
            raise
    return catalog_with_bu_names(read("dim_product"), read("dim_bu"))


def load_sources(spark: SparkSession, source: str, location: str, jdbc_properties: dict[str, str] | None = None,
                 tables: dict[str, str] | None = None, span: tuple[dt.date, dt.date] | None = None) -> Inputs:
    """The four scoring inputs from one kind of source.

    ``source`` is 'table' (a folder of Parquet tables), 'grid' (the same folder, with the plan
    parsed from its planning-grid export lines) or 'jdbc': ``location`` is then a JDBC URL, ``tables`` maps
    input names to database tables with other names, and ``span`` is the first and last month to read in
    parallel.  A database without a catalog table gets one from its dimensions.  Month filters applied
    later are pushed to the files or the database.
    """
    names = ["plan_forecast", "product_catalog", "model_forecast", "actuals_load"]
    if source == "table":
        return read_inputs(spark, location, names)
    if source == "grid":
        from demandscore.sources.grid import grid_as_plan, grid_ingest

        inputs = read_inputs(spark, location, ["plan_grid", *names[1:]])
        return inputs.with_plan(grid_as_plan(grid_ingest(inputs.plan_grid)))
    if source == "jdbc":
        def read(name: str) -> DataFrame:
            return read_jdbc_table(spark, location, (tables or {}).get(name, name), schemas.TABLES[name], jdbc_properties, span)

        return Inputs(plan=read(names[0]), catalog=read_catalog_or_dimensions(read), model=read(names[2]), actuals=read(names[3]))
    raise ValueError(f"unknown source {source!r}; expected 'table', 'grid' or 'jdbc'")
