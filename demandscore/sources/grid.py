"""Planning-grid exports: headerless, position-based CSV lines turned into tidy plan rows.

A grid file's first five lines are titles and headers; data lines hold, by position,
fiscal year, BU, location, geography, product, period, budget dollars, forecast dollars, a
spacer, budget quantity and forecast quantity.  Files are checked against the grid contract
as a whole (one aggregate per file), and failing files are rejected whole with a semi-join
against the per-file outcomes, so no file is ever gathered into one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from demandscore.functions.keys import norm, strip
from demandscore.functions.numbers import lenient_double
from demandscore.rules import DEFAULT_RULES, Rules

FIRST_DATA_LINE = 6
GRID_FIELDS = 11
# Calendar month tokens of the period column, January first.
MONTH_TOKENS = ("JAN", "FEB", "MAR", "APR", "MAY", "JUN", "JUL", "AUG", "SEP", "OCT", "NOV", "DEC")

GRID_COLUMNS = [
    "source_file", "row_num", "bu", "location", "geography", "product", "month",
    "budget_dollars", "forecast_dollars", "budget_quantity", "forecast_quantity",
]


def read_grid_exports(spark: SparkSession, path: str) -> DataFrame:
    """Read raw grid export files as (source_file, row_num, line) rows.

    Each file is read whole so that line numbers are exact; grid exports are small files,
    and Spark reads many of them in parallel.
    """
    files = spark.read.option("wholetext", "true").text(path).select(
        F.element_at(F.split(F.col("_metadata.file_path"), "/"), -1).alias("source_file"),
        # A final line break ends the last line; it does not start another one.
        F.regexp_replace(F.col("value"), "\\r?\\n$", "").alias("value"),
    )
    lines = files.select("source_file", F.posexplode(F.split("value", "\\r?\\n")).alias("pos", "line"))
    return lines.select("source_file", (F.col("pos") + 1).cast("int").alias("row_num"), "line")


def _field(i: int) -> Column:
    """Field i (1-based) of the split line, stripped, with empty text as NULL."""
    raw = strip(F.try_element_at(F.col("_fields"), F.lit(i)))
    return F.when(raw != "", raw)


def _month_number(period: Column) -> Column:
    expr = None
    for i, token in enumerate(MONTH_TOKENS, start=1):
        expr = (F.when(period == F.lit(token), F.lit(i)) if expr is None
                else expr.when(period == F.lit(token), F.lit(i)))
    return expr


def _with_fields(plan_grid: DataFrame) -> DataFrame:
    return plan_grid.withColumn("_fields", F.split(F.col("line"), ",", -1))


def grid_contract(plan_grid: DataFrame) -> DataFrame:
    """Per file: line counts, widest data line, month rows and whether the file meets the contract."""
    data = F.col("row_num") >= FIRST_DATA_LINE
    period = F.upper(_field(6))
    month_no = _month_number(period)
    per_file = _with_fields(plan_grid).groupBy("source_file").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(data).alias("data_lines"),
        F.max(F.when(data, F.size("_fields"))).cast("int").alias("max_fields"),
        F.count_if(data & month_no.isNotNull()).alias("month_rows"),
        F.size(F.collect_set(F.when(data, month_no))).alias("month_numbers"),
    )
    reason = (
        F.when(F.col("data_lines") == 0, F.lit("too few rows"))
        .when(F.coalesce(F.col("max_fields"), F.lit(0)) < GRID_FIELDS, F.lit("too few columns"))
        .when(F.col("month_rows") == 0, F.lit("no month rows"))
        .when(F.col("month_numbers") != 12, F.lit("incomplete months"))
    )
    return per_file.select(
        "source_file", "lines", "data_lines", "max_fields", "month_rows", "month_numbers",
        reason.isNull().alias("valid"), reason.alias("reason"),
    )


def rejected_files(plan_grid: DataFrame) -> DataFrame:
    return grid_contract(plan_grid).where(~F.col("valid")).select("source_file", "reason")


def parse_grid_lines(plan_grid: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Parse every data line with a month period, without the per-file contract."""
    f = _with_fields(plan_grid).where(F.col("row_num") >= FIRST_DATA_LINE)
    fy = F.upper(_field(1))
    digits = F.regexp_extract(fy, r"FY(\d{2})", 1)
    year = F.when(digits != "", digits.cast("int") + 2000).otherwise(F.lit(rules.default_fiscal_year))
    month_no = _month_number(F.upper(_field(6)))
    parsed = f.select(
        "source_file", "row_num",
        _field(2).alias("bu"), _field(3).alias("location"), _field(4).alias("geography"),
        _field(5).alias("product"),
        month_no.alias("_m"), year.alias("_y"),
        lenient_double(_field(7)).alias("budget_dollars"),
        lenient_double(_field(8)).alias("forecast_dollars"),
        lenient_double(_field(10)).alias("budget_quantity"),
        lenient_double(_field(11)).alias("forecast_quantity"),
    ).where(F.col("_m").isNotNull())
    return parsed.withColumn("month", F.make_date(F.col("_y"), F.col("_m"), F.lit(1))).select(*GRID_COLUMNS)


def grid_ingest(plan_grid: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Tidy monthly plan rows from the files that meet the grid contract."""
    valid = grid_contract(plan_grid).where(F.col("valid")).select("source_file")
    return parse_grid_lines(plan_grid.join(valid, "source_file", "left_semi"), rules)


def grid_as_plan(parsed: DataFrame) -> DataFrame:
    """Parsed grid rows in the shape of the plan table, so they can drive the fact."""
    return parsed.select(
        "bu", "location", "geography", "product", "month",
        "forecast_dollars", "forecast_quantity", "budget_dollars", "budget_quantity",
    )


def grid_profile(parsed: DataFrame) -> DataFrame:
    """Per file: parsed rows and the sorted distinct months, BUs and locations.

    The distinct sets are bounded by one file's calendar and business units.
    """
    return parsed.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sort_array(F.collect_set(F.date_format("month", "yyyy-MM-dd"))).alias("months"),
        F.sort_array(F.collect_set("bu")).alias("bus"),
        F.sort_array(F.collect_set("location")).alias("locations"),
    )


def grid_month_completeness(parsed: DataFrame) -> DataFrame:
    """Grid keys (NULL equal to NULL) that do not cover all twelve calendar months."""
    keys = ["bu", "location", "geography", "product"]
    counts = parsed.groupBy(*keys).agg(F.count_distinct(F.month("month")).cast("int").alias("month_count"))
    return counts.where(F.col("month_count") != 12)


def plan_vs_budget(parsed: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Forecast against budget per month, BU and SKU, in dollars and quantity."""
    kept = parsed.where(F.upper(F.col("geography")) == F.lit(rules.geography))
    sums = kept.groupBy(F.col("month"), norm("bu").alias("bu"), norm("product").alias("product")).agg(
        F.sum("forecast_dollars").alias("forecast_dollars"),
        F.sum("budget_dollars").alias("budget_dollars"),
        F.sum("forecast_quantity").alias("forecast_quantity"),
        F.sum("budget_quantity").alias("budget_quantity"),
    )
    return sums.withColumn("dollar_gap", F.col("forecast_dollars") - F.col("budget_dollars"))
