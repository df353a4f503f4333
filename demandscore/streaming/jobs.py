"""Structured Streaming jobs: keep the fact and plan-quality counts current as rows arrive.

Every job keeps its progress in a checkpoint folder, so a restart resumes from the last
committed micro-batch.  Sinks are idempotent: ``foreachBatch`` writers commit the batch id with its
result and skip replays, and merged tables resolve keys with order-independent rules (latest delivery
wins, counts replaced per batch), so a replayed batch changes nothing.
Streams are started with ``availableNow`` triggers, which process everything present and
stop; the same code runs continuously with a processing-time trigger.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from demandscore import schemas
from demandscore.functions.dates import ANY_MONTH
from demandscore.functions.keys import strip
from demandscore.operators.conform import (
    actuals_rollup,
    fact_from_parts,
    model_preference,
    plan_rollup,
    skipped_plan_rows,
)
from demandscore.plans import loads, tables, versions
from demandscore.rules import DEFAULT_RULES, Rules
from demandscore.schemas import FACT_COLUMNS
from demandscore.sources.tables import Inputs, clean_frame


# -- fact kept current from an actuals stream -------------------------------------------------------
def run_actuals_stream_fact(
    spark: SparkSession, actuals_path: str, static: Inputs, root: str, rules: Rules = DEFAULT_RULES,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Consume actuals deliveries as a stream and keep the fact current for every plan month.

    The plan and the model output are summed once, when the job first starts under ``root``, and stored.
    Each micro-batch is merged into the current-actuals table; the fact of the months that it touched is then
    the stored sums joined with those months' actuals, and is committed together with the batch id.  A plan or
    model output that changed later needs a new ``root``.  Months never touched keep a fact without actuals.
    """
    actuals_root, fact_root = tables.sub(root, "actuals"), tables.sub(root, "fact")
    sums = {"plan": (static.plan, plan_rollup(static.plan, static.catalog, None, rules)),
            "model": (static.model, model_preference(static.model, None, rules))}
    stored = {}
    for name, (source, df) in sums.items():
        path = tables.sub(root, f"{name}_sums")
        if not versions.latest(spark, path).number:
            versions.publish(df, path, loads.months_present(source))
        stored[name] = (path, df.schema)

    def fact_of(months: list[dt.date] | None) -> DataFrame:
        kept = [read_months(path, schema, months) for path, schema in stored.values()]
        return fact_from_parts(kept[0], actuals_rollup(loads.read_actuals_table(spark, actuals_root), months, rules), kept[1]).select(*FACT_COLUMNS)

    def read_months(path: str, schema: StructType, months: list[dt.date] | None) -> DataFrame:
        version = versions.latest(spark, path)
        parts = version.parts if months is None else {m: load for m, load in version.parts.items() if m in months}
        return versions.read(spark, path, schema, versions.Version(parts=parts))

    fact = fact_of(None)
    if not versions.latest(spark, fact_root).number:
        versions.publish(fact, fact_root, versions.latest(spark, stored["plan"][0]).parts)

    def merge(batch: DataFrame, batch_id: int) -> None:
        if versions.latest(spark, fact_root).notes == (str(batch_id),):  # replayed after a restart
            return
        rows = clean_frame(batch)
        # One delivery batch may arrive over several micro-batches: merge every row.
        loads.upsert_actuals(rows, actuals_root, skip_applied=False)
        months = loads.months_present(rows)
        versions.publish(fact_of(months), fact_root, months, [str(batch_id)])

    reader = spark.readStream.schema(schemas.ACTUALS_LOAD)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    query = (reader.parquet(actuals_path).writeStream.foreachBatch(merge)
             .option("checkpointLocation", tables.sub(root, "_stream_checkpoint"))
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return versions.read(spark, fact_root, fact.schema)


# -- plan quality counts from a plan stream ---------------------------------------------------------
QUALITY_KEY = ["bu", "location", "geography", "product", "month"]
KEY_COUNTS_SCHEMA = (
    "bu string, location string, geography string, product string, month date, rows bigint, "
    "non_americas_rows bigint, nan_or_null_dollars bigint"
)


def run_stream_source_quality(
    spark: SparkSession, plan_path: str, root: str, rules: Rules = DEFAULT_RULES, compact_every: int = 20,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Running per-month quality counts of a plan stream.

    Each micro-batch is counted per full plan key and stored under its batch id, so a batch that is
    replayed after a stop replaces its own counts.  Every ``compact_every`` batches the counts so far are added
    up per key and committed with the last batch id they hold; from then on, only later batches are added to
    them.  So what a reader adds up stays within the number of keys and ``compact_every`` batches, and a
    compaction that was stopped changes nothing.  State lives in these tables, not in a streaming state store.
    """
    batches, totals = tables.sub(root, "key_counts"), tables.sub(root, "key_totals")

    def count(batch: DataFrame, batch_id: int) -> None:
        fd = F.col("forecast_dollars")
        counted = batch.groupBy(*QUALITY_KEY).agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(~F.upper(strip("geography")).eqNullSafe(F.lit(rules.geography))).alias("non_americas_rows"),
            F.count_if(fd.isNull() | F.isnan(fd)).alias("nan_or_null_dollars"),
        )
        counted.write.mode("overwrite").parquet(tables.sub(batches, str(batch_id)))
        if (batch_id + 1) % compact_every == 0:
            versions.publish(key_counts(spark, root), totals, notes=[str(batch_id)])

    reader = spark.readStream.schema(schemas.PLAN_FORECAST)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    query = (reader.parquet(plan_path).writeStream.foreachBatch(count)
             .option("checkpointLocation", tables.sub(root, "_stream_checkpoint"))
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return plan_quality_by_month(key_counts(spark, root))


def key_counts(spark: SparkSession, root: str) -> DataFrame:
    """Counts per plan key over all micro-batches: the last committed totals and the batches after them."""
    batches, totals = tables.sub(root, "key_counts"), tables.sub(root, "key_totals")
    schema = StructType.fromDDL(KEY_COUNTS_SCHEMA)
    version = versions.latest(spark, totals)
    last = int(version.notes[0]) if version.notes else -1
    later = [tables.sub(batches, name) for name in tables.names(spark, batches) if int(name) > last]
    counts = versions.read(spark, totals, schema, version)
    if later:
        counts = counts.unionByName(spark.read.schema(schema).parquet(*later))
    return counts.groupBy(*QUALITY_KEY).agg(*[F.sum(c).alias(c) for c in ("rows", "non_americas_rows", "nan_or_null_dollars")])


def plan_quality_by_month(key_counts: DataFrame) -> DataFrame:
    key_null = F.col("bu").isNull() | F.col("location").isNull() | F.col("product").isNull() | F.col("month").isNull()
    return key_counts.groupBy("month").agg(
        F.sum("rows").cast("bigint").alias("rows"),
        F.sum(F.when(key_null, F.col("rows")).otherwise(0)).cast("bigint").alias("key_null_rows"),
        F.sum(F.col("rows") - 1).cast("bigint").alias("duplicate_rows"),
        F.sum("non_americas_rows").cast("bigint").alias("non_americas_rows"),
        F.sum("nan_or_null_dollars").cast("bigint").alias("nan_or_null_dollars"),
    )


# -- skipped plan rows from a plan stream ------------------------------------------------------------
def run_stream_skipped_plan_rows(
    spark: SparkSession, plan_path: str, catalog: DataFrame, root: str, rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """List plan rows that match no catalog SKU as they arrive (stream-static anti-join).

    The file sink commits each micro-batch exactly once through its own log, so a restart
    never lists a row twice.
    """
    out = tables.sub(root, "skipped_rows")
    stream = clean_frame(spark.readStream.schema(schemas.PLAN_FORECAST).parquet(plan_path))
    skipped = skipped_plan_rows(stream, catalog, ANY_MONTH, rules)
    query = (skipped.writeStream.format("parquet").option("path", out)
             .option("checkpointLocation", tables.sub(root, "_stream_checkpoint"))
             .outputMode("append").trigger(availableNow=True).start())
    query.awaitTermination()
    return spark.read.schema("bu string, product string, month date, reason string").parquet(out)
