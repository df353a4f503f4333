"""Writing and reading the job's own output tables.

Month-keyed outputs are Parquet folders partitioned by month (or anchor or snapshot month)
and written with dynamic partition overwrite: a rerun replaces exactly the partitions it
writes and leaves every other month untouched.  Data is committed by Spark's output
committer at the end of each write job.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def names(spark: SparkSession, path: str) -> list[str]:
    """Names in a folder on any Hadoop-compatible file system, without working files; none if it doesn't exist.

    Working files have names that begin with a dot or underscore.
    """
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found = [s.getPath().getName() for s in fs.listStatus(hpath)] if fs.exists(hpath) else []
    return [name for name in found if name[0] not in "._"]


def exists(spark: SparkSession, path: str) -> bool:
    """Whether a table was written; a first write that was stopped leaves only working files."""
    return bool(names(spark, path))


def write_partitions(df: DataFrame, path: str, partition_cols: Sequence[str], fmt: str = "parquet",
                     values: Iterable = ()) -> None:
    """Replace the partitions present in ``df``, and those of ``values`` that have no rows left in it.

    ``values`` are values of the only partition column.  Without them a partition that became empty
    would keep the rows of an earlier run.
    """
    spark, values, rows = df.sparkSession, list(values), Observation()
    if values:
        column = F.col(partition_cols[0])
        df = df.observe(rows, *[F.count_if(column == F.lit(v)).alias(f"n{i}") for i, v in enumerate(values)])
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_cols)
        .format(fmt)
        .save(path)
    )
    for i, v in enumerate(values):
        part = sub(path, f"{partition_cols[0]}={v}")
        if not rows.get[f"n{i}"] and exists(spark, part):
            spark.createDataFrame([], df.drop(partition_cols[0]).schema).write.mode("overwrite").format(fmt).save(part)


def append(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    df.write.mode("append").format(fmt).save(path)


def read(spark: SparkSession, path: str, columns: Sequence[str] | None = None, fmt: str = "parquet") -> DataFrame:
    df = spark.read.format(fmt).load(path)
    return df.select(*columns) if columns else df


def read_months(spark: SparkSession, path: str, column: str, months: Iterable, columns: Sequence[str],
                schema: StructType | None = None) -> DataFrame:
    """Read the listed partitions of a month-partitioned table (partition pruning).

    With ``schema`` (the written frame's schema, partition column included) an empty table
    reads as an empty frame instead of failing schema inference.
    """
    months = list(months)
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(path).where(F.col(column).isin(months)).select(*columns)


def write_and_read(df: DataFrame, path: str, column: str, months: Iterable) -> DataFrame:
    """Replace the partitions of ``df`` and read the listed ones back from storage.

    Reading back cuts the lineage: later steps start from the stored table.
    """
    months = list(months)
    write_partitions(df, path, [column], values=months)
    return read_months(df.sparkSession, path, column, months, df.columns, df.schema)


def sub(path: str, name: str) -> str:
    return os.path.join(path, name) if "://" not in path else f"{path.rstrip('/')}/{name}"
