"""Tables on storage that all executors share, and joins whose side has a checked size."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: A side with at most this many rows of a few numbers each is sent to every executor.
SMALL_ROWS = 1_000_000


def new_folder(spark: SparkSession, name: str) -> str:
    """A new path in the session's checkpoint folder, which all executors and the driver can reach.

    Only a local session may go without that setting; it gets a temporary folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("spark.checkpoint.dir must name a folder that the whole cluster shares")
        root = tempfile.mkdtemp(prefix="text-tables-")
    return f"{root.rstrip('/')}/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as a new shared Parquet table and read it back.

    Later steps start from the files, so a lost executor costs no more than the step at hand.
    """
    path = new_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def small_side(df: DataFrame, rows: int = SMALL_ROWS) -> DataFrame:
    """Mark a stored table for broadcast if it has at most ``rows`` rows; else leave it to a shuffle."""
    return F.broadcast(df) if df.limit(rows + 1).count() <= rows else df
