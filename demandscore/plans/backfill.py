"""Backfill: recompute the fact and dashboards for a range of months, resumable after a stop.

Months are processed in chunks; each chunk is one Spark job over all of its months (month
is a key, so they are computed side by side), written as one partition per month, and then
recorded as committed.  A restarted run skips committed months unless forced.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandscore.functions.dates import MonthLike, months_between_inclusive
from demandscore.operators import rank, score
from demandscore.operators.conform import accuracy_fact
from demandscore.plans import tables
from demandscore.rules import DEFAULT_RULES, Rules
from demandscore.schemas import FACT_COLUMNS
from demandscore.sources.tables import Inputs


def committed_months(spark, root: str) -> set:
    path = tables.sub(root, "committed_months")
    if not tables.exists(spark, path):
        return set()
    return {r["month"] for r in tables.read(spark, path, ["month"]).distinct().collect()}


def run_fact_backfill(
    inputs: Inputs, first: MonthLike, last: MonthLike, root: str, force: bool = False,
    months_per_commit: int = 12, rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    spark = inputs.plan.sparkSession
    months = months_between_inclusive(first, last)
    done = set() if force else committed_months(spark, root)
    todo = [m for m in months if m not in done]
    fact_path = tables.sub(root, "fact")
    for i in range(0, len(todo), months_per_commit):
        chunk = todo[i:i + months_per_commit]
        fact = tables.write_and_read(accuracy_fact(inputs, chunk, rules), fact_path, "month", chunk)
        for name, dash in score.all_dashboards(fact, rules).items():
            tables.write_partitions(dash, tables.sub(root, f"{name}_dashboard"), ["month"], values=chunk)
        tables.write_partitions(rank.totals_ranked(score.totals_dashboard(fact, rules), rules),
                                tables.sub(root, "totals_ranked"), ["month"], values=chunk)
        tables.append(spark.createDataFrame([(m,) for m in chunk], "month date")
                      .withColumn("committed_at", F.current_timestamp()), tables.sub(root, "committed_months"))
    schema = accuracy_fact(inputs, [], rules).schema
    if not tables.exists(spark, fact_path):
        return spark.createDataFrame([], schema)
    return tables.read_months(spark, fact_path, "month", months, FACT_COLUMNS, schema)
