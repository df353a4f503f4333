import pytest
from pyspark.sql import functions as F

from tests.llm.texts import SCHEMA, made_up_texts


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, f"s{i % 3}" if i % 11 else None, len(t or ""), "x", 1, None, None) for i, t in enumerate(made_up_texts())]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def odd(spark, docs):
    """The texts once more, with repeated rows, repeated doc_ids and rows without one."""
    more = docs.where("doc_id % 7 = 0")
    return docs.union(more).union(more.withColumn("doc_id", F.lit(None).cast("long"))).union(more.withColumn("doc_id", F.lit(5).cast("long"))).cache()


@pytest.fixture(scope="module")
def none(docs):
    return docs.limit(0)
