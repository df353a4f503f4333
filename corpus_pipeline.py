"""Prepare documents for language-model training: filter, deduplicate, decontaminate, mix and tokenize.

Each stage takes (spark, docs, folder) and returns the documents that go on; the last returns an index of
the token files that it writes.  ``run`` writes each stage's documents before the next one starts, so a run
that loses executors goes back to the last stage at most.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandscore.llm.decontaminate import without_benchmark_items
from demandscore.llm.mixing import mixed_documents
from demandscore.llm.ngram_join import one_of_each
from demandscore.llm.queries import TOKENIZER
from demandscore.llm.shared import new_folder, stored
from demandscore.llm.token_files import read_token_files, write_token_files
from demandscore.llm.toxicity import fit_toxicity, score_toxicity

TOXIC = 0.5


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the toxicity model, learned from all labels, does not take for toxic."""
    model = fit_toxicity(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return score_toxicity(docs.select(F.struct("*").alias("row"), "text"), model).where(F.col("toxicity") < TOXIC).select("row.*")


def drop_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates, the one with the smallest doc_id."""
    return one_of_each(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return without_benchmark_items(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents in training order, each source as often as its weight asks for."""
    return mixed_documents(docs)


def tokenize(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Write token files in the order in which the documents are stored, and return their index.

    Documents that don't come from files are written by doc_id.  One row per document: ``doc_id``,
    ``start``, ``n_tokens`` and ``ids_crc32``, a checksum of its ids.
    """
    path = new_folder(spark, "token-files")
    try:
        rows = docs.select("doc_id", "text", F.col("_metadata.file_name").alias("file"), F.col("_metadata.row_index").alias("place"))
        order = ["file", "place"]
    except AnalysisException:
        rows, order = docs, ["doc_id"]
    write_token_files(rows, path, os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER), order=order)
    return read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_copies),
    ("benchmark decontamination", drop_contaminated),
    ("source mix", mix),
    ("token files", tokenize),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to ``<folder>/documents.parquet``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
