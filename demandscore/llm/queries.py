"""Reports that apply each operation to the whole tables of a folder.

Every function takes (spark, folder) and reads ``<folder>/<table>.parquet``.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from demandscore.llm.class_model import fit_class_model, score_texts
from demandscore.llm.decontaminate import find_benchmark_items
from demandscore.llm.embedding_join import embedding_join
from demandscore.llm.line_dedup import line_dedup
from demandscore.llm.mixing import by_first_position, mix_sources
from demandscore.llm.ngram_join import ngram_join
from demandscore.llm.piece_encoding import decode_pieces, encode_pieces
from demandscore.llm.quality import PASS, fit_quality, score_quality
from demandscore.llm.shared import new_folder
from demandscore.llm.substring_dedup import substring_dedup
from demandscore.llm.token_files import read_token_files, write_token_files
from demandscore.llm.toxicity import fit_toxicity, score_toxicity

TOKENIZER, PIECES = "word_bpe_49k.json", "piece_bpe_32k.model"


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def held_out(folds: int) -> Column:
    """One in ``folds`` documents, by a checksum of the doc_id; no model learns from them."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == 0, F.lit(False))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose five-word shingles agree by 80% or more."""
    return ngram_join(_table(spark, folder, "documents"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without passages of 35 words that occur again, as a checksum."""
    return substring_dedup(_table(spark, folder, "documents")).select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a benchmark item, with the item and the number of edits."""
    return find_benchmark_items(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a training run takes from each document and when, in that order, for sources weighted 5, 2, 1 in turn."""
    mixed = by_first_position(mix_sources(_table(spark, folder, "documents")))
    return mixed.select("doc_id", "source", "size", "source_size", "target", "taken", "position", "repeated_at")


def similar_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of embeddings whose cosine is 0.95 or more."""
    return embedding_join(_table(spark, folder, "embeddings"))


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without lines that three or more documents hold, as a checksum."""
    return line_dedup(_table(spark, folder, "documents")).select("doc_id", "n_lines", "n_dropped", F.sha2("kept", 256).alias("kept_sha256"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of each document, learned from the labels of four fifths of them."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    model = fit_toxicity(docs, _table(spark, folder, "labels").where(~held_out(5)))
    scored = score_toxicity(docs, model)
    return scored.select("doc_id", held_out(5).alias("held_out"), F.col("toxicity").alias("score"), (F.col("toxicity") >= 0.5).cast("int").alias("predicted"))


def token_table(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place, length and checksum in token files written from the documents."""
    path = new_folder(spark, "token-files")
    write_token_files(_table(spark, folder, "documents"), path, os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER))
    return read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def text_likelihood(spark: SparkSession, folder: str) -> DataFrame:
    """Log-likelihood of each document under a class-based model learned from nine tenths of them."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    model = fit_class_model(docs.where(~held_out(10)))
    return score_texts(docs, model).select("doc_id", held_out(10).alias("held_out"), "n_tokens", "n_known", F.lit(model.n_tokens).cast("long").alias("train_tokens"), "base_score", "score")


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of each document, ranked from the labels of four fifths of them."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    ranking = fit_quality(docs, _table(spark, folder, "labels").where(~held_out(5)))
    scored = score_quality(docs, ranking)
    return scored.select("doc_id", held_out(5).alias("held_out"), F.col("quality_score").alias("score"), (F.col("quality_score") >= PASS).cast("int").alias("predicted"))


def piece_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Number and checksum of each document's SentencePiece ids, and the checksum of what they decode to."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], PIECES)
    encoded = encode_pieces(_table(spark, folder, "documents"), model)
    ids = F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256)
    decoded = decode_pieces(encoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), ids.alias("ids_sha256"), "ids"), model)
    return decoded.select("doc_id", "n_tokens", "ids_sha256", F.sha2("text", 256).alias("decoded_sha256"))
