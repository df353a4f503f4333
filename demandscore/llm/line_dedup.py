"""Drop lines that many documents repeat, keeping each in one document.

A first pass fills two Bloom filters with the hashes of all lines: one of hashes seen once, one of
hashes seen again.  The second filter goes to every executor.  Only lines that it knows are then
shuffled, by their 128-bit hash, to count the documents that hold them and choose the one that keeps
the line; lines that occur once never leave their task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandscore.llm.shared import small_side, stored
from demandscore.llm.sketch import cells_for, looks_repeated, merged, partial_rows, places

HASH_FUNCTIONS = 3
BATCH_LINES = 200_000


def line_key(line: bytes, min_chars: int) -> bytes | None:
    """What makes two lines equal: stripped of ASCII white space, A-Z lower-cased.  None if too short."""
    key = line.strip().lower()
    return xxhash.xxh3_128_digest(key) if len(key) >= min_chars and len(key.decode()) >= min_chars else None


def _keys(text: str | None, min_chars: int) -> list[bytes | None]:
    return [line_key(line, min_chars) for line in (text or "").encode().split(b"\n")]


def _first_half(keys: list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(keys), np.uint64)[::2]


def line_dedup(docs: DataFrame, min_chars: int = 20, min_docs: int = 3) -> DataFrame:
    """Drop repeated lines from ``docs(doc_id, text)``; other columns are ignored.

    A line of at least ``min_chars`` characters that ``min_docs`` or more documents hold is dropped
    everywhere but in the document with the largest doc_id.  Returns per row: ``doc_id``, ``n_lines``
    (before), ``n_dropped`` and ``kept``, the text left over.

    A null or empty text is one empty line.  Every row counts as a document, so repeated rows count
    each; rows that tie for the largest doc_id all keep the line.  A null doc_id is the smallest.
    """

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[bytes] = []
        for batch in batches:
            for text in batch["text"].to_pylist():
                held += {k for k in _keys(text, min_chars) if k}
                if len(held) >= BATCH_LINES:
                    yield from filters(held)
                    held = []
        yield from filters(held)

    def filters(held: list[bytes]) -> Iterator[pa.RecordBatch]:
        hashes, count = np.unique(_first_half(held), return_counts=True)
        once, twice = (np.concatenate(places(x, cells, HASH_FUNCTIONS)) for x in (hashes, hashes[count > 1]))
        yield from partial_rows(once, twice)

    def suspects(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist()):
                keys = list({k for k in _keys(text, min_chars) if k})
                if keys:
                    again = looks_repeated(seen_again.value, _first_half(keys), HASH_FUNCTIONS)
                    found = [k for k, more in zip(keys, again) if more]
                    yield pa.record_batch([pa.array([doc_id] * len(found), pa.int64()), pa.array(found, pa.binary())], ["doc_id", "key"])

    def drop(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, gone in zip(batch["text"].to_pylist(), batch["gone"].to_pylist()):
                lines = (text or "").split("\n")
                left = lines
                if gone:
                    gone = set(gone)
                    left = [line for line, key in zip(lines, _keys(text, min_chars)) if key not in gone]
                rows.append((len(lines), len(lines) - len(left), "\n".join(left)))
            columns = [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int64(), pa.string()))]
            yield pa.record_batch([batch["doc_id"], *columns], ["doc_id", "n_lines", "n_dropped", "kept"])

    docs = docs.select("doc_id", "text")
    cells = cells_for(docs, bytes_per_item=64, cells_per_item=16)
    seen_again = merged(docs.select("text"), fill, cells)
    suspected = stored(docs.mapInArrow(suspects, "doc_id long, key binary"), "suspected-lines")
    repeated = suspected.groupBy("key").agg(F.count("*").alias("n"), F.max("doc_id").alias("keeper")).where(F.col("n") >= min_docs)
    dropped = suspected.join(repeated, "key").where("doc_id is distinct from keeper")
    gone = stored(dropped.groupBy(F.col("doc_id").alias("of")).agg(F.collect_set("key").alias("gone")), "dropped-lines")
    marked = docs.join(small_side(gone, 200_000), F.col("doc_id").eqNullSafe(F.col("of")), "left").select("doc_id", "text", "gone")
    return marked.mapInArrow(drop, "doc_id long, n_lines long, n_dropped long, kept string")
