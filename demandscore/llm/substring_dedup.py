"""Remove passages that occur more than once anywhere in a collection.

A passage is a window of ``window`` consecutive words; words covered by a repeated window go.  Almost
all windows occur once, so counting them all exactly would shuffle the collection many times over.

* First pass: each window names one *anchor*, the run of ``ANCHOR`` words in it with the smallest hash.
  Equal windows name equal anchors, so the count of an anchor is never below that of its windows.
  Partitions count anchors in a count-min sketch; the merged sketch overestimates every window's count.
* Windows at the edge of a repeated passage share its anchor without being repeated.  So windows whose anchor
  looks repeated are counted in a second sketch, by their own hash.
* Second pass: only windows that look repeated in both sketches are grouped, by 128 bits of hash.  Groups of
  one are the sketches' mistakes.  They are rare, and only documents that hold one are shuffled to correct it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandscore.llm.hashing import Words, mix, slices, words_of
from demandscore.llm.shared import stored
from demandscore.llm.sketch import cells_for, id_filter, looks_repeated, may_hold, merged, partial_rows, places

ANCHOR = 17
ANCHOR_ROWS, WINDOW_ROWS = 2, 3
#: Texts worked on at once, in bytes, and hashes that a task counts before it passes them on.
SLICE, HELD = 1 << 18, 1 << 18


def _anchors(words: Words, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts of all windows, the word at which each one's anchor starts, and the anchors' hashes by word."""
    size = min(ANCHOR, window)
    runs, _ = words.windows(size)
    starts = np.flatnonzero(np.arange(len(runs)) + window <= np.repeat(words.first[1:], words.counts))
    # Keep the leftmost smallest of the runs in each window by comparing spans of doubling length.
    best, span, wanted = np.arange(len(runs)), 1, window - size + 1
    while span < wanted:
        step = min(span, wanted - span)
        other = best[np.minimum(np.arange(len(best)) + step, len(best) - 1)]
        best = np.where(runs[other] < runs[best], other, best)
        span += step
    return starts, best[starts], runs


def _second_hash(words: Words, window: int) -> np.ndarray:
    """Another 64 bits for each window, from another hash of each word."""
    other = Words(mix(words.hashes ^ np.uint64(0xA5A5A5A55A5A5A5A)), words.first, words.starts, words.data, words.edges)
    return other.windows(window)[0]


def substring_dedup(docs: DataFrame, window: int = 35) -> DataFrame:
    """Remove repeated passages from ``docs(doc_id, text)``; other columns are ignored.

    Removes each word covered by a window of ``window`` words whose word sequence also starts anywhere
    else, in the same document or another.  Windows are judged on the input, not on what is left.
    Returns per row ``doc_id``, ``n_words``, ``n_removed`` and ``kept``, the words left, joined by
    one space.

    Words are compared as they are.  A null, empty or blank text has no words.  Every row counts, so
    the windows of repeated rows are all repeated; doc_id may be null or repeated.
    """

    def counts(items: Callable[[Words], np.ndarray], cells: int, rows: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
        """What a task adds to a sketch of the hashes that ``items`` makes of the words."""

        def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            held: list[np.ndarray] = []
            for batch in batches:
                for part in slices(batch, size=SLICE):
                    held.append(items(words_of(part["text"])))
                    if sum(map(len, held)) >= HELD:
                        yield from counted(held)
                        held = []
            if held:
                yield from counted(held)

        def counted(held: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
            hashes = np.sort(np.concatenate(held))
            again = hashes[1:][hashes[1:] == hashes[:-1]]
            once, twice = (np.concatenate(places(x, cells, rows)) for x in (hashes, again))
            yield from partial_rows(once, twice)

        return fill

    def anchors(words: Words) -> np.ndarray:
        _, at, runs = _anchors(words, window)
        return runs[np.unique(at)]

    def suspected(words: Words, final: bool = True) -> tuple[np.ndarray, np.ndarray]:
        """Starts and hashes of the windows that look repeated; by their anchors alone if not ``final``."""
        starts, at, runs = _anchors(words, window)
        unique, of = np.unique(at, return_inverse=True)
        starts = starts[looks_repeated(by_anchor.value, runs[unique], ANCHOR_ROWS)[of]]
        hashes = words.windows(window)[0][starts]
        if final:
            repeated = looks_repeated(by_window.value, hashes, WINDOW_ROWS)
            starts, hashes = starts[repeated], hashes[repeated]
        return starts, hashes

    def suspects(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, size=SLICE):
                words = words_of(part["text"])
                starts, hashes = suspected(words)
                owner = pa.array(np.searchsorted(words.first, starts, "right") - 1)
                second = _second_hash(words, window)[starts]
                yield pa.record_batch([part["doc_id"].take(owner), pa.array(hashes.view(np.int64)), pa.array(second.view(np.int64))], ["doc_id", "a", "b"])

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, size=SLICE):
                words = words_of(part["text"])
                starts, hashes = suspected(words)
                owner = np.searchsorted(words.first, starts, "right") - 1
                single = part["single"] if "single" in part.schema.names else pa.nulls(len(part), pa.list_(pa.int64()))
                ends = np.r_[0, np.cumsum(np.asarray(pc.fill_null(pc.list_value_length(single), 0)))]
                own = np.asarray(single.flatten()).view(np.uint64)
                repeated = np.ones(len(starts), dtype=bool)
                for i in np.flatnonzero(np.diff(ends)):
                    a, b = np.searchsorted(owner, [i, i + 1])
                    repeated[a:b] = ~np.isin(hashes[a:b], own[ends[i] : ends[i + 1]])
                cover = np.zeros(len(words.hashes) + 1, np.int64)
                cover[starts[repeated]] = 1
                np.subtract.at(cover, starts[repeated] + window, 1)
                gone = np.cumsum(cover[:-1]) > 0
                removed = np.add.reduceat(np.r_[gone, False], words.first[:-1], dtype=np.int64) * (words.counts > 0)
                kept = []
                for i, text in enumerate(part["text"].to_pylist()):
                    own_words = (text or "").encode().split()
                    if removed[i]:
                        own_words = [own_words[k] for k in np.flatnonzero(~gone[words.first[i] : words.first[i + 1]])]
                    kept.append(b" ".join(own_words).decode())
                yield pa.record_batch([part["doc_id"], pa.array(words.counts), pa.array(removed), pa.array(kept, pa.string())], ["doc_id", "n_words", "n_removed", "kept"])

    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    texts = docs.select("text")
    cells = cells_for(docs, bytes_per_item=60, cells_per_item=8)
    by_anchor = merged(texts, counts(anchors, cells, ANCHOR_ROWS), cells)
    cells = cells_for(docs, bytes_per_item=60, cells_per_item=16)
    by_window = merged(texts, counts(lambda words: suspected(words, final=False)[1], cells, WINDOW_ROWS), cells)
    windows = docs.mapInArrow(suspects, "doc_id long, a long, b long")
    single = windows.groupBy("a", "b").agg(F.count("*").alias("n"), F.min("doc_id").alias("of")).where("n = 1")
    single = stored(single.groupBy("of").agg(F.collect_list("a").alias("single")), "single-windows")
    mistaken = id_filter(single.select(F.col("of").alias("id")))

    def with_mistakes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(may_hold(mistaken.value, batch["doc_id"])))

    def remove_where_right(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from remove(batch.filter(pa.array(~may_hold(mistaken.value, batch["doc_id"]))) for batch in batches)

    schema = "doc_id long, n_words long, n_removed long, kept string"
    corrected = docs.mapInArrow(with_mistakes, docs.schema).join(single, F.col("doc_id").eqNullSafe(F.col("of")), "left")
    return docs.mapInArrow(remove_where_right, schema).union(corrected.select("doc_id", "text", "single").mapInArrow(remove, schema))
