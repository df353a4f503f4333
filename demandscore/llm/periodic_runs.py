"""Find stretches of text that repeat themselves, and collapse them to their first copy.

A run is a stretch of words in which all words ``period`` apart are equal, as in "ha ha ha ha ha".  Two words
``period`` apart lie on a diagonal of the table that compares a text with itself, so a run is a diagonal of
matches, and its length grows by one with each word that matches again:

    length(word, lag) = length(word - 1, lag) + 1   if the word equals the one ``lag`` before it, else 0

Only matches are visited.  A common word has very many earlier occurrences, so a word is told apart by the
words that follow it: at scale k, an occurrence is one of the whole k words that start there.  In a run whose
period is at most k, the latest earlier occurrence is always exactly one period back, hence each word has one
active lag at each scale, the one to that occurrence.  When the lag changes, its diagonal ends, and if it was
long enough it is a run.  Scales double until nothing occurs twice; most texts need only the first.  The work is
in proportion to the words times the number of scales, also in a text that is one word a million times.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from demandscore.llm.hashing import Words, mix, slices, words_of

COPIES = 3


def _lags(words: Words, scale: int) -> tuple[np.ndarray, np.ndarray]:
    """Words whose next ``scale`` words stood earlier in their text, and how far back the latest occurrence starts."""
    hashes, inside = words.windows(scale)
    starts = np.flatnonzero(inside)
    keys = hashes[starts] ^ mix(words.owner()[starts].astype(np.uint64))
    order = np.argsort(keys, kind="stable")
    again = np.flatnonzero(keys[order][1:] == keys[order][:-1]) + 1
    lag = np.zeros(len(starts), np.int64)
    lag[order[again]] = starts[order[again]] - starts[order[again - 1]]
    return starts[lag > 0], lag[lag > 0]


def runs_of(words: Words, min_words: int) -> np.ndarray:
    """Start, length and period of every run, in order of start and period; starts count through all texts."""
    scale, found = 2 * min_words // COPIES, [np.empty((0, 3), np.int64)]
    shortest = 1
    while True:
        at, lag = _lags(words, scale)
        if not len(at):
            break
        # A diagonal ends where the next word has another lag.
        last = np.flatnonzero(np.r_[(np.diff(lag) != 0) | (np.diff(at) != 1), True])
        first = np.r_[0, last[:-1] + 1]
        period = lag[last]
        start, length = at[first] - period, at[last] - at[first] + scale + period
        enough = (length >= np.maximum(min_words, COPIES * period)) & (period >= shortest) & (period <= scale)
        found.append(np.column_stack([start, length, period])[enough])
        shortest, scale = scale + 1, 2 * scale
    runs = np.concatenate(found)
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def collapse_runs(docs: DataFrame, min_words: int = 24) -> DataFrame:
    """Find the runs of each row of ``docs(doc_id, text)`` and drop all but the first copy in each.

    A run is a stretch of at least ``min_words`` words and three periods that can't be extended, with its
    smallest period.  Returns per row ``doc_id``, ``n_words``, ``runs`` (``start`` as a word's number from 0,
    ``length`` and ``period``, in order of start and period) and ``kept``, the words left, joined by one space.  A
    word goes if any run holds it after that run's first period.

    Words are compared as they are.  A null, empty or blank text has no words and no runs.  Other columns are
    ignored; doc_id is passed on as it is, null or repeated.
    """
    if min_words < 3:
        raise ValueError("min_words must be at least 3")

    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                words = words_of(part["text"])
                start, length, period = runs_of(words, min_words).T
                cover = np.zeros(len(words.hashes) + 1, np.int64)
                np.add.at(cover, start + period, 1)
                np.subtract.at(cover, start + length, 1)
                gone = np.cumsum(cover[:-1]) > 0
                edges = np.searchsorted(start, words.first)
                kept = []
                for i, text in enumerate(part["text"].to_pylist()):
                    left = (text or "").encode().split()
                    if edges[i] < edges[i + 1]:
                        left = [left[k] for k in np.flatnonzero(~gone[words.first[i] : words.first[i + 1]])]
                    kept.append(b" ".join(left).decode())
                fields = [pa.array(start - np.repeat(words.first[:-1], np.diff(edges))), pa.array(length), pa.array(period)]
                runs = pa.ListArray.from_arrays(pa.array(edges, pa.int32()), pa.StructArray.from_arrays(fields, ["start", "length", "period"]))
                yield pa.record_batch([part["doc_id"], pa.array(words.counts), runs, pa.array(kept, pa.string())], ["doc_id", "n_words", "runs", "kept"])

    schema = "doc_id long, n_words long, runs array<struct<start: long, length: long, period: long>>, kept string"
    return docs.select("doc_id", "text").mapInArrow(collapse, schema)
