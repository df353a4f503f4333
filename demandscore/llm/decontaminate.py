"""Find benchmark items in documents, small edits included.

An item may differ from the text by a share of its length.  With a budget of k edits the item is cut
into k + 1 pieces: k edits leave at least one piece untouched, so every match holds an exact piece.
All pieces are searched at once in each whole text, and only the surroundings of a hit are compared with
the item, by Myers' bit-parallel edit distance.

A short item must stand in the text as it is, and not as a part of longer words.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import ahocorasick
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from demandscore.llm.shared import stored

#: Benchmark items that one pass over the documents searches; a larger benchmark takes more passes.
PASS_ITEMS = 20_000
MAX_EDITS, MIN_CHARS = 0.08, 40
MATCHES = "doc_id long, item_id long, distance long, matched string"


def normal(text: str | None) -> str:
    return " ".join((text or "").lower().split())


def masks(pattern: str) -> dict[str, int]:
    """For each character the places where the pattern has it, as bits."""
    out: dict[str, int] = {}
    for i, c in enumerate(pattern):
        out[c] = out.get(c, 0) | 1 << i
    return out


def closest(where: dict[str, int], size: int, text: str, anchored: bool = False) -> tuple[int, int]:
    """Least edit distance between a pattern and any part of ``text``, and where that part ends.

    ``where`` are the pattern's masks and ``size`` its length.  An anchored part starts where the text does.
    """
    full, top = (1 << size) - 1, 1 << (size - 1)
    plus, minus, score, best = full, 0, size, (size, 0)
    for end, c in enumerate(text, 1):
        equal = where.get(c, 0)
        down = equal | minus
        across = (((equal & plus) + plus) ^ plus) | equal
        more, less = minus | full & ~(across | plus), plus & across
        score += bool(more & top) - bool(less & top)
        if score < best[0]:
            best = score, end
        more, less = more << 1 | anchored, less << 1
        plus, minus = (less | ~(down | more)) & full, more & down
    return best


def apart(text: str, start: int, end: int) -> bool:
    """Whether no word of ``text`` goes on across either end of ``text[start:end]``."""
    return not any(0 < at < len(text) and text[at - 1].isalnum() and text[at].isalnum() for at in (start, end))


class Finder:
    """Searches texts for the items of one pass; those of fewer than ``min_chars`` characters as whole words without edits."""

    def __init__(self, items: list[tuple[int, str]], max_edits: float, min_chars: int):
        self.min_chars = min_chars
        self.items, pieces = [], {}
        for item_id, text in items:
            budget = int(len(text) * max_edits) if len(text) >= min_chars else 0
            edges = [len(text) * i // (budget + 1) for i in range(budget + 2)]
            for start, end in zip(edges, edges[1:]):
                pieces.setdefault(text[start:end], []).append((len(self.items), start))
            self.items.append((item_id, text, budget, masks(text)))
        self.automaton = ahocorasick.Automaton()
        for piece, places in pieces.items():
            self.automaton.add_word(piece, (len(piece), places))
        if pieces:
            self.automaton.make_automaton()

    def __call__(self, text: str) -> Iterator[tuple[int, int, str]]:
        """Items found in a normalised text: (item_id, distance, the text matched), the closest match of each."""
        starts: dict[int, set[int]] = {}
        for end, (size, places) in self.automaton.iter(text) if self.items else ():
            for item, offset in places:
                starts.setdefault(item, set()).add(end + 1 - size - offset)
        for item, found in starts.items():
            item_id, pattern, budget, where = self.items[item]
            if len(pattern) < self.min_chars:
                if any(apart(text, start, start + len(pattern)) for start in found):
                    yield item_id, 0, pattern
                continue
            best, last = (budget + 1, ""), None
            for start in sorted(found):
                if last is not None and start <= last:
                    continue  # the part compared before reaches this far
                low, high = max(0, start - budget), start + len(pattern) + 3 * budget + 1
                last = start + 2 * budget
                distance, end = closest(where, len(pattern), text[low:high])
                if distance < best[0]:
                    back = text[max(low, low + end - len(pattern) - budget) : low + end][::-1]
                    length = closest(masks(pattern[::-1]), len(pattern), back, anchored=True)[1]
                    best = distance, back[:length][::-1]
            if best[0] <= budget:
                yield item_id, *best


def _passes(benchmark: DataFrame) -> Iterator[Broadcast]:
    """The normalised items, ``PASS_ITEMS`` at a time."""
    items = stored(benchmark.select("item_id", "text").distinct(), "benchmark")
    passes = -(-items.count() // PASS_ITEMS)
    for k in range(passes):
        chosen = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == k)
        texts = [(r["item_id"], normal(r["text"])) for r in chosen.toLocalIterator()]
        yield benchmark.sparkSession.sparkContext.broadcast([x for x in texts if x[1]])


def find_benchmark_items(docs: DataFrame, benchmark: DataFrame, max_edits: float = MAX_EDITS, min_chars: int = MIN_CHARS) -> DataFrame:
    """Benchmark items that documents hold with edits to at most ``max_edits`` of the item's characters.

    Compares ``docs(doc_id, text)`` with ``benchmark(item_id, text)``; other columns are ignored.  Case
    and white space don't count.  Returns one row per document and item found: ``doc_id``, ``item_id``,
    ``distance`` (edits) and ``matched`` (the document's words).  A document without a match has no row.

    Null or empty texts match nothing.  Items of fewer than ``min_chars`` characters are found only without
    edits and as whole words: phrases much like them stand in clean documents too.  Repeated rows give one result each, except that
    equal rows are merged.  A row without doc_id is reported with a null doc_id.
    """
    found = docs.sparkSession.createDataFrame([], MATCHES)
    for shared in _passes(benchmark):

        def search(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            finder = Finder(shared.value, max_edits, min_chars)
            for batch in batches:
                rows = [(doc_id, *hit) for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]) for hit in finder(normal(text.as_py()))]
                columns = zip(*rows) if rows else [()] * 4
                kinds = (pa.int64(), pa.int64(), pa.int64(), pa.string())
                yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, kinds)], ["doc_id", "item_id", "distance", "matched"])

        found = found.union(docs.select("doc_id", "text").mapInArrow(search, MATCHES))
    return found.distinct()


def _holds_none(items: Broadcast, max_edits: float, min_chars: int) -> Callable[[str], Column]:
    @F.pandas_udf("boolean")
    def clean(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        finder = Finder(items.value, max_edits, min_chars)
        for batch in texts:
            yield pd.Series([next(finder(normal(text)), None) is None for text in batch], dtype=bool)

    return clean


def without_benchmark_items(docs: DataFrame, benchmark: DataFrame, max_edits: float = MAX_EDITS, min_chars: int = MIN_CHARS) -> DataFrame:
    """The rows of ``docs``, all columns, whose ``text`` holds no item that ``find_benchmark_items`` finds."""
    for items in _passes(benchmark):
        docs = docs.where(_holds_none(items, max_edits, min_chars)("text"))
    return docs
