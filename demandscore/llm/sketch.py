"""Count sketches over hashes: built per partition, merged in Spark, sent to all executors.

A sketch is a row of cells that each count up to 2.  Every item adds one to a few cells, so an item
seen twice has 2 in all of its cells, and an item with a smaller cell was seen once at most.  Cells
shared by chance only make an item look repeated; none that is repeated looks single.

The number of cells follows the size of the input up to ``MAX_CELLS``.  Beyond that more items look
repeated, which costs the exact step behind the sketch more rows but changes no result.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandscore.llm.hashing import mix, slices
from demandscore.llm.shared import stored

MAX_CELLS = 1 << 28
SEGMENT = 1 << 16
#: Texts whose items are hashed at once, in bytes.
SLICE = 1 << 19


def cells_for(docs: DataFrame, bytes_per_item: float, cells_per_item: int) -> int:
    """A power of two of cells that fits the bytes of ``docs.text``."""
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    wanted = max(SEGMENT, int(size / bytes_per_item * cells_per_item))
    return min(MAX_CELLS, 1 << (wanted - 1).bit_length())


def places(hashes: np.ndarray, cells: int, rows: int) -> list[np.ndarray]:
    """The cells of each hash, one per hash function."""
    return [(mix(hashes + np.uint64((k + 1) * 0x1E3779B97F4A7C15)) & np.uint64(cells - 1)).astype(np.int64) for k in range(rows)]


def partial_rows(once: np.ndarray, twice: np.ndarray) -> Iterator[pa.RecordBatch]:
    """The touched cells of a part of the data, cut into segments; ``twice`` are those that it fills alone."""
    if not len(once):
        return
    once, twice = np.unique(once), np.unique(twice)
    segments = np.unique(once // SEGMENT)
    edges = [np.searchsorted(x, [segments * SEGMENT, (segments + 1) * SEGMENT]) for x in (once, twice)]
    packed = [[(x[a:b] % SEGMENT).astype(np.uint16).tobytes() for a, b in zip(*e)] for x, e in zip((once, twice), edges)]
    yield pa.record_batch([pa.array(segments), *(pa.array(p, pa.binary()) for p in packed)], ["segment", "once", "twice"])


def merged(docs: DataFrame, partial: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]], cells: int) -> Broadcast:
    """Merge what ``partial`` makes of each partition of ``docs`` into one bitmap of the cells filled twice.

    A task merges whole segments row by row, in memory that does not grow with the number of partitions.
    """

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[int, np.ndarray] = {}
        for batch in batches:
            for segment, once, twice in zip(*(batch[c].to_pylist() for c in range(3))):
                have = counts.setdefault(segment, np.zeros(SEGMENT, np.uint8))
                at = np.frombuffer(once, np.uint16)
                have[at] = np.minimum(have[at] + 1, 2)
                have[np.frombuffer(twice, np.uint16)] = 2
        bits = [np.packbits(x == 2, bitorder="little").tobytes() for x in counts.values()]
        yield pa.record_batch([pa.array(list(counts), pa.int64()), pa.array(bits, pa.binary())], ["segment", "bits"])

    spark = docs.sparkSession
    parts = docs.mapInArrow(partial, "segment long, once binary, twice binary").repartition("segment")
    bitmap = np.zeros(cells // 8, np.uint8)
    for row in stored(parts.mapInArrow(merge, "segment long, bits binary"), "sketch").toLocalIterator():
        start = row["segment"] * SEGMENT // 8
        bitmap[start : start + SEGMENT // 8] = np.frombuffer(row["bits"], np.uint8)
    return spark.sparkContext.broadcast(bitmap)


def looks_repeated(bitmap: np.ndarray, hashes: np.ndarray, rows: int) -> np.ndarray:
    """Whether all cells of each hash are filled twice."""
    every = np.ones(len(hashes), dtype=bool)
    for at in places(hashes, len(bitmap) * 8, rows):
        every &= (bitmap[at >> 3] >> (at & 7).astype(np.uint8)) & 1 == 1
    return every


def crowded(texts: DataFrame, items: Callable[[pa.Array], np.ndarray], cells: int, limits: Sequence[int]) -> Broadcast:
    """For each of ``limits``, below 255, a bitmap of the cells that more items than that fall into.

    ``items`` are the hashes that a column of ``texts.text`` holds, repeats included; each falls into one cell.
    """
    most = 255

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []
        for batch in batches:
            for part in slices(batch, size=SLICE):
                held.append(places(items(part["text"]), cells, 1)[0].astype(np.uint32))
                if sum(map(len, held)) >= 1 << 21:
                    yield by_segment(held)
                    held = []
        if held:
            yield by_segment(held)

    def by_segment(held: list[np.ndarray]) -> pa.RecordBatch:
        at = np.concatenate(held)
        held.clear()
        at.sort()
        at = np.r_[at[:most], at[most:][at[most:] != at[:-most]]]
        edges = np.searchsorted(at, np.arange(0, cells + 1, SEGMENT, dtype=np.uint32))
        buffers = [None, pa.py_buffer((2 * edges).astype(np.int32)), pa.py_buffer((at % SEGMENT).astype(np.uint16))]
        packed = pa.Array.from_buffers(pa.binary(), len(edges) - 1, buffers)
        return pa.record_batch([pa.array(np.arange(len(edges) - 1)), packed], ["segment", "at"]).filter(pa.array(np.diff(edges) > 0))

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[int, np.ndarray] = {}
        for batch in batches:
            for segment, packed in zip(batch["segment"].to_pylist(), batch["at"].to_pylist()):
                have, at = counts.setdefault(segment, np.zeros(SEGMENT, np.uint16)), np.frombuffer(packed, np.uint16)
                np.add.at(have, at, np.uint16(1))
                have[at] = np.minimum(have[at], most)
        for segment, have in counts.items():
            bits = [np.packbits(have > limit, bitorder="little").tobytes() for limit in limits]
            yield pa.record_batch([pa.array([segment]), pa.array([bits], pa.list_(pa.binary()))], ["segment", "bits"])

    spark = texts.sparkSession
    parts = texts.select("text").mapInArrow(count, "segment long, at binary").repartition("segment")
    bitmaps = np.zeros((len(limits), cells // 8), np.uint8)
    for row in stored(parts.mapInArrow(merge, "segment long, bits array<binary>"), "crowded").toLocalIterator():
        start = row["segment"] * SEGMENT // 8
        for bitmap, bits in zip(bitmaps, row["bits"]):
            bitmap[start : start + SEGMENT // 8] = np.frombuffer(bits, np.uint8)
    return spark.sparkContext.broadcast(bitmaps)


def id_filter(ids: DataFrame) -> Broadcast:
    """A Bloom filter of the stored numbers ``ids(id)``, for ``may_hold``; null counts as 0."""
    cells = min(MAX_CELLS, 1 << (max(SEGMENT, 16 * ids.count()) - 1).bit_length())

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = np.concatenate(places(_numbers(batch["id"]), cells, 2))
            yield from partial_rows(at, at)

    return merged(ids, fill, cells)


def may_hold(bitmap: np.ndarray, ids: pa.Array) -> np.ndarray:
    """Whether each id is among those of the filter; true for all of them and for one in a hundred others or so."""
    return looks_repeated(bitmap, _numbers(ids), 2)


def _numbers(ids: pa.Array) -> np.ndarray:
    return np.asarray(ids.fill_null(0)).astype(np.int64).view(np.uint64)
