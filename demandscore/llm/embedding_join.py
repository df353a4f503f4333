"""Find vectors that are nearly the same, without missing any pair.

Unit vectors of cosine c are 2 - 2c apart, squared, and no further along any direction.  So vectors are sorted
into bands of that width along one direction, and meet those of their own and the next band.  Each pair meets
once and is compared exactly, in double precision, if it is near enough in single precision.

Vectors travel in tiles of up to ``TILE``, and a tile is compared with a tile at a time.  The pairs of tiles of a
band are dealt as a grid of ``GRID`` by ``GRID`` tasks, so a tile is sent to that many tasks however many vectors
there are.  What comes back is a count per vector and enough links to hold groups together, never a row for each pair.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandscore.llm.components import connected_components, joined_within
from demandscore.llm.shared import small_side, stored

TILE, GRID = 1024, 6
PAIRS_AT_ONCE = 1 << 15


def _direction(dimensions: int) -> np.ndarray:
    """A fixed random unit vector."""
    drawn = np.random.default_rng(0).normal(size=dimensions)
    return drawn / np.linalg.norm(drawn)


def _unit(values: np.ndarray) -> np.ndarray:
    values = values.astype(np.float64)
    values = values / np.abs(values).max(1, keepdims=True)
    return values / np.sqrt((values * values).sum(1, keepdims=True))


def embedding_join(vectors: DataFrame, cosine: float = 0.95) -> DataFrame:
    """Link vectors of ``vectors(vec_id, embedding)`` whose cosine is ``cosine`` (above 0) or more.

    Returns per row ``vec_id``, ``n_links`` (other vectors linked directly), ``component_id`` (the
    smallest vec_id that links lead to, its own included) and ``kept`` (whether that is its own).
    Other columns are ignored.

    A vector that is null, empty or all zero, or that holds a null, NaN or infinite number, is linked with
    nothing, and so are vectors of different lengths.  Rows that repeat a vec_id count as one vector each;
    their links are joined and added up.  A row without vec_id is left out of all links and is not kept.
    """
    sane = "vec_id is not null and size(embedding) > 0 and forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('inf')) and exists(embedding, x -> x != 0)"
    rows = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding"))
    # Copies are one vector with a number, so that no group of copies is compared within itself.
    same = stored(rows.where(sane).groupBy("embedding").agg(F.min("vec_id").alias("first"), F.count("*").alias("copies")).withColumn("node", F.monotonically_increasing_id()), "vectors")
    copies = rows.where(sane).join(same, "embedding").select("vec_id", "first", "node", "copies")
    copies = stored(copies, "vector-copies")

    apart = 2 - 2 * cosine

    def bands(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = np.asarray(batch["embedding"].value_lengths(), dtype=np.int64)
            for size in np.unique(sizes).tolist():
                part = batch.filter(pa.array(sizes == size))
                unit = _unit(np.asarray(part["embedding"].flatten()).reshape(-1, size))
                band = np.floor(unit @ _direction(size) / (np.sqrt(apart) + 1e-6)).astype(np.int64)
                lists = pa.ListArray.from_arrays(pa.array(np.arange(0, unit.size + 1, size), pa.int32()), pa.array(unit.reshape(-1)))
                yield pa.record_batch([pa.array(np.full(len(part), size)), pa.array(band), part["node"], part["first"], part["copies"], lists], ["size", "band", "node", "first", "copies", "unit"])

    placed = stored(same.select("embedding", "node", "first", "copies").mapInArrow(bands, "size long, band long, node long, first long, copies long, unit array<double>"), "bands")
    cell = ["size", "band"]
    count = placed.groupBy(*cell).agg(F.ceil(F.count("*") / TILE).alias("tiles"))
    count = small_side(stored(count.withColumn("parts", F.least(F.lit(GRID), "tiles")), "tile-counts"))
    tile = F.pmod(F.xxhash64("node"), F.col("tiles")).alias("tile")
    tiles = placed.join(count, cell).select(*cell, tile, F.struct("node", "first", "copies", "unit").alias("one"))
    tiles = stored(tiles.groupBy(*cell, "tile").agg(F.collect_list("one").alias("tile_rows")), "tiles")
    own, every = F.pmod("tile", F.col("parts")), F.explode(F.expr("sequence(0L, parts - 1)"))
    left = tiles.join(count, cell).select(*cell, own.alias("a_part"), every.alias("b_part"), F.col("tile").alias("a_tile"), F.col("tile_rows").alias("a"))
    right = tiles.select("size", F.explode(F.array(F.col("band"), F.col("band") - 1)).alias("band"), F.col("band").alias("b_band"), "tile", "tile_rows")
    right = right.join(count, cell).select(*cell, every.alias("a_part"), own.alias("b_part"), "b_band", F.col("tile").alias("b_tile"), F.col("tile_rows").alias("b"))
    met = left.join(right, [*cell, "a_part", "b_part"]).where("b_band > band or a_tile <= b_tile").select((F.expr("b_band = band and a_tile = b_tile")).alias("same"), "a", "b")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                yield from tile_pair(batch["same"][i].as_py(), batch["a"][i].values, batch["b"][i].values)

    def unpacked(tile: pa.StructArray) -> tuple[np.ndarray, ...]:
        return tuple(np.asarray(tile.field(c)) for c in ("node", "first", "copies")) + (np.asarray(tile.field("unit").flatten()).reshape(len(tile), -1),)

    def tile_pair(same: bool, a: pa.StructArray, b: pa.StructArray) -> Iterator[pa.RecordBatch]:
        a, b = unpacked(a), unpacked(b)
        near = a[3].astype(np.float32) @ b[3].astype(np.float32).T >= cosine - 1e-4
        if same:
            near &= a[0][:, None] < b[0][None, :]
        i, j = np.divmod(np.flatnonzero(near), len(b[0]))
        linked = [i[:0]]
        for k in range(0, len(i), PAIRS_AT_ONCE):
            at = np.arange(k, min(k + PAIRS_AT_ONCE, len(i)))
            linked.append(at[(a[3][i[at]] * b[3][j[at]]).sum(1) >= cosine])
        linked = np.concatenate(linked)
        i, j = i[linked], j[linked]
        if len(i):
            nodes, at = np.unique(np.concatenate([a[0][i], b[0][j]]), return_inverse=True)
            links = np.bincount(at, weights=np.concatenate([b[2][j], a[2][i]])).astype(np.int64)
            members, least = joined_within(a[1][i], b[1][j])
            yield pa.record_batch([pa.array(nodes), pa.array(links), *(pa.nulls(len(nodes), pa.int64()) for _ in range(2))], ["node", "links", "a", "b"])
            yield pa.record_batch([*(pa.nulls(len(members), pa.int64()) for _ in range(2)), pa.array(members), pa.array(least)], ["node", "links", "a", "b"])

    found = stored(met.mapInArrow(compare, "node long, links long, a long, b long"), "vector-links")
    links = found.where("a is not null").select("a", "b").union(copies.select("vec_id", "first"))
    groups = connected_components(links)
    number = found.where("node is not null").groupBy("node").agg(F.sum("links").alias("links"))
    number = copies.join(number, "node", "left").groupBy("vec_id").agg(F.sum(F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    result = rows.select("vec_id").join(number, "vec_id", "left").join(groups.withColumnRenamed("node", "vec_id"), "vec_id", "left")
    component = F.coalesce("component", "vec_id")
    return result.select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"), F.coalesce(component == F.col("vec_id"), F.lit(False)).alias("kept"))
