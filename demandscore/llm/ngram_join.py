"""Join documents whose word n-gram sets are similar (Jaccard), sized sets apart.

Each document becomes the set of its distinct n-word shingles, hashed to 64 bits and put into one
common order, rarest first.  Two sets of similarity t or more share a known least number of shingles,
so they also share some among the first few of each (the *prefix*).  Shingles that surely occur once come
first; no two sets meet there, so a text with enough of its own has nothing left to compare.  Small and
large sets use the prefix differently:

* a small set enumerates all two-shingle subsets of its prefix, and meets the sets with an equal subset;
* a large set scans the inverted lists of its prefix shingles.

Subsets are far more selective but their number grows with the square of the prefix; the boundary is
the size with the least total cost.  Sets that meet often enough are compared in full.  Lists longer than
``LONG_LIST`` (copies of one page by the thousand) are not expanded into pairs: their members only join
one family of documents that may be similar.  A large family is first split where small sketches of its sets
show that no link is possible.  What stays together is compared with a few of its documents, and only
what is still apart is then compared with the rest, in blocks.  No pair that could still join two groups
is left out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from demandscore.llm.components import connected_components, joined_within
from demandscore.llm.hashing import Words, mix, slices, words_of
from demandscore.llm.shared import small_side, stored
from demandscore.llm.sketch import MAX_CELLS, SEGMENT, SLICE, crowded, looks_repeated

LONG_LIST = 256
BLOCK_SETS = 128
#: About as many documents of a large family are compared with all others first.
PIVOTS = 16
#: Bits of the sketch of a shingle set, and how many sketches are compared at once.
SKETCH_BITS, BLOCK_SKETCHES = 4096, 2048
#: Shingles found this often in one batch are counted; at most ``MAX_FREQUENT`` of them get a place of their own in the order.
OFTEN, MAX_FREQUENT = 2, 1 << 20
#: Sizes up to this are considered for the boundary between small and large sets.
MAX_SMALL = 64


def _shingles(words: Words, n: int) -> tuple[np.ndarray, np.ndarray]:
    """All shingles of each text, repeats included: (text of each, hash of each)."""
    hashes, inside = words.windows(n)
    short = np.flatnonzero((words.counts > 0) & (words.counts < n))
    return np.concatenate([words.owner()[inside], short]), np.concatenate([hashes[inside], words.whole()[short]])


def shingle_sets(words: Words, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of each text, by text and then by hash: (text of each, hash of each)."""
    owner, hashes = _shingles(words, n)
    order = np.argsort(hashes, kind="stable")
    order = order[np.argsort(owner[order].astype(np.uint16 if len(words.counts) < 65536 else np.int64), kind="stable")]
    hashes, owner = hashes[order], owner[order]
    new = np.ones(len(hashes), dtype=bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])
    return owner[new], hashes[new]


def _least_overlap(size: np.ndarray | int, percent: int) -> np.ndarray | int:
    return -(-percent * size // 100)


def _counts(held: list[np.ndarray]) -> pa.RecordBatch:
    """How often each repeated shingle occurs in ``held``, which is emptied.

    The first row has no shingle and sums up all of them: how many there are and how many are distinct.
    """
    every = np.concatenate(held)
    held.clear()
    every.sort()
    same = every[1:] == every[:-1]
    total, n_distinct = len(every), len(every) - np.count_nonzero(same)
    first, last = np.flatnonzero(np.diff(np.r_[False, same, False])).reshape(-1, 2).T
    number = last - first + 1
    often = number >= OFTEN
    shingles, number = every[first[often]].view(np.int64), number[often]
    del every, same, first, last
    keys = pa.array(np.r_[np.int64(0), shingles], mask=np.arange(len(shingles) + 1) == 0)
    return pa.record_batch([keys, pa.array(np.r_[total, number]), pa.array(np.r_[n_distinct, np.zeros(len(number), np.int64)])], ["shingle", "n", "n_distinct"])


def _frequent_shingles(docs: DataFrame, n: int) -> tuple[np.ndarray, np.ndarray, float, int]:
    """Shingles that many documents hold, with the power of two of their number, the mean list length and the number of all."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []
        for batch in batches:
            for part in slices(batch, size=SLICE):
                held.append(shingle_sets(words_of(part["text"], fold_case=True), n)[1])
                if sum(map(len, held)) >= 1 << 22:
                    yield _counts(held)
                    held = []
        if held:
            yield _counts(held)

    counted = stored(docs.select("text").mapInArrow(count, "shingle long, n long, n_distinct long").groupBy("shingle").agg(F.sum("n").alias("n"), F.sum("n_distinct").alias("n_distinct")), "frequent")
    total = counted.where("shingle is null").first()
    if total is None or not total["n"]:
        return np.empty(0, np.uint64), np.empty(0, np.uint64), 1.0, 0
    # At most MAX_FREQUENT shingles can each make up this share of all.
    often = counted.where("shingle is not null").where(F.col("n") >= max(16, total["n"] // MAX_FREQUENT)).select("shingle", "n").toPandas()
    keys = often["shingle"].to_numpy().astype(np.int64).view(np.uint64)
    order = np.argsort(keys)
    return keys[order], np.log2(often["n"].to_numpy(dtype=float)[order]).astype(np.uint64), total["n"] / max(1, total["n_distinct"]), total["n"]


def _repeated_shingles(docs: DataFrame, n: int, total: int) -> Broadcast:
    """Bitmaps of the shingles that may occur more than once, and of those that occur more often than chance explains.

    Once there are more shingles than cells, hardly any is known to occur once, but rare ones still come first.
    """
    cells = min(MAX_CELLS, 1 << (max(SEGMENT, 2 * total) - 1).bit_length())
    by_chance = total / cells
    return crowded(docs, lambda texts: _shingles(words_of(texts, fold_case=True), n)[1], cells, (1, min(254, int(2 + by_chance + 3 * by_chance**0.5))))


def _boundary(sizes: dict[int, int], percent: int, list_length: float) -> int:
    """The largest size whose sets enumerate subsets, chosen for the least number of rows made and scanned."""

    def prefix(size: int) -> int:
        return size - _least_overlap(size, percent) + 1

    def cost(limit: int) -> float:
        small = sum(k * prefix(s) * (prefix(s) + 1) / 2 for s, k in sizes.items() if s <= limit)
        return small + sum(k * prefix(s) * (1 + list_length) for s, k in sizes.items() if s >= _least_overlap(limit + 1, percent))

    return min(range(1, MAX_SMALL + 1), key=cost)


def _signatures(docs: DataFrame, n: int, percent: int, frequent: tuple, repeated: Broadcast, limit: int) -> DataFrame:
    """Per document its set's size, a 128-bit signature of the set and its join keys."""
    common = docs.sparkSession.sparkContext.broadcast(frequent[:2])

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, size=SLICE):
                yield one(part)

    def one(part: pa.RecordBatch) -> pa.RecordBatch:
        owner, hashes = shingle_sets(words_of(part["text"], fold_case=True), n)
        size = np.bincount(owner, minlength=len(part))
        first = np.cumsum(size) - size
        sums = [np.zeros(len(part), np.uint64) for _ in range(2)]
        for k, out in enumerate(sums):
            if len(hashes):
                out[size > 0] = np.add.reduceat(mix(hashes ^ np.uint64(k * 0x5851F42D4C957F2D)), first[size > 0])
        keys, ends = _join_keys(owner, hashes, size, first, common.value, repeated.value, percent, limit)
        return pa.record_batch([
            part["doc_id"], pa.array(size), pa.array(sums[0].view(np.int64)), pa.array(sums[1].view(np.int64)),
            pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(keys.view(np.int64))),
        ], ["doc_id", "n_shingles", "sign_a", "sign_b", "keys"])

    return docs.select("doc_id", "text").mapInArrow(sign, "doc_id long, n_shingles long, sign_a long, sign_b long, keys array<long>")


def _join_keys(owner, hashes, size, first, frequent, repeated, percent, limit) -> tuple[np.ndarray, np.ndarray]:
    """Keys of the subsets of small sets' prefixes and of the shingles of large sets' prefixes.

    A key that holds a shingle known to occur once would meet no other, so it is left out.
    """
    keys, levels = frequent
    rank = sum(looks_repeated(bitmap, hashes, 1).astype(np.uint64) for bitmap in repeated)
    if len(keys) and len(hashes):
        at = np.minimum(np.searchsorted(keys, hashes), len(keys) - 1)
        rank = np.where(keys[at] == hashes, levels[at], rank)
    order = np.argsort((rank << np.uint64(57)) | (hashes >> np.uint64(7)), kind="stable")
    order = order[np.argsort(owner[order], kind="stable")]
    hashes, shared = hashes[order], rank[order] > 0
    place = np.arange(len(hashes)) - first[owner]
    own = size[owner]
    prefix = own - _least_overlap(own, percent) + 1
    # A small set near the boundary can be similar to a large one, so it is on the inverted lists too.
    scanned = shared & (place < prefix) & (own >= _least_overlap(limit + 1, percent))
    out_keys, out_owner = [hashes[scanned]], [owner[scanned]]
    small = shared & (own <= limit)
    for step in range(1, MAX_SMALL):
        pair = np.flatnonzero(small & (place + step < np.minimum(prefix + 1, own)))
        if not len(pair):
            break
        out_keys.append(mix(hashes[pair] * np.uint64(3) + mix(hashes[pair + step])))
        out_owner.append(owner[pair])
    out_keys, out_owner = np.concatenate(out_keys), np.concatenate(out_owner)
    return out_keys[np.argsort(out_owner, kind="stable")], np.r_[0, np.cumsum(np.bincount(out_owner, minlength=len(size)))]


def _promising(brief: DataFrame, long: DataFrame, percent: int, limit: int) -> DataFrame:
    """Pairs that meet on ``brief`` lists and may still be similar, by size and by how often they meet.

    All that two sets share beyond their prefixes is at most what the larger rest holds, so large sets must
    meet on many lists.  Lists left to ``long`` may each have been one more meeting.
    """
    one = brief.select("key", "doc_id", "n_shingles")
    met = one.toDF("key", "a", "a_size").join(one.toDF("key", "b", "b_size"), "key").where("a < b")
    met = met.where(f"100 * least(a_size, b_size) >= {percent} * greatest(a_size, b_size)").groupBy("a", "b", "a_size", "b_size").count()
    more = small_side(stored(long.groupBy("doc_id").agg(F.count("*").alias("more")), "long-lists"))
    for end in "ab":
        met = met.join(more.toDF(end, f"{end}_more"), end, "left")
    most = f"count + least(coalesce(a_more, 0), coalesce(b_more, 0)) + ceil({percent} * greatest(a_size, b_size) / 100) - 1"
    return met.where(f"least(a_size, b_size) <= {limit} or {100 + percent} * ({most}) >= {percent} * (a_size + b_size)").select("a", "b")


def _pairs_of_blocks(packed: DataFrame) -> DataFrame:
    """The ``sets`` of two blocks of a family as ``a`` and ``b``, for all pairs with a block marked ``left``, each with itself too.

    The pairs are dealt out one by one, since one family may have most of them.
    """
    a = packed.where("left").select("family", F.col("block").alias("a_block"), F.col("sets").alias("a"))
    b = packed.select("family", F.col("block").alias("b_block"), F.col("left").alias("b_left"), F.col("sets").alias("b"))
    both = a.drop("a").join(b.drop("b"), "family").where("not b_left or a_block <= b_block")
    both = both.join(a, ["family", "a_block"]).join(b, ["family", "b_block", "b_left"])
    return both.repartition("family", "a_block", "b_block", "b_left").select("a", "b")


def sketches(owner: np.ndarray, hashes: np.ndarray, texts: int) -> np.ndarray:
    """For each text's shingle set ``SKETCH_BITS`` bits: whether an odd number of shingles fall to each."""
    bits = np.zeros((texts, SKETCH_BITS // 8), np.uint8)
    at = hashes & np.uint64(SKETCH_BITS - 1)
    np.bitwise_xor.at(bits, (owner, (at >> np.uint64(3)).astype(np.int64)), np.uint8(1) << (at & np.uint64(7)).astype(np.uint8))
    return bits


def may_link(sketch: np.ndarray, size: int, others: np.ndarray, sizes: np.ndarray, percent: int) -> np.ndarray:
    """Whether a set can have similarity ``percent`` / 100 with each of some others, judged by sketches and sizes.

    Two sketches differ in no more bits than there are shingles that only one of the sets holds.
    """
    apart = np.bitwise_count(others ^ sketch).sum(axis=1, dtype=np.int64)
    return (100 + percent) * apart <= (100 - percent) * (size + sizes)


def _split_families(docs: DataFrame, large: DataFrame, n: int, percent: int) -> DataFrame:
    """Split families ``large(family, doc_id, count)`` so that documents of different ones have no link.

    Returns ``doc_id`` and ``family``, without documents that have no link at all.
    """

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, size=SLICE):
                owner, hashes = shingle_sets(words_of(part["text"], fold_case=True), n)
                bits = pa.array([x.tobytes() for x in sketches(owner, hashes, len(part))], pa.binary())
                yield pa.record_batch([part["doc_id"], part["family"], part["block"], pa.array(np.bincount(owner, minlength=len(part))), bits], ["doc_id", "family", "block", "size", "bits"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                yield pair_of_blocks(*(unpacked(batch[c][i].values) for c in ("a", "b")))

    def unpacked(block: pa.StructArray) -> tuple[np.ndarray, ...]:
        size = np.asarray(block.field("size"))
        order = np.argsort(size)
        bits = np.frombuffer(b"".join(block.field("bits").to_pylist()), np.uint64).reshape(len(size), -1)
        return np.asarray(block.field("doc_id"))[order], size[order], bits[order]

    def pair_of_blocks(a: tuple[np.ndarray, ...], b: tuple[np.ndarray, ...]) -> pa.RecordBatch:
        group, links = np.arange(len(b[0])), [np.empty((2, 0), np.int64)]
        low, high = np.searchsorted(100 * b[1], percent * a[1]), np.searchsorted(percent * b[1], 100 * a[1], "right")
        for doc_id, size, bits, s, e in zip(*a, low, high):
            near = np.unique(group[s:e][may_link(bits, size, b[2][s:e], b[1][s:e], percent)])
            if len(near):  # one link to each group is enough; they are one group from now on
                links.append(np.stack([np.full(len(near), doc_id), b[0][near]]))
                if len(near) > 1:
                    group[np.isin(group, near)] = near[0]
        return pa.record_batch([pa.array(x) for x in np.concatenate(links, axis=1)], ["a", "b"])

    blocks = F.ceil(F.col("count") / BLOCK_SKETCHES)
    members = small_side(stored(large.select("doc_id", "family", F.pmod(F.xxhash64("doc_id"), blocks).alias("block")), "members"))
    found = docs.select("doc_id", "text").join(members, "doc_id").mapInArrow(sketch, "doc_id long, family long, block long, size long, bits binary")
    packed = found.groupBy("family", "block").agg(F.collect_list(F.struct("doc_id", "size", "bits")).alias("sets"))
    near = _pairs_of_blocks(stored(packed.withColumn("left", F.lit(True)), "sketches")).mapInArrow(compare, "a long, b long")
    return connected_components(near).select(F.col("node").alias("doc_id"), F.col("component").alias("family"))


def _linked_in_blocks(docs: DataFrame, members: DataFrame, n: int, percent: int) -> DataFrame:
    """Links between documents of one ``family``, enough to join what belongs together.

    ``members(family, doc_id, component, left)``: documents marked ``left`` are compared with all of their
    family that are of another component, a block of whole shingle sets with a block.  All of a family
    that fits one block must be marked.  A comparison returns no more links than it has documents.
    """

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, size=SLICE):
                owner, hashes = shingle_sets(words_of(part["text"], fold_case=True), n)
                ends = np.r_[0, np.cumsum(np.bincount(owner, minlength=len(part)))].astype(np.int32)
                yield pa.record_batch([*(part[c] for c in place), pa.ListArray.from_arrays(pa.array(ends), pa.array(hashes.view(np.int64)))], [*place, "shingles"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                yield pair_of_blocks(*(unpacked(batch[c][i].values) for c in ("a", "b")))

    def unpacked(block: pa.StructArray) -> tuple[np.ndarray, ...]:
        lists = block.field("shingles")
        return np.asarray(block.field("doc_id")), np.asarray(block.field("component")), np.asarray(lists.value_lengths(), dtype=np.int64), np.asarray(lists.flatten())

    def pair_of_blocks(a: tuple[np.ndarray, ...], b: tuple[np.ndarray, ...]) -> pa.RecordBatch:
        common = np.zeros((len(a[0]), len(b[0])), dtype=np.int64)
        order = np.argsort(b[3])
        b_sorted, b_owner = b[3][order], np.repeat(np.arange(len(b[0])), b[2])[order]
        start, end = np.searchsorted(b_sorted, a[3], "left"), np.searchsorted(b_sorted, a[3], "right")
        edges = np.r_[0, np.cumsum(a[2])]
        for i in range(len(a[0])):
            s, k = start[edges[i] : edges[i + 1]], (end - start)[edges[i] : edges[i + 1]]
            at = np.repeat(s - (np.cumsum(k) - k), k) + np.arange(k.sum())
            common[i] = np.bincount(b_owner[at], minlength=len(b[0]))
        linked = (100 * common >= percent * (a[2][:, None] + b[2][None, :] - common)) & (a[1][:, None] != b[1][None, :])
        i, j = np.nonzero(linked)
        return pa.record_batch([pa.array(x) for x in joined_within(a[0][i], b[0][j])], ["a", "b"])

    place = ["doc_id", "family", "component", "left", "block", "blocks"]
    # The marked documents have blocks of their own, so few of them make few comparisons.
    n_left = F.count_if("left")
    blocks = members.groupBy("family").agg(*(F.ceil(k / BLOCK_SETS).alias(c) for k, c in ((F.count("*"), "blocks"), (n_left, "if_left"), (F.count("*") - n_left, "if_not"))))
    members = members.join(blocks, "family").withColumn("block", F.pmod(F.xxhash64("doc_id"), F.when(F.col("left"), F.col("if_left")).otherwise(F.col("if_not"))))
    members = small_side(stored(members.select(place), "members"))
    found = docs.select("doc_id", "text").join(members, "doc_id").mapInArrow(sets, "doc_id long, family long, component long, left boolean, block long, blocks long, shingles array<long>")
    packed = stored(found.groupBy("family", "blocks", "block", "left").agg(F.collect_list(F.struct("doc_id", "component", "shingles")).alias("sets")), "blocks")
    # A family of one block, all of it marked, meets itself; others meet block by block.
    both = _pairs_of_blocks(packed.where("blocks > 1"))
    alone = packed.where("blocks = 1").select(F.col("sets").alias("a"), F.col("sets").alias("b"))
    return stored(alone.union(both).mapInArrow(compare, "a long, b long"), "links")


def ngram_join(docs: DataFrame, n: int = 5, percent: int = 80) -> DataFrame:
    """Group documents by links of Jaccard similarity ``percent`` / 100 or more between shingle sets.

    ``docs`` needs ``doc_id`` (integer) and ``text``; other columns are ignored.  Returns one row per
    input row: ``doc_id``, ``n_shingles`` and ``component_id``, the smallest doc_id that links lead to.

    Words are lower-cased (A-Z).  A text of fewer than n words is one shingle; a null, empty or blank
    text has none and is linked with nothing.  Rows that repeat a doc_id count as one document, linked
    to whatever any of them is linked to.  A row without doc_id is linked with nothing and has no
    component_id.  An empty table gives an empty result.
    """
    frequent = _frequent_shingles(docs, n)
    words = F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+"))
    brief = docs.where(F.length("text") < 40 * MAX_SMALL).select(F.greatest(F.lit(1), words - (n - 1)).alias("size")).where(f"size <= {2 * MAX_SMALL}")
    sizes = {r["size"]: r["count"] for r in brief.groupBy("size").count().collect()}
    limit = _boundary(sizes, percent, frequent[2])
    repeated = _repeated_shingles(docs, n, frequent[3])
    signed = stored(_signatures(docs, n, percent, frequent, repeated, limit), "signatures")

    sets = signed.where("n_shingles > 0 and doc_id is not null")
    heads = sets.groupBy("sign_a", "sign_b").agg(F.min("doc_id").alias("head"))
    headed = sets.join(heads, ["sign_a", "sign_b"])
    copies = headed.where("doc_id != head").select(F.col("doc_id").alias("a"), F.col("head").alias("b"))
    keyed = headed.where("doc_id = head").select("doc_id", "n_shingles", F.explode("keys").alias("key"))

    lists = keyed.groupBy("key").agg(F.count("*").alias("n"), F.min("doc_id").alias("low"), F.max("doc_id").alias("high")).where("n > 1 and low < high")
    listed = stored(keyed.join(lists, "key"), "lists")
    long = listed.where(f"n > {LONG_LIST}")
    pairs = _promising(listed.where(f"n <= {LONG_LIST}"), long, percent, limit)
    for end in ("low", "high"):
        pairs = pairs.union(long.where(f"doc_id != {end}").select(F.least("doc_id", end), F.greatest("doc_id", end)))
    pairs = stored(pairs.distinct(), "pairs")

    # All links lie within families of documents that met, directly or through others.
    families = connected_components(pairs).select(F.col("node").alias("doc_id"), F.col("component").alias("family"))
    sized = stored(families.join(families.groupBy("family").count(), "family"), "families")
    large = sized.where(f"count > {BLOCK_SETS}")
    if not large.isEmpty():
        families = _split_families(docs, large, n, percent)
        split = families.join(families.groupBy("family").count(), "family")
        sized = stored(sized.where(f"count <= {BLOCK_SETS}").unionByName(split), "families")
    itself = F.col("doc_id").alias("component")
    small = sized.where(f"count <= {BLOCK_SETS}").select("family", "doc_id", itself, F.lit(True).alias("left"))
    links = copies.union(_linked_in_blocks(docs, small, n, percent))
    large = sized.where(f"count > {BLOCK_SETS}")
    if not large.isEmpty():
        # Most of a large family is often like one of a few documents; only what isn't in the largest group is compared with all.
        pivot = (F.col("doc_id") == F.col("family")) | (F.pmod(F.xxhash64("doc_id", F.lit("pivot")), F.ceil(F.col("count") / PIVOTS)) == 0)
        first = large.select("family", "doc_id", itself, pivot.alias("left"))
        near = _linked_in_blocks(docs, first, n, percent)
        groups = connected_components(near)
        grouped = large.join(groups, large["doc_id"] == groups["node"], "left").select("family", "doc_id", F.coalesce("component", "doc_id").alias("component"))
        size = grouped.groupBy("family", "component").count()
        main = size.groupBy("family").agg(F.max_by("component", F.struct("count", "component")).alias("main"))
        rest = grouped.join(main, "family").select("family", "doc_id", "component", (F.col("component") != F.col("main")).alias("left"))
        links = links.union(near).union(_linked_in_blocks(docs, rest, n, percent))
    groups = connected_components(links)
    found = signed.select("doc_id", "n_shingles").join(small_side(groups).withColumnRenamed("node", "doc_id"), "doc_id", "left")
    return found.select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))


def one_of_each(docs: DataFrame, n: int = 5, percent: int = 80) -> DataFrame:
    """The rows of ``docs``, all columns, with only the smallest doc_id of each group that ``ngram_join`` links.

    Of rows that repeat a doc_id one stays.  Rows without doc_id all stay.
    """
    found = ngram_join(docs, n, percent)
    dropped = stored(found.where("doc_id != component_id").select("doc_id").distinct(), "dropped")
    repeated = stored(found.where("doc_id is not null").groupBy("doc_id").count().where("count > 1").select("doc_id"), "repeated")
    kept = docs.join(small_side(dropped), "doc_id", "left_anti").select(docs.columns)
    if repeated.isEmpty():
        return kept
    place = F.row_number().over(W.partitionBy("doc_id").orderBy(F.xxhash64("text")))
    first = kept.join(repeated, "doc_id", "left_semi").select(F.struct(*docs.columns).alias("row"), place.alias("place")).where("place = 1").select("row.*")
    return kept.join(repeated, "doc_id", "left_anti").select(docs.columns).unionByName(first)
