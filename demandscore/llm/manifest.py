"""A manifest of a dataset: one digest for all of it, and for each row a witness that it belongs.

Rows are the leaves of Merkle trees, one for each group (such as a language), and the groups' roots are the
leaves of a last tree.  A row's witness holds the digests beside its way to the top.  Whoever has the row, its
witness and the root can fold the first two into the third; if one character of the row has changed, they differ.

Trees grow by appending leaves in order.  An open subtree is one that waits for its sibling, and its leaves
hold the part of their witness that lies below its root.  When the sibling is complete, both become one
larger subtree and each leaf's witness gets one step longer.  No subtree is ever visited again to collect a witness.

At scale a tree is cut into aligned blocks of ``BLOCK`` leaves.  Tasks append to blocks of their own, and the
blocks' roots are appended to the next level in the same way, until one is left.
"""

from __future__ import annotations

from collections.abc import Sequence
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F
from pyspark.sql import types as T

from demandscore.llm.shared import small_side, stored

BLOCK = 1024
#: So many witnesses, a few kB each, are sent to every executor at most; more are joined by a shuffle.
SENT_WITNESSES = 20_000
STEP = T.StructType([T.StructField("before", T.StringType()), T.StructField("after", T.StringType())])


def digest(*values: Column) -> Column:
    """SHA-256 of some values, each as its length in UTF-8 bytes, a colon and its text; ``-`` for a null."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def folded(leaf: Column, witness: Column) -> Column:
    """The root that a leaf and its witness lead to."""
    return F.aggregate(witness, leaf, lambda node, step: F.sha2(F.concat(step["before"], node, step["after"]), 256))


def siblings(witness: Column) -> Column:
    """The digests in a witness, joined, from the leaf to the top."""
    return F.array_join(F.transform(witness, lambda step: F.concat(step["before"], step["after"])), "")


def grow(leaves: Sequence[str], height: int) -> tuple[str, list[list[dict[str, str]]]]:
    """Append leaves to an empty tree and close it at ``height``: its root and each leaf's witness."""
    witness: list[list[dict[str, str]]] = [[] for _ in leaves]
    subtrees: list[tuple[int, int, str]] = []  # height, first leaf and root of each open one

    def step(first: int, end: int, before: str, after: str) -> None:
        for own in witness[first:end]:
            own.append({"before": before, "after": after})

    def add(level: int, first: int, root: str, end: int) -> None:
        while subtrees and subtrees[-1][0] == level:
            _, start, left = subtrees.pop()
            step(start, first, "", root)
            step(first, end, left, "")
            level, first, root = level + 1, start, sha256((left + root).encode()).hexdigest()
        subtrees.append((level, first, root))

    for i, leaf in enumerate(leaves):
        add(0, i, leaf, i + 1)
    while subtrees[-1][0] < height:  # the last subtree of a level has no sibling and goes up by itself
        level, first, root = subtrees.pop()
        step(first, len(leaves), "", "")
        add(level + 1, first, sha256(root.encode()).hexdigest(), len(leaves))
    return subtrees[0][2], witness


def _placed(leaves: DataFrame) -> DataFrame:
    """Number the ``leaves(tree, key, leaf, ...)`` of each tree from 0 by key, with the tree's ``size``."""
    order = [F.col(c).asc_nulls_first() for c in ("tree", "key", "leaf")]
    # One tree may hold most rows, so rows are sorted over all tasks and each task counts its own.
    ordered = stored(leaves.orderBy(*order).select("*", F.spark_partition_id().alias("part"), F.monotonically_increasing_id().alias("at")), "ordered-leaves")
    parts = ordered.groupBy("tree", "part").agg(F.min("at").alias("from"), F.count("*").alias("n"))
    tree = W.partitionBy("tree")  # a row for each task that holds some of the tree
    before = F.sum("n").over(tree.orderBy("part")) - F.col("n") - F.col("from")
    parts = stored(parts.select(F.col("tree").alias("of"), F.col("part").alias("p"), before.alias("shift"), F.sum("n").over(tree).alias("size")), "leaf-counts")
    placed = ordered.join(small_side(parts), F.col("tree").eqNullSafe(F.col("of")) & (F.col("part") == F.col("p")))
    return placed.select(*leaves.columns, (F.col("at") + F.col("shift")).alias("place"), "size")


def _blocks(nodes: DataFrame, size: int) -> DataFrame:
    """Grow every block of up to ``size`` of ``nodes(tree, place, size, leaf, ...)``: adds ``block``, its ``root`` and the ``witness`` below it."""
    nodes = nodes.withColumn("block", F.expr(f"place div {size}"))
    schema = T.StructType([*nodes.schema, T.StructField("root", T.StringType()), T.StructField("witness", T.ArrayType(STEP))])

    def append(block: pa.Table) -> pa.Table:
        block = block.sort_by("place")
        height = (min(block["size"][0].as_py(), size) - 1).bit_length()
        root, witness = grow(block["leaf"].to_pylist(), height)
        steps = pa.array(witness, pa.list_(pa.struct([("before", pa.string()), ("after", pa.string())])))
        return block.append_column("root", pa.array([root] * len(block), pa.string())).append_column("witness", steps)

    return stored(nodes.groupBy("tree", "block").applyInArrow(append, schema), "tree-blocks")


def _witnessed(leaves: DataFrame, block: int) -> DataFrame:
    """Grow the trees of ``leaves(tree, key, leaf, ...)``: adds each leaf's ``witness`` and its tree's ``root``."""
    levels = [_blocks(_placed(leaves), block)]
    while (levels[-1].agg(F.max("size")).first()[0] or 0) > block:
        roots = levels[-1].where(F.col("place") % block == 0)
        nodes = roots.select("tree", F.col("block").alias("place"), F.expr(f"(size + {block - 1}) div {block}").alias("size"), F.col("root").alias("leaf"))
        levels.append(_blocks(nodes, block))
    found = levels.pop()
    while levels:
        above = small_side(stored(found.select(F.col("tree").alias("of"), F.col("place").alias("b"), F.col("root").alias("top"), F.col("witness").alias("rest")), "witnesses"), SENT_WITNESSES)
        below = levels.pop()
        joined = below.join(above, F.col("tree").eqNullSafe(F.col("of")) & (F.col("block") == F.col("b")))
        found = joined.withColumns({"root": F.col("top"), "witness": F.concat("witness", "rest")}).select(below.columns)
    return found.select(*leaves.columns, "root", "witness")


def dataset_manifest(rows: DataFrame, columns: Sequence[str], group: str = "lang", key: str = "doc_id", carry: Sequence[str] = (), block: int = BLOCK) -> DataFrame:
    """Digest every row of ``rows`` over ``columns`` and prove that it belongs to the dataset.

    Leaves stand in order of ``key`` in one tree for each value of ``group``; the groups' roots, in order of
    their value, make the last tree.  In each tree, two neighbours are hashed together until one is left; one
    without a neighbour is hashed alone.  Null comes first in either order.

    ``block``, a power of two, is how many leaves a task appends at a time; the result doesn't depend on it.

    Returns per row ``group``, ``key``, ``leaf``, ``subroot`` (of its group), ``root`` (of all), ``witness``, for
    ``folded``, and, if any, the columns of ``carry`` in the struct ``carried``.  Rows with the same key are ordered by
    their digest; equal rows are leaves of their own.  Nulls are told apart from empty texts.
    """
    if block < 2 or block & (block - 1):
        raise ValueError("block must be a power of two")
    carried = [F.struct(*carry).alias("carried")] if carry else []
    leaves = stored(rows.select(F.col(group).alias("tree"), F.col(key).alias("key"), digest(*map(F.col, columns)).alias("leaf"), *carried), "leaves")
    found = _witnessed(leaves, block)
    groups = found.groupBy("tree").agg(F.first("root").alias("leaf"))
    top = _witnessed(groups.select(F.lit(0).alias("tree"), F.col("tree").alias("key"), "leaf"), block)
    top = small_side(stored(top.select(F.col("key").alias("of"), F.col("root").alias("top"), F.col("witness").alias("rest")), "witnesses"), SENT_WITNESSES)
    joined = found.join(top, F.col("tree").eqNullSafe(F.col("of")))
    return joined.select(F.col("tree").alias("group"), "key", "leaf", F.col("root").alias("subroot"), F.col("top").alias("root"), F.concat("witness", "rest").alias("witness"), *(["carried"] if carry else []))
