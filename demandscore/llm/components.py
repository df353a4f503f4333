"""Connected components of a graph held as a DataFrame of links."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandscore.llm.shared import stored


def connected_components(links: DataFrame) -> DataFrame:
    """Give each node of ``links(a, b)`` its ``component``: the smallest node that links lead to.

    Alternates two steps until nothing changes: every node passes its smallest neighbour on to its
    larger neighbours, then to its smaller ones.  Each step is a grouped minimum and a join, so a node
    with very many links is summed before it is shuffled.  Null ends and self links are left out.
    """
    hi, lo = F.greatest("a", "b").alias("hi"), F.least("a", "b").alias("lo")
    links = stored(links.where("a != b").select(hi, lo).distinct(), "links")
    before = None
    while True:
        state = links.agg(F.count("*"), F.bit_xor(F.xxhash64("hi", "lo"))).first()
        if state == before or state[0] == 0:
            break
        before = state
        both = links.select(F.col("hi").alias("node"), F.col("lo").alias("other")).union(links.select("lo", "hi"))
        least = both.groupBy("node").agg(F.least("node", F.min("other")).alias("least"))
        up = both.where("other > node").join(least, "node").select(F.col("other").alias("hi"), F.col("least").alias("lo")).distinct()
        least = up.groupBy("hi").agg(F.min("lo").alias("least"))
        down = up.join(least, "hi").where("lo != least").select(F.col("lo").alias("hi"), F.col("least").alias("lo"))
        links = stored(least.union(down).distinct().toDF("hi", "lo"), "links")
    nodes = links.select(F.col("hi").alias("node"), F.col("lo").alias("component"))
    return nodes.union(links.select("lo", "lo").distinct()).distinct()


def joined_within(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Nodes of a few links (a, b) held in one task, and the smallest node that each is joined to."""
    nodes, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    i, j = ends[: len(a)], ends[len(a) :]
    least = np.arange(len(nodes))
    while True:
        new = least.copy()
        np.minimum.at(new, i, least[j])
        np.minimum.at(new, j, least[i])
        new = new[new]
        if (new == least).all():
            return nodes, nodes[least]
        least = new
