"""Mix sources to target weights that change over the course of training.

Every source has a weight schedule over training time 0 to 1.  Its integral is the source's share of
all words; the cumulated schedule says how many of the source's words are due by any time.  Inverting
it gives each document the time at which training reaches it, and sorting by that time gives the
training order.  A source that is due more words than it has is repeated, at most ``max_repeats``
times; what it can't deliver is shared out among the others by weight.

Everything is built-in Spark SQL.  Running sums over a source are taken in two levels, over hash
ranges and within each, so that a source with most of the documents is still spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from demandscore.llm.shared import small_side, stored

WORD = r"[^\x20\x09-\x0D]+"
RANGES = 4096


def cycled_schedule(sources: DataFrame, weights: Sequence[float] = (5, 2, 1), swing: float = 0.5) -> DataFrame:
    """A schedule for ``sources(source)``: ``weights`` repeating in code-point order, null last.

    Odd and even sources swing in opposite ways: by ``swing`` of their weight, from above it to below
    or from below to above.  Each keeps its weight over the whole of training.
    """
    place = F.row_number().over(W.orderBy(F.col("source").asc_nulls_last())) - 1  # one row per source
    placed = sources.select("source").distinct().select("source", place.alias("place"))
    weight = F.element_at(F.array(*map(F.lit, map(float, weights))), F.col("place") % len(weights) + 1)
    way = F.when(F.col("place") % 2 == 0, swing).otherwise(-swing)
    knots = F.array(*(F.struct(F.lit(at).alias("at"), (weight * (1 + way * lean)).alias("weight")) for at, lean in ((0.0, 1), (1.0, -1))))
    return placed.select("source", F.explode(knots).alias("knot")).select("source", "knot.*")


def _targets(sources: DataFrame, schedule: DataFrame, max_repeats: int) -> DataFrame:
    """Per source its schedule's pieces, integral and target words."""
    by_time = W.partitionBy("source").orderBy("at")
    pieces = schedule.select("source", "at", "weight", (F.lead("at").over(by_time) - F.col("at")).alias("span"), F.lead("weight").over(by_time).alias("next"))
    pieces = pieces.where("span > 0").withColumn("area", F.expr("(weight + next) / 2 * span"))
    piece = F.struct((F.sum("area").over(by_time) - F.col("area")).alias("before"), "at", "weight", F.expr("(next - weight) / span").alias("slope")).alias("piece")
    shares = pieces.select("source", "area", piece).groupBy("source").agg(F.sum("area").alias("share"), F.sort_array(F.collect_list("piece")).alias("pieces"))
    own = sources.join(shares.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of"))).drop("of")
    # Sources in the order in which they run out; each level is what a unit of weight gets if all before ran out.
    every = W.partitionBy()
    runs_out = every.orderBy(F.expr(f"{max_repeats} * source_size / share"), "source")
    level = (F.sum("source_size").over(every) - max_repeats * (F.sum("source_size").over(runs_out) - F.col("source_size"))) / (F.sum("share").over(every) - F.sum("share").over(runs_out) + F.col("share"))
    levelled = own.withColumn("level", level).withColumn("fits", F.expr(f"level * share <= {max_repeats} * source_size"))
    final = F.min_by(F.when(F.col("fits"), F.col("level")), F.when(F.col("fits"), F.expr(f"{max_repeats} * source_size / share"))).over(every)
    return levelled.withColumn("target", F.least(F.coalesce(final, "level") * F.col("share"), (max_repeats * F.col("source_size")).cast("double"))).drop("level", "fits")


def mix_sources(docs: DataFrame, schedule: DataFrame | None = None, max_repeats: int = 3, carry: Sequence[str] = ()) -> DataFrame:
    """Decide how many words of each document of ``docs(doc_id, source, text)`` a training run takes.

    ``schedule(source, at, weight)`` gives each source's weight at two or more times from 0 to 1, linear
    in between; the default is ``cycled_schedule``.  The mix has as many words as ``docs``.

    Returns one row per document of a source in the schedule: ``doc_id``, ``source``, ``size`` (words;
    0 for a null text), ``source_size``, ``target`` (words due from its source), ``taken`` (words taken,
    repeats counted) and what ``in_training_order`` needs.  The last document that a source reaches may
    be taken in part, so a source gives its target to the word.  ``carry`` names columns to pass on
    in the struct ``carried``.  The order within a source is a hash of doc_id and text: reruns agree, and
    equal rows are interchangeable.  Null is a source of its own.
    """
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size")
    order = F.xxhash64("doc_id", "text").alias("order")
    sized = docs.select("doc_id", "source", size, order, (F.struct(*carry) if carry else F.lit(None).cast("string")).alias("carried"))
    in_range = F.shiftrightunsigned("order", 64 - (RANGES.bit_length() - 1)).alias("range")
    ranges = stored(sized.groupBy("source", in_range).agg(F.sum("size").alias("range_size")), "source-ranges")
    sources = ranges.groupBy("source").agg(F.sum("range_size").alias("source_size"))
    targets = _targets(sources, cycled_schedule(sources) if schedule is None else schedule, max_repeats)
    before = F.sum("range_size").over(W.partitionBy("source").orderBy("range")) - F.col("range_size")
    ranges = ranges.select("source", "range", before.alias("before")).join(targets.withColumnRenamed("source", "s"), F.col("source").eqNullSafe(F.col("s")))
    ranges = small_side(stored(ranges.select(F.struct("source", "range").alias("at"), "before", "source_size", "target", "share", "pieces"), "source-starts"))
    placed = sized.withColumn("at", F.struct("source", in_range))
    within = F.sum("size").over(W.partitionBy("at").orderBy("order", "doc_id", "size")
                                .rowsBetween(W.unboundedPreceding, W.currentRow)) - F.col("size")
    placed = placed.withColumn("within", within).join(ranges, "at").withColumn("start", F.col("before") + F.col("within"))
    passes = (F.greatest(F.lit(0), F.least("size", F.round("target").cast("long") - k * F.col("source_size") - F.col("start"))) for k in range(max_repeats))
    return placed.withColumn("takes", F.array(*passes)).select(
        "doc_id", "source", "size", "source_size", "target", F.expr("aggregate(takes, 0L, (a, b) -> a + b)").alias("taken"),
        "takes", "start", "share", "pieces", "carried")


def _positioned(mixed: DataFrame) -> DataFrame:
    """Add ``positions``: when training takes a document, from 0 to 1, for each of its ``takes``; null if it doesn't."""
    due = "transform(takes, (words, pass) -> if(words > 0, (pass * source_size + start) / target * share, null))"
    rest = "(due - p.before)"
    root = f"sqrt(greatest(0D, p.weight * p.weight + 2 * p.slope * {rest}))"
    position = f"p.at + if({rest} <= 0, 0D, 2 * {rest} / (p.weight + {root}))"
    return mixed.withColumn("due", F.expr(due)).withColumn(
        "positions", F.expr(f"transform(due, due -> try_element_at(transform(slice(filter(pieces, p -> p.before <= due), -1, 1), p -> {position}), 1))"))


def in_training_order(mixed: DataFrame) -> DataFrame:
    """One row for each time that training takes a document, sorted by its ``position`` from 0 to 1.

    ``words`` is how many of its words are taken that time; less than ``size`` for the last one at most.
    """
    each = _positioned(mixed).select("*", F.posexplode("takes").alias("pass", "words")).where("words > 0")
    return each.select("doc_id", "source", "size", "words", "carried", F.expr("positions[pass]").alias("position")).orderBy("position", "doc_id")


def by_first_position(mixed: DataFrame) -> DataFrame:
    """Every document once, sorted by the ``position`` at which training first takes it.

    ``repeated_at`` holds the positions at which it is taken again.  Documents that aren't taken come last,
    with a null position.
    """
    placed = _positioned(mixed).withColumn("positions", F.array_compact("positions"))
    placed = placed.withColumn("position", F.get("positions", F.lit(0))).withColumn("repeated_at", F.expr("slice(positions, 2, size(positions))"))
    return placed.drop("due", "positions").orderBy(F.col("position").asc_nulls_last(), "doc_id")


def mixed_documents(docs: DataFrame, schedule: DataFrame | None = None, max_repeats: int = 3) -> DataFrame:
    """The documents that training takes, in its order, repeats included, with the columns of ``docs``.

    Documents are taken whole: the last one that a source reaches is there if at least half of its words are
    due, so a source comes as near to its target as whole documents allow.
    """
    taken = in_training_order(mix_sources(docs, schedule, max_repeats, carry=docs.columns)).where("2 * words >= size")
    return taken.select(*(F.col("carried")[c].alias(c) for c in docs.columns))
