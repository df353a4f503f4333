"""A class-based language model: each word belongs to a class, and classes follow classes.

The probability of a word is that of its class after the class before, times the word's share of its
class.  Few class pairs need to be learned, so the model knows something about pairs of words that it has
never seen together.

* The commonest words are put into classes by exchange: each word in turn moves to the class with which the
  class pairs explain the text best, until few words move.
* Every other word that occurs again joins the class whose neighbours are most like its own.
* Words that occur once share one class, and unseen words have a place in it.

Counts and classes of all words stay in a table that grows with the text.  The most frequent words, a
bounded number, are also sent to the executors; a text's other words are looked up with a join.  How many
are sent makes no difference to the result.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandscore.llm.hashing import Words, slices, words_of
from demandscore.llm.shared import stored

CORE_WORDS, SENT_WORDS = 2048, 1 << 18
CLASSES = 40
RARE, END = CLASSES, CLASSES + 1
ADDED = 0.1
SWEEPS = 12


@dataclass
class ClassModel:
    """The most frequent words with count and class; log10 chances of class pairs; tokens and words of each class; sizes.

    ``table`` holds all words: ``word``, ``n`` and ``class``.
    """

    words: np.ndarray
    word_counts: np.ndarray
    word_class: np.ndarray
    after: np.ndarray
    class_total: np.ndarray
    class_words: np.ndarray
    n_texts: int
    n_tokens: int
    n_distinct: int
    table: DataFrame


def _place(keys: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Where each wanted word is among the sorted keys; -1 if it isn't."""
    if not len(keys):
        return np.full(len(wanted), -1)
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where(keys[at] == wanted, at, -1)


def _summed(columns: list[np.ndarray], names: list[str]) -> pa.RecordBatch:
    """The distinct rows of 64-bit columns and how often each occurs."""
    if len(columns) == 1:
        keys, n = np.unique(columns[0], return_counts=True)
        columns = [keys]
    else:
        order = np.lexsort(columns)
        columns = [c[order] for c in columns]
        new = np.ones(len(order), dtype=bool)
        new[1:] = np.any([c[1:] != c[:-1] for c in columns], axis=0)
        columns, n = [c[new] for c in columns], np.diff(np.r_[np.flatnonzero(new), len(order)])
    return pa.record_batch([*(pa.array(c.view(np.int64)) for c in columns), pa.array(n)], [*names, "n"])


def _counted(texts: DataFrame, names: list[str], keys_of: Callable[[Words], list[np.ndarray]]) -> DataFrame:
    """Count the rows of 64-bit keys that ``keys_of`` makes of the words of ``texts``; summed in each task first."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[list[np.ndarray]] = []
        for batch in batches:
            for part in slices(batch):
                held.append(keys_of(words_of(part["text"], fold_case=True)))
                if sum(len(columns[0]) for columns in held) >= 1 << 22:
                    yield _summed([np.concatenate(c) for c in zip(*held)], names)
                    held = []
        if held:
            yield _summed([np.concatenate(c) for c in zip(*held)], names)

    return texts.mapInArrow(count, "".join(f"{name} long, " for name in names) + "n long").groupBy(*names).agg(F.sum("n").alias("n"))


def _commonest(counts: DataFrame, most: int) -> int:
    """The least count that at most ``most`` words reach."""
    by_size = counts.groupBy(F.floor(F.log2("n") * 16).alias("size")).agg(F.count("*").alias("words"), F.min("n").alias("n")).orderBy(F.desc("size"))
    least, total = 1 << 62, 0
    for row in by_size.collect():
        total += row["words"]
        if total > most:
            break
        least = row["n"]
    return least


def _tokens(words: Words, keys: np.ndarray, word_class: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Class of every token, ends included, and of the one before it; where the words are; each word's place.

    The class is -1 for words that aren't among ``keys``.
    """
    place = _place(keys, words.hashes)
    own = np.full(len(place) + len(words.counts), END)
    is_word = np.ones(len(own), dtype=bool)
    is_word[words.first[1:] + np.arange(len(words.counts))] = False  # where the texts' ends stand among all tokens
    own[is_word] = np.r_[word_class, -1][place]
    # A text begins as if after an end.
    return own, np.r_[END, own[:-1]][: len(own)], is_word, place


def _with_class(steps: DataFrame, side: str, table: DataFrame) -> DataFrame:
    """Replace the words in the column ``side`` by their classes; numbers up to ``END`` are classes already."""
    is_class = F.col(side).between(0, END)
    joined = steps.where(~is_class).join(table.select(F.col("word").alias(side), "class"), side)
    return steps.where(is_class).unionByName(joined.drop(side).withColumnRenamed("class", side)).groupBy("before", "after").agg(F.sum("n").alias("n"))


def exchange(pairs: np.ndarray, classes: int = CLASSES, sweeps: int = SWEEPS) -> np.ndarray:
    """Cluster words by exchange, given how often each follows each; word 0 is the commonest."""
    size = len(pairs)
    own = np.arange(size) % classes
    onehot = np.eye(classes)[own]
    between = onehot.T @ pairs @ onehot

    def information(x: np.ndarray) -> np.ndarray:
        return x * np.log(np.maximum(x, 1.0))

    for _ in range(sweeps):
        moved = 0
        for w in range(size):
            after = np.bincount(own, weights=pairs[w], minlength=classes)
            before = np.bincount(own, weights=pairs[:, w], minlength=classes)
            itself, old = pairs[w, w], own[w]
            after[old] -= itself
            before[old] -= itself
            between[old] -= after
            between[:, old] -= before
            between[old, old] -= itself
            # What the class pairs explain more if the word joins each class; the corner counts both ways.
            rows, columns, corner = information(between + after) - information(between), information(between + before[:, None]) - information(between), np.diag(between)
            gain = rows.sum(1) + columns.sum(0) - np.diag(rows) - np.diag(columns)
            gain += information(corner + after + before + itself) - information(corner)
            for total, more in ((between.sum(1), after.sum() + itself), (between.sum(0), before.sum() + itself)):
                gain -= information(total + more) - information(total)
            # Joining a class also adds what the word gives to the other margin of its neighbours, the same for all.
            new = int(np.argmax(gain))
            between[new] += after
            between[:, new] += before
            between[new, new] += itself
            own[w] = new
            moved += new != old
        if moved <= size // 200:
            break
    return own


def fit_class_model(texts: DataFrame, sent_words: int = SENT_WORDS) -> ClassModel:
    """Learn from ``texts(text)``; other columns are ignored.

    A text is its lower-cased words and an end.  A null or empty text is only an end.  An empty table
    gives a model in which every word is unseen.  About ``sent_words`` words are sent to the executors, those
    that exchange puts into classes at least; the others are joined.
    """
    texts, spark = texts.select("text"), texts.sparkSession
    counts = stored(_counted(texts, ["word"], lambda w: [w.hashes]), "word-counts")
    n_words, n_distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    n_texts = texts.count()
    least_core = _commonest(counts, CORE_WORDS)
    core = counts.where(F.col("n") >= least_core).toPandas().astype("int64")
    keys, n = core["word"].to_numpy().view(np.uint64), core["n"].to_numpy()
    order = np.argsort(keys)
    order = order[np.argsort(-n[order], kind="stable")]  # the commonest first
    by_key = np.argsort(keys[order])
    keys = keys[order][by_key]
    shared = spark.sparkContext.broadcast((keys, np.r_[by_key, -1]))

    def core_pairs(words: Words) -> list[np.ndarray]:
        place = shared.value[1][_place(shared.value[0], words.hashes)]
        both = (np.diff(words.owner()) == 0) & (place[1:] >= 0) & (place[:-1] >= 0) if len(place) else np.empty(0, bool)
        return [place[:-1][both].astype(np.int64), place[1:][both].astype(np.int64)]

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """One word's counts of all words after it, as one row of numbers."""
        for batch in batches:
            for i in range(len(batch)):
                after, counts_after = np.zeros(len(shared.value[0])), batch["found"][i].values
                after[np.asarray(counts_after.field("after"))] = np.asarray(counts_after.field("n"))
                yield pa.record_batch([batch["before"].slice(i, 1), pa.array([after.tobytes()])], ["before", "after"])

    found = _counted(texts, ["before", "after"], core_pairs).groupBy("before").agg(F.collect_list(F.struct("after", "n")).alias("found"))
    pairs = np.zeros((len(keys), len(keys)))
    for row in stored(found.mapInArrow(packed, "before long, after binary"), "word-pairs").toLocalIterator():
        pairs[row["before"]] = np.frombuffer(row["after"])
    own = exchange(pairs) if len(keys) else np.empty(0, np.int64)
    core_class = own[by_key]
    known = spark.sparkContext.broadcast((keys, core_class))

    def neighbours(words: Words) -> list[np.ndarray]:
        """Each word outside the core with the class before it and the class after it."""
        own = np.r_[known.value[1], -1][_place(known.value[0], words.hashes)]
        same = np.diff(words.owner()) == 0 if len(own) else np.empty(0, bool)
        left, right = same & (own[1:] < 0) & (own[:-1] >= 0), same & (own[:-1] < 0) & (own[1:] >= 0)
        side = np.concatenate([own[:-1][left], CLASSES + own[1:][right]]).astype(np.int64)
        return [np.concatenate([words.hashes[1:][left], words.hashes[:-1][right]]), side]

    between = np.zeros((CLASSES, CLASSES))
    np.add.at(between, (own[:, None], own[None, :]), pairs)
    chance = np.log((between + 1) / (between + 1).sum(1, keepdims=True)), np.log((between + 1) / (between + 1).sum(0))
    fit = spark.sparkContext.broadcast(np.concatenate([chance[0], chance[1].T]))  # row: neighbour's side and class; column: own class

    def join_class(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ends = np.r_[0, np.cumsum(np.asarray(batch["near"].value_lengths()))]
            side, n = (np.asarray(batch["near"].flatten().field(c), dtype=np.int64) for c in ("side", "n"))
            score = np.add.reduceat(fit.value[side] * n[:, None], ends[:-1]) if len(batch) else np.empty((0, CLASSES))
            yield pa.record_batch([batch["word"], pa.array(score.argmax(1))], ["word", "class"])

    near = _counted(texts, ["word", "side"], neighbours).groupBy("word").agg(F.sort_array(F.collect_list(F.struct("side", "n"))).alias("near"))  # at most 2 * CLASSES each
    core_rows = spark.createDataFrame(pd.DataFrame({"word": keys.view(np.int64), "class": core_class}), "word long, class long")
    classes = near.mapInArrow(join_class, "word long, class long").union(core_rows)
    own_class = F.when((F.col("n") > 1) | (F.col("n") >= least_core), F.col("class"))
    table = stored(counts.join(classes, "word", "left").select("word", "n", F.coalesce(own_class, F.lit(RARE)).alias("class")), "word-classes")

    sent = table.where(F.col("n") >= min(least_core, _commonest(counts, sent_words))).toPandas().astype("int64").sort_values("word", key=lambda c: c.to_numpy().view(np.uint64))
    keys, n, word_class = sent["word"].to_numpy().view(np.uint64), sent["n"].to_numpy(), sent["class"].to_numpy()
    final = spark.sparkContext.broadcast((keys, word_class))

    def steps_of(words: Words) -> list[np.ndarray]:
        """Class before and class of every token; the word itself where its class isn't known here."""
        own, _, is_word, _ = _tokens(words, *final.value)
        unknown = own < 0
        own = own.astype(np.int64).view(np.uint64)
        own[unknown] = words.hashes[unknown[is_word]]
        return [np.r_[np.uint64(END), own[:-1]][: len(own)], own]

    steps = stored(_counted(texts, ["before", "after"], steps_of), "class-steps")
    steps = _with_class(stored(_with_class(steps, "before", table), "class-steps"), "after", table).toPandas().astype("int64")
    after = np.zeros((CLASSES + 2, CLASSES + 2))
    after[steps["before"], steps["after"]] = steps["n"]
    totals = table.groupBy("class").agg(F.sum("n").alias("n"), F.count("*").alias("words")).toPandas().astype("int64")
    class_total, class_words = np.zeros(CLASSES + 1), np.zeros(CLASSES + 1)
    class_total[totals["class"]], class_words[totals["class"]] = totals["n"], totals["words"]
    after += ADDED * np.r_[(class_words > 0) | (np.arange(CLASSES + 1) == RARE), True]  # no chance for classes without words
    after = np.log10(np.maximum(after / after.sum(1, keepdims=True), np.finfo(float).tiny))
    return ClassModel(keys, n, word_class, after, class_total, class_words, n_texts, n_words + n_texts, n_distinct + (n_texts > 0), table)


def score_texts(docs: DataFrame, model: ClassModel) -> DataFrame:
    """Score every row of ``docs(doc_id, text)`` with the model and with its words alone.

    Returns per row ``doc_id``, ``n_tokens`` (words and the end), ``n_known`` (tokens that the model has
    learned from), ``base_score`` and ``score``: the log10 probability of the text by each word's own
    share of all tokens, and by the class model.  A null or empty text is only an end.  doc_id is passed on
    as it is, null or repeated.
    """
    total = np.log10(model.n_tokens + ADDED * (model.n_distinct + 1))
    share = np.log10(np.maximum(model.class_total + ADDED * (model.class_words + (np.arange(CLASSES + 1) == RARE)), ADDED))  # with one place for unseen words
    shared = docs.sparkSession.sparkContext.broadcast((model.words, model.word_class, np.log10(model.word_counts + ADDED), share, model.after))
    end_base, end_known = np.log10(model.n_texts + ADDED) - total, int(model.n_texts > 0)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, classes, logs, share, after = shared.value
        for batch in batches:
            for part in slices(batch):
                words = words_of(part["text"], fold_case=True)
                own, before, is_word, place = _tokens(words, keys, classes)
                owner, size, known = words.owner(), len(part), place >= 0
                text_of = np.repeat(np.arange(size), words.counts + 1)
                log = np.where(known, np.r_[logs, 0.0][place], 0.0)
                base = np.bincount(owner, weights=log, minlength=size) - words.counts * total + end_base
                step = np.where((own >= 0) & (before >= 0), after[before, own], 0.0)
                by_class = np.bincount(text_of, weights=step, minlength=size) + np.bincount(owner, weights=np.where(known, log - np.r_[share, 0.0][own[is_word]], 0.0), minlength=size)
                rare = np.bincount(owner[~known], minlength=size)
                at = np.flatnonzero(own < 0)  # never the last token, which is an end
                fields = [pa.array(words.hashes[~known].view(np.int64)), pa.array(before[at].astype(np.int32)), pa.array(own[at + 1].astype(np.int32))]
                lists = pa.ListArray.from_arrays(pa.array(np.r_[0, np.cumsum(rare)].astype(np.int32)), pa.StructArray.from_arrays(fields, ["word", "before", "next"]))
                columns = [pa.array(words.counts + 1), pa.array(words.counts - rare + end_known), pa.array(base), pa.array(by_class), lists]
                yield pa.record_batch([part["doc_id"], *columns], ["doc_id", "n_tokens", "n_known", "base_score", "score", "rare"])

    def score_rare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """What the words that were looked up add to their text, with the steps to and from them."""
        _, _, _, share, after = shared.value
        for batch in batches:
            size, lengths = len(batch), np.asarray(batch["found"].value_lengths())
            before, following, n, own = (np.asarray(batch["found"].flatten().field(c), dtype=np.int64) for c in ("before", "next", "n", "class"))
            text_of, log = np.repeat(np.arange(size), lengths), np.log10(n + ADDED)
            # Where the token before was looked up too, it is the one before in the list.
            step = after[np.where(before < 0, np.r_[END, own[:-1]][: len(own)], before), own] + np.where(following < 0, 0.0, after[own, following])
            sums = [np.bincount(text_of, weights=w, minlength=size) for w in (log, log - share[own] + step)]
            yield pa.record_batch([batch["row"], *map(pa.array, sums), pa.array(np.bincount(text_of[n > 0], minlength=size))], ["row", "logs", "by_class", "seen"])

    schema = "doc_id long, n_tokens long, n_known long, base_score double, score double, rare array<struct<word: long, before: int, next: int>>"
    scored = stored(docs.select("doc_id", "text").mapInArrow(score, schema).withColumn("row", F.monotonically_increasing_id()), "scores")
    rare = scored.select("row", F.posexplode("rare").alias("at", "token")).select("row", "at", "token.*").join(model.table, "word", "left")
    found = F.struct("at", "before", "next", F.coalesce("n", F.lit(0)).alias("n"), F.coalesce("class", F.lit(RARE)).alias("class"))
    rare = rare.groupBy("row").agg(F.sort_array(F.collect_list(found)).alias("found"))
    rare = rare.mapInArrow(score_rare, "row long, logs double, by_class double, seen long")
    logs, by_class, seen = (F.coalesce(c, F.lit(0)) for c in ("logs", "by_class", "seen"))
    return scored.drop("rare").join(rare, "row", "left").select(
        "doc_id", "n_tokens", (F.col("n_known") + seen).alias("n_known"), (F.col("base_score") + logs).alias("base_score"), (F.col("score") + by_class).alias("score"))
