"""Score texts for toxicity with two word models, one of toxic and one of ordinary texts.

Both are bigram models with Kneser-Ney smoothing.  A word pair that a class has seldom seen falls back
on the class's single words, and those on one distribution that both classes share, so a rare expression
says little for either class.  A word or pair counts by the number of different words that it follows, not
by how often it occurs: the words of a page that stands in the texts a hundred times count once.
A text's score is the difference of its two log-likelihoods over its length, turned into a probability
by a logistic curve fitted on labelled texts that the models have not seen.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandscore.llm.hashing import MARKS, mix, slices, words_of
from demandscore.llm.shared import stored

#: Labelled texts of each class that a model is fitted on, at most.
MAX_TEXTS = 6_000
#: Taken off every count.  Chance puts an expression seen a few times in one class only, so those few are left to
#: the shared counts.
DISCOUNT = 8.0
#: Log ratios from this on are clear evidence; none counts for more than ``MOST``.
CLEAR, MOST = 1.0, 3.0
FEATURES = 2


@dataclass
class ToxicityModel:
    """Log-likelihood ratios of known pairs and words, what else a first word costs, and the curve."""

    pairs: np.ndarray
    pair_ratio: np.ndarray
    words: np.ndarray
    word_ratio: np.ndarray
    fallback: np.ndarray
    unknown: float
    curve: np.ndarray


def _look_up(keys: np.ndarray, values: np.ndarray, wanted: np.ndarray, default: float) -> np.ndarray:
    if not len(keys) or not len(wanted):
        return np.full(len(wanted), default)
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where(keys[at] == wanted, values[at], default)


def _pair_keys(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return mix(first * np.uint64(3) + second)


def _evidence(texts: pa.Array, model: ToxicityModel) -> np.ndarray:
    """Per text the log-likelihood ratio over its length, of all words and of the clearly toxic ones.

    Common words differ a little between any two samples, which adds up in a long text.  The second value
    leaves them out; it is on a logarithmic scale, as a few words suffice.
    """
    words = words_of(texts, fold_case=True, between=MARKS)
    hashes, owner, n = words.hashes, words.owner(), np.maximum(1, words.counts)
    alone = _look_up(model.words, model.word_ratio, hashes, model.unknown)
    ratio = alone.copy()
    if len(hashes) > 1:
        follows = owner[1:] == owner[:-1]
        backed_off = alone[1:] + _look_up(model.words, model.fallback, hashes[:-1], 0.0)
        seen = _look_up(model.pairs, model.pair_ratio, _pair_keys(hashes[:-1], hashes[1:]), np.nan)
        ratio[1:] = np.where(follows, np.where(np.isnan(seen), backed_off, seen), alone[1:])
    ratio = np.clip(ratio, -MOST, MOST)
    total, clear = (np.bincount(owner, weights=w, minlength=len(texts)) for w in (ratio, np.where(alone >= CLEAR, alone, 0)))
    return np.stack([total / n, np.log1p(1000 * clear / n)], axis=1)


def logistic_curve(x: np.ndarray, y: np.ndarray, penalty: float = 1e-4, steps: int = 50) -> np.ndarray:
    """Weights of a logistic regression, the constant last, by Newton's method; classes count alike."""
    scale = np.r_[x.std(0) + 1e-9, 1.0]
    x = np.column_stack([x, np.ones(len(x))]) / scale
    share = np.where(y == 1, 0.5 / max(1, (y == 1).sum()), 0.5 / max(1, (y == 0).sum()))
    weights = np.zeros(x.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        gradient = x.T @ (share * (p - y)) + penalty * weights
        weights -= np.linalg.solve((x * (share * p * (1 - p))[:, None]).T @ x + penalty * np.eye(len(weights)), gradient)
    return weights / scale


def _sample(labels: DataFrame, max_texts: int) -> tuple[DataFrame, float]:
    """Up to ``max_texts`` doc_ids of each class, chosen by hash, one in four kept for the curve; and the odds of toxic."""
    known = labels.where("doc_id is not null and toxic in (0, 1)").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    known = stored(known, "labels")
    count = {r["toxic"]: r["count"] for r in known.groupBy("toxic").count().collect()}
    chosen = [known.where(F.col("toxic") == c).orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_texts) for c in (0, 1)]
    for_curve = (F.pmod(F.xxhash64("doc_id", F.lit("curve")), F.lit(4)) == 0).alias("for_curve")
    odds = count.get(1, 0) / max(1, count.get(0, 0))
    return stored(chosen[0].union(chosen[1]).select("doc_id", "toxic", for_curve), "sample"), odds


def fit_toxicity(docs: DataFrame, labels: DataFrame, max_texts: int = MAX_TEXTS) -> ToxicityModel:
    """Learn from ``docs(doc_id, text)`` and ``labels(doc_id, toxic)``, toxic being 0 or 1.

    Other labels are ignored; a document labelled both ways counts as toxic.  At most ``max_texts`` texts
    of each class are used.  Without labels of both classes every text scores 0.5.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                words = words_of(part["text"], fold_case=True, between=MARKS)
                toxic = np.repeat(np.asarray(part["toxic"], dtype=np.int64), words.counts)
                follows = np.arange(len(toxic)) > np.repeat(words.first[:-1], words.counts)
                before = np.where(follows, np.r_[np.uint64(0), words.hashes[:-1]], np.uint64(0))
                earlier = np.where(follows, np.r_[np.uint64(0), before[:-1]], np.uint64(0))
                columns = [pa.array(c.view(np.int64)) for c in (earlier, before, words.hashes)]
                yield pa.record_batch([*columns, pa.array(toxic)], ["earlier", "before", "word", "toxic"])

    sample, odds = _sample(labels, max_texts)
    texts = stored(docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id"), "labelled-texts")
    by_class = [F.count(F.when(F.col("toxic") == c, 1)).alias(f"n{c}") for c in (0, 1)]
    triples = texts.where("not for_curve").select("text", "toxic").mapInArrow(count, "earlier long, before long, word long, toxic long")
    pairs = stored(triples.distinct().groupBy("before", "word").agg(*by_class), "pairs")
    sums = [F.sum(c).alias(c) for c in ("n0", "n1")]
    words = pairs.groupBy("word").agg(*(F.count(F.when(F.col(c) > 0, 1)).alias(c) for c in ("n0", "n1")), F.count("*").alias("befores")).toArrow().to_pandas().sort_values("word", key=lambda w: w.to_numpy().view(np.uint64))
    firsts = pairs.where("before != 0").groupBy(F.col("before").alias("word")).agg(*sums)
    # Other pairs have nothing left after the discount that they would add to their words.
    often = pairs.where(f"before != 0 and greatest(n0, n1) > {DISCOUNT}").toArrow().to_pandas()
    model = _ratios(words, firsts.toArrow().to_pandas(), often, DISCOUNT)
    held = texts.where("for_curve").select("text", "toxic").mapInArrow(_features(docs.sparkSession.sparkContext.broadcast(model)), "toxic long, x array<double>").toArrow().to_pandas()
    if held["toxic"].nunique() == 2:
        model.curve = logistic_curve(np.stack(held["x"]), held["toxic"].to_numpy())
        model.curve[-1] += np.log(odds)  # the curve counts both classes alike, the texts don't
    return model


def _features(model):
    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                x = _evidence(part["text"], model.value)
                yield pa.record_batch([part["toxic"].cast(pa.int64()), pa.array(list(x), pa.list_(pa.float64()))], ["toxic", "x"])

    return features


def _ratios(words: pd.DataFrame, firsts: pd.DataFrame, often: pd.DataFrame, discount: float) -> ToxicityModel:
    """Kneser-Ney probabilities of both classes, as log ratios of toxic to ordinary."""
    keys = words["word"].to_numpy(dtype=np.int64).view(np.uint64)
    befores = words["befores"].to_numpy(dtype=float)
    shared = (befores + 0.5) / (befores.sum() + 0.5 * (len(befores) + 1)) if len(befores) else befores
    single, log_left = {}, {}
    for c in "01":
        n = words[f"n{c}"].to_numpy(dtype=float)
        own = np.maximum(n - discount, 0) / max(1.0, n.sum())
        single[c] = own + (1 - own.sum()) * shared + 1e-12
        log_left[c] = np.log(max(1e-12, 1 - own.sum()))
    first_keys = firsts["word"].to_numpy(dtype=np.int64).view(np.uint64)
    order = np.argsort(first_keys)
    seen = {c: _look_up(first_keys[order], firsts[f"n{c}"].to_numpy(dtype=float)[order], keys, 0.0) for c in "01"}
    first, second = (often[c].to_numpy(dtype=np.int64).view(np.uint64) for c in ("before", "word"))
    at_first, at_second = np.searchsorted(keys, first), np.searchsorted(keys, second)
    explained = {c: np.bincount(at_first, weights=np.maximum(often[f"n{c}"].to_numpy(dtype=float) - discount, 0), minlength=len(keys)) for c in "01"}
    left, log_pair = {}, {}
    for c in "01":
        # What the class leaves to single words after this first word; all of it if it never saw the word.
        left[c] = np.where(seen[c] > 0, 1 - explained[c] / np.maximum(1.0, seen[c]), 1.0)
        own = np.maximum(often[f"n{c}"].to_numpy(dtype=float) - discount, 0) / np.maximum(1.0, seen[c][at_first])
        log_pair[c] = np.log(own + left[c][at_first] * single[c][at_second])
    pair_keys = _pair_keys(first, second)
    order = np.argsort(pair_keys)
    return ToxicityModel(
        pairs=pair_keys[order], pair_ratio=(log_pair["1"] - log_pair["0"])[order], words=keys, word_ratio=np.log(single["1"]) - np.log(single["0"]),
        fallback=np.log(left["1"]) - np.log(left["0"]), unknown=float(log_left["1"] - log_left["0"]), curve=np.zeros(FEATURES + 1))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``toxicity``, from 0 to 1, to each row of ``docs``; higher means more likely toxic.

    Only ``text`` is read.  A null or empty text has no evidence either way and gets the curve's constant.
    A column of that name is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def toxicity(texts: pa.Array) -> pa.Array:
        x = np.concatenate([_evidence(part["text"], shared.value) for part in slices(pa.record_batch([texts], ["text"]))] or [np.empty((0, FEATURES))])
        return pa.array(1 / (1 + np.exp(-np.clip(x @ shared.value.curve[:-1] + shared.value.curve[-1], -30, 30))))

    return docs.withColumn("toxicity", toxicity("text"))
