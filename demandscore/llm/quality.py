"""Rank texts by quality, learned from pairs of which one is the better.

Follows Bradley and Terry: each text has a score, and the chance that one is preferred to another is a
logistic function of the difference of their scores.  Scores are linear in a text's features, so the
weights follow from logistic loss on differences of features, over pairs of a good and a bad text.  A text
passes if its score is above the quantile at which the labelled texts' share of bad ones lies.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandscore.llm.hashing import MARKS, slices, words_of
from demandscore.llm.shared import small_side, stored

#: Labelled texts that a ranking is fitted on, at most.
MAX_TEXTS = 30_000
PAIRS_PER_TEXT = 8
#: The threshold is looked for among the scores within about this share of all scores.
NEAR = 1e-4
#: The score at which a text passes.
PASS = 0.3


@dataclass
class QualityRanking:
    """Centre, scale and weight of each feature, and the score at the threshold quantile."""

    centre: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    threshold: float


def features(texts: pa.Array) -> np.ndarray:
    """One row per text: shares of character kinds and of repetition, word length and size."""
    words = words_of(texts, fold_case=True)
    n_texts, counts, owner = len(texts), words.counts, words.owner()
    size = np.diff(words.edges)
    text_of = np.repeat(np.arange(n_texts), size)
    chars = np.bincount(text_of * 256 + words.data, minlength=n_texts * 256).reshape(n_texts, 256)
    per_char, per_word = np.maximum(1, size)[:, None], np.maximum(1, counts)
    groups = [chars[:, [ord(c)]] for c in map(chr, MARKS) if c.isprintable() or c == "\n"]
    groups += [chars[:, 48:58].sum(1, keepdims=True), chars[:, 65:91].sum(1, keepdims=True), chars[:, 128:].sum(1, keepdims=True)]
    shares = np.log1p(1000 * np.concatenate(groups, axis=1) / per_char)

    def repeated(n: int) -> np.ndarray:
        """Share of a text's runs of n words that stood in it before."""
        hashes, inside = words.windows(n)
        own, hashes = owner[inside], hashes[inside]
        order = np.lexsort((hashes, own))
        again = (own[order][1:] == own[order][:-1]) & (hashes[order][1:] == hashes[order][:-1])
        return np.bincount(own[order][1:][again], minlength=n_texts) / per_word

    rest = [repeated(1), repeated(5), np.log1p(size / per_word), np.log1p(counts), np.log1p(counts) ** 2]
    return np.column_stack([shares, *rest])


def _raw_scores(texts: pa.Array, ranking: QualityRanking) -> np.ndarray:
    return np.clip((features(texts) - ranking.centre) / ranking.scale, -8, 8) @ ranking.weights


def _quantile(scores: DataFrame, share: float) -> float:
    """The exact quantile of a stored table ``scores(score)``, of which only scores near it are collected."""
    n = scores.count()
    around = 2 * NEAR + 4 / n
    low, high = scores.approxQuantile("score", [max(0.0, share - around), min(1.0, share + around)], NEAR)
    below = scores.where(F.col("score") < low).count()
    found = scores.where(F.col("score").between(low, high)).groupBy("score").count().toPandas().sort_values("score")
    at = share * (n - 1)
    places = np.searchsorted(below + found["count"].cumsum().to_numpy(), [np.floor(at), np.ceil(at)], "right")
    left, right = found["score"].to_numpy()[places]
    return float(left + (right - left) * (at % 1))


def fit_quality(docs: DataFrame, labels: DataFrame, max_texts: int = MAX_TEXTS, seed: int = 0) -> QualityRanking:
    """Learn from ``docs(doc_id, text)`` and ``labels(doc_id, quality)``, quality being 0 or 1.

    Other labels are ignored; a document labelled both ways counts as bad.  The weights are learned from at
    most ``max_texts`` texts, chosen by hash; the threshold comes from all labelled texts.  Without labels of both classes every text scores at the threshold and passes.
    """

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                yield pa.record_batch([part["quality"].cast(pa.int64()), pa.array(list(features(part["text"])), pa.list_(pa.float64()))], ["quality", "x"])

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                yield pa.record_batch([part["quality"].cast(pa.int64()), pa.array(_raw_scores(part["text"], shared.value))], ["quality", "score"])

    known = stored(labels.where("doc_id is not null and quality in (0, 1)").groupBy("doc_id").agg(F.min("quality").alias("quality")), "labels")
    chosen = stored(known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_texts), "sample")
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "quality")
    found = stored(texts.mapInArrow(measure, "quality long, x array<double>"), "features").toPandas().sort_values(["quality", "x"], key=lambda c: c.map(tuple) if c.name == "x" else c)
    x = np.stack(found["x"]) if len(found) else np.zeros((0, features(pa.array([""])).shape[1]))
    good, bad = (np.flatnonzero(found["quality"] == c) for c in (1, 0))
    if not len(good) or not len(bad):
        return QualityRanking(np.zeros(x.shape[1]), np.ones(x.shape[1]), np.zeros(x.shape[1]), 0.0)
    centre, scale = x.mean(0), x.std(0) + 1e-6
    z = np.clip((x - centre) / scale, -8, 8)
    draw = np.random.default_rng(seed)
    pairs = PAIRS_PER_TEXT * len(x)
    difference = z[draw.choice(good, pairs)] - z[draw.choice(bad, pairs)]
    weights = np.zeros(z.shape[1])
    for _ in range(30):
        lost = 1 / (1 + np.exp(np.clip(difference @ weights, -30, 30)))
        slope = difference.T @ lost / pairs - 1e-3 * weights
        curve = (difference * (lost * (1 - lost))[:, None]).T @ difference / pairs + 1e-3 * np.eye(len(weights))
        weights += np.linalg.solve(curve, slope)
    ranking = QualityRanking(centre, scale, weights, 0.0)
    shared = docs.sparkSession.sparkContext.broadcast(ranking)
    labelled = docs.select("doc_id", "text").join(small_side(known), "doc_id").select("text", "quality")
    scores = stored(labelled.mapInArrow(rank, "quality long, score double"), "labelled-scores")
    return replace(ranking, threshold=_quantile(scores, scores.agg(F.avg(1 - F.col("quality"))).first()[0]))


def score_quality(docs: DataFrame, ranking: QualityRanking) -> DataFrame:
    """Add ``quality_score``, from 0 to 1, to each row of ``docs``; a text passes from ``PASS`` on.

    Only ``text`` is read; a null text is scored as an empty one.  A column of that name is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranking)

    @F.pandas_udf("double")
    def quality(texts: pd.Series) -> pd.Series:
        r, batch = shared.value, pa.record_batch([pa.array(texts, pa.string(), from_pandas=True)], ["text"])
        raw = [_raw_scores(part["text"], r) for part in slices(batch)]
        above = np.concatenate([np.empty(0), *raw]) - r.threshold
        return pd.Series(1 / (1 + np.exp(-np.clip(above, -30, 30)) * (1 - PASS) / PASS))

    return docs.withColumn("quality_score", quality("text"))
