"""Text quality by a generalised additive model with pairwise interactions.

A text is described by shares of character and word kinds. Each feature has a
table of scores by bin, learned by boosting shallow trees on one feature after
another, round after round; pairs of features that explain what is left get
tables of their own. A score is the sum of one entry from each table, so every
decision can be read off the model, and scoring is a few look-ups per text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirelens.llm.staging import stored
from hirelens.llm.text_arrays import find_words, hash_words, text_buffers, text_slices

GOOD_SCORE = 0.7
SAMPLE_ROWS = 20_000
"""Labelled documents to learn from, about."""
BINS = 32
PAIR_BINS = 8
PAIRS = 6

_KINDS = {
    "upper": range(65, 91), "digit": range(48, 58), "stop": b".,;:?", "exclaim": b"!",
    "symbol": b"#$%&*+/<=>@[\\]^_`{|}~", "quote": b"\"'()-", "line": b"\n\r", "beyond_ascii": range(128, 256),
}
FEATURES = [*_KINDS, "log_words", "word_bytes", "short_words", "repeated_words", "distinct_words", "wordless"]


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The features of each text."""
    kinds = {name: np.isin(np.arange(256), list(values)) for name, values in _KINDS.items()}
    letter = np.isin(np.arange(256), [*range(65, 91), *range(97, 123), *range(128, 256)])
    for batch in batches:
        text = batch.column("text")
        data, offsets = text_buffers(text)
        for low, high in text_slices(text):
            bounds = offsets[low : high + 1] - offsets[low]
            words = find_words(data, offsets[low : high + 1])
            first = words.first

            def share(flags: np.ndarray, edges: np.ndarray) -> np.ndarray:
                sums = np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])
                return (sums[edges[1:]] - sums[edges[:-1]]) / np.maximum(np.diff(edges), 1)

            columns = {name: share(flags[words.data], bounds) for name, flags in kinds.items()}
            lengths, hashes = words.ends - words.starts, hash_words(words)
            letters = np.concatenate([[0], np.cumsum(letter[words.data])])
            same = np.zeros(len(hashes), bool)
            same[1:] = hashes[1:] == hashes[:-1]
            distinct = [len(np.unique(hashes[a:b])) / max(b - a, 1) for a, b in zip(first[:-1].tolist(), first[1:].tolist(), strict=True)]
            columns |= {
                "log_words": np.log1p(np.diff(first)), "word_bytes": share(lengths, first), "short_words": share(lengths <= 3, first),
                "repeated_words": share(same, first), "distinct_words": np.array(distinct), "wordless": share(letters[words.ends] == letters[words.starts], first),
            }
            yield pa.record_batch({"doc_id": batch.column("doc_id").slice(low, high - low)} | {name: pa.array(columns[name], pa.float64()) for name in FEATURES})


@dataclass
class QualityModel:
    """Score tables by bin: ``cuts`` and ``scores`` of each feature, and those of pairs of features."""

    base: float
    cuts: list[np.ndarray]
    scores: list[np.ndarray]
    pairs: list[tuple[int, int, np.ndarray, np.ndarray, np.ndarray]]

    def score(self, values: np.ndarray) -> np.ndarray:
        total = np.full(len(values), self.base)
        for k, (cuts, scores) in enumerate(zip(self.cuts, self.scores, strict=True)):
            total += scores[np.searchsorted(cuts, values[:, k], "right")]
        for a, b, cuts_a, cuts_b, scores in self.pairs:
            total += scores[np.searchsorted(cuts_a, values[:, a], "right"), np.searchsorted(cuts_b, values[:, b], "right")]
        return 1 / (1 + np.exp(-total))


def _step(slope: np.ndarray, weight: np.ndarray) -> np.ndarray:
    return slope / (weight + 1.0)


def _tree(slope: np.ndarray, weight: np.ndarray, leaves: int = 3) -> np.ndarray:
    """Steps of a tree with few leaves over ordered bins."""
    edges = [0, len(slope)]
    s, w = np.r_[0, np.cumsum(slope)], np.r_[0, np.cumsum(weight)]
    def gain(a, b):
        return (s[b] - s[a]) ** 2 / (w[b] - w[a] + 1.0)

    for _ in range(leaves - 1):
        best = max(((gain(a, k) + gain(k, b) - gain(a, b), k) for a, b in zip(edges[:-1], edges[1:], strict=True) for k in range(a + 1, b)), default=(0, 0))
        if best[0] <= 1e-9:
            break
        edges = sorted([*edges, best[1]])
    parts = [(a, b) for a, b in zip(edges[:-1], edges[1:], strict=True)]
    return np.concatenate([np.full(b - a, _step(s[b] - s[a], w[b] - w[a])) for a, b in parts])


def _quadrants(slope: np.ndarray, weight: np.ndarray) -> tuple[float, np.ndarray]:
    """The best cut of a pair's grid into four, by what it gains, and the steps of its parts."""
    best, steps = 0.0, np.zeros_like(slope)
    for i in range(1, slope.shape[0]):
        for j in range(1, slope.shape[1]):
            parts = [(slice(a), slice(b)) for a, b in ((i, j),)] + [(slice(i), slice(j, None)), (slice(i, None), slice(j)), (slice(i, None), slice(j, None))]
            sums = [(slope[part].sum(), weight[part].sum()) for part in parts]
            gain = sum(s**2 / (w + 1.0) for s, w in sums)
            if gain > best:
                best, steps = gain, np.zeros_like(slope)
                for part, (s, w) in zip(parts, sums, strict=True):
                    steps[part] = _step(s, w)
    return best, steps


def learn_quality(values: np.ndarray, labels: np.ndarray, rounds: int = 150, rate: float = 0.1) -> QualityModel:
    """Fit the tables to rows of features and labels 0 and 1."""
    mean = (labels.sum() + 1) / (len(labels) + 2)
    base = float(np.log(mean / (1 - mean)))
    def cut(column, bins):
        return np.unique(np.quantile(column, np.arange(1, bins) / bins)) if len(column) else np.zeros(0)

    cuts = [cut(column, BINS) for column in values.T]
    places = [np.searchsorted(c, column, "right") for c, column in zip(cuts, values.T, strict=True)]
    scores = [np.zeros(len(c) + 1) for c in cuts]
    total = np.full(len(labels), base)

    def slopes() -> tuple[np.ndarray, np.ndarray]:
        chance = 1 / (1 + np.exp(-total))
        return labels - chance, chance * (1 - chance)

    for _ in range(rounds):
        for k, place in enumerate(places):
            slope, weight = slopes()
            step = rate * _tree(np.bincount(place, slope, len(scores[k])), np.bincount(place, weight, len(scores[k])))
            scores[k] += step
            total += step[place]

    coarse = [cut(column, PAIR_BINS) for column in values.T]
    places = [np.searchsorted(c, column, "right") for c, column in zip(coarse, values.T, strict=True)]

    def grid(a: int, b: int) -> tuple[np.ndarray, tuple[np.ndarray, np.ndarray]]:
        shape = len(coarse[a]) + 1, len(coarse[b]) + 1
        place = places[a] * shape[1] + places[b]
        return place, tuple(np.bincount(place, x, shape[0] * shape[1]).reshape(shape) for x in slopes())

    ranked = sorted(combinations(range(values.shape[1]), 2), key=lambda pair: -_quadrants(*grid(*pair)[1])[0])
    pairs = [(a, b, coarse[a], coarse[b], np.zeros((len(coarse[a]) + 1, len(coarse[b]) + 1))) for a, b in ranked[:PAIRS]]
    for _ in range(rounds // 5):
        for a, b, _, _, table in pairs:
            place, sums = grid(a, b)
            step = rate * _quadrants(*sums)[1]
            table += step
            total += step.ravel()[place]
    return QualityModel(base, cuts, scores, pairs)


def score_quality(documents: DataFrame, labels: DataFrame, learn_from: Column | None = None, threshold: float = GOOD_SCORE) -> DataFrame:
    """The chance that each whole text is good: ``doc_id``, ``score`` and ``predicted``.

    ``documents`` needs ``doc_id`` and ``text``, ``labels`` has ``doc_id`` and ``quality`` (0 or 1);
    further columns are ignored. The model learns from a sample of the labelled documents that
    meet ``learn_from``, a condition on ``doc_id``, and a score uses the text alone. ``predicted``
    is 1 from ``threshold`` on.

    Null texts count as empty; empty and blank texts are scored like any other. Without labels
    every score is 0.5. Repeated rows are scored each. An empty table gives no rows.
    """
    documents = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    described = stored(documents.mapInArrow(_describe, "doc_id long, " + ", ".join(f"{name} double" for name in FEATURES)), "described")

    labels = labels.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("quality").cast("int").alias("quality")).where("quality in (0, 1)")
    labels = labels if learn_from is None else labels.where(learn_from)
    share = min(1.0, SAMPLE_ROWS / max(labels.count(), 1))
    sample = labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share * 1_000_000).join(described, "doc_id").orderBy("doc_id", *FEATURES, "quality").toPandas()
    model = learn_quality(sample[FEATURES].to_numpy(float), sample["quality"].to_numpy(float))

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            scores = model.score(batch[FEATURES].to_numpy(float))
            yield pd.DataFrame({"doc_id": batch["doc_id"], "score": scores, "predicted": (scores >= threshold).astype(np.int32)})

    return described.mapInPandas(score, "doc_id long, score double, predicted int")
