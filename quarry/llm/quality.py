"""Text quality learned from preference pairs (Bradley-Terry).

Each document gets a score ``w . x`` over features of its whole text. The chance that a good document
beats a poor one is ``sigmoid(w . (x_good - x_poor))``; ``w`` maximises it over pairs of labelled
documents. The cut between the two classes is a quantile of the scores: the share of poor documents
among the labels.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.tokens import slices, word_hashes, words
from quarry.sources.tables import read_table

SAMPLE = 20_000
PAIRS = 100_000
CUT_SCORE = 0.3

_CLASSES = ["abcdefghijklmnopqrstuvwxyz" + "".join(map(chr, range(0x80, 0x100))), "ABCDEFGHIJKLMNOPQRSTUVWXYZ",
            "0123456789", " ", "\n", ".", ",", "!?", "|<>[]{}()=/\\_", "#$%&*+@^~;:"]
_CLASS = np.full(256, len(_CLASSES), np.uint8)
for _i, _chars in enumerate(_CLASSES):
    _CLASS[[ord(c) for c in _chars]] = _i


def text_features(column: pa.Array) -> np.ndarray:
    """Shares of character classes, and of repeated, short, long and marked words, in each text."""
    out = []
    for part in slices(column):
        n = len(part.offsets) - 1
        size = np.diff(part.offsets)
        row = np.repeat(np.arange(n), size)
        kinds = len(_CLASSES) + 1
        classes = np.bincount(row * kinds + _CLASS[part.data], minlength=n * kinds).reshape(n, kinds)
        found = words(part)
        count = np.diff(found.bounds)
        owner = np.repeat(np.arange(n), count)
        hashes = word_hashes(part, found)
        length = found.ends - found.starts

        def share(flags: np.ndarray, of: np.ndarray = count) -> np.ndarray:
            return np.bincount(owner, flags, n) / np.maximum(of, 1)

        distinct = np.unique((owner.astype(np.uint64) << np.uint64(40)) | (hashes >> np.uint64(24)))
        distinct = np.bincount((distinct >> np.uint64(40)).astype(np.int64), minlength=n)
        again = np.zeros(len(hashes), bool)
        again[1:] = (hashes[1:] == hashes[:-1]) & (owner[1:] == owner[:-1])
        last = _CLASS[part.data[found.ends - 1]] if len(length) else length
        out.append(np.column_stack([
            classes / np.maximum(size, 1)[:, None], np.log1p(count), distinct / np.maximum(count, 1),
            np.log1p(distinct), share(again), share(length) / 10, share(length <= 3), share(length >= 15),
            share(length == 1), share(last >= 7), share(_CLASS[part.data[found.starts]] == 1 if len(length) else length),
            size == 0]))
    return np.concatenate(out) if out else np.zeros((0, len(_CLASSES) + 12))


class QualityModel(NamedTuple):
    """Weights of the scaled features, and the score at which the classes part."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    cut: float

    def raw(self, features: np.ndarray) -> np.ndarray:
        x = np.clip((features - self.mean) / self.scale, -8, 8)
        return np.column_stack([x, x * x]) @ self.weights

    def score(self, features: np.ndarray) -> np.ndarray:
        """0 to 1; ``CUT_SCORE`` at the cut."""
        x = self.raw(features) - self.cut + np.log(CUT_SCORE / (1 - CUT_SCORE))
        return 1 / (1 + np.exp(-np.clip(x, -700, 700)))


def fit_pairs(features: np.ndarray, good: np.ndarray, pairs: int = PAIRS, seed: int = 1) -> QualityModel:
    """Fit by Newton steps on the logistic loss of feature differences.

    Without both classes there are no pairs: every document gets the same score, 0.5 if there are no labels.
    """
    if good.all() or not good.any():
        width = features.shape[1]
        cut = 0.0 if not len(good) else -20.0 if good.all() else 20.0
        cut += np.log(CUT_SCORE / (1 - CUT_SCORE)) if not len(good) else 0
        return QualityModel(np.zeros(width), np.ones(width), np.zeros(2 * width), cut)
    mean, scale = features.mean(0), features.std(0) + 1e-6
    model = QualityModel(mean, scale, np.zeros(2 * features.shape[1]), 0.0)
    x = np.clip((features - mean) / scale, -8, 8)
    x = np.column_stack([x, x * x])
    rng = np.random.default_rng(seed)
    diff = x[rng.choice(np.flatnonzero(good), pairs)] - x[rng.choice(np.flatnonzero(~good), pairs)]
    w = model.weights
    for _ in range(25):
        p = 1 / (1 + np.exp(np.clip(diff @ w, -50, 50)))
        gradient = diff.T @ p / pairs - 1e-3 * w
        curve = (diff * (p * (1 - p))[:, None]).T @ diff / pairs + 1e-3 * np.eye(len(w))
        step = np.linalg.solve(curve, gradient)
        w = w + step * min(1, 5 / np.abs(step).max())
        if np.abs(step).max() < 1e-6:
            break
    model = model._replace(weights=w)
    ranked = np.sort(model.raw(features))
    poor = int((~good).sum())
    return model._replace(cut=float(ranked[poor - 1] + ranked[poor]) / 2)


def learn_quality(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE) -> QualityModel:
    """Fit on ``labels`` (``doc_id, good`` boolean) of ``docs``; ``sample_rows`` bounds the labels used."""
    drawn = (labels.select(F.col("doc_id").alias("labelled"), "good").filter("good IS NOT NULL")
             .orderBy(F.xxhash64("labelled"), "labelled", "good").limit(sample_rows))
    texts = docs.select("doc_id", "text").join(F.broadcast(drawn), F.col("doc_id") == F.col("labelled")).select("text", "good")

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch([pa.array(list(text_features(batch["text"])), pa.list_(pa.float64())), batch["good"]],
                                  names=["features", "good"])

    rows = texts.mapInArrow(features, "features array<double>, good boolean").toArrow()
    x = np.array(rows["features"].to_pylist(), float).reshape(-1, len(_CLASSES) + 12)
    return fit_pairs(x, rows["good"].to_numpy().astype(bool))


def score_quality(docs: DataFrame, model: QualityModel, keep: list[str]) -> DataFrame:
    """The columns ``keep`` of every document and its ``score``; a null text counts as empty."""
    columns = docs.select(*keep, F.col("text").alias("scored_text"))

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(model.score(text_features(batch["scored_text"])), pa.float64())],
                names=[*keep, "score"])

    schema = docs.select(*keep).schema
    return columns.mapInArrow(scored, schema.add("score", "double"))


def training_labels(spark: SparkSession, folder: str) -> DataFrame:
    """``labels.quality`` without the held-out fifth of documents."""
    labels = read_table(spark, folder, "labels")
    return labels.filter(F.crc32(F.col("doc_id").cast("string")) % 5 != 0).select("doc_id", (F.col("quality") == 1).alias("good"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Score every text of ``documents`` by a model of ``labels.quality``; a fifth of all documents is held out."""
    docs = read_table(spark, folder, "documents")
    model = learn_quality(docs, training_labels(spark, folder))
    return (score_quality(docs, model, ["doc_id"])
            .select("doc_id", (F.crc32(F.col("doc_id").cast("string")) % 5 == 0).alias("held_out"), "score",
                    (F.col("score") >= CUT_SCORE).cast("int").alias("predicted")))
