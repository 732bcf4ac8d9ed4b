"""Toxicity scores by logistic regression over hashed word n-grams and skip-grams.

The model is trained by FTRL-proximal: every weight has its own learning rate, and an L1 penalty
keeps all but the telling features at zero.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labflow.llm.sampling import bounded_sample
from labflow.llm.wordhash import WORD_BYTES, Slice, mix, slices

BITS = 20
ALPHA, BETA, L1, L2 = 2.0, 1.0, 8.0, 0.1


def features(part: Slice) -> tuple[np.ndarray, np.ndarray]:
    """Document and feature number of every word, word pair and pair with one word between."""
    words, doc = part.hashes(), part.documents()
    numbers, docs = [words], [doc]
    for gap in (1, 2):
        near = np.flatnonzero(doc[gap:] == doc[:-gap])
        numbers.append(mix(words[near] * np.uint64(2 * gap + 1) + words[near + gap]))
        docs.append(doc[near])
    return np.concatenate(docs), (np.concatenate(numbers) >> np.uint64(64 - BITS)).astype(np.int64)


def _squash(x):
    return 1 / (1 + np.exp(-np.clip(x, -35, 35)))


class Ftrl:
    """Online logistic regression over sets of features."""

    def __init__(self):
        self.z = np.zeros(1 << BITS)
        self.n = np.zeros(1 << BITS)
        self.bias, self.bias_n = 0.0, 0.0

    def weights(self, at: np.ndarray | slice = slice(None)) -> np.ndarray:
        z = self.z[at]
        pull = np.sign(z) * np.maximum(np.abs(z) - L1, 0)
        return -pull / ((BETA + np.sqrt(self.n[at])) / ALPHA + L2)

    def learn(self, at: np.ndarray, label: int) -> None:
        weights = self.weights(at)
        gradient = _squash(weights.sum() + self.bias) - label
        n = self.n[at]
        self.z[at] += gradient - (np.sqrt(n + gradient**2) - np.sqrt(n)) / ALPHA * weights
        self.n[at] = n + gradient**2
        self.bias_n += gradient**2
        self.bias -= ALPHA * gradient / (BETA + np.sqrt(self.bias_n))


def train(docs: DataFrame, labels: DataFrame, sample: int = 16_000, passes: int = 4) -> tuple[np.ndarray, np.ndarray, float]:
    """Feature numbers, their weights and the bias, from at most ``sample`` labelled documents.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1); rows with a null in either are ignored.
    """
    chosen = bounded_sample(labels.where("doc_id IS NOT NULL AND toxic IS NOT NULL").select("doc_id", "toxic"), "doc_id", sample)
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "toxic")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, seen = Ftrl(), []
        for batch in batches:
            toxic = batch.column("toxic").to_pylist()
            for part in slices(batch.column("text"), lower=True, solid_bytes=WORD_BYTES):
                doc, numbers = features(part)
                order = np.argsort(doc, kind="stable")
                cuts = np.searchsorted(doc[order], np.arange(1, len(part.first) - 1))
                for at, label in zip(np.split(numbers[order], cuts), toxic[part.rows]):
                    at = np.unique(at).astype(np.int32)
                    model.learn(at, label)
                    seen.append((at, label))
        for _ in range(passes - 1):
            for at, label in seen:
                model.learn(at, label)
        weights = model.weights()
        at = np.flatnonzero(weights)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.append(at, -1)), pa.array(np.append(weights[at], model.bias))], names=["feature", "weight"])

    found = rows.repartition(1).mapInArrow(run, "feature long, weight double").toPandas()
    real = found["feature"] >= 0
    return found["feature"][real].to_numpy(), found["weight"][real].to_numpy(), float(found["weight"][~real].sum())


def score(docs: DataFrame, model: tuple[np.ndarray, np.ndarray, float]) -> DataFrame:
    """``doc_id`` and the ``score`` (0 to 1) of every whole text; a null text scores like an empty one."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, values, bias = shared.value
        weights = np.zeros(1 << BITS)
        weights[at] = values
        for batch in batches:
            total = np.full(len(batch), bias)
            for part in slices(batch.column("text"), lower=True, solid_bytes=WORD_BYTES):
                doc, numbers = features(part)
                telling = np.flatnonzero(weights[numbers])
                pairs = np.unique((doc[telling] << BITS) + numbers[telling])
                total[part.rows] += np.bincount(
                    pairs >> BITS, weights[pairs & ((1 << BITS) - 1)], minlength=len(part.first) - 1)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(_squash(total))], names=["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, "doc_id long, score double")
