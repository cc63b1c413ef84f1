"""Fitting small text models on a bounded sample of labelled documents.

A model is fitted by one task on at most ``max_rows`` labelled texts of
``MAX_BYTES`` in all, drawn by a hash of their ids; only its weights, whose size
is fixed, leave that task. Scoring then runs over every document in parallel.
"""

from __future__ import annotations

import io
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .textscan import byte_lengths

Weights = dict[str, np.ndarray]

#: Bytes of text that a model is fitted on, at most. A text that would go beyond them is passed over whole.
MAX_BYTES = 32 << 20


def fit(docs: DataFrame, labels: DataFrame, label: str, train: Callable[[pa.Array, np.ndarray], Weights], neutral: Weights, max_rows: int) -> Weights:
    """Weights that ``train`` finds for the texts and 0/1 labels of at most ``max_rows`` labelled documents.

    ``labels`` has ``doc_id`` and ``label``; rows where either is null are left
    out. Without any labelled document the result is ``neutral``. The same tables
    give the same weights on any cluster.
    """
    known = labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull()).select("doc_id", F.col(label).cast("int").alias("y"), F.xxhash64("doc_id").alias("draw"))
    # At most max_rows pairs of numbers, so the broadcast is bounded.
    sample = known.orderBy("draw", "doc_id", "y").limit(max_rows)
    texts = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chosen, room = [], MAX_BYTES
        for batch in batches:
            fits = np.zeros(batch.num_rows, bool)
            for i, size in enumerate(byte_lengths(batch.column("text")).tolist()):
                if size <= room and room:
                    fits[i], room = True, room - max(size, 1)
            chosen.append(batch.filter(pa.array(fits)))
        if not sum(x.num_rows for x in chosen):
            return
        table = pa.Table.from_batches(chosen).sort_by([("doc_id", "ascending"), ("y", "ascending")])
        out = io.BytesIO()
        np.savez(out, **train(pa.concat_arrays(table.column("text").chunks), table.column("y").to_numpy()))
        yield pa.RecordBatch.from_arrays([pa.array([out.getvalue()], pa.binary())], names=["weights"])

    drawn = texts.repartition(1).sortWithinPartitions("draw", "doc_id", "y", F.xxhash64("text"))
    found = drawn.mapInArrow(run, "weights binary").first()
    return neutral if found is None else dict(np.load(io.BytesIO(bytes(found.weights))))


def sigmoid(z: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(z, -30, 30)))


class Adam:
    """Adam steps on a set of arrays, in place."""

    def __init__(self, weights: Weights, rate: float) -> None:
        self.weights, self.rate, self.t = weights, rate, 0
        self.mean = {k: np.zeros_like(v) for k, v in weights.items()}
        self.square = {k: np.zeros_like(v) for k, v in weights.items()}

    def step(self, gradient: Weights) -> None:
        self.t += 1
        for k, g in gradient.items():
            self.mean[k] += 0.1 * (g - self.mean[k])
            self.square[k] += 0.001 * (g * g - self.square[k])
            mean, square = self.mean[k] / (1 - 0.9**self.t), self.square[k] / (1 - 0.999**self.t)
            self.weights[k] -= self.rate * mean / (np.sqrt(square) + 1e-8)


def calibrate(z: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Slope and shift that turn margins into probabilities (Platt scaling), by Newton's method.

    Targets are drawn a little towards each other, so that separable margins give finite values.
    """
    up, down = (y == 1).sum(), (y == 0).sum()
    goal = np.where(y == 1, (up + 1) / (up + 2), 1 / (down + 2))
    scale = max(float(np.abs(z).max(initial=0)), 1e-9)
    x, ab = np.stack([z / scale, np.ones_like(z)], 1), np.array([0.0, np.log((up + 1) / (down + 1))])
    for _ in range(50):
        p = sigmoid(x @ ab)
        slope = x.T @ (p - goal) + 1e-4 * ab
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 1e-4 * np.eye(2), slope)
        ab -= step * min(1.0, 5 / max(np.abs(step).max(), 1e-9))
    return np.array([ab[0] / scale, ab[1]])
