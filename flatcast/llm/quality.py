"""Score documents with a small text classifier: learned vectors of words and character sequences."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flatcast.llm.batches import extended
from flatcast.llm.words import WHITE_SPACE, offsets, split_words, stretches

BUCKET_BITS = 17
CHARACTERS = 4


def features(texts: pa.Array) -> list[tuple[np.ndarray, np.ndarray]]:
    """Hashed character sequences, then hashed words, each with where every text's begin.

    Every byte of a text starts a sequence of up to four; case and white space count.
    """
    ends, raw = offsets(texts)
    padded = np.concatenate([raw, np.zeros(CHARACTERS - 1, np.uint8)])
    characters = np.ndarray(len(raw), "<u4", padded, strides=(1,)).copy()
    for left in range(1, CHARACTERS):  # sequences stop where their text does
        at = ends[1:] - left
        characters[at[at >= ends[:-1]]] &= np.uint32((1 << 8 * left) - 1)
    words = split_words(texts, WHITE_SPACE)
    return [((characters * np.uint32(0x9E3779B1)) >> np.uint32(32 - BUCKET_BITS), ends),
            (words.hashes >> np.uint64(64 - BUCKET_BITS), words.first)]


class TextClassifier:
    """Averages the vectors of a text's features and applies a softmax over two classes."""

    def __init__(self, dimensions: int = 8, seed: int = 1):
        rng = np.random.default_rng(seed)
        self.vectors = rng.uniform(-1 / dimensions, 1 / dimensions, (1 << BUCKET_BITS, dimensions)).astype(np.float32)
        self.output = np.zeros((dimensions + 1, 2), np.float32)
        self.rng = rng

    def fit(self, texts: list[str], labels: list[int], epochs: int = 6, rate: float = 0.5) -> TextClassifier:
        """Stochastic gradient descent, one text at a time, with a falling rate."""
        bags = []
        for text in texts:
            both = np.concatenate([x.astype(np.int64) for x, _ in features(pa.array([text], pa.string()))])
            found, counts = np.unique(both, return_counts=True)
            bags.append((found.astype(np.int32), (counts / max(1, counts.sum())).astype(np.float32)))
        steps, step = epochs * len(texts), 0
        for _ in range(epochs):
            for i in self.rng.permutation(len(texts)):
                found, weights = bags[i]
                now = rate * (1 - step / steps)
                hidden = np.append(weights @ self.vectors[found], np.float32(1))
                odds = np.exp(hidden @ self.output - (hidden @ self.output).max())
                error = odds / odds.sum()
                error[labels[i]] -= 1
                back = self.output[:-1] @ error
                self.output -= now * np.outer(hidden, error)
                # Each feature's share of the step is scaled up, as its weight in the average is tiny.
                self.vectors[found] -= now * np.outer(weights * len(found), back)
                step += 1
        return self

    def weights(self) -> tuple[np.ndarray, float]:
        """What each feature adds to the log odds of class 1, and their constant part."""
        difference = self.output[:, 1] - self.output[:, 0]
        return self.vectors @ difference[:-1], float(difference[-1])


def train_quality_model(docs: DataFrame, labels: DataFrame, most: int = 4000) -> tuple[np.ndarray, float]:
    """Fit on at most `most` labelled documents, picked by a hash of their ids, in one task.

    docs: doc_id and text; labels: doc_id and quality (0 or 1; others are left out).  Returns the
    model's weights.  Without any labelled document, all scores are 0.5.
    """
    sample = labels.where("quality in (0, 1) and doc_id is not null").select("doc_id", "quality").orderBy(F.xxhash64("doc_id"), "quality").limit(most)
    # Rows that share an id count once, so that the task never gets more than `most` texts.
    rows = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").groupBy("doc_id").agg(F.min("text").alias("text"), F.min("quality").alias("quality"))

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = sorted((r["doc_id"], r["text"] or "", r["quality"]) for batch in batches for r in batch.to_pylist())
        if seen:
            weights, constant = TextClassifier().fit([r[1] for r in seen], [r[2] for r in seen]).weights()
            yield pa.RecordBatch.from_pydict({"weights": [weights.astype("<f4").tobytes()], "constant": [constant]})

    found = rows.repartition(1).mapInArrow(fit, "weights binary, constant double").first()
    return (np.frombuffer(found.weights, "<f4"), found.constant) if found else (np.zeros(1 << BUCKET_BITS, np.float32), 0.0)


def score_quality(docs: DataFrame, model: tuple[np.ndarray, float]) -> DataFrame:
    """Add score, the likelihood of class 1, from each whole text; a column of this name is replaced.

    Null and empty texts have no features and get the model's base rate.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, constant = shared.value
        for batch in batches:
            for i, j in stretches(batch.column("text")):
                part = batch.slice(i, j - i)
                total, count = np.zeros(len(part)), np.zeros(len(part))
                for found, first in features(part.column("text")):
                    running = np.concatenate([[0], np.cumsum(weights[found], dtype=np.float64)])
                    total += running[first[1:]] - running[first[:-1]]
                    count += np.diff(first)
                mean = total / np.maximum(1, count)
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(1 / (1 + np.exp(-mean - constant)))], [*part.schema.names, "score"])

    docs = docs.drop("score")
    return docs.mapInArrow(score, extended(docs, "score double"))
