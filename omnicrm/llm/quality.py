"""Document quality scores from random-indexing word vectors and a small network.

Every word has a fixed random index vector; a word's vector is the sum of the
index vectors of the words around it, over the whole corpus.  A document is the
mean of its words' vectors, and a network of two layers, trained on labelled
documents, turns that into a probability, calibrated by a temperature.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from omnicrm.llm.arrow import blocks, texts

#: Runs of letters and digits, or of signs; case is kept.
WORD = re.compile(rb"[A-Za-z0-9\x80-\xff]+|[^A-Za-z0-9\x80-\xff\s]+")
#: Words share this many hashed vectors of so many dimensions, whatever the corpus's size.
VECTORS, DIMENSIONS, REACH = 2**14, 32, 2
MAX_LABELLED = 20_000
BLOCK_BYTES = 1 << 20


def words_of(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Hashed words of all documents in a row, and each document's count."""
    found = [WORD.findall(text) for text in texts(batch, "text")]
    counts = np.array([len(words) for words in found])
    hashes = np.fromiter((crc32(word) for words in found for word in words), np.int64, counts.sum())
    return (hashes % VECTORS).astype(np.uint16), counts


def index_vectors() -> np.ndarray:
    """A sparse random vector of a few 1 and -1 for every hashed word."""
    return np.random.default_rng(7).choice(np.array([-1, 0, 1], np.int16), (VECTORS, DIMENSIONS), p=[0.1, 0.8, 0.1])


def word_vectors(docs: DataFrame, *, text: str = "text") -> np.ndarray:
    """The vector of every hashed word, from all documents, scaled to length 1."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = index_vectors()
        sums = np.zeros((VECTORS, DIMENSIONS), np.int64)
        for batch in blocks(batches, "text", BLOCK_BYTES):
            words, counts = words_of(batch)
            if not len(words):
                continue
            doc = np.repeat(np.arange(len(counts)), counts)
            own = index[words]
            around = np.zeros_like(own)
            for step in range(1, REACH + 1):
                same = (doc[step:] == doc[:-step])[:, None]
                around[step:] += own[:-step] * same
                around[:-step] += own[step:] * same
            order = np.argsort(words, kind="stable")
            present, starts = np.unique(words[order], return_index=True)
            sums[present] += np.add.reduceat(around[order], starts, axis=0, dtype=np.int64)
        used = np.flatnonzero(sums.any(axis=1))
        yield pa.RecordBatch.from_arrays([pa.array(used), *map(pa.array, sums[used].T)], names)

    names = ["word", *(f"d{k}" for k in range(DIMENSIONS))]
    parts = docs.select(F.col(text).alias("text")).mapInArrow(scan, ", ".join(f"{name} long" for name in names))
    total = parts.groupBy("word").agg(*(F.sum(name).alias(name) for name in names[1:])).toPandas()
    vectors = np.zeros((VECTORS, DIMENSIONS), np.float32)
    vectors[total["word"]] = total[names[1:]]
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1)


def pooled(words: np.ndarray, counts: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """The mean word vector of each document; zeros for a document without words."""
    out = np.zeros((len(counts), vectors.shape[1]), np.float32)
    if len(words):
        full = counts > 0
        starts = (np.cumsum(counts) - counts)[full]
        out[full] = np.add.reduceat(vectors[words], starts, axis=0) / counts[full, None]
    return out


@dataclass
class QualityModel:
    vectors: np.ndarray
    mean: np.ndarray
    spread: np.ndarray
    hidden: np.ndarray
    output: np.ndarray
    temperature: float = 1.0

    def logits(self, pool: np.ndarray) -> np.ndarray:
        inner = np.tanh(with_one((pool - self.mean) / self.spread) @ self.hidden)
        return with_one(inner) @ self.output / self.temperature

    def probabilities(self, pool: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.logits(pool), -500, 500)))


def with_one(rows: np.ndarray) -> np.ndarray:
    return np.hstack([rows, np.ones((len(rows), 1))])


def train_network(pool: np.ndarray, label: np.ndarray, vectors: np.ndarray, *, units: int = 24, steps: int = 600) -> QualityModel:
    """Fit the two layers by Adam on four fifths of the rows and the temperature on the rest."""
    rng = np.random.default_rng(11)
    model = QualityModel(
        vectors, pool.mean(axis=0), pool.std(axis=0) + 1e-6, rng.normal(0, 0.2, (pool.shape[1] + 1, units)), rng.normal(0, 0.2, units + 1)
    )
    held = np.arange(len(pool)) % 5 == 4
    rows, truth = with_one((pool - model.mean) / model.spread)[~held], label[~held]
    layers = [model.hidden, model.output]
    moments = [[np.zeros_like(x), np.zeros_like(x)] for x in layers]
    for step in range(1, steps + 1):
        inner = np.tanh(rows @ layers[0])
        chance = 1 / (1 + np.exp(-np.clip(with_one(inner) @ layers[1], -500, 500)))
        error = (chance - truth) / max(len(truth), 1)
        back = np.outer(error, layers[1][:-1]) * (1 - inner**2)
        slopes = [rows.T @ back + 1e-5 * layers[0], with_one(inner).T @ error + 1e-5 * layers[1]]
        for layer, slope, moment in zip(layers, slopes, moments):
            moment[0] += 0.1 * (slope - moment[0])
            moment[1] += 0.001 * (slope**2 - moment[1])
            layer -= 0.02 * (moment[0] / (1 - 0.9**step)) / (np.sqrt(moment[1] / (1 - 0.999**step)) + 1e-8)
    if held.any():
        logits, truth = model.logits(pool[held]), label[held]
        loss = lambda t: np.logaddexp(0, np.where(truth == 1, -logits, logits) / t).mean()
        model.temperature = float(min(np.geomspace(0.25, 8, 61), key=loss))
    return model


def fit_quality_model(
    docs: DataFrame, labels: DataFrame, *, label: str = "quality", max_labelled: int = MAX_LABELLED, id: str = "doc_id", text: str = "text"
) -> QualityModel:
    """Learn to tell documents with ``label`` 1 from those with 0.

    Word vectors come from all of ``docs``; the network from at most
    ``max_labelled`` labelled documents, chosen by a hash of their id.  Without
    any labelled document every score is one half.
    """
    vectors = word_vectors(docs, text=text)
    known = labels.select(F.col(id).alias("id"), F.col(label).cast("int").alias("label")).where("label in (0, 1)")
    sample = known.orderBy(F.xxhash64("id"), "id").limit(max_labelled)
    rows = docs.select(F.col(id).alias("id"), F.col(text).alias("text")).join(F.broadcast(sample), "id").select("id", "label", "text")

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches, "text", BLOCK_BYTES):
            pool = pooled(*words_of(batch), vectors)
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("label"), pa.array(list(pool))], ["id", "label", "pool"])

    kind = rows.schema["id"].dataType.simpleString()
    found = rows.mapInArrow(scan, f"id {kind}, label int, pool array<float>").toPandas().sort_values("id")
    if found.empty:
        return QualityModel(vectors, np.zeros(DIMENSIONS), np.ones(DIMENSIONS), np.zeros((DIMENSIONS + 1, 1)), np.zeros(2))
    return train_network(np.stack(found["pool"]).astype(float), found["label"].to_numpy(), vectors)


def quality_score(model: QualityModel, text: Column) -> Column:
    """The probability that a text is of good quality.

    A null or empty text gets the score of a document whose mean vector is zero.
    """
    shared = SparkSession.active().sparkContext.broadcast(model)  # of a fixed size

    @F.arrow_udf("double")
    def score(column: pa.Array) -> pa.Array:
        model = shared.value
        batch = pa.RecordBatch.from_arrays([column], ["text"])
        parts = [model.probabilities(pooled(*words_of(b), model.vectors)) for b in blocks([batch], "text", BLOCK_BYTES)]
        return pa.array(np.concatenate([np.empty(0), *parts]))

    return score(text)
