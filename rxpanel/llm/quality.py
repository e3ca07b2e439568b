"""Quality scores by nearest-neighbour voting over latent-semantic vectors.

Each text becomes counts of its character trigrams (hashed) and of the classes
its characters belong to, with terms for its length and the share of repeated
words. A truncated singular value decomposition of a bounded labelled sample
turns counts into short vectors. Every text is then compared with all labelled
vectors in exact blocked products, and its nearest neighbours vote with weights
that grow with their cosine.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxpanel.llm.batches import map_texts, read_corpus_table

SAMPLE_ROWS = 6_000  # labelled texts that the model may learn from
DIMENSIONS = 64
NEIGHBOURS = 15
SHARPNESS = 20.0  # votes are weighted by exp(SHARPNESS * (cosine - nearest cosine))
TRIGRAM_BINS = 1024
CLASS_BINS = 6 ** 3
LEVELS = 12  # terms each for the length and the share of repeated words

# Blank, lower case, upper case, digit, other ASCII, beyond ASCII.
_CLASS = np.full(256, 5, dtype=np.uint32)
_CLASS[:128] = 4
_CLASS[[9, 10, 11, 12, 13, 32]] = 0
_CLASS[97:123], _CLASS[65:91], _CLASS[48:58] = 1, 2, 3


def term_counts(text: str) -> np.ndarray:
    """Damped term frequencies of one text, in four groups of unit length each."""
    data = text.encode("utf-8", "replace")
    code = np.frombuffer(data, dtype=np.uint8)
    groups = [np.zeros(TRIGRAM_BINS), np.zeros(CLASS_BINS), np.zeros(LEVELS), np.zeros(LEVELS)]
    if len(code) > 2:
        wide = code.astype(np.uint32)
        gram = (wide[:-2] << 16 | wide[1:-1] << 8 | wide[2:]) * np.uint32(2654435761) >> np.uint32(22)
        groups[0] = np.sqrt(np.bincount(gram, minlength=TRIGRAM_BINS))
        kind = _CLASS[code]
        groups[1] = np.sqrt(np.bincount(kind[:-2] * 36 + kind[1:-1] * 6 + kind[2:], minlength=CLASS_BINS))
    words = data.split()
    groups[2][min(int(np.log2(len(words) + 1)), LEVELS - 1)] = 1
    groups[3][int((LEVELS - 1) * len(set(words)) / len(words)) if words else 0] = 1
    return np.concatenate([g / max(np.linalg.norm(g), 1e-9) for g in groups]).astype(np.float32)


@dataclass
class NeighbourVote:
    """Labelled vectors and the projection that leads to them."""

    weights: np.ndarray
    axes: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray

    def project(self, counts: np.ndarray) -> np.ndarray:
        found = (counts * self.weights) @ self.axes
        return found / np.maximum(np.linalg.norm(found, axis=1, keepdims=True), 1e-9)

    def score(self, texts: list[str], block: int = 512) -> np.ndarray:
        """Weighted share of label 1 among each text's nearest labelled neighbours."""
        if not len(self.labels):
            return np.full(len(texts), 0.5)
        scores = []
        for start in range(0, len(texts), block):
            near = self.project(np.array([term_counts(t) for t in texts[start:start + block]])) @ self.vectors.T
            k = min(NEIGHBOURS, near.shape[1])
            best = np.argpartition(near, -k, axis=1)[:, -k:]
            cosine = np.take_along_axis(near, best, axis=1)
            weight = np.exp(SHARPNESS * (cosine - cosine.max(axis=1, keepdims=True)))
            scores.append((weight * self.labels[best]).sum(axis=1) / weight.sum(axis=1))
        return np.clip(np.concatenate(scores), 0, 1) if scores else np.zeros(0)


def fit_votes(counts: np.ndarray, labels: np.ndarray) -> NeighbourVote:
    """Latent-semantic vectors of labelled term counts."""
    width = TRIGRAM_BINS + CLASS_BINS + 2 * LEVELS
    if not len(labels):
        return NeighbourVote(np.ones(width), np.zeros((width, 1)), np.zeros((0, 1)), np.zeros(0))
    weights = np.log((1 + len(counts)) / (1 + (counts > 0).sum(axis=0))).astype(np.float32) + 1
    spread = (counts * weights).T @ (counts * weights)
    axes = np.linalg.eigh(spread)[1][:, ::-1][:, :DIMENSIONS].astype(np.float32)
    model = NeighbourVote(weights, axes, np.zeros((0, 1)), labels.astype(np.float32))
    model.vectors = model.project(counts).astype(np.float32)
    return model


def train_quality(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> NeighbourVote:
    """Learn from at most ``sample_rows`` rows of ``labels`` (doc_id, quality).

    The sample takes the rows with the smallest hashes of doc_id, so it doesn't
    depend on row order. Rows with a null label are left out. With no labelled
    text at all, every score is 0.5.
    """
    sample = (labels.where("doc_id is not null and quality is not null").select("doc_id", "quality")
              .dropDuplicates(["doc_id"]).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows))

    def make() -> Callable[[list[str]], dict[str, list]]:
        return lambda texts: {"counts": [term_counts(t).tobytes() for t in texts]}

    # The sample's size is bounded by its limit, whatever the corpus holds.
    rows = (map_texts(docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id"), "text", "counts binary", make)
            .select("doc_id", "quality", "counts").limit(2 * sample_rows).collect())
    rows.sort(key=lambda r: r.doc_id)
    counts = np.array([np.frombuffer(r.counts, dtype=np.float32) for r in rows])
    return fit_votes(counts, np.array([r.quality for r in rows]))


def score_quality(docs: DataFrame, model: NeighbourVote, text: str = "text") -> DataFrame:
    """Add ``score`` (0 to 1, higher is better) to each row; all rows stay.

    Null and empty texts are scored alike, by their terms for length zero. An
    existing column named ``score`` is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def make() -> Callable[[list[str]], dict[str, list]]:
        return lambda texts: {"score": shared.value.score(texts).tolist()}

    return map_texts(docs, text, "score double", make)


def trains_quality(doc_id: str = "doc_id") -> F.Column:
    """Whether a document may be learned from; the others are held out to test the model."""
    return F.crc32(F.col(doc_id).cast("string")) % 3 != 1


def document_quality(spark: SparkSession, base: str) -> DataFrame:
    """Score every document with a model that never saw the held-out third of the labels."""
    docs = read_corpus_table(spark, base, "documents").select("doc_id", "text")
    model = train_quality(docs, read_corpus_table(spark, base, "labels").where(trains_quality()))
    return score_quality(docs, model).select(
        "doc_id", (~trains_quality()).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
