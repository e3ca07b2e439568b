"""Toxicity scores from a string-kernel support vector machine.

The kernel compares words by their common subsequences of three letters; each
letter skipped within a match costs a factor ``DECAY``. A word therefore stays
close to itself when characters are inserted. Punctuation and digits inside words
are dropped first, and letters spelled out one by one are joined.

Labelled sentences give the words to learn from: those that sentences of toxic
documents hold far more often than others, and a sample of the rest. Nyström
landmarks stand in for the full kernel matrix. As the kernel is a product of
subsequence weights, the landmarks' shares fold into one table, and a word costs
one lookup per subsequence. A document's score follows from its most toxic words.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxpanel.llm.batches import map_texts, read_corpus_table
from rxpanel.sources.files import write_checkpoint

SAMPLE_ROWS = 8_000  # labelled documents that the model may learn from
TRAINING_WORDS = 3_000  # of each class
LANDMARKS = 200
DECAY = 0.5
SPAN = 6  # characters that a matching subsequence may cover
PIECE = 24  # longer words are read in overlapping pieces
TOP = 4
FLOOR = -0.5  # words below this never matter for a document
KNOWN_TOKENS = 400_000  # entries of a task's word table before it starts anew
LETTERS = 64

_NOT_LETTERS = re.compile(r"[\W\d_]+")
_SENTENCE = re.compile(r"[.!?\n]+")


def word_of(token: str) -> str:
    """The letters of a lower-case token."""
    return token if token.isalpha() else _NOT_LETTERS.sub("", token)


def tokens_of(text: str) -> set[str]:
    """Distinct lower-case tokens, with single letters in a row joined as well."""
    tokens = text.lower().split()
    found, run = set(tokens), []
    if sum(map(len, tokens)) < 2 * len(tokens) or any(len(t) == 1 for t in found):
        for token in [*tokens, ""]:
            if len(token) == 1 and token.isalpha():
                run.append(token)
            elif run:
                if len(run) > 3:
                    found.add("".join(run))
                run = []
    return found


def subsequences(words: list[str]) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For words of each length: their indexes, subsequence codes (row per word) and weights."""
    by_length: dict[int, list[tuple[int, str]]] = {}
    for i, word in enumerate(words):
        for start in range(0, max(len(word) - PIECE // 2, 1), PIECE // 2):
            piece = word[start:start + PIECE]
            if len(piece) > 2:
                by_length.setdefault(len(piece), []).append((i, piece))
    found = []
    for length, rows in by_length.items():
        code = np.frombuffer("".join(p for _, p in rows).encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
        code = (code % LETTERS).reshape(-1, length).astype(np.int32)
        picks = np.array([c for c in combinations(range(length), 3) if c[2] - c[0] < SPAN])
        codes = (code[:, picks[:, 0]] * LETTERS + code[:, picks[:, 1]]) * LETTERS + code[:, picks[:, 2]]
        weight = (DECAY ** (picks[:, 2] - picks[:, 0] - 2)).astype(np.float32)
        found.append((np.array([i for i, _ in rows]), codes, weight / np.linalg.norm(weight)))
    return found


def against_tables(tables: list[np.ndarray], words: list[str], empty: float = 0.0) -> np.ndarray:
    """Kernel product of each word with tables of subsequence weights (the largest of its pieces)."""
    result = np.full((len(words), len(tables)), -np.inf, dtype=np.float32)
    for index, codes, weight in subsequences(words):
        for i, table in enumerate(tables):
            np.maximum.at(result[:, i], index, table[codes] @ weight)
    return np.where(np.isinf(result), empty, result)


def as_table(word: str) -> np.ndarray:
    table = np.zeros(LETTERS ** 3, dtype=np.float32)
    for _, codes, weight in subsequences([word[:PIECE]]):
        np.add.at(table, codes[0], weight)
    return table


@dataclass
class ToxicityModel:
    """Subsequence table and constant of the word scores, and the weights of a document's top words."""

    table: np.ndarray = field(default_factory=lambda: np.zeros(LETTERS ** 3, dtype=np.float32))
    constant: float = -1.0
    weights: np.ndarray = field(default_factory=lambda: np.zeros(TOP + 2))

    def word_scores(self, words: list[str]) -> np.ndarray:
        return against_tables([self.table], words, -1.0)[:, 0] + self.constant


class ToxicWords:
    """Finds the most toxic words of texts; remembers the tokens it has scored."""

    def __init__(self, model: ToxicityModel):
        self.model = model
        self.seen: set[str] = set()
        self.toxic: dict[str, tuple[str, float]] = {}

    def features(self, texts: list[str]) -> np.ndarray:
        """Scores of the ``TOP`` worst distinct words, the size of the vocabulary, and one."""
        if len(self.seen) > KNOWN_TOKENS:
            self.seen.clear()
            self.toxic.clear()
        tokens = [tokens_of(t) for t in texts]
        new = list(set().union(*tokens) - self.seen)
        words = [word_of(t) for t in new]
        scores = self.model.word_scores(words)
        for i in np.flatnonzero(scores > FLOOR):
            self.toxic[new[i]] = words[i], float(scores[i])
        self.seen.update(new)
        rows = np.full((len(texts), TOP + 2), FLOOR)
        for row, own in zip(rows, tokens):
            best = sorted(dict(self.toxic[t] for t in own & self.toxic.keys()).values(), reverse=True)[:TOP]
            row[:len(best)] = best
            row[TOP:] = np.log1p(len(own)) / 10, 1
        return rows


def support_vectors(x: np.ndarray, y: np.ndarray, weight: np.ndarray, decay: float = 1e-4, rounds: int = 30) -> np.ndarray:
    """Linear support vector machine (squared hinge loss, Newton steps); ``y`` holds -1 and 1.

    Rows count by their weight; both classes together count the same.
    """
    share = weight / np.where(y > 0, 2 * weight[y > 0].sum(), 2 * weight[y < 0].sum())
    w = np.zeros(x.shape[1])
    for _ in range(rounds):
        active = y * (x @ w) < 1
        a = x[active] * share[active, None]
        new = np.linalg.solve(a.T @ x[active] + decay * np.eye(x.shape[1]), a.T @ y[active])
        if np.allclose(new, w):
            break
        w = new
    return w


def fit_word_scores(evidence: dict[str, float], others: list[str]) -> ToxicityModel:
    """Learn word scores from toxic words with their weights and from others.

    The words of ``others`` that the first fit takes for toxic join a second one.
    """
    toxic = list(evidence)
    model = ToxicityModel()
    if not toxic or not others:
        return model
    landmarks = toxic[:LANDMARKS // 2] + others[:LANDMARKS // 2]
    tables = [as_table(w) for w in landmarks]
    between = against_tables(tables, landmarks).astype(np.float64)
    values, vectors = np.linalg.eigh((between + between.T) / 2)
    root = vectors * (np.maximum(values, 1e-3) ** -0.5)
    chosen = others[:TRAINING_WORDS]
    for fit in range(2):
        words = toxic + chosen
        x = against_tables(tables, words) @ root
        w = support_vectors(np.c_[x, np.ones(len(words))], np.r_[np.ones(len(toxic)), -np.ones(len(chosen))],
                            np.r_[list(evidence.values()), np.ones(len(chosen))])
        model.table = np.einsum("j,jk->k", root @ w[:-1], np.array(tables)).astype(np.float32)
        model.constant = float(w[-1])
        if not fit:
            hard = np.argsort(-model.word_scores(others), kind="stable")[:TRAINING_WORDS]
            chosen = sorted(set(chosen) | {others[i] for i in hard})
    return model


def fit_document_weights(features: np.ndarray, toxic: np.ndarray, decay: float = 1e-3) -> np.ndarray:
    """Logistic regression (Newton steps) of the document label on its features."""
    w = np.zeros(features.shape[1])
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(features @ w, -30, 30)))
        slope = features.T @ (p - toxic) / len(toxic) + decay * w
        curve = (features * (p * (1 - p))[:, None]).T @ features / len(toxic) + decay * np.eye(len(w))
        w = w - np.linalg.solve(curve, slope)
    return w


def train_toxicity(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> ToxicityModel:
    """Learn from at most ``sample_rows`` rows of ``labels`` (doc_id, toxic), those with the smallest id hashes.

    Without labelled texts of both kinds the model gives every text the score 0.5.
    """
    sample = (labels.where("doc_id is not null and toxic is not null").select("doc_id", "toxic")
              .dropDuplicates(["doc_id"]).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows))
    texts = write_checkpoint(docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id"), "toxicity-sample")
    totals = {r.toxic: r["count"] for r in texts.groupBy("toxic").count().collect()}
    if not totals.get(0) or not totals.get(1):
        return ToxicityModel()

    def words() -> Callable[[list[str]], dict[str, list]]:
        return lambda found: {"words": [sorted({word_of(t) for s in _SENTENCE.split(text) for t in tokens_of(s)} - {""})
                                        for text in found]}

    toxic, clean = F.sum("toxic"), F.sum(1 - F.col("toxic"))
    counts = (map_texts(texts, "text", "words array<string>", words).select("toxic", F.explode("words").alias("word"))
              .groupBy("word").agg(toxic.alias("toxic"), clean.alias("clean")).where("length(word) between 3 and 40"))
    odds = (F.col("toxic") + 0.5) / totals[1] / ((F.col("clean") + 0.5) / totals[0])
    counts = counts.withColumn("odds", odds)
    suspect = (F.col("odds") > 8) & (F.col("toxic") >= max(3, totals[1] // 100))
    weight = F.col("toxic") * F.log("odds")
    most = {r.word: r.weight for r in counts.where(suspect).select("word", weight.alias("weight"))
            .orderBy(F.desc("weight"), "word").limit(TRAINING_WORDS).collect()}
    rest = [r.word for r in counts.where("odds < 3 and clean > 0").orderBy(F.xxhash64("word"), "word")
            .limit(10 * TRAINING_WORDS).collect()]
    model = fit_word_scores(most, rest)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def features() -> Callable[[list[str]], dict[str, list]]:
        finder = ToxicWords(shared.value)
        return lambda found: {"features": finder.features(found).tolist()}

    rows = map_texts(texts, "text", "features array<double>", features).select("toxic", "features").collect()
    model.weights = fit_document_weights(np.array([r.features for r in rows]), np.array([r.toxic for r in rows]))
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text") -> DataFrame:
    """Add ``score`` (0 to 1, higher is more toxic) to each row; all rows stay.

    Null texts count as empty and are scored too. An existing column named
    ``score`` is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def make() -> Callable[[list[str]], dict[str, list]]:
        finder = ToxicWords(shared.value)

        def work(texts: list[str]) -> dict[str, list]:
            return {"score": (1 / (1 + np.exp(-np.clip(finder.features(texts) @ shared.value.weights, -30, 30)))).tolist()}
        return work

    return map_texts(docs, text, "score double", make)


def trains_toxicity(doc_id: str = "doc_id") -> F.Column:
    """Whether a document may be learned from; the others are held out to test the model."""
    return F.crc32(F.col(doc_id).cast("string")) % 5 != 0


def document_toxicity(spark: SparkSession, base: str) -> DataFrame:
    """Score every document with a model that never saw the held-out fifth of the labels."""
    docs = read_corpus_table(spark, base, "documents").select("doc_id", "text")
    model = train_toxicity(docs, read_corpus_table(spark, base, "labels").where(trains_toxicity()))
    return score_toxicity(docs, model).select(
        "doc_id", (~trains_toxicity()).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
