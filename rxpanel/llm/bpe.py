"""Byte-pair encoding and decoding of whole texts with a given vocabulary.

Words that a task has not met yet are encoded together: their symbols lie in
one flat array, every round looks all neighbouring pairs up by binary search in
the sorted pair keys, and each word merges its lowest-ranked pair. Known words
come from a bounded table, so a text costs one lookup per word.

The vocabulary is a JSON file of the ``tokenizers`` library that normalises with
NFC, single blanks and lower case, splits into words by a pattern, and marks
word ends by a suffix. It is read on the driver and sent to the executors.
"""

from __future__ import annotations

import json
import os
import unicodedata
from collections.abc import Callable

import numpy as np
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxpanel.llm.batches import map_texts, read_corpus_table

KNOWN_CHUNKS = 300_000  # entries of a task's tables before they start anew
NO_RANK = np.iinfo(np.int64).max
# Separators that Python's split() takes for white space and the vocabulary's pattern doesn't.
INFORMATION_SEPARATORS = regex.compile("[\x1c-\x1f]")


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    moved = {b: 256 + i for i, b in enumerate(b for b in range(256) if b not in shown)}
    return [chr(moved.get(b, b)) for b in range(256)]


def pack(ids: np.ndarray) -> bytes:
    return ids.astype("<u4").tobytes()


class WordBpe:
    """Encoder and decoder for one vocabulary file."""

    def __init__(self, spec: dict):
        model, suffix = spec["model"], spec["model"]["end_of_word_suffix"]
        vocab = model["vocab"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.tokens = {i: t for t, i in [*vocab.items(), *self.special.items()]}
        self.inner = np.array([vocab[c] for c in byte_symbols()], dtype=np.int64)
        self.final = np.array([vocab[c + suffix] for c in byte_symbols()], dtype=np.int64)
        self.size = max(self.tokens) + 1
        pairs = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        keys = np.array([vocab[a] * self.size + vocab[b] for a, b in pairs], dtype=np.int64)
        order = np.argsort(keys, kind="stable")
        self.keys, self.ranks = keys[order], order
        self.merged = np.array([vocab[a + b] for a, b in pairs], dtype=np.int64)
        self.words = regex.compile(spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        self.marks = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")")
        self.packed: dict[str, bytes] = {}  # of each known chunk, its packed ids
        self.decoded: dict[str, str] = {}  # and the text they decode to
        self.forget()

    def forget(self) -> None:
        self.packed, self.decoded = {t: pack(np.array([i])) for t, i in self.special.items()}, {t: t for t in self.special}

    def rank_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Merge rank of each pair of symbols; NO_RANK where the pair never merges."""
        key = left * self.size + right
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where(self.keys[at] == key, self.ranks[at], NO_RANK)

    def merge(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all words (none empty) in one array, and where each word ends in it."""
        flat = np.frombuffer(b"".join(words), dtype=np.uint8)
        lengths = np.array([len(w) for w in words])
        word = np.repeat(np.arange(len(words)), lengths)
        ends = np.cumsum(lengths) - 1
        symbol = self.inner[flat]
        symbol[ends] = self.final[flat[ends]]
        rank = np.append(self.rank_of(symbol[:-1], symbol[1:]), NO_RANK)
        rank[ends] = NO_RANK
        ready = []
        while len(symbol):
            starts = np.flatnonzero(np.r_[True, word[1:] != word[:-1]])
            lowest = np.repeat(np.minimum.reduceat(rank, starts), np.diff(np.r_[starts, len(symbol)]))
            unfinished = lowest != NO_RANK
            ready.append((word[~unfinished], symbol[~unfinished]))
            chosen = (rank == lowest) & unfinished
            # In a run like "aaa" every second pair merges, from the left.
            index = np.arange(len(symbol))
            run = np.maximum.accumulate(np.where(chosen & ~np.r_[False, chosen[:-1]], index, 0))
            chosen &= (index - run) % 2 == 0
            symbol[chosen] = self.merged[rank[chosen]]
            keep = unfinished & ~np.r_[False, chosen[:-1]]
            word, symbol, rank, chosen = word[keep], symbol[keep], rank[keep], chosen[keep]
            # Only pairs that touch a merged symbol have a new rank.
            stale = np.flatnonzero(chosen | np.r_[chosen[1:], False])
            after = np.minimum(stale + 1, len(symbol) - 1)
            rank[stale] = np.where((after > stale) & (word[after] == word[stale]),
                                   self.rank_of(symbol[stale], symbol[after]), NO_RANK)
        word, symbol = (np.concatenate(x) for x in zip(*ready))
        return symbol[np.argsort(word, kind="stable")], np.cumsum(np.bincount(word, minlength=len(words)))

    def chunks(self, text: str) -> list[str]:
        """Lower-case pieces between white space; special tokens stay whole."""
        found = []
        for i, part in enumerate(self.marks.split(text) if "<|" in text else [text]):
            if i % 2:
                found.append(part)
                continue
            if not part.isascii():
                # Single characters are lowered without the rule for a final sigma.
                part = unicodedata.normalize("NFC", part).replace("Σ", "σ")
            part = part.lower()
            # A lowered text can't hold a special token in its own right, so the
            # blank keeps one that appears by lowering apart from the real ones.
            found += [f" {c}" if c in self.special else c
                      for c in (regex.split(r"[^\S\x1c-\x1f]+", part) if INFORMATION_SEPARATORS.search(part)
                                else part.split()) if c]
        return found

    def learn(self, chunks: set[str]) -> None:
        """Add chunks, none of them known, to the tables."""
        mixed = {c: self.words.findall(c) for c in chunks if not c.isalpha()}
        new = list((chunks - mixed.keys()).union(*mixed.values()) - self.packed.keys())
        if new:
            ids, ends = self.merge([w.encode("utf-8", "replace") for w in new])
            ends = ends.tolist()
            packed, names = pack(ids), list(map(self.tokens.__getitem__, ids.tolist()))
            spans = list(zip([0, *ends], ends))
            self.packed.update(zip(new, [packed[4 * a:4 * b] for a, b in spans]))
            self.decoded.update(zip(new, [" ".join(names[a:b]) for a, b in spans]))
        for chunk, words in mixed.items():
            self.packed[chunk] = b"".join([self.packed[w] for w in words])
            self.decoded[chunk] = " ".join([self.decoded[w] for w in words])

    def encode(self, texts: list[str]) -> tuple[list[bytes], list[str]]:
        """Packed ids (unsigned 32-bit, little-endian) of each text, and the texts decoded from them."""
        if len(self.packed) > KNOWN_CHUNKS:
            self.forget()
        split = [self.chunks(t) for t in texts]
        self.learn(set().union(*split) - self.packed.keys())
        return ([b"".join(map(self.packed.__getitem__, x)) for x in split],
                [" ".join(filter(None, map(self.decoded.__getitem__, x))) for x in split])


def load_bpe(path: str) -> dict:
    """The vocabulary file at ``path``."""
    with open(path, encoding="utf-8") as file:
        return json.load(file)


def encode_texts(df: DataFrame, vocabulary: dict, text: str = "text") -> DataFrame:
    """Add ``token_ids`` (packed unsigned 32-bit little-endian ids) and ``decoded``.

    A null text counts as empty; an empty text has no ids and decodes to an empty
    text. Repeated rows stay. Other columns pass through, except those named like
    the two new ones, which are replaced.
    """
    shared = df.sparkSession.sparkContext.broadcast(vocabulary)

    def make() -> Callable[[list[str]], dict[str, list]]:
        bpe = WordBpe(shared.value)

        def work(texts: list[str]) -> dict[str, list]:
            ids, decoded = bpe.encode(texts)
            return {"token_ids": ids, "decoded": decoded}
        return work

    return map_texts(df, text, "token_ids binary, decoded string", make)


def token_digests(encoded: DataFrame) -> DataFrame:
    """Token count and digests of ids and decoded text per encoded document."""
    return encoded.select(
        "doc_id", (F.length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def document_tokens(spark: SparkSession, base: str) -> DataFrame:
    """Encode and decode every document with the lower-case word vocabulary in ``TOKENIZER_DIR``."""
    docs = read_corpus_table(spark, base, "documents").select("doc_id", "text")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return token_digests(encode_texts(docs, load_bpe(path)))
