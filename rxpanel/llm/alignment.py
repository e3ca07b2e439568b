"""Token alignment between a byte-level and a sentencepiece vocabulary.

Both tokenizers say which part of a text each token stands for: one in characters,
the other in bytes. These spans are coarse. Tokens that hold part of a character
all span that character, and pieces for single bytes span nothing until the last
one. Where a span disagrees with a token's decoded bytes, the bytes decide.

Neither vocabulary has a token that goes on from a word into the blank after it.
A text is therefore aligned word by word, and a task aligns each word once.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable
from itertools import chain

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from rxpanel.llm.batches import map_texts, read_corpus_table
from rxpanel.llm.bpe import byte_symbols
from rxpanel.llm.words import forget_long, within_limit
from rxpanel.operators.joins import broadcast_if_small
from rxpanel.sources.files import write_checkpoint

# Where one word ends and the blank before the next begins. A blank at the very end stays with its word.
WORDS = re.compile(r"(?<=\S)(?= .)", re.DOTALL)
TEXT_CHARS = 1_000_000  # characters aligned at once; their groups and pairs take many times that in memory
RUN = 2000  # words that go to the tokenizers at once
BYTE_PIECE = re.compile("<0x([0-9A-F]{2})>")
ALIGNED = "n_a long, n_b long, n_groups long, n_links long, groups string, pairs array<long>"


def utf8_lengths(text: str) -> np.ndarray:
    """Bytes of each character in UTF-8."""
    return 1 + np.searchsorted([0x80, 0x800, 0x10000], np.frombuffer(text.encode("utf-32-le"), dtype="<u4"), side="right")


def exact_ends(coarse: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Where each token ends, in bytes: at the end of its span if its own bytes fill that.

    Other tokens follow, by their bytes, the last one that does.
    """
    total = np.cumsum(lengths)
    ahead = coarse - total
    fits = np.diff(coarse, prepend=0) == lengths
    last = np.maximum.accumulate(np.where(fits & (ahead == 0), np.arange(len(coarse)), -1))
    return np.where(last == np.arange(len(coarse)), coarse, total + np.where(last < 0, 0, ahead[last]))


def numbers(ids: np.ndarray, closes: np.ndarray, inner: str, final: str) -> list[str]:
    return [f"{i}{final if c else inner}" for i, c in zip(ids.tolist(), closes.tolist())]


class Aligner:
    """Aligns texts under one pair of vocabularies."""

    def __init__(self, byte_level: str, pieces: bytes):
        self.a = Tokenizer.from_str(byte_level)
        self.a.encode_special_tokens = True
        self.a.no_padding()
        self.a.no_truncation()
        byte_of = {c: i for i, c in enumerate(byte_symbols())}
        self.a_bytes = [bytes(map(byte_of.__getitem__, self.a.id_to_token(i))) for i in range(self.a.get_vocab_size())]
        self.b = SentencePieceProcessor(model_proto=pieces)
        self.b_bytes = [self.piece_bytes(self.b.id_to_piece(i)) for i in range(self.b.get_piece_size())]
        self.a_lengths, self.b_lengths = (np.array(list(map(len, x))) for x in (self.a_bytes, self.b_bytes))
        self.known: dict[str, tuple | None] = {}

    @staticmethod
    def piece_bytes(piece: str) -> bytes:
        byte = BYTE_PIECE.fullmatch(piece)
        return bytes([int(byte[1], 16)]) if byte else piece.replace("▁", " ").encode()

    def learn(self, words: list[str]) -> None:
        """Align words, each of which starts with a blank.

        They are encoded in runs, which both vocabularies split where the words do. A word
        that ends in white space would mix with the next, so it goes alone.
        """
        # The second vocabulary writes blanks as this character and can't tell the two apart.
        self.known.update((w, None) for w in words if "▁" in w)
        open_end = [w for w in words if w[-1].isspace() and "▁" not in w]
        closed = [w for w in words if not w[-1].isspace() and "▁" not in w]
        for run in chain((closed[i:i + RUN] for i in range(0, len(closed), RUN)), ([w] for w in open_end)):
            self.learn_run(run)

    def learn_run(self, run: list[str]) -> None:
        text = "".join(run)
        a = self.a.encode(text, add_special_tokens=False)
        # The second tokenizer adds the first blank by itself.
        spans = [(p.id, p.end) for p in self.b.encode(text[1:], return_type="proto").pieces]
        a_list, b_list = a.ids, [i for i, _ in spans]
        data = text.encode()
        if not data == b"".join([self.a_bytes[i] for i in a_list]) == b"".join([self.b_bytes[i] for i in b_list]):
            # A word whose tokens have other bytes is found by halving the run.
            if len(run) == 1:
                self.known[run[0]] = None
            else:
                self.learn_run(run[:len(run) // 2])
                self.learn_run(run[len(run) // 2:])
            return
        a_ids, b_ids = np.array(a_list), np.array(b_list)
        at = np.concatenate([[0], np.cumsum(utf8_lengths(text))])
        a_ends = exact_ends(at[[end for _, end in a.offsets]], self.a_lengths[a_ids])
        b_ends = exact_ends(np.array([end for _, end in spans]) + 1, self.b_lengths[b_ids])
        # How many tokens of either kind, and common ends, there are up to each byte.
        ends_a, ends_b = np.zeros((2, len(data) + 1), dtype=np.int64)
        ends_a[a_ends] = ends_b[b_ends] = 1
        common = ends_a & ends_b
        cuts, both = np.flatnonzero(ends_a | ends_b), np.flatnonzero(common)
        a_count, b_count, groups = np.cumsum(ends_a), np.cumsum(ends_b), np.cumsum(common)
        # Two tokens overlap in one stretch, which ends where either of them does.
        pairs = (a_ids[a_count[cuts - 1]] << 32 | b_ids[b_count[cuts - 1]]).tobytes()
        a_text = numbers(a_ids, common[a_ends], ",", "|")
        b_text = numbers(b_ids, common[b_ends], ",", ";")
        # Groups are written in order, each with its first tokens before its second ones.
        parts = np.empty(len(a_ids) + len(b_ids), dtype=object)
        a_until, b_until = np.append(0, a_count[both]), np.append(0, b_count[both])
        parts[np.arange(len(a_ids)) + b_until[groups[a_ends - 1]]] = a_text
        parts[np.arange(len(b_ids)) + a_until[groups[b_ends - 1] + 1]] = b_text
        parts = parts.tolist()
        ends = at[np.cumsum([len(w) for w in run])]
        places = zip(*[[0, *x[ends].tolist()] for x in (a_count, b_count, groups, np.cumsum(ends_a | ends_b))])
        i, j, g, c = next(places)
        for word, (i2, j2, g2, c2) in zip(run, places):
            self.known[word] = i2 - i, j2 - j, g2 - g, "".join(parts[i + j:i2 + j2]), pairs[8 * c:8 * c2]
            i, j, g, c = i2, j2, g2, c2

    def align(self, texts: list[str]) -> dict[str, list]:
        split = [WORDS.split(" " + t) if t else [] for t in texts]
        needed = set().union(*split)
        self.known = within_limit(self.known, needed)
        new = needed - self.known.keys()
        self.learn(list(new))
        rows = []
        for words in split:
            found = [self.known[w] for w in words]
            if not found or None in found:
                rows.append((0, 0, 0, 0, "", []))
                continue
            n_a, n_b, n_groups, groups, pairs = zip(*found)
            links = np.frombuffer(b"".join(pairs), dtype=np.int64)
            rows.append((sum(n_a), sum(n_b), sum(n_groups), len(links), "".join(groups)[:-1], links))
        forget_long(self.known, new)
        return dict(zip([c.split()[0] for c in ALIGNED.split(", ")], map(list, zip(*rows))))


def align_texts(df: DataFrame, byte_level: str, pieces: bytes, text: str = "text") -> DataFrame:
    """Add token counts, groups and linked id pairs of both vocabularies to each row.

    ``byte_level`` and ``pieces`` are the contents of the two vocabulary files.
    ``groups`` reads ``a1,a2|b1;a3|b2,b3``. ``pairs`` holds the ids of every two linked
    tokens in order, as a * 2**32 + b. Null and empty texts,
    and texts that one of the vocabularies changes, have zeros and empty values.
    Repeated rows and other columns stay; columns named like a new one are replaced.
    """
    shared = df.sparkSession.sparkContext.broadcast((byte_level, pieces))

    def make() -> Callable[[list[str]], dict[str, list]]:
        return Aligner(*shared.value).align

    return map_texts(df, text, ALIGNED, make, TEXT_CHARS)


def pair_counts(aligned: DataFrame) -> DataFrame:
    """How often each id pair is linked in all rows, and whether no other pair with its second id is linked more often."""
    counts = aligned.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count(F.lit(1)).alias("links"))
    second = F.col("pair").bitwiseAND(F.lit(0xFFFFFFFF))
    most = counts.groupBy(second.alias("b")).agg(F.max("links").alias("most"))
    # The second vocabulary's size bounds this lookup.
    return counts.join(F.broadcast(most), second == F.col("b")).select("pair", "links", (F.col("links") == F.col("most")).alias("best"))


def with_pair_counts(aligned: DataFrame) -> DataFrame:
    """Add ``n_best`` and ``count_sum`` to aligned rows, from how often their pairs are linked in all rows.

    Both kinds of rows are stored first, so texts are aligned once. The counts are sent to
    all tasks while they are few, else rows and counts meet by pair.
    """
    aligned = write_checkpoint(aligned.withColumn("_row", F.monotonically_increasing_id()), "aligned_texts")
    counts = write_checkpoint(pair_counts(aligned), "linked_pairs")
    links = aligned.select("_row", F.explode("pairs").alias("pair"))
    sums = links.join(broadcast_if_small(counts), "pair").groupBy("_row").agg(
        F.count_if("best").alias("n_best"), F.sum("links").alias("count_sum"))
    rest = aligned.drop("n_best", "count_sum", "pairs")
    return rest.join(sums, "_row", "left").drop("_row").fillna(0, ["n_best", "count_sum"])


def document_alignment(spark: SparkSession, base: str) -> DataFrame:
    """Align the tokens of every document under the two general vocabularies in ``TOKENIZER_DIR``."""
    folder = os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, "byte_bpe_50k.json"), encoding="utf-8") as file:
        byte_level = file.read()
    with open(os.path.join(folder, "piece_bpe_32k.model"), "rb") as file:
        pieces = file.read()
    docs = read_corpus_table(spark, base, "documents").select("doc_id", "text")
    aligned = align_texts(docs, byte_level, pieces).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "pairs",
        F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("").alias("groups_sha256"))
    return with_pair_counts(aligned).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
