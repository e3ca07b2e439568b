"""Benchmark items that occur in documents, up to a few edits.

An item may differ from its occurrence by ``ERROR_RATE`` of its length. It is cut
into one piece more than it may have errors, so at least one piece occurs
unchanged. One pass over a text finds all pieces of all items (Aho-Corasick), and
Myers' bit-parallel edit distance verifies the surroundings of each hit.

Items and texts are compared in lower case with punctuation and white space
reduced to single blanks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

import ahocorasick
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxpanel.llm.batches import map_texts, read_corpus_table

ERROR_RATE = 0.05
BLOCK_CHARS = 4_000_000  # characters of items that are searched for in one pass
_BLANKS = bytes(b if chr(b).isalnum() or b > 127 else 32 for b in range(256))


def plain(text: str) -> str:
    """Lower-case words with single blanks between and around them."""
    words = text.lower().encode("utf-8", "replace").translate(_BLANKS).split()
    return f" {b' '.join(words).decode()} "


def edit_distance_within(item: str, text: str) -> int:
    """Smallest edit distance between ``item`` and any part of ``text`` (Myers, bit-parallel)."""
    masks: dict[str, int] = {}
    for i, char in enumerate(item):
        masks[char] = masks.get(char, 0) | 1 << i
    full, top = (1 << len(item)) - 1, 1 << len(item) - 1
    plus, minus, score = full, 0, len(item)
    best = score
    for char in text:
        match = masks.get(char, 0)
        zero = (((match & plus) + plus) ^ plus) | match | minus
        up, down = minus | ~(zero | plus) & full, plus & zero
        if up & top:
            score += 1
        elif down & top:
            score -= 1
            best = min(best, score)
        up, down = up << 1 & full, down << 1 & full
        plus, minus = down | ~(zero | up) & full, up & zero
    return best


class LeakFinder:
    """Finds the given items (id, text) in texts."""

    def __init__(self, items: Iterable[tuple[int, str]], error_rate: float = ERROR_RATE):
        self.items = [(i, t) for i, t in ((i, plain(t or "")) for i, t in items) if t.strip()]
        self.errors = [int(len(t) * error_rate) for _, t in self.items]
        places: dict[str, list[tuple[int, int]]] = {}
        for n, ((_, text), errors) in enumerate(zip(self.items, self.errors)):
            cuts = [len(text) * i // (errors + 1) for i in range(errors + 2)]
            for start, end in zip(cuts, cuts[1:]):
                places.setdefault(text[start:end], []).append((n, start))
        self.pieces = ahocorasick.Automaton()
        for piece, found in places.items():
            self.pieces.add_word(piece, (len(piece), found))
        self.pieces.make_automaton()

    def find(self, text: str) -> list[tuple[int, int]]:
        """(item id, edit distance) of each item that occurs in the text."""
        if not self.items:
            return []
        text = plain(text)
        begins: dict[int, list[int]] = {}  # where each item would begin, by its pieces found
        for end, (length, found) in self.pieces.iter(text):
            for n, offset in found:
                begins.setdefault(n, []).append(end + 1 - length - offset)
        leaks = []
        for n, starts in begins.items():
            (item, wanted), errors = self.items[n], self.errors[n]
            # An item without its first letters would begin before the text.
            best, done = errors + 1, -len(wanted) - 1
            for start in sorted(set(starts)):
                if best and start > done:
                    # Nearby hits are checked by the same comparison.
                    done = start + 2 * errors
                    part = text[max(0, start - errors):done + len(wanted) + errors]
                    best = 0 if wanted in part else min(best, edit_distance_within(wanted, part))
            if best <= errors:
                leaks.append((item, best))
        return sorted(leaks)


def find_leaks(docs: DataFrame, items: DataFrame, text: str = "text", error_rate: float = ERROR_RATE) -> DataFrame:
    """Add ``leaks``, an array of (item_id, edits), to each row; it is empty for clean rows.

    ``items`` has item_id and text; items without a letter or digit never match.
    Items are searched for in blocks of bounded size, one pass over the documents
    for each, so any number of items works.
    """
    items = items.select(F.col("item_id").cast("long"), "text").where("text is not null").distinct()
    chars = items.agg(F.coalesce(F.sum(F.length("text")), F.lit(0))).first()[0]
    blocks = 1 + chars // BLOCK_CHARS
    found = docs
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        shared = docs.sparkSession.sparkContext.broadcast([(r.item_id, r.text) for r in rows])

        def make(shared=shared) -> Callable[[list[str]], dict[str, list]]:
            finder = LeakFinder(shared.value, error_rate)

            def work(texts: list[str]) -> dict[str, list]:
                return {f"_leaks": [[{"item_id": i, "edits": e} for i, e in finder.find(t)] for t in texts]}
            return work

        found = map_texts(found, text, "_leaks array<struct<item_id: bigint, edits: int>>", make)
        so_far = F.concat("leaks", "_leaks") if block else F.col("_leaks")
        found = found.withColumn("leaks", so_far).drop("_leaks")
    return found


def drop_leaked(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The documents that hold no benchmark item, columns unchanged."""
    names = docs.columns
    renamed = docs.withColumnRenamed("leaks", "_own_leaks") if "leaks" in names else docs
    clean = find_leaks(renamed, items).where(F.size("leaks") == 0).drop("leaks")
    return clean.withColumnRenamed("_own_leaks", "leaks").select(*names)


def document_leaks(spark: SparkSession, base: str) -> DataFrame:
    """Each benchmark item that occurs in a document, with the edits between them."""
    docs = read_corpus_table(spark, base, "documents").select("doc_id", "text")
    found = find_leaks(docs, read_corpus_table(spark, base, "benchmark"))
    return found.select("doc_id", F.inline("leaks"))
