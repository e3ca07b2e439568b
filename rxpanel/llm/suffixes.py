"""Removal of long repeated passages by a distributed merge sort of suffixes.

Every byte goes that lies in a string of ``LENGTH`` bytes which also starts
anywhere else, in the same text or another.

1. Each string of that length names one of its first bytes as its anchor: the
   start of the smallest hash there. Equal strings name the same one. An anchor's
   suffix matters only if its first ``PREFIX`` bytes occur again, so all others
   are dropped before anything longer is moved.
2. Tasks sort the suffixes left and exchange them front-coded, each without the
   bytes it shares with the one before.
3. Loser trees merge the sorted runs. They carry known common prefixes along and
   never compare those bytes again. The merged order tells how far each suffix
   agrees with any other, and so which strings around its anchor can repeat; those
   are counted among the suffixes that share the prefix.

Suffixes that a task holds more than once are settled there, and only one of them
is exchanged, so large groups of copies don't meet in one task.

A passage that stands in very many texts, each time between other words, would
still gather all of them in one merge. The prefixes of such passages are found in a
sample beforehand. Around them, strings are dropped in steps of ``STEP`` starts
unless what these have in common occurs again; the others are spread by their own
hashes and counted, in each batch first. Which prefixes the sample names decides
only where strings meet, never which ones are found.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rxpanel.llm.batches import by_size, read_corpus_table

LENGTH = 400
REACH = 256  # an anchor is among so many first bytes of its string
PREFIX = LENGTH - REACH + 1
GRAM = 16
RANGES_PER_PARTITION = 8  # merged one after the other, so that a task holds an eighth of its share
SLICE_CHARS = 8_000_000  # of texts whose suffixes are sorted at a time
MOST_MEMBERS = 8192  # about so many suffixes with one prefix are merged in one task at most
SAMPLE = 64  # one text of so many tells which prefixes have more
STEP = 16
STRING_BATCH = 1_000_000  # hashes of strings counted at a time
STRING = np.dtype([("hash", "<u8"), ("doc", "<i8"), ("start", "<i4"), ("settled", "?")])
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_MIX = np.uint64(0xBF58476D1CE4E5B9)


class Hashes:
    """Hashes of all substrings of one length of a byte string (wrapping 64-bit arithmetic)."""

    _up = _down = np.ones(1, dtype=np.uint64)

    def __init__(self, data: bytes):
        while len(Hashes._up) <= len(data):
            n = len(Hashes._up)
            Hashes._up = np.r_[Hashes._up, Hashes._up * np.uint64(pow(_BASE, n, 1 << 64))]
            Hashes._down = np.r_[Hashes._down, Hashes._down * np.uint64(pow(_INVERSE, n, 1 << 64))]
        code = np.frombuffer(data, dtype=np.uint8).astype(np.uint64) + np.uint64(1)
        self.sums = np.r_[np.uint64(0), np.cumsum(code * Hashes._up[:len(code)], dtype=np.uint64)]

    def of(self, length: int, starts: np.ndarray | None = None) -> np.ndarray:
        if starts is None:
            raw = (self.sums[length:] - self.sums[:-length]) * Hashes._down[:len(self.sums) - length]
        else:
            raw = (self.sums[starts + length] - self.sums[starts]) * Hashes._down[starts]
        raw = (raw ^ (raw >> np.uint64(31))) * _MIX
        return raw ^ (raw >> np.uint64(29))


def among(keys: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Which keys are in the sorted array ``known``."""
    if not len(known):
        return np.zeros(len(keys), dtype=bool)
    return known[np.minimum(np.searchsorted(known, keys), len(known) - 1)] == keys


def counting_up(first: np.ndarray, count: np.ndarray) -> np.ndarray:
    """``count`` numbers from each ``first`` on, one after the other."""
    return np.repeat(first - np.cumsum(count) + count, count) + np.arange(count.sum())


def anchors(data: bytes, frequent: np.ndarray = np.zeros(0, dtype=np.int64)) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Anchors, the first and last start of the strings that name each, and prefix hashes.

    An anchor with a frequent prefix comes once for each ``STEP`` starts, with the
    hash of the bytes that all strings from there share.
    """
    if len(data) < LENGTH:
        return (np.zeros(0, dtype=np.int64),) * 4
    hashes = Hashes(data)
    least = hashes.of(GRAM)[:len(data) - LENGTH + REACH]
    bits = np.uint64(len(data).bit_length())
    least = least >> bits << bits | np.arange(len(least), dtype=np.uint64)
    width = 1
    while width < REACH:  # least hash, with its place, of the next 2, 4, 8, ... positions
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    named = (least & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    first = np.flatnonzero(np.r_[True, named[1:] != named[:-1]])
    at = named[first]
    last, key = np.r_[first[1:], len(named)] - 1, hashes.of(PREFIX, at).view(np.int64)
    often = among(key, frequent)
    if not often.any():
        return at, first, last, key
    nearest, farthest = (at - last)[often] // STEP, (at - first)[often] // STEP
    i = np.repeat(np.flatnonzero(often), farthest - nearest + 1)
    end = at[i] - STEP * counting_up(nearest, farthest - nearest + 1)
    parts = at[i], np.maximum(first[i], end - STEP + 1), np.minimum(last[i], end), hashes.of(LENGTH - STEP + 1, end).view(np.int64)
    return tuple(np.r_[whole[~often], part] for whole, part in zip((at, first, last, key), parts))


def common_prefix(a: bytes, b: bytes, known: int) -> int:
    """Length of the common prefix of two strings that agree in ``known`` bytes."""
    end = min(len(a), len(b))
    if a[known:end] == b[known:end]:
        return end
    low, high = known, end  # they agree up to low and differ before high
    while high - low > 1:
        middle = (low + high) // 2
        if a[low:middle] == b[low:middle]:
            low = middle
        else:
            high = middle
    return low


def merge_runs(runs: list[Iterator[tuple[int, bytes]]]) -> Iterator[tuple[int, int, bytes]]:
    """Merge sorted runs of (prefix shared with the one before, string) with a loser tree.

    Yields the run, the prefix shared with the string yielded before, and the string.
    """
    size = 1 << max(len(runs) - 1, 0).bit_length()
    current: list[tuple[int, bytes | None]] = [next(r, (0, None)) for r in runs] + [(0, None)] * (size - len(runs))
    shared, text = [0] * size, [t for _, t in current]

    def duel(x: int, y: int) -> tuple[int, int]:
        """(winner, loser); both know how much they share with the string yielded last."""
        if text[x] is None or text[y] is None:
            return (x, y) if text[y] is None else (y, x)
        if shared[x] != shared[y]:
            return (x, y) if shared[x] > shared[y] else (y, x)
        a, b = text[x], text[y]
        common = common_prefix(a, b, shared[x])
        won = (x, y) if a[common:common + 1] <= b[common:common + 1] else (y, x)
        shared[won[1]] = common
        return won

    losers, winners = [0] * size, [0] * size + list(range(size))
    for node in range(size - 1, 0, -1):
        winners[node], losers[node] = duel(winners[2 * node], winners[2 * node + 1])
    winner = winners[1] if size > 1 else 0
    while text[winner] is not None:
        yield winner, shared[winner], text[winner]
        shared[winner], text[winner] = next(runs[winner], (0, None))
        node = (winner + size) // 2
        while node:
            winner, losers[node] = duel(winner, losers[node])
            node //= 2


def front_code(strings: list[bytes]) -> tuple[list[int], list[int], bytes]:
    """Shared prefixes with the string before, lengths of the rests, and the rests."""
    shared = [0, *(common_prefix(a, b, 0) for a, b in zip(strings, strings[1:]))][:len(strings)]
    rests = [s[n:] for s, n in zip(strings, shared)]
    return shared, [len(r) for r in rests], b"".join(rests)


def front_decode(shared: list[int], lengths: list[int], rests: bytes) -> Iterator[tuple[int, bytes]]:
    text, at = b"", 0
    for n, length in zip(shared, lengths):
        text = text[:n] + rests[at:at + length]
        at += length
        yield n, text


def context_rows(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The prefix hash of each anchor, and a hash of all strings that name it."""
    for rows in by_size(frames, "text"):
        keys, contexts = [], []
        for text in rows["text"]:
            data = text.encode("utf-8", "replace")
            _, first, last, key = anchors(data)
            keys.append(key)
            contexts.append(Hashes(data).of(last - first + LENGTH, first).view(np.int64))
        yield pd.DataFrame({"key": np.concatenate(keys), "context": np.concatenate(contexts)})


def frequent_prefixes(texts: DataFrame) -> np.ndarray:
    """Sorted hashes of the prefixes that would bring more than ``MOST_MEMBERS`` suffixes together, by a sample."""
    slices = 1 + (texts.agg(F.sum(F.length("text"))).first()[0] or 0) // SLICE_CHARS
    # Of equal suffixes in equal surroundings, each slice sends one.
    members = F.greatest(F.lit(SAMPLE), F.least(F.col("count") * SAMPLE, F.lit(slices)))
    found = (texts.where(F.pmod("doc", F.lit(SAMPLE)) == 0).mapInPandas(context_rows, "key bigint, context bigint")
             .groupBy("key", "context").count().groupBy("key").agg(F.sum(members).alias("members"))
             .where(F.col("members") > MOST_MEMBERS).select("key").collect())
    return np.sort(np.array([r.key for r in found], dtype=np.int64))


def anchor_rows(frames: Iterator[pd.DataFrame], frequent: np.ndarray) -> Iterator[pd.DataFrame]:
    """One row per anchor: doc, key (the prefix hash) and place.

    ``place`` packs the anchor with its distances to the last and first start. It
    is negative where the same rows hold the prefix more than once. Such anchors
    count in any case, and all but one get a key of their own, which spreads
    frequent prefixes.
    """
    for rows in by_size(frames, "text"):
        parts = [anchors(t.encode("utf-8", "replace"), frequent) for t in rows["text"]]
        at, first, last, key = (np.concatenate(x) for x in zip(*parts))
        doc = np.repeat(rows["doc"].to_numpy(), [len(p[0]) for p in parts])
        place = at << 16 | (at - first) << 8 | (at - last)
        _, one, index, count = np.unique(key, return_index=True, return_inverse=True, return_counts=True)
        own = key ^ (doc + at) * 0x5851F42D4C957F2D
        own[one] = key[one]
        yield pd.DataFrame({"doc": doc, "key": own, "place": np.where(count[index] > 1, ~place, place)})


def count_strings(batch: list[np.ndarray], ranges: int) -> Iterator[pd.DataFrame]:
    """Settle the strings that a batch holds more than once, and send one of each to the range of its hash."""
    strings = np.concatenate(batch)
    _, one, index, count = np.unique(strings["hash"], return_index=True, return_inverse=True, return_counts=True)
    strings["settled"] = count[index] > 1
    again = strings[strings["settled"]]
    if len(again):
        cut = np.flatnonzero(np.r_[True, (np.diff(again["start"]) != 1) | (np.diff(again["doc"]) != 0)])
        doc = again["doc"][cut]
        yield pd.DataFrame({"range": doc % ranges, "doc": doc, "first": again["start"][cut],
                            "last": again["start"][np.r_[cut[1:], len(again)] - 1], "run": None, "strings": None})
    to = (strings["hash"][one] % np.uint64(ranges)).astype(np.int64)
    order = np.argsort(to, kind="stable")
    used, begin = np.unique(to[order], return_index=True)
    sent = [part.tobytes() for part in np.split(strings[one[order]], begin[1:])]
    yield pd.DataFrame({"range": used, "doc": 0, "first": 0, "last": 0, "run": None, "strings": sent})


def make_runs(frames: Iterator[pd.DataFrame], ranges: int, frequent: np.ndarray) -> Iterator[pd.DataFrame]:
    """Sorted, front-coded runs for each range of prefix hashes, and what is settled at once.

    A settled row has no run and names the document, first and last start of
    repeated strings. Left contexts travel beside the suffixes. Around frequent
    prefixes, hashes of single strings are sent instead of suffixes.
    """
    for rows in by_size(frames, "text", SLICE_CHARS):
        held: dict[tuple[bytes, bytes], list[tuple[int, int, int]]] = {}
        batch, size = [], 0
        for doc, text, places in zip(rows["doc"], rows["text"], rows["places"]):
            data = text.encode("utf-8", "replace")
            places = np.where(places < 0, ~places, places)
            hashes = Hashes(data)
            keys = hashes.of(PREFIX, places >> 16)
            often = among(keys.view(np.int64), frequent)
            if often.any():
                at, left, right = places[often] >> 16, places[often] >> 8 & 255, places[often] & 255
                start = np.sort(counting_up(at - left, left - right + 1))
                strings = np.zeros(len(start), dtype=STRING)
                strings["hash"], strings["doc"], strings["start"] = hashes.of(LENGTH, start), doc, start
                batch.append(strings)
                size += len(strings)
                if size > STRING_BATCH:
                    yield from count_strings(batch, ranges)
                    batch, size = [], 0
                places, keys = places[~often], keys[~often]
            starts, keys = places >> 16, keys.byteswap().tobytes()
            for i, (at, left, right) in enumerate(zip(starts.tolist(), (places >> 8 & 255).tolist(), (places & 255).tolist())):
                suffix = keys[8 * i:8 * i + 8] + data[at:at - right + LENGTH]
                held.setdefault((suffix, data[at - left:at]), []).append((doc, at - left, at - right))
        if batch:
            yield from count_strings(batch, ranges)
        settled = [w for where in held.values() if len(where) > 1 for w in where]
        if settled:
            doc, first, last = zip(*settled)
            yield pd.DataFrame({"range": np.array(doc) % ranges, "doc": doc, "first": first, "last": last, "run": None, "strings": None})
        parts: dict[int, list] = {}
        for (suffix, left), where in held.items():
            parts.setdefault(int.from_bytes(suffix[:8], "big") % ranges, []).append((suffix, left, where[0], len(where) > 1))
        runs = []
        for part in parts.values():
            part.sort(key=lambda s: s[0])
            shared, lengths, rests = front_code([s[0] for s in part])
            runs.append({"shared": shared, "lengths": lengths, "rests": rests,
                         "lefts": [s[1] for s in part], "docs": [s[2][0] for s in part],
                         "firsts": [s[2][1] for s in part], "settled": [s[3] for s in part]})
        if runs:
            yield pd.DataFrame({"range": list(parts), "doc": 0, "first": 0, "last": 0, "run": runs, "strings": None})


def repeated_starts(members: list[tuple[int, bytes, bytes, int, int, bool]]) -> list[tuple[int, int, int]]:
    """Runs (doc, first, last) of string starts that occur in more than one member of a group.

    Members share their prefix and are given as: bytes shared with their closest
    neighbour from the anchor on, suffix, left context, doc, first start, settled.
    """
    hashes, owner = [], []
    for i, (agreed, suffix, left, *_) in enumerate(members):
        count = len(left) + len(suffix) - LENGTH + 1
        # The string that starts d bytes before the anchor needs LENGTH - d bytes from there on.
        possible = min(count, max(0, len(left) - (LENGTH - agreed) + 1))
        if possible:
            hashes.append(Hashes(left + suffix).of(LENGTH)[:possible])
            owner.append(np.full(possible, i))
    if not hashes:
        return []
    found, owner = np.concatenate(hashes), np.concatenate(owner)
    _, index, count = np.unique(found, return_inverse=True, return_counts=True)
    start = np.arange(len(found)) - np.searchsorted(owner, owner)
    again = np.flatnonzero(count[index] > 1)
    if not len(again):
        return []
    cut = np.flatnonzero(np.r_[True, (np.diff(again) > 1) | (np.diff(owner[again]) > 0)])
    ends = np.r_[cut[1:], len(again)] - 1
    return [(members[m][3], members[m][4] + int(a), members[m][4] + int(b))
            for m, a, b in zip(owner[again[cut]], start[again[cut]], start[again[ends]]) if not members[m][5]]


def merge_range(frame: pd.DataFrame) -> pd.DataFrame:
    """Merge all runs of one range and find the repeated strings in it; settled rows pass through."""
    runs = list(frame["run"].dropna())
    decoded = [front_decode(r["shared"], r["lengths"], r["rests"]) for r in runs]
    settled = frame.loc[frame["run"].isna() & frame["strings"].isna(), ["doc", "first", "last"]]
    taken, group, found = [0] * len(runs), [], list(settled.itertuples(index=False, name=None))

    def close() -> None:
        if len(group) > 1:
            shared = [g[0] for g in group[1:]] + [0]
            found.extend(repeated_starts([
                (max(before if i else 0, after) - 8, *rest) for i, ((before, *rest), after) in enumerate(zip(group, shared))]))

    for run, shared, suffix in merge_runs(decoded):
        if shared < 8 + PREFIX:
            close()
            group = []
        i, own = taken[run], runs[run]
        taken[run] += 1
        group.append((shared, suffix[8:], own["lefts"][i], own["docs"][i], own["firsts"][i], own["settled"][i]))
    close()
    strings = np.frombuffer(b"".join(frame["strings"].dropna()), dtype=STRING)
    _, index, count = np.unique(strings["hash"], return_inverse=True, return_counts=True)
    again = strings[(count[index] > 1) & ~strings["settled"]]
    found.extend(zip(again["doc"].tolist(), again["start"].tolist(), again["start"].tolist()))
    return pd.DataFrame(found, columns=["doc", "first", "last"], dtype="int64")


def find_repeats(texts: DataFrame) -> DataFrame:
    """(doc, first, last): starts of repeated strings in texts (doc, text), in bytes."""
    key = Window.partitionBy("key")
    frequent = texts.sparkSession.sparkContext.broadcast(frequent_prefixes(texts))
    places = (texts.mapInPandas(lambda frames: anchor_rows(frames, frequent.value), "doc bigint, key bigint, place bigint")
              .withColumn("again", F.count("*").over(key)).where("place < 0 or again > 1")
              .groupBy("doc").agg(F.collect_list("place").alias("places")))
    ranges = RANGES_PER_PARTITION * int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    run = ("run struct<shared: array<int>, lengths: array<int>, rests: binary, lefts: array<binary>, "
           "docs: array<bigint>, firsts: array<int>, settled: array<boolean>>, strings binary")
    runs = texts.join(places, "doc").select("doc", "text", "places").mapInPandas(
        lambda frames: make_runs(frames, ranges, frequent.value), f"range bigint, doc bigint, first int, last int, {run}")
    return runs.groupBy("range").applyInPandas(merge_range, "doc bigint, first int, last int")


def remove_repeats(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add ``kept`` (the bytes left), ``n_bytes``, ``n_removed`` and ``n_spans`` to each row.

    Null texts count as empty; texts shorter than ``LENGTH`` bytes stay whole.
    Repeated rows are copies of each other and lose all strings of that length.
    The text column isn't returned.
    """
    doc = F.xxhash64(*[c for c in ("doc_id",) if c in docs.columns], text)
    keyed = docs.withColumns({"doc": doc, "text": F.coalesce(F.col(text), F.lit(""))})
    spans = find_repeats(keyed.select("doc", "text")).groupBy("doc").agg(
        F.array_sort(F.collect_list(F.struct("first", "last"))).alias("spans"))

    def cut(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in by_size(frames, "text"):
            made = []
            for body, own in zip(rows["text"], rows["spans"]):
                data, kept, at, removed = body.encode("utf-8", "replace"), [], 0, 0
                for span in own if own is not None else []:
                    if span["first"] > at or not removed:
                        kept.append(data[at:span["first"]])
                        removed += 1
                    at = max(at, span["last"] + LENGTH)
                left = b"".join(kept) + data[at:]
                made.append((left, len(data), len(data) - len(left), removed))
            yield rows.drop(columns=["text", "spans"]).assign(**dict(zip(("kept", "n_bytes", "n_removed", "n_spans"), zip(*made))))

    others = [c for c in docs.columns if c not in (text, "text", "doc", "spans", "kept", "n_bytes", "n_removed", "n_spans")]
    joined = keyed.join(spans, "doc", "left").select(*others, "text", "spans")
    schema = ", ".join([*(f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in others),
                        "kept binary, n_bytes bigint, n_removed bigint, n_spans bigint"])
    return joined.mapInPandas(cut, schema)


def document_repeats(spark: SparkSession, base: str) -> DataFrame:
    """What is left of every document without its repeated passages, as counts and a digest."""
    docs = read_corpus_table(spark, base, "documents").select("doc_id", "text")
    return remove_repeats(docs).select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
