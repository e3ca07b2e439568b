"""SimHash near-duplicates found with tables of distances to reference fingerprints.

A fingerprint has one bit for the majority of its shingles' hash bits. For every
distinct fingerprint a table holds the Hamming distances to a set of reference
fingerprints, taken separately over four quarters of the bits. Two fingerprints
that differ in two bits at most agree on all distances of two quarters at least,
so pairs meet by an equality join on those. Pairs whose distance to any whole
reference differs by more than two are discarded (triangle inequality), and the
rest are verified bit by bit.

Where many fingerprints agree on two quarters, as in a large group of edited
copies, pairing them would grow with the square of the group. There each one
meets its neighbours at the fingerprints one bit away instead: two fingerprints
are at most two bits apart exactly when they share such a neighbour.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from itertools import combinations

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rxpanel.llm.batches import map_texts, read_corpus_table
from rxpanel.llm.components import connected_components
from rxpanel.sources.files import write_checkpoint

SHINGLE_WORDS = 3
MAX_BITS = 2
HASH_SEED = 42
REFERENCES = 8
PAIRED_UP_TO = 24  # fingerprints that agree on two quarters and are still compared in pairs
_LANES = np.uint64(0x0101010101010101)


def shingle_hashes(text: str, words: int = SHINGLE_WORDS) -> list[int]:
    """XXH64 of each run of ``words`` words, repeats included; A-Z count as lower case."""
    found = text.encode("utf-8", "replace").lower().split()
    if len(found) > words:
        found = map(b" ".join, zip(*(found[i:] for i in range(words))))
    else:
        found = [b" ".join(found)] if found else []
    return [xxhash.xxh64_intdigest(s, HASH_SEED) for s in found]


def simhash(texts: list[str], words: int = SHINGLE_WORDS) -> np.ndarray:
    """Fingerprints (unsigned 64-bit); a text without words has fingerprint zero."""
    hashes = [shingle_hashes(t, words) for t in texts]
    counts = np.array([len(h) for h in hashes], dtype=np.int64)
    flat = np.fromiter((h for own in hashes for h in own), dtype=np.uint64, count=int(counts.sum()))
    if not len(flat):
        return np.zeros(len(texts), dtype=np.uint64)
    # Eight counters share a 64-bit number, so at most 255 hashes are added up at once.
    text = np.repeat(np.arange(len(texts)), counts)
    within = np.arange(len(flat)) - np.repeat(np.cumsum(counts) - counts, counts)
    starts = np.flatnonzero(within % 255 == 0)
    ones = np.zeros((len(texts), 64), dtype=np.int64)
    for bit in range(8):
        part = np.add.reduceat((flat >> np.uint64(bit)) & _LANES, starts)
        np.add.at(ones[:, bit::8], text[starts], part.astype("<u8").view(np.uint8).reshape(-1, 8))
    major = ones * 2 > counts[:, None]
    return np.packbits(major, axis=1, bitorder="little").view("<u8").ravel().astype(np.uint64)


def add_fingerprints(df: DataFrame, text: str = "text", words: int = SHINGLE_WORDS) -> DataFrame:
    """Add ``fingerprint`` (long) to each row; null and empty texts get zero."""
    def make() -> Callable[[list[str]], dict[str, list]]:
        return lambda texts: {"fingerprint": simhash(texts, words).astype(np.int64).tolist()}

    return map_texts(df, text, "fingerprint bigint", make)


def _reference_fingerprints() -> list[int]:
    draw = np.random.default_rng(7)
    return [int(x) for x in draw.integers(-2 ** 63, 2 ** 63, REFERENCES, dtype=np.int64)]


def _distance(a: Column, b: Column) -> Column:
    return F.bit_count(a.bitwiseXOR(b))


def fingerprint_links(fingerprints: DataFrame) -> DataFrame:
    """Edges (a, b) that connect all distinct fingerprints at most two bits apart.

    Takes one column ``fingerprint`` without repeats. Edges join fingerprints of
    one component only; within large dense groups they form stars, not all pairs.
    """
    fp = F.col("fingerprint")
    references = _reference_fingerprints()
    quarters = [F.xxhash64(*[F.bit_count((fp.bitwiseXOR(F.lit(r))).bitwiseAND(F.lit(0xFFFF << s if s < 48 else -1 << 48)))
                             for r in references]) for s in (0, 16, 32, 48)]
    table = fingerprints.select(fp, *[q.alias(f"q{i}") for i, q in enumerate(quarters)])
    keys = table.select(fp, F.explode(F.array(*[
        F.xxhash64(F.lit(f"{i}-{j}"), f"q{i}", f"q{j}") for i, j in combinations(range(4), 2)])).alias("agreed"))
    size = keys.groupBy("agreed").agg(F.count("*").alias("members")).where("members > 1")
    met = write_checkpoint(keys.join(size, "agreed"), "simhash-candidates")

    few = met.where(F.col("members") <= PAIRED_UP_TO)
    one, other = F.col("x.fingerprint"), F.col("y.fingerprint")
    near = reduce(lambda a, b: a & b, [
        F.abs(_distance(one, F.lit(r)) - _distance(other, F.lit(r))) <= MAX_BITS for r in references])
    pairs = (few.alias("x").join(few.alias("y"), (F.col("x.agreed") == F.col("y.agreed")) & (one < other) & near)
             .where(_distance(one, other) <= MAX_BITS).select(one.alias("a"), other.alias("b")))

    dense = met.where(F.col("members") > PAIRED_UP_TO).select("fingerprint").distinct()
    flips = F.array(F.lit(0).cast("long"), *[F.lit(1 << b if b < 63 else -1 << 63) for b in range(64)])
    around = dense.select(fp, F.explode(F.transform(flips, lambda m: fp.bitwiseXOR(m))).alias("neighbour"))
    first = around.groupBy("neighbour").agg(F.min("fingerprint").alias("first"), F.max("fingerprint").alias("last"))
    stars = around.join(first.where("first != last"), "neighbour").select(
        F.col("first").alias("a"), F.col("fingerprint").alias("b"))
    return pairs.union(stars.where("a != b")).distinct()


def near_duplicate_groups(fingerprinted: DataFrame, key: str = "doc_id") -> DataFrame:
    """Add ``component_id``, the smallest key linked to a row, to rows with a key and ``fingerprint``.

    Equal fingerprints are linked, those of empty texts too. Rows with a null key
    join a group by their fingerprint, but never name one unless all its keys are null.
    """
    nodes = write_checkpoint(fingerprinted.groupBy("fingerprint").agg(F.min(key).alias("least")), "simhash-nodes")
    roots = connected_components(fingerprint_links(nodes.select("fingerprint")))
    member = nodes.join(roots, nodes.fingerprint == roots.node, "left").select(
        "fingerprint", "least", F.coalesce("root", "fingerprint").alias("root"))
    least = member.groupBy("root").agg(F.min("least").alias("component_id"))
    return fingerprinted.join(member.join(least, "root").select("fingerprint", "component_id"), "fingerprint")


def drop_near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Keep, of each group of near-duplicates, the document with the smallest key.

    Rows that repeat a key are one document and stay or go together. Columns pass
    through unchanged.
    """
    prints = write_checkpoint(add_fingerprints(docs.select(key, text), text).select(key, "fingerprint"), "simhash")
    kept = near_duplicate_groups(prints, key).where(F.col(key).eqNullSafe(F.col("component_id")))
    kept = kept.select(F.col(key).alias("_kept")).distinct()
    return docs.join(kept, docs[key].eqNullSafe(kept["_kept"]), "left_semi")


def document_near_duplicates(spark: SparkSession, base: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    docs = read_corpus_table(spark, base, "documents").select("doc_id", "text")
    prints = write_checkpoint(add_fingerprints(docs).select("doc_id", "fingerprint"), "simhash")
    return near_duplicate_groups(prints).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
