"""Order MinHash: text fingerprints whose likeness follows the edit distance.

Every run of ``RUN_CHARS`` characters is numbered by its occurrence, so repeats
count. For each slot of a fingerprint the numbered runs are hashed anew, the two
smallest are taken in the order in which they stand in the text, and that pair is
hashed. Two texts agree in a slot when they share both runs in the same order.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rxpanel.llm.batches import map_texts

RUN_CHARS = 8
SLOTS = 32
CHOSEN = 2
SLOT_DIGITS = 4

# Odd, so that each factor maps 32-bit numbers one to one.
_FACTORS = np.random.default_rng(11).integers(1 << 30, 1 << 31, SLOTS, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_PRIME, _MIX = np.uint64(1099511628211), np.uint64(0x9E3779B97F4A7C15)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * _MIX
    return x ^ (x >> np.uint64(29))


def numbered_runs(text: str) -> tuple[np.ndarray, np.ndarray]:
    """A hash for each run of characters with its occurrence number, and where the run starts."""
    code = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype=np.uint32).astype(np.uint64)
    count = max(len(code) - RUN_CHARS + 1, 1)
    run = np.zeros(count, dtype=np.uint64)
    for i in range(min(RUN_CHARS, len(code))):
        run = run * _PRIME + code[i:i + count] + np.uint64(1)
    # Sorting hash and position as one number brings equal runs together in text order.
    bits = np.uint64(max(int(count - 1).bit_length(), 1))
    both = np.sort(_mixed(run) >> bits << bits | np.arange(count, dtype=np.uint64))
    run, place = both >> bits, both & ((np.uint64(1) << bits) - np.uint64(1))
    index = np.arange(count)
    number = index - np.maximum.accumulate(np.where(np.r_[True, run[1:] != run[:-1]], index, 0))
    return _mixed(run * _PRIME + number.astype(np.uint64)), place.astype(np.int64)


def fingerprint(text: str, block: int = 4096) -> str:
    """``SLOTS`` groups of hexadecimal digits; all zero for an empty text."""
    if not text:
        return "0" * SLOT_DIGITS * SLOTS
    runs, place = numbered_runs(text)
    # About 16 runs fall below this bound in each slot; if fewer than two do, all are ranked.
    bound = np.uint32(min(2 ** 32 - 1, 16 * 2 ** 32 // len(runs)))
    short = (runs >> np.uint64(32)).astype(np.uint32)
    slots, picks, values = [], [], []
    for start in range(0, len(runs), block):
        value = short[start:start + block] * _FACTORS[:, None]
        slot, at = np.divmod(np.flatnonzero(value <= bound), value.shape[1])
        slots.append(slot)
        picks.append(at + start)
        values.append(value[slot, at])
    slot, pick, value = map(np.concatenate, (slots, picks, values))
    chosen = min(CHOSEN, len(runs))
    found = np.bincount(slot, minlength=SLOTS)
    order = np.lexsort((value, slot))
    first = np.cumsum(found) - found
    best = np.empty((SLOTS, chosen), dtype=np.int64)
    full = found >= chosen
    for i in range(chosen):
        best[full, i] = pick[order[first[full] + i]]
    for s in np.flatnonzero(~full):
        best[s] = np.argsort(short * _FACTORS[s], kind="stable")[:chosen]
    best = np.take_along_axis(best, np.argsort(place[best], axis=1), axis=1)
    pair = np.zeros(SLOTS, dtype=np.uint64)
    for i in range(chosen):
        pair = _mixed(pair * _PRIME + runs[best[:, i]])
    return (pair >> np.uint64(64 - 4 * SLOT_DIGITS)).astype(">u2").tobytes().hex()


def add_order_fingerprints(df: DataFrame, columns: dict[str, str]) -> DataFrame:
    """Add a fingerprint column for each text column: ``columns`` maps new names to text columns.

    Null texts count as empty. Equal texts have equal fingerprints. All rows and
    columns stay; columns named like a new one are replaced.
    """
    def make() -> Callable[[list[str]], dict[str, list]]:
        return lambda texts: {"_fingerprint": [fingerprint(t) for t in texts]}

    for name, text in columns.items():
        df = map_texts(df, text, "_fingerprint string", make).withColumn(name, F.col("_fingerprint")).drop("_fingerprint")
    return df


def likeness(a: Column, b: Column) -> Column:
    """Share of slots in which two fingerprints agree."""
    same = F.filter(F.sequence(F.lit(0), F.lit(SLOTS - 1)), lambda i: F.substring(
        a, i * SLOT_DIGITS + 1, F.lit(SLOT_DIGITS)) == F.substring(b, i * SLOT_DIGITS + 1, F.lit(SLOT_DIGITS)))
    return F.size(same) / F.lit(float(SLOTS))
