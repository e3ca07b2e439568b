"""Keyed dedupe, fill down-then-up and the size-checked broadcast on built rows."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from rxpanel.operators.dedupe import keep_first, keep_max
from rxpanel.operators.fill import fill_downup
from rxpanel.operators.joins import broadcast_if_small


def _snapshots():
    rnd = random.Random(11)
    rows = []
    for npi in range(1, 30):
        for month in rnd.sample(range(1, 13), rnd.randint(1, 5)):
            rows.append((npi, 2020, month, rnd.choice(["A", "B", None]), rnd.randint(0, 3)))
    # Odd rows: a hot key with many repeats of one month, a null month, exact duplicates.
    rows += [(99, 2020, 7, "Z", i % 4) for i in range(500)]
    rows += [(98, 2020, None, "Q", 1), (98, 2020, None, "Q", 1), (98, 2020, 2, None, 0)]
    return rows


def _brute_latest(rows):
    best = {}
    for r in rows:
        key = (r[0], r[1])
        rank = (-1 if r[2] is None else r[2], r[3] is not None, r[3] or "", r[4])
        if key not in best or rank > best[key][0]:
            best[key] = (rank, r)
    return sorted(v[1] for v in best.values())


def test_keep_max_matches_brute_force_under_repartition(spark):
    rows = _snapshots()
    df = spark.createDataFrame(rows, "npi int, year int, month int, attr string, x int")
    want = _brute_latest(rows)
    for parts in [1, 3, 7]:
        got = keep_max(df.repartition(parts), ["npi", "year"],
                       [F.coalesce(F.col("month"), F.lit(-1))])
        got_rows = sorted(tuple(r) for r in got.select("npi", "year", "month", "attr", "x").collect())
        assert got_rows == want


def test_keep_first_respects_mixed_order(spark):
    rows = [(1, 2019, "b"), (1, 2021, None), (1, 2021, "a"), (2, 2018, None), (2, 2018, None)]
    df = spark.createDataFrame(rows, "npi int, year int, name string").repartition(2)
    got = keep_first(df, ["npi"], [F.col("year").desc(), F.col("name").asc_nulls_last()])
    assert sorted(tuple(r) for r in got.collect()) == [(1, 2021, "a"), (2, 2018, None)]


def _brute_fill(rows, columns):
    """Per group in order: null takes the previous non-null, else the next one."""
    out = []
    groups = {}
    for r in rows:
        groups.setdefault(r["g"], []).append(r)
    for g, items in groups.items():
        items = sorted(items, key=lambda r: r["t"])
        filled = [dict(r) for r in items]
        for c in columns:
            last = None
            for r in filled:
                if r[c] is None:
                    r[c] = last
                else:
                    last = r[c]
            nxt = None
            for r, orig in zip(reversed(filled), reversed(items)):
                if orig[c] is not None:
                    nxt = orig[c]
                elif r[c] is None:
                    r[c] = nxt
        out += filled
    return sorted(tuple(r[k] for k in ["g", "t", *columns]) for r in out)


def test_fill_downup_matches_brute_force(spark):
    rnd = random.Random(3)
    rows = []
    for g in range(12):
        for t in rnd.sample(range(10), rnd.randint(1, 6)):
            rows.append({"g": g, "t": t, "a": rnd.choice([None, None, "x", "y"]),
                         "b": rnd.choice([None, 1.5, 2.5])})
    # Odd group: every value missing stays missing.
    rows += [{"g": 50, "t": 0, "a": None, "b": None}, {"g": 50, "t": 1, "a": None, "b": None}]
    df = spark.createDataFrame(rows, "g int, t int, a string, b double").repartition(4)
    got = fill_downup(df, ["g"], [F.col("t").asc()], ["a", "b"])
    got_rows = sorted(tuple(r) for r in got.select("g", "t", "a", "b").collect())
    assert got_rows == _brute_fill(rows, ["a", "b"])
    again = fill_downup(got, ["g"], [F.col("t").asc()], ["a", "b"])
    assert sorted(tuple(r) for r in again.select("g", "t", "a", "b").collect()) == got_rows


def test_broadcast_only_below_limit(spark):
    small = spark.range(10)
    big = spark.range(50)
    assert "broadcast" in str(broadcast_if_small(small, max_rows=20)._jdf.queryExecution().logical()).lower()
    plan = str(broadcast_if_small(big, max_rows=20)._jdf.queryExecution().logical()).lower()
    assert "broadcast" not in plan
