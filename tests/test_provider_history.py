"""Attribute history spans against a brute-force walk over built snapshots."""

from __future__ import annotations

import datetime as dt
import random

from rxpanel.plans.providers import HISTORY_ATTRIBUTES, attribute_history

SCHEMA = ("npi bigint, year int, month int, taxonomy_code string, grouping string, "
          "classification string, specialization string, pgender string, ploczip string, "
          "pcredential string, enumeration_date string")


def _snap(npi, year, month, zip_, cred, tax):
    return (npi, year, month, tax, None, None, None, "M", zip_, cred, "01/01/2010")


def _rows():
    rnd = random.Random(5)
    rows = []
    for npi in range(1, 25):
        for year in (2019, 2020, 2021):
            for month in sorted(rnd.sample(range(1, 13), rnd.randint(1, 4))):
                rows.append(_snap(npi, year, month, rnd.choice(["89501", "89502", None]),
                                  rnd.choice(["MD", "DO"]), rnd.choice(["207R", None])))
    # Odd rows: a missing month, an exact repeat, and a value that returns later.
    rows += [_snap(90, 2020, None, "10001", "MD", "X"), _snap(90, 2020, 3, "10001", "MD", "X"),
             _snap(90, 2020, 3, "10001", "MD", "X"), _snap(90, 2020, 6, "10002", "MD", "X"),
             _snap(90, 2021, 1, "10001", "MD", "X")]
    return rows


def _brute(rows):
    def null_low(v):
        return (v is not None, v or "")

    per = {}
    for r in rows:
        npi, year, month = r[0], r[1], r[2]
        period = year * 100 + (month or 0)
        attrs = (r[8], r[9], r[3])
        key = (npi, period)
        if key not in per or tuple(map(null_low, attrs)) > tuple(map(null_low, per[key])):
            per[key] = attrs
    out = []
    for npi in sorted({k[0] for k in per}):
        periods = sorted(p for n, p in per if n == npi)
        spans = []
        for p in periods:
            a = per[(npi, p)]
            if spans and spans[-1]["attrs"] == a:
                spans[-1]["last"] = p
                spans[-1]["n"] += 1
            else:
                spans.append({"attrs": a, "from": p, "last": p, "n": 1})

        def day(p):
            return dt.date(p // 100, max(p % 100, 1), 1)

        for i, s in enumerate(spans):
            nxt = spans[i + 1]["from"] if i + 1 < len(spans) else None
            out.append((npi, i + 1, *s["attrs"], day(s["from"]), None if nxt is None else day(nxt),
                        day(s["last"]), s["n"], nxt is None))
    return sorted(out, key=str)


def test_attribute_history_matches_brute_force(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, SCHEMA).repartition(3)
    got = attribute_history(df).select("npi", "span", *HISTORY_ATTRIBUTES, "valid_from", "valid_to",
                                       "last_seen", "n_snapshots", "is_current")
    assert sorted(map(tuple, got.collect()), key=str) == _brute(rows)
