"""Regression and matched comparison on small rows, against plain least squares and loops."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest

from rxpanel import constants as C
from rxpanel.plans.payment_effect import matched_comparison, payment_regression
from rxpanel.plans.study_tables import study_flow, study_tables_report


def _least_squares(rows):
    """Estimate and clustered error from one column per provider and per year."""
    npis, years = sorted({r[1] for r in rows}), sorted({r[2] for r in rows})
    constants = np.array([[float(r[1] == n) for n in npis] + [float(r[2] == y) for y in years] for r in rows])
    x, y = (np.array([float(r[i]) for r in rows]) for i in (4, 3))
    rest = x - constants @ np.linalg.lstsq(constants, x, rcond=None)[0]
    if np.abs(rest).max() < 1e-9:
        return None, None
    both = np.column_stack([constants, x])
    fit = np.linalg.lstsq(both, y, rcond=None)[0]
    errors = (y - both @ fit) * rest
    clusters = [sum(e for e, r in zip(errors, rows) if r[1] == n) for n in npis]
    return fit[-1], math.sqrt(sum(c * c for c in clusters)) / (rest @ rest)


def test_payment_regression_equals_least_squares(spark):
    chance = random.Random(5)
    rows = []
    for npi in range(30):
        for year in range(chance.choice([2018, 2020, 2023]), 2024):
            paid = int(chance.random() < 0.4)
            rows.append(("SEMAGLUTIDE", npi, year, npi * 10.0 + year % 7 + 25 * paid + chance.random() * 30, paid))
            rows.append(("DULAGLUTIDE", npi, year, chance.random() * 900, int(year >= 2021)))  # the years explain it
    rows += [("EXENATIDE", 1, 2019, 4.0, 0)]
    got = {r.gnrc_name: r for r in payment_regression(
        spark.createDataFrame(rows, "gnrc_name string, npi bigint, year int, days double, paid int")).collect()}
    assert set(got) == set(C.STUDIED_GENERICS)
    for generic in got:
        mine = [r for r in rows if r[0] == generic]
        row = got[generic]
        assert (row.n_obs, row.n_paid, row.n_providers) == (len(mine), sum(r[4] for r in mine), len({r[1] for r in mine}))
        estimate, error = _least_squares(mine) if mine else (None, None)
        if estimate is None:
            assert row.estimate is None and row.std_error is None
        else:
            assert row.estimate == pytest.approx(estimate, rel=1e-8)
            assert row.std_error == pytest.approx(error, rel=1e-8)


def test_matched_comparison_equals_loops(spark):
    chance = random.Random(6)
    rows = [("TIRZEPATIDE", npi, chance.random() * 100, int(chance.random() < 0.4),
             chance.choice(["Nurse", "Internist", None]), chance.choice(["M", "F", "", None]),
             chance.choice([2001.0, 2002.0, None])) for npi in range(150)]
    got = {r.gnrc_name: r for r in matched_comparison(spark.createDataFrame(
        rows, "gnrc_name string, npi bigint, days double, paid int, classification string, pgender string, enu_year double"))
        .collect()}
    assert set(got) == set(C.STUDIED_GENERICS)

    def alike(row, paid):
        ok = row[4] is not None and row[5] in ("M", "F") and row[6] is not None
        return [r for r in rows if ok and r[3] == paid and r[4:] == row[4:]]

    matched = [r for r in rows if alike(r, 1 - r[3])]
    paid = [r for r in matched if r[3]]
    row = got["TIRZEPATIDE"]
    assert (row.n_paid, row.n_unpaid, row.n_unmatched) == (len(paid), len(matched) - len(paid), len(rows) - len(matched))
    assert row.diff_raw == pytest.approx(np.mean([r[2] for r in rows if r[3]]) - np.mean([r[2] for r in rows if not r[3]]))
    assert row.diff_matched == pytest.approx(np.mean([r[2] - np.mean([u[2] for u in alike(r, 0)]) for r in paid]))
    empty = got["EXENATIDE"]
    assert (empty.n_paid, empty.n_unpaid, empty.n_unmatched, empty.diff_raw, empty.diff_matched) == (0, 0, 0, None, None)


def test_study_flow_only_narrows_providers(spark, sf0001):
    rows = sorted(study_flow(spark, sf0001).collect())
    assert [r.stage for r in rows] == [1, 2, 3, 4, 5, 6]
    for earlier, later in zip(rows, rows[1:]):
        assert later.n_providers <= earlier.n_providers and later.n_paid <= earlier.n_paid
        assert later.n_rows <= earlier.n_rows or later.stage == 3


def test_report_has_every_comparison(spark, sf0001):
    rows = study_tables_report(spark, sf0001).collect()
    assert len({(r.study_table, r.label) for r in rows}) == len(rows) == 21
    for r in rows:
        if r.mean_paid is not None and r.mean_unpaid is not None:
            assert r["diff"] == pytest.approx(r.mean_paid - r.mean_unpaid)
        if r.t is not None:
            assert r.ci_low <= r["diff"] <= r.ci_high and r.t * r["diff"] >= 0
