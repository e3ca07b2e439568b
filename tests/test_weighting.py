"""Propensity weights, permutation tests and recipient overlaps against direct computations."""

from __future__ import annotations

import math
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from rxpanel import constants as C
from rxpanel.functions.columns import generics_named
from rxpanel.plans import payment_effect as effect
from rxpanel.plans import payments
from rxpanel.sources.tables import Tables


def test_weights_equal_gradient_ascent_over_providers(spark):
    random = np.random.default_rng(5)
    rows = [("SEMAGLUTIDE", i, float(random.integers(0, 900)), int(random.random() < 0.2 + 0.3 * (i % 3 == 0)), "abc"[i % 3],
             "MF"[i % 2], float(1990 + i % 31)) for i in range(300)]
    # Rows without a trait are left out, and a generic without unpaid providers has no difference.
    rows += [("SEMAGLUTIDE", 900, 5.0, 1, None, "M", 2000.0), ("DULAGLUTIDE", 1, 7.0, 1, "a", "F", 2001.0)]
    found = {r.gnrc_name: r for r in effect.weighted_comparison(spark.createDataFrame(
        rows, "gnrc_name string, npi long, days double, paid int, classification string, pgender string, enu_year double")).collect()}
    days, paid = np.array([r[2] for r in rows[:300]]), np.array([r[3] for r in rows[:300]])
    x = np.array([[1, *(r[4] == c for c in "abc"), r[5] == "M", (r[6] - 2000) / 10] for r in rows[:300]], dtype=float)
    b = np.zeros(6)
    for _ in range(100_000):
        b += 0.003 * (x.T @ (paid - 1 / (1 + np.exp(-x @ b))) - np.r_[0, b[1:]])
    w = np.exp(x @ b)[paid == 0]
    row = found["SEMAGLUTIDE"]
    assert (row.n_paid, row.n_unpaid) == (paid.sum(), 300 - paid.sum())
    assert row.diff_raw == pytest.approx(days[paid == 1].mean() - days[paid == 0].mean())
    assert row.diff_weighted == pytest.approx(days[paid == 1].mean() - np.average(days[paid == 0], weights=w), rel=1e-5)
    assert row.n_effective == pytest.approx(w.sum() ** 2 / (w * w).sum(), rel=1e-5)
    assert tuple(found["DULAGLUTIDE"])[1:] == (1, 0, None, None, None)
    assert set(found) == set(C.STUDIED_GENERICS)


def test_permutation_share_is_near_the_exact_one(spark):
    days, paid = [0.0, 0.0, 30.0, 30.5, 90.0, 120.0, 15.0, 60.0, 0.0, 45.0], {2, 4, 5}
    exact = [sum(days[i] for i in chosen) for chosen in combinations(range(10), 3)]
    usual, observed = 3 * sum(days) / 10, sum(days[i] for i in paid)
    p = np.mean([abs(s - usual) >= abs(observed - usual) - 1e-9 for s in exact])
    rows = spark.createDataFrame([("X", i, d, int(i in paid)) for i, d in enumerate(days)] + [("Y", 1, 1.0, 1)],
                                 "gnrc_name string, npi long, days double, paid int")
    runs = [{r.gnrc_name: r for r in effect.permutation_test(r, ["X", "Y", "Z"]).collect()} for r in (rows, rows.repartition(3, "npi"))]
    assert runs[0] == runs[1]
    assert abs(runs[0]["X"].p_permutation - p) <= 0.002 + 4 * math.sqrt(p * (1 - p) / 1000)
    assert [tuple(runs[0][g])[1:] for g in "YZ"] == [(1, 0, None, None, None), (0, 0, None, None, None)]


def test_outcomes_cover_every_prescriber(spark, sf0001):
    outcomes = effect.days_supply_permutation_test(spark, sf0001).collect()
    prescribers = effect.glp1_extract(Tables(spark, sf0001).partd_claims()).select("npi").distinct().count()
    assert {r.n_paid + r.n_unpaid for r in outcomes} == {prescribers} and len(outcomes) == 6
    assert len(effect.propensity_weighted_comparison(spark, sf0001).collect()) == 5


def test_overlap_of_recipients(spark, sf001):
    rows = Tables(spark, sf001).op_payments().where("covered_recipient_npi is not null").select(
        "covered_recipient_npi", "program_year", F.explode(generics_named(C.PAYMENT_NAME_COLUMNS)).alias("g")).collect()
    groups: dict = {}
    for r in rows:
        groups.setdefault((r.g, r.program_year), set()).add(r.covered_recipient_npi)
    found = payments.paid_recipient_overlap(spark, sf001).collect()
    assert len(found) == len(groups) * (len(groups) - 1) // 2
    for r in found:
        a, b = groups[r.gnrc_a, r.year_a], groups[r.gnrc_b, r.year_b]
        slack = 0 if len(a | b) <= 100 else 0.05 * len(a | b)
        assert max(abs(r.n_a - len(a)), abs(r.n_b - len(b)), abs(r.n_both - len(a & b))) <= slack
