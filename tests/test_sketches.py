"""Sketch jobs stay within their stated error of the exact answer (sf0.01)."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import functions as F

from rxpanel.functions.columns import generics_named
from rxpanel.plans import claims, payments
from rxpanel.plans.claims import glp1_extract
from rxpanel.sources.tables import Tables

# 2^14 HyperLogLog buckets: standard error about 0.8 %; allow five of them.
HLL_TOLERANCE = 0.04


def test_distinct_prescribers_sketch_close_to_exact(spark, sf001):
    extract = glp1_extract(Tables(spark, sf001).partd_claims(), distinct=False)
    exact = {(r[0], r[1]): r[2] for r in extract.groupBy("gnrc_name", "year")
             .agg(F.count_distinct("npi")).collect()}
    got = {(r["gnrc_name"], r["year"]): r["approx_prescribers"] for r in
           claims.approx_distinct_prescribers_by_generic_year(spark, sf001).collect()}
    assert set(got) == set(exact)
    for k, n in exact.items():
        assert abs(got[k] - n) <= max(1, HLL_TOLERANCE * n), (k, got[k], n)


def test_distinct_recipients_sketch_close_to_exact(spark, sf001):
    p = Tables(spark, sf001).op_payments().where(F.col("covered_recipient_npi").isNotNull())
    labelled = p.select("covered_recipient_npi", "program_year",
                        F.explode(generics_named(payments.NAMES)).alias("gnrc_name"))
    exact = {(r[0], r[1]): r[2] for r in labelled.groupBy("gnrc_name", "program_year")
             .agg(F.count_distinct("covered_recipient_npi")).collect()}
    got = payments.approx_distinct_paid_recipients(spark, sf001).collect()
    est_col = [c for c in got[0].asDict() if c not in ("gnrc_name", "program_year")][0]
    got = {(r["gnrc_name"], r["program_year"]): r[est_col] for r in got}
    assert set(got) == set(exact)
    for k, n in exact.items():
        assert abs(got[k] - n) <= max(1, HLL_TOLERANCE * n), (k, got[k], n)


def test_amount_quantiles_within_rank_error(spark, sf001):
    p = Tables(spark, sf001).op_payments().where(F.col("total_amount_usd").isNotNull())
    rows = payments.labelled_records(p, ["program_year", "total_amount_usd"]).toPandas()
    got = payments.approx_payment_amount_quantiles(spark, sf001).collect()
    assert len(got) == rows.groupby(["gnrc_name", "program_year"]).ngroups
    for r in got:
        values = np.sort(rows[(rows.gnrc_name == r["gnrc_name"])
                              & (rows.program_year == r["program_year"])].total_amount_usd.to_numpy())
        n = len(values)
        assert r["n_rows"] == n
        slack = math.ceil(n / 10000) + 1
        for q, v in [(0.5, r["median_amount"]), (0.9, r["p90_amount"])]:
            rank = math.ceil(q * n) - 1
            lo = values[max(0, rank - slack)]
            hi = values[min(n - 1, rank + slack)]
            assert lo <= v <= hi, (r["gnrc_name"], r["program_year"], q, v, lo, hi)
