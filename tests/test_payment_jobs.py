"""Payment dedupe and first-payment-versus-prescribing jobs against pandas."""

from __future__ import annotations

import math
import os
import re

import pandas as pd
import pytest

from rxpanel import constants as C
from rxpanel import session
from rxpanel.plans import claims, panel, payments
from rxpanel.sources.tables import Tables

KEY = ["npi", "year", "drug_name_1", "drug_name_2", "drug_name_3", "drug_name_4"]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def base(request, data_dir) -> str:
    return os.path.join(data_dir, request.param)


def _same(a, b) -> bool:
    if a is None or (isinstance(a, float) and math.isnan(a)):
        return b is None or (isinstance(b, float) and math.isnan(b))
    return a == b


def test_payment_dedupe_keeps_one_whole_row_per_key(spark, base):
    raw = Tables(spark, base).op_payments().toPandas()
    got = payments.payment_dedupe(spark, base).toPandas()
    raw_key = raw.rename(columns={"covered_recipient_npi": "npi", "file_year": "year"})
    groups = raw_key.groupby(KEY, dropna=False)
    assert len(got) == groups.ngroups
    # Names are compared as delivered and upper-cased afterwards, so groups
    # differing only in case share one upper-cased key in the output.
    upper = raw_key.assign(**{c: raw_key[c].str.upper() for c in KEY[2:]})
    assert got.drop_duplicates(KEY).shape[0] == upper.drop_duplicates(KEY).shape[0]
    by_record = raw_key.groupby("record_id")
    totals = raw_key.groupby(["npi", "year"], dropna=False).agg(
        n=("record_id", "size"), amount=("total_amount_usd", "sum"))
    for r in got.itertuples(index=False):
        src = by_record.get_group(r.record_id)
        match = src[src.npi.apply(lambda v: _same(v, r.npi)) & (src.year == r.year)]
        assert len(match) >= 1
        row = match.iloc[0]
        for c in ["drug_name_1", "drug_name_2", "drug_name_3", "drug_name_4", "drug_name_5"]:
            want = row[c].upper() if isinstance(row[c], str) else None
            assert _same(getattr(r, c), want), c
        if pd.isna(r.npi):
            nulls = totals[totals.index.get_level_values(0).isna()]
            t = nulls[nulls.index.get_level_values(1) == r.year].iloc[0]
        else:
            t = totals.loc[(r.npi, r.year)]
        assert r.num_payments == t.n
        assert r.total_payment == pytest.approx(t.amount, rel=1e-9)


def test_payment_before_first_prescription(spark, base):
    rx = claims.glp1_claims_extract(spark, base).toPandas()
    paid = payments.payment_generic_labels(spark, base).toPandas()
    rx = rx[rx.npi.notna() & rx.gnrc_name.isin(C.GENERICS)]
    paid = paid[paid.npi.notna() & paid.gnrc_name.isin(C.GENERICS)]
    first_rx = rx.groupby(["npi", "gnrc_name"]).year.min()
    first_paid = paid.groupby(["npi", "gnrc_name"]).year.min()
    got = {(r["npi"], r["gnrc_name"]): r for r in panel.payment_before_first_prescription(spark, base).collect()}
    keys = set(first_rx.index) | set(first_paid.index)
    assert set(got) == keys
    for k in keys:
        r = got[k]
        a = first_rx.get(k)
        b = first_paid.get(k)
        assert _same(r["first_rx_year"], None if a is None else int(a))
        assert _same(r["first_paid_year"], None if b is None else int(b))
        assert r["paid_first"] == (None if a is None or b is None else bool(b < a))


def test_totals_at_all_levels_use_more_tasks_for_larger_inputs(spark, sf0001, monkeypatch):
    whole = payments.payment_totals_all_levels(spark, sf0001)
    monkeypatch.setattr(session, "PARTITION_BYTES", 10_000)
    spread = payments.payment_totals_all_levels(spark, sf0001)
    plan = spread._jdf.queryExecution().executedPlan().toString()
    by_recipient = [int(n) for n in re.findall(r"hashpartitioning\(covered_recipient_npi#\d+L, (\d+)\)", plan)]
    assert by_recipient and min(by_recipient) > int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = [c for c in whole.columns if c != "total_amount"]
    assert whole.select(*keys).exceptAll(spread.select(*keys)).isEmpty()
    assert whole.count() == spread.count()
