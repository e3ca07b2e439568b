"""Panel and Table 2 jobs against brute-force pandas over the collected analysis set."""

from __future__ import annotations

import math
import os

import numpy as np
import pandas as pd
import pytest

from rxpanel import constants as C
from rxpanel.plans import panel, study_tables

from .brute import welch


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def base(request, data_dir) -> str:
    return os.path.join(data_dir, request.param)


@pytest.fixture(scope="module")
def analysis(spark, base) -> pd.DataFrame:
    return panel.stored_analysis_set(spark, base).toPandas()


def _approx(got, want, rel=1e-6):
    if want is None or (isinstance(want, float) and math.isnan(want)):
        return got is None
    return got == pytest.approx(want, rel=rel, abs=1e-9)


def _latest(a: pd.DataFrame) -> pd.DataFrame:
    """Each provider's latest row: greatest year, then study drug order, then brand."""
    order = {g: i for i, g in enumerate(C.STUDIED_GENERICS)}
    d = a.assign(_y=-a.year, _d=a.gnrc_name.map(order).fillna(len(order)),
                 _bn=a.brnd_name.isna(), _b=a.brnd_name.fillna(""))
    d = d.sort_values(["npi", "_y", "_d", "_bn", "_b", "tot_day_suply"], kind="mergesort")
    first = d.groupby("npi").head(1).set_index("npi")
    first["pay_indicator"] = a.groupby("npi").payment_encounter.max()
    return first


def test_mean_days_overall(spark, base, analysis):
    a = analysis.assign(ind=analysis.groupby("npi").payment_encounter.transform("max"))
    got = {r["pay_indicator"]: r for r in study_tables.table1_mean_days_overall(spark, base).collect()}
    for ind, s in a.groupby("ind"):
        r = got[ind]
        assert r["n_rows"] == len(s) and r["n_npi"] == s.npi.nunique()
        assert _approx(r["mean_days_supply"], s.tot_day_suply.mean(), rel=1e-9)


def test_years_of_practice(spark, base, analysis):
    latest = _latest(analysis)
    got = {r["npi"]: r for r in panel.years_of_practice(spark, base).collect()}
    assert len(got) == len(latest)
    for npi, w in latest.iterrows():
        r = got[npi]
        assert r["year"] == w.year and r["gnrc_name"] == w.gnrc_name
        assert r["pay_indicator"] == w.pay_indicator
        parts = str(w.enumeration_date).split("/") if w.enumeration_date is not None else []
        try:
            enu = float(parts[2]) if len(parts) >= 3 else None
        except ValueError:
            enu = None
        assert _approx(r["enu_year"], enu) and _approx(r["yrs_of_practice"], None if enu is None else w.year - enu)


def test_years_of_practice_welch(spark, base):
    yp = panel.years_of_practice(spark, base).toPandas()
    want = welch(yp.loc[yp.pay_indicator == 1, "yrs_of_practice"].tolist(),
                 yp.loc[yp.pay_indicator == 0, "yrs_of_practice"].tolist())
    r = study_tables.table2_years_practice_welch(spark, base).first()
    for k in ["t", "df", "p"]:
        assert _approx(r[k], want.get(k)), k


def test_gender_share_and_welch(spark, base, analysis):
    latest = _latest(analysis)
    g = latest.pgender.map({"M": 1, "F": 0})
    known = latest[g.notna()].assign(male=g[g.notna()])
    share = {r["pay_indicator"]: r for r in study_tables.table2_male_share(spark, base).collect()}
    for ind, s in known.groupby("pay_indicator"):
        assert share[ind]["n_providers"] == len(s) and share[ind]["n_male"] == int(s.male.sum())
    want = welch(known.loc[known.pay_indicator == 1, "male"].astype(float).tolist(),
                 known.loc[known.pay_indicator == 0, "male"].astype(float).tolist())
    r = study_tables.table2_gender_welch(spark, base).first()
    for k in ["t", "df", "p"]:
        assert _approx(r[k], want.get(k)), k


def test_days_supply_welch_by_specialty(spark, base, analysis):
    a = analysis.assign(ind=analysis.groupby("npi").payment_encounter.transform("max"))
    got = {r["label"]: r for r in study_tables.days_supply_welch_by_specialty(spark, base).collect()}
    assert len(got) == a.prscrbr_type.nunique(dropna=False)
    for t, s in a.groupby("prscrbr_type"):
        want = welch(s.loc[s.ind == 1, "tot_day_suply"].tolist(), s.loc[s.ind == 0, "tot_day_suply"].tolist())
        r = got[t]
        assert r["n_a"] == want["n_a"] and r["n_b"] == want["n_b"]
        for k in ["t", "df", "p"]:
            assert _approx(r[k], want.get(k)), (t, k)


def test_paid_share_and_counts_by_specialty_year(spark, base, analysis):
    rx = analysis[analysis.prscrb_in_partd == 1]
    got = {(r["prscrbr_type"], r["year"]): r for r in panel.paid_share_by_specialty_year(spark, base).collect()}
    assert len(got) == rx.groupby(["prscrbr_type", "year"], dropna=False).ngroups
    for (t, y), s in rx.groupby(["prscrbr_type", "year"]):
        r = got[(t, y)]
        assert r["n_prescribers"] == s.npi.nunique()
        assert r["n_paid"] == s.loc[s.payment_encounter == 1, "npi"].nunique()
    per = rx.groupby(["gnrc_name", "year", "npi"]).agg(paid=("payment_encounter", "max"),
                                                       days=("tot_day_suply", "sum")).reset_index()
    want = per.groupby(["gnrc_name", "year", "paid"]).agg(n=("npi", "size"), days=("days", "sum"))
    counts = panel.prescriber_counts_by_pay_status_year(spark, base).collect()
    assert len(counts) == len(want)
    for r in counts:
        w = want.loc[(r["gnrc_name"], r["year"], r["paid"])]
        assert r["n_prescribers"] == w.n and _approx(r["total_day_supply"], w.days, rel=1e-9)


def test_days_supply_around_first_payment(spark, base, analysis):
    per = analysis.groupby(["npi", "gnrc_name", "year"]).agg(
        days=("tot_day_suply", "sum"), paid=("payment_encounter", "max")).reset_index()
    got = {(r["npi"], r["gnrc_name"]): r for r in panel.days_supply_around_first_payment(spark, base).collect()}
    firsts = per[per.paid == 1].groupby(["npi", "gnrc_name"]).year.min()
    assert len(got) == len(firsts)
    days = per.set_index(["npi", "gnrc_name", "year"]).days
    for (npi, g), y in firsts.items():
        r = got[(npi, g)]
        before = days.get((npi, g, y - 1))
        after = days.get((npi, g, y + 1))
        assert r["first_paid_year"] == y
        assert _approx(r["days_before"], before) and _approx(r["days_after"], after)
        both = None if before is None or after is None else after - before
        assert _approx(r["change"], both)


def test_impute_suppressed_benes(spark, base, analysis):
    got = panel.impute_suppressed_benes(spark, base).toPandas()
    assert len(got) == len(analysis)
    fill = np.where(got.prscrb_in_partd == 1, 5.0, 0.0)
    want = got.tot_benes.where(got.tot_benes.notna(), fill)
    assert np.allclose(got.tot_benes_na5.to_numpy(dtype=float), want.to_numpy(dtype=float))
