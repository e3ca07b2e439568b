"""Study tables and panel jobs against brute-force pandas (sf0.01 and odd tables).

The analysis set is small at this size, so it is collected once and every
table is recomputed from it row by row in pandas and numpy.
"""

from __future__ import annotations

import os

import pandas as pd
import pytest

from rxpanel import constants as C
from rxpanel.plans import panel, providers, study_tables
from rxpanel.sources.tables import Tables

from .brute import welch


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def base(request, data_dir) -> str:
    return os.path.join(data_dir, request.param)


@pytest.fixture(scope="module")
def analysis(spark, base) -> pd.DataFrame:
    return panel.stored_analysis_set(spark, base).toPandas()


def _check_welch(row, want, rel=1e-6):
    assert row["n_a"] == want["n_a"] and row["n_b"] == want["n_b"]
    for k in ["mean_a", "mean_b", "t", "df", "p"]:
        if want.get(k) is None:
            assert row[k] is None, k
        else:
            assert row[k] == pytest.approx(want[k], rel=rel, abs=1e-9), k


def test_table1_welch_overall(spark, base, analysis):
    a = analysis.copy()
    a["ind"] = a.groupby("npi")["payment_encounter"].transform("max")
    want = welch(a.loc[a.ind == 1, "tot_day_suply"].tolist(), a.loc[a.ind == 0, "tot_day_suply"].tolist())
    row = study_tables.table1_welch_overall(spark, base).first().asDict()
    _check_welch(row, want)
    assert row["npi_a"] == a.loc[a.ind == 1, "npi"].nunique()


def test_table1_welch_by_year(spark, base, analysis):
    a = analysis.copy()
    a["ind"] = a.groupby(["npi", "year"])["payment_encounter"].transform("max")
    got = {r["label"]: r.asDict() for r in study_tables.table1_welch_by_year(spark, base).collect()}
    years = sorted(y for y in a.year.unique() if C.COUNTY_YEARS[0] <= y <= C.COUNTY_YEARS[-1])
    assert sorted(got) == [str(y) for y in years]
    for y in years:
        s = a[a.year == y]
        want = welch(s.loc[s.ind == 1, "tot_day_suply"].tolist(), s.loc[s.ind == 0, "tot_day_suply"].tolist())
        _check_welch(got[str(y)], want)


def test_table1_welch_by_drug(spark, base, analysis):
    a = analysis.copy()
    a["ind"] = a.groupby(["npi", "gnrc_name"])["payment_encounter"].transform("max")
    got = {r["label"]: r.asDict() for r in study_tables.table1_welch_by_drug(spark, base).collect()}
    assert sorted(got) == sorted(a.gnrc_name.unique())
    for g, s in a.groupby("gnrc_name"):
        want = welch(s.loc[s.ind == 1, "tot_day_suply"].tolist(), s.loc[s.ind == 0, "tot_day_suply"].tolist())
        _check_welch(got[g], want)


def test_table1_means_by_year(spark, base, analysis):
    a = analysis.copy()
    a["ind"] = a.groupby(["npi", "year"])["payment_encounter"].transform("max")
    want = a.groupby(["ind", "year"]).agg(m=("tot_day_suply", "mean"), n=("npi", "size"))
    got = study_tables.table1_mean_days_by_year(spark, base).collect()
    assert len(got) == len(want)
    for r in got:
        w = want.loc[(r["pay_indicator"], r["year"])]
        assert r["n_rows"] == w.n and r["mean_days_supply"] == pytest.approx(w.m, rel=1e-9)


def test_pay_indicator_by_npi(spark, base, analysis):
    a = analysis
    got = {r["npi"]: r for r in panel.pay_indicator_by_npi(spark, base).collect()}
    assert len(got) == a.npi.nunique()
    for npi, s in a.groupby("npi"):
        r = got[npi]
        assert r["pay_indicator"] == s.payment_encounter.max()
        assert r["n_rows"] == len(s)
        assert r["paid_years"] == s.loc[s.payment_encounter == 1, "year"].nunique()


def test_benes_welch_uses_imputed_totals(spark, base, analysis):
    a = analysis.copy()
    suppressed = a.tot_benes.isna()
    a["b5"] = a.tot_benes.where(~suppressed, a.prscrb_in_partd.map({1: 5.0, 0: 0.0}))
    per = a.groupby("npi").agg(total=("b5", "sum"), ind=("payment_encounter", "max"))
    want = welch(per.loc[per.ind == 0, "total"].tolist(), per.loc[per.ind == 1, "total"].tolist())
    _check_welch(study_tables.table2_benes_welch(spark, base).first().asDict(), want)


def test_total_days_by_provider_welch(spark, base, analysis):
    per = analysis.groupby("npi").agg(total=("tot_day_suply", "sum"), ind=("payment_encounter", "max"))
    want = welch(per.loc[per.ind == 1, "total"].tolist(), per.loc[per.ind == 0, "total"].tolist())
    _check_welch(study_tables.welch_total_days_by_provider(spark, base).first().asDict(), want)


def test_payment_amount_by_specialty_year(spark, base, analysis):
    paid = analysis[(analysis.prscrb_in_partd == 1) & (analysis.payment_encounter == 1)]
    per = paid.groupby(["prscrbr_type", "year", "npi"], dropna=False).total_payment.max().reset_index()
    got = panel.payment_amount_by_specialty_year(spark, base).collect()
    assert len(got) == per.groupby(["prscrbr_type", "year"], dropna=False).ngroups
    for r in got:
        key = per.prscrbr_type.isna() if r["prscrbr_type"] is None else per.prscrbr_type == r["prscrbr_type"]
        s = per[key & (per.year == r["year"])].total_payment.sort_values().to_numpy()
        assert r["n_paid_prescribers"] == len(s)
        assert r["total_amount"] == pytest.approx(s.sum(), rel=1e-9)
        assert r["median_amount"] == s[max(0, -(-len(s) // 2) - 1)]


def test_grid_covers_each_provider_year_and_generic(spark, base):
    rows = panel.with_enu_year(providers.claims_with_provider_frame(Tables(spark, base))).select(
        "npi", "gnrc_name", "enu_year").toPandas()
    names = set(rows.gnrc_name.dropna())
    want = set()
    for npi, enu in rows[["npi", "enu_year"]].drop_duplicates().itertuples(index=False):
        for y in range(max(int(enu), C.PANEL_START), C.PANEL_END + 1):
            for g in names:
                want.add((npi, y, g))
    grid = panel.provider_year_grid(spark, base).toPandas()
    got = set(grid.itertuples(index=False, name=None))
    assert len(grid) == len(got)
    assert got == want


def test_grid_is_the_same_for_any_number_of_name_buckets(spark):
    rows = spark.createDataFrame(
        [(1, 2019.0, "A"), (1, 2019.0, "B"), (2, 2021.0, "C"), (3, 2010.0, None), (3, 2010.0, "D")],
        "npi bigint, enu_year double, gnrc_name string")
    one = panel.provider_year_grid_frame(rows)
    bucketed = panel.provider_year_grid_frame(rows, names_per_bucket=2)
    assert sorted(map(tuple, bucketed.collect()), key=str) == sorted(map(tuple, one.collect()), key=str)
    assert bucketed.count() == (5 + 3 + 6) * 5
    plan = bucketed._jdf.queryExecution().executedPlan().toString()
    assert "Cartesian" not in plan and "NestedLoop" not in plan
