"""County jobs against brute-force pandas over the collected provider-ZIP panel."""

from __future__ import annotations

import math
import os

import pandas as pd
import pytest

from rxpanel import constants as C
from rxpanel.functions.columns import zip5
from rxpanel.plans import county, panel, study_tables

from .brute import welch


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def base(request, data_dir) -> str:
    return os.path.join(data_dir, request.param)


@pytest.fixture(scope="module")
def zip_panel(spark, base) -> pd.DataFrame:
    return county.provider_zip_panel(spark, base).toPandas()


def test_zip_panel_rows_follow_analysis_set(spark, base, zip_panel):
    a = panel.stored_analysis_set(spark, base)
    keys = a.select("npi", "year", zip5("ploczip").alias("zip")).where("zip is not null").distinct()
    ctx = county.stored_context(spark, base).select("zip", "year")
    want = keys.join(ctx, ["zip", "year"]).count()
    assert len(zip_panel) == want
    assert not zip_panel.duplicated(["npi", "year", "zip"]).any()
    dens = zip_panel.population / zip_panel.area_sqmi.where(zip_panel.area_sqmi != 0)
    pd.testing.assert_series_equal(zip_panel.res_per_sqmi, dens, check_names=False)


def test_table3_matches_brute_force(spark, base, zip_panel):
    got = {r["measure"]: r.asDict() for r in study_tables.table3_county_welch(spark, base).collect()}
    assert sorted(got) == sorted(C.COUNTY_TEST_MEASURES)
    for m in C.COUNTY_TEST_MEASURES:
        col = zip_panel[m].astype(float)
        want = welch(col[zip_panel.pay_indicator == 1].tolist(), col[zip_panel.pay_indicator == 0].tolist())
        r = got[m]
        assert r["n_a"] == want["n_a"] and r["n_b"] == want["n_b"]
        for k_got, k_want in [("mean_paid", "mean_a"), ("mean_unpaid", "mean_b"), ("t", "t"), ("df", "df"), ("p", "p")]:
            if want.get(k_want) is None or (isinstance(want[k_want], float) and math.isnan(want[k_want])):
                assert r[k_got] is None, (m, k_got)
            else:
                assert r[k_got] == pytest.approx(want[k_want], rel=1e-6, abs=1e-9), (m, k_got)


def test_county_paid_share_matches_brute_force(spark, base, zip_panel):
    per = zip_panel.groupby(["fips", "year", "npi"], dropna=False).pay_indicator.max().reset_index()
    want = per.groupby(["fips", "year"], dropna=False).agg(n=("npi", "size"), paid=("pay_indicator", "sum"))
    got = county.county_paid_share(spark, base).collect()
    assert len(got) == len(want)
    for r in got:
        w = want.loc[(r["fips"], r["year"])]
        assert r["n_providers"] == w.n and r["n_paid"] == w.paid
        assert r["paid_share"] == pytest.approx(w.paid / w.n)


def test_county_context_keys_and_choice(spark, base):
    ctx = county.county_context(spark, base).toPandas()
    assert not ctx.duplicated(["zip", "year"]).any()
    assert set(ctx.year) <= set(C.COUNTY_YEARS)
    choice = county.zip_to_county(spark, base).toPandas().set_index(["zip", "year"]).fips
    for r in ctx.itertuples(index=False):
        assert choice.loc[(r.zip, r.year)] == r.fips
