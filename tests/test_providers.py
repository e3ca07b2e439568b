"""Latest registry snapshot per provider and year against pandas."""

from __future__ import annotations

import os

import pytest

from rxpanel.plans import providers
from rxpanel.sources.tables import Tables


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_latest_snapshot_takes_latest_month(spark, data_dir, name):
    base = os.path.join(data_dir, name)
    raw = Tables(spark, base).npi_snapshots().toPandas()
    got = providers.provider_latest_snapshot(spark, base).toPandas()
    keys = raw[["npi", "year"]].drop_duplicates()
    assert len(got) == len(keys)
    assert not got.duplicated(["npi", "year"]).any()
    latest = raw.assign(m=raw.month.fillna(-1)).groupby(["npi", "year"], dropna=False).m.max()
    for r in got.itertuples(index=False):
        m = -1 if r.month is None or r.month != r.month else r.month
        want = latest[(r.npi, r.year)] if r.npi == r.npi else latest[latest.index.get_level_values(0).isna()].loc[:, r.year].iloc[0]
        assert m == want
