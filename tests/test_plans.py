"""Physical plans: pruned scans, pushed filters, and no cartesian products."""

from __future__ import annotations

import re

from rxpanel.plans import claims, county, panel, payments


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _scans(plan: str) -> list[set[str]]:
    cols = re.findall(r"FileScan parquet \[([^\]]*)\]", plan)
    return [{re.sub(r"#\d+L?$", "", c.strip()) for c in group.split(",")} for group in cols]


def test_late_records_reads_four_columns_with_pushed_filters(spark, sf001):
    plan = _plan(payments.payments_late_records(spark, sf001))
    assert _scans(plan) == [{"record_id", "total_amount_usd", "program_year", "file_year"}]
    assert "PushedFilters: [IsNotNull(file_year), IsNotNull(program_year)]" in plan


def test_zip_choice_reads_only_keys(spark, sf001):
    scans = _scans(_plan(county.zip_to_county(spark, sf001)))
    assert {"zip", "county_fips", "year"} in scans and {"fips", "year"} in scans
    assert len(scans) == 2


def test_prescriber_sketch_reads_three_columns(spark, sf001):
    plan = _plan(claims.approx_distinct_prescribers_by_generic_year(spark, sf001))
    assert _scans(plan) == [{"prscrbr_npi", "year", "gnrc_name"}]


def test_grid_and_panel_have_no_cartesian_product(spark, sf001):
    for df in [panel.provider_year_grid(spark, sf001), panel.balanced_panel(spark, sf001)]:
        plan = _plan(df)
        assert "Cartesian" not in plan and "NestedLoop" not in plan
