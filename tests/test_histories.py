"""Reports on how filings accumulate, on hand-written rows."""

from __future__ import annotations

from panelforge.plans.analytics import latest_filings, revisions_of
from panelforge.plans.panel import retention_of

FILINGS = ("form string, ein string, tax_period string, tax_year int, extract_year int, source_file string, "
           "line_no long, total_revenue double, total_assets_eoy double")


def test_a_version_counts_until_the_next_one(spark):
    rows = [("990", "a", "201412", 2014, 2015, "f", 1, 5.0, None), ("990", "a", "201412", 2014, 2015, "f", 2, 6.0, None),
            ("990", "a", "201412", 2014, 2017, "g", 1, None, None), ("990", "b", "201406", 2014, 2016, "h", 1, 3.0, None),
            ("990", None, "201406", 2014, 2016, "h", 2, 9.0, None), ("990", "a", "201612", 2016, 2018, "i", 1, None, None),
            ("990ez", "a", "201412", 2014, 2019, "j", 1, 1.0, None)]
    found = sorted(tuple(r) for r in revisions_of(spark.createDataFrame(rows, FILINGS)).collect())
    assert found == [
        ("990", 2014, 2015, 1, 0, 6.0), ("990", 2014, 2016, 2, 0, 9.0), ("990", 2014, 2017, 2, 1, 3.0),
        ("990", 2014, 2018, 2, 1, 3.0), ("990", 2016, 2018, 1, 0, None), ("990ez", 2014, 2019, 1, 0, 1.0)]


def test_the_latest_delivery_is_an_amendment_if_an_earlier_extract_had_the_filing(spark):
    rows = [("990", "a", "201412", 2014, 2015, "f", 1, 5.0, 1.0), ("990", "a", "201412", 2014, 2017, "g", 1, 7.0, None),
            ("990", "b", "201406", 2014, 2016, "h", 1, 3.0, 2.0), ("990", "b", "201406", 2014, 2016, "h", 2, 4.0, 2.0)]
    found = {r.ein: (r.extract_year, r.total_revenue, r.is_amendment, r.n_versions)
             for r in latest_filings(spark.createDataFrame(rows, FILINGS)).collect()}
    assert found == {"a": (2017, 7.0, True, 2), "b": (2016, 4.0, False, 2)}


def test_organizations_may_return_after_a_gap(spark):
    rows = [("a", 2010), ("a", 2010), ("a", 2012), ("b", 2010), ("c", 2012), (None, 2010), ("d", None)]
    found = sorted(tuple(r) for r in retention_of(spark.createDataFrame(rows, "ein string, tax_year int")).collect())
    assert found == [(2010, 0, 2, 100.0), (2010, 2, 1, 50.0), (2012, 0, 1, 100.0)]
