"""Releases publish every row, compare themselves with the last one and say what failed."""

from __future__ import annotations

import tempfile
from collections import Counter

import pytest
from pyspark.sql import functions as F

from panelforge.plans import current, flows, legacy, panel, quality


def _folder():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def _published(spark, dest):
    rows = spark.read.schema("series string, tax_year int").parquet(f"{dest}/published")
    return {(r.series, r.tax_year): r["count"] for r in rows.groupBy("series", "tax_year").count().collect()}


def test_new_processing_year_is_compared_with_the_release_before(spark, small_root):
    dest = _folder()
    report = {(r.series, r.tax_year): r for r in flows.release_current(spark, small_root, dest).collect()}
    rows = current.harmonize_current(spark, small_root).where("tax_year IS NOT NULL").select(
        "form", "tax_year", "extract_year").collect()
    newest = max(r.extract_year for r in rows)
    now, before = Counter(), Counter()
    for r in rows:
        for series in (r.form, panel.COMBINED):
            now[series, r.tax_year] += 1
            before[series, r.tax_year] += r.extract_year < newest
    assert {k: r.n_rows for k, r in report.items()} == now == _published(spark, dest)
    assert {k: r.prior_rows or 0 for k, r in report.items()} == {k: before[k] for k in now}
    for r in report.values():
        if not r.prior_rows:
            assert (r.status, r.pct_change) == ("no_baseline", None)
        else:
            assert r.status == ("ok" if abs(r.n_rows - r.prior_rows) <= 0.2 * r.prior_rows else "outside_bounds")


def test_second_legacy_release_reads_the_counts_of_the_first(spark, small_root):
    dest = _folder()
    first = flows.release_legacy(spark, small_root, dest).collect()
    assert {(r.series, r.tax_year): r.n_rows for r in first} == _published(spark, dest)
    assert sum(r.n_rows for r in first) == legacy.harmonize_legacy(spark, small_root).count()
    assert {r.status for r in flows.release_legacy(spark, small_root, dest).collect()} == {"ok"}


def test_merged_release_keeps_every_key_and_the_unknown_year(spark, odd_root):
    dest = _folder()
    report = flows.release_panel(spark, odd_root, dest).collect()
    assert {(r.series, r.tax_year): r.n_rows for r in report} == _published(spark, dest)
    combined = {r.tax_year: r for r in report if r.series == panel.COMBINED}
    merged = Counter(r.tax_year for r in panel.build_panel(spark, odd_root).select("tax_year").collect())
    assert {y: r.n_rows for y, r in combined.items()} == merged
    assert all(r.n_legacy + r.n_current + r.n_both == r.n_rows for r in report)
    assert all(r.status == "no_baseline" for r in report if r.tax_year is None)
    assert sum(r.n_conflicts for r in report) == panel.merge_disagreements(spark, odd_root).count()


def test_checks_of_a_release(spark):
    rows = spark.createDataFrame([
        ("990", 2014, "11-1111111", "201412", 3, 5.0), ("990", 2014, "11-1111111", "201412", 3, None),
        ("990", 2015, None, "201512", 3, None),
        ("990", 2016, "11-1111111", "2016", 3, 1.0),
        ("990", 2017, "11-1111111", None, 77, 1.0),
        ("990", None, "11-1111111", None, None, 1.0),
    ], "series string, tax_year int, ein string, tax_period string, subsection_cd int, total_revenue double")
    var_map = spark.createDataFrame(
        [("990", "totrev", "total_revenue", "Revenue", "I-12", 1)],
        "series string, source_var string, harmonized_name string, description string, location string, _row_order int")
    prior = spark.createDataFrame([("990", 2014, "2"), ("990", 2015, "9")],
                                  "series string, tax_year int, row_count string").withColumn(
        "recorded_at", F.current_timestamp())
    got = {r.tax_year: r for r in flows.release(rows, _folder(), var_map, [3], prior).collect()}
    assert {y: r.passed for y, r in got.items()} == {2014: True, 2015: False, 2016: False, 2017: False, None: True}
    assert (got[2014].n_rows, got[2014].n_filers, got[2014].revenue, got[2014].status) == (2, 1, 5.0, "ok")
    assert (got[2015].revenue, got[2015].status, got[None].status) == (None, "outside_bounds", "no_baseline")


def test_missing_or_old_dictionaries_stop_a_release(spark):
    times = "series string, year int, modified_at int"
    data = spark.createDataFrame([("990", 2014, 5), ("990", 2015, 5), ("990", None, 5), ("990pf", 2014, 5)], times)
    dictionaries = spark.createDataFrame([("990", 2014, 5), ("990", 2015, 4), ("990", None, 6)], times)
    stale = quality.stale_dictionaries(data, dictionaries)
    assert {(r.series, r.year): r.status for r in stale.collect()} == {
        ("990", 2015): "stale", ("990pf", 2014): "missing"}
    with pytest.raises(RuntimeError, match="990pf/2014"):
        quality.require_fresh_dictionaries(stale)


def test_current_filings_take_their_filers_latest_activity_group(spark):
    side = "source_file string, line_no long, tax_year int, ein string, tax_period string, total_revenue double"
    now = spark.createDataFrame([
        ("c", 2, 2013, "A", "201312", 1.0),   # takes C, the latest known group of A
        ("c", 3, 2013, "B", "201312", 2.0),   # no legacy row
        ("c", 4, 2013, None, "201312", 4.0),  # an unknown filer is nobody's history
        ("c", 5, 2010, "A", "201012", None),  # also on the legacy side, whose revenue fills in
    ], side)
    before = spark.createDataFrame([
        ("l", 2, 2009, "A", "200912", 8.0, "B"), ("l", 3, 2010, "A", "201012", 16.0, "C"),
        ("l", 4, 2011, "A", "201112", 32.0, None),  # legacy filings take no other row's group
        ("l", 5, 2009, None, "200912", 64.0, "D"),
    ], side + ", major string")
    got = {(r.tax_year, r.major): (r.n_filings, r.n_filers, r.revenue)
           for r in panel.activity_groups(now, before).collect()}
    assert got == {(2013, "C"): (1, 1, 1.0), (2013, None): (2, 1, 6.0), (2010, "C"): (1, 1, 16.0),
                   (2009, "B"): (1, 1, 8.0), (2011, None): (1, 1, 32.0), (2009, "D"): (1, 0, 64.0)}


def test_expected_columns_that_are_absent_count_as_empty(spark):
    identity = [("990pf", 2000, c, 4, 4) for c in quality.IDENTITY]
    counts = spark.createDataFrame([*identity, ("990pf", 2000, "fair_value", 4, 2), ("990pf", 2000, "other", 4, 4)],
                                   "series string, tax_year int, column_name string, n_rows long, n_non_blank long")
    var_map = spark.createDataFrame([
        ("990pf", "fair_value", "1999-2001"), ("990pf", "fair_value", "2000"), ("990pf", "grants", "2000"),
        ("990pf", "other", "1990, 2001"), ("990pf", " ", "2000"), ("990combined", "other", "2000"),
    ], "series string, harmonized_name string, years_present string")
    # Six identity columns are full, one is half full and one is absent.
    assert [tuple(r) for r in quality.expected_completeness(counts, var_map).collect()] == [
        ("990pf", 2000, 4, 8, 81.25)]


def test_most_frequent_reason_codes(spark, small_root):
    rows = current.harmonize_current(spark, small_root).where(
        "tax_year IS NOT NULL AND non_pf_status_reason IS NOT NULL").select(
        "form", "tax_year", "non_pf_status_reason").collect()
    counts = {}
    for form, year, reason in rows:
        counts.setdefault((form, year), Counter())[f"{reason:g}"] += 1
    want = {(form, year, rank): (value, n, len(c))
            for (form, year), c in counts.items()
            for rank, (value, n) in enumerate(sorted(c.items(), key=lambda x: (-x[1], x[0]))[:10], 1)}
    got = quality.code_values(spark, small_root).where("column_name = 'non_pf_status_reason'").collect()
    assert {(r.series, r.tax_year, r["rank"]): (r.value, r.n, r.n_distinct) for r in got} == want
