"""Delivery reports on small listings, and renewed dictionaries that read only what they describe."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from collections import defaultdict

import pytest

from panelforge.plans import deliveries, dictionaries, quality
from panelforge.plans.current import harmonize_current
from panelforge.plans.legacy import harmonize_legacy
from panelforge.plans.panel import derive_combined


def test_bursts_end_where_more_than_the_pause_passes(spark):
    start, pause = dt.datetime(2024, 1, 30, 23, 30), dt.timedelta(days=45)
    times = [start, start, start + dt.timedelta(days=2), start + dt.timedelta(days=2) + pause]
    last = times[-1] + pause + dt.timedelta(microseconds=1)
    rows = [("990", t, 10) for t in (*times[::-1], last)] + [("990ez", start, None)]
    found = deliveries.bursts_of(spark.createDataFrame(rows, "series string, modified_at timestamp, byte_size long"))
    day = dt.date
    assert sorted(map(tuple, found.collect())) == [
        ("990", 1, 4, 40, day(2024, 1, 30), day(2024, 3, 17), 47),
        ("990", 2, 1, 10, last.date(), last.date(), 0),
        ("990ez", 1, 1, None, day(2024, 1, 30), day(2024, 1, 30), 0)]


def test_every_kind_of_delivery_has_its_status(spark):
    listed = [("a", 3), ("b", 3), ("c", 3), ("d", 0), ("e", 1), ("f", 5)]
    loaded = {"a": 2, "b": 1, "c": 4, "g": 2}
    report = deliveries.reconciled(
        spark.createDataFrame(listed, "path string, line_count long"),
        spark.createDataFrame([(f,) for f, n in loaded.items() for _ in range(n)], "source_file string"))
    assert sorted(map(tuple, report.collect())) == [
        ("a", 2, 2, "complete"), ("b", 2, 1, "short"), ("c", 2, 4, "surplus"), ("d", 0, 0, "empty"), ("e", 0, 0, "empty"),
        ("f", 4, 0, "missing"), ("g", None, 2, "unlisted")]
    with pytest.raises(RuntimeError, match="2 delivered files"):
        deliveries.require_complete(report)
    deliveries.require_complete(report.where("path < 'b'"))


def test_only_selected_partitions_are_read_and_described(spark, odd_root):
    dest = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    found = dictionaries.refresh_dictionaries(spark, odd_root, dest).collect()
    stale = {(r.series, r.year) for r in quality.dictionary_staleness(spark, odd_root).collect()}
    rows = defaultdict(list)
    for r in harmonize_current(spark, odd_root).collect():
        rows[r.form, r.tax_year].append(r)
    for r in derive_combined(spark, odd_root).collect():
        if r.tax_year and r.tax_year > 2011:
            rows["990combined", r.tax_year].append(r)
    for r in harmonize_legacy(spark, odd_root).collect():
        rows[r.series, r.tax_year].append(r)
    expected = {}
    for key in stale & set(rows):
        some = rows[key]
        for c in some[0].__fields__:
            values = [r[c] for r in some if r[c] is not None and r[c] != ""]
            numbers = [v for v in values if isinstance(v, (int, float)) and not isinstance(v, bool)]
            expected[*key, c] = (len(some), len(values), len(set(values)), *(
                (min(numbers), max(numbers)) if numbers else (None, None)))
    assert {(r.series, r.tax_year, r.column_name): tuple(r)[3:] for r in found} == expected
    folders = {(a[7:], b[9:]) for a in os.listdir(f"{dest}/dictionaries") if a.startswith("series=")
               for b in os.listdir(f"{dest}/dictionaries/{a}")}
    assert folders == {(s, str(y)) for s, y in stale & set(rows)}


def test_scan_is_pruned_by_the_selection(spark, small_root, tmp_path):
    rows = harmonize_legacy(spark, small_root)
    dictionaries.write_partitioned(rows, str(tmp_path / "rows"), quality.PARTITION)
    spark.createDataFrame([("990pf", 2001, "stale")], "series string, tax_year int, status string").write.parquet(
        str(tmp_path / "selected"))
    published = spark.read.schema(rows.schema).parquet(str(tmp_path / "rows"))
    some = dictionaries.selected_rows(published, spark.read.parquet(str(tmp_path / "selected")))
    assert "dynamicpruningexpression" in some._jdf.queryExecution().executedPlan().toString().lower()
    assert some.count() == rows.where("series = '990pf' and tax_year = 2001").count() > 0
