"""Release notes and dictionaries that came too late, against expected rows."""

from __future__ import annotations

from collections import defaultdict
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from panelforge.plans.current import harmonized_current, load_current
from panelforge.plans.notes import UNDESCRIBED, changes_between, release_notes
from panelforge.streaming.jobs import read_late_dictionaries, watch_dictionaries_stream


def test_changes_of_each_kind(spark):
    rows = spark.createDataFrame([
        ("990", "a", "202001", 2020, 2020, "x", 1, 1.0, None),
        ("990", "a", "202001", 2020, 2021, "y", 1, 2.0, True),     # revised and filled
        ("990", "b", "202001", 2020, 2020, "x", 2, 3.0, True),
        ("990", "b", "202001", 2020, 2021, "y", 2, None, True),    # emptied
        ("990", "c", "202001", 2020, 2020, "x", 3, 0.0, False),
        ("990", "c", "202001", 2020, 2021, "y", 3, -0.0, False),   # the same number
        ("990", "d", "202001", 2020, 2021, "y", 4, 5.0, None),     # new
        ("990", "d", "202101", 2021, 2021, "y", 5, None, None),    # new in a new partition
        ("990", "e", None, None, 2021, "y", 6, 1.0, True),         # no filing key
        ("990", "f", "209901", None, 2021, "y", 7, 1.0, True),     # no tax year
    ], "form string, ein string, tax_period string, tax_year int, extract_year int, source_file string, line_no int, "
       "total_revenue double, lobbying_cd boolean")
    found = changes_between(rows, F.col("extract_year") < 2021, ["total_revenue", "lobbying_cd"])
    assert {tuple(r) for r in found.collect()} == {
        ("990", 2020, "total_revenue", 4, 1, 0, 1, 1, 100.0, 75.0),
        ("990", 2020, "lobbying_cd", 4, 1, 1, 0, 0, 200 / 3, 75.0),
        ("990", 2021, "total_revenue", 1, 1, 0, 0, 0, None, 0.0),
        ("990", 2021, "lobbying_cd", 1, 1, 0, 0, 0, None, 0.0)}


def test_notes_equal_comparing_two_releases(spark, odd_root):
    inp = load_current(spark, odd_root)
    rows = harmonized_current(inp).collect()
    newest = inp.extract.agg(F.max("extract_year")).first()[0]

    def latest(some):
        kept = {}
        for r in sorted(some, key=lambda r: (r.extract_year, r.source_file, r.line_no)):
            if r.ein is not None and r.tax_period is not None and r.tax_year is not None:
                kept[r.form, r.ein, r.tax_period] = r
        return kept

    before, now = latest(r for r in rows if r.extract_year < newest), latest(rows)
    columns = [c for c in rows[0].asDict() if c not in UNDESCRIBED]
    want = defaultdict(lambda: [0] * 7)
    for key, r in now.items():
        for c in columns:
            old, new, w = before[key][c] if key in before else None, r[c], want[r.form, r.tax_year, c]
            w[0] += 1
            w[1] += key not in before
            w[2] += key in before and old is None and new is not None
            w[3] += old is not None and new is None
            w[4] += old is not None and new is not None and old != new
            w[5] += old is not None
            w[6] += new is not None
    expected = {k: (*w[:5], 100 * w[5] / (w[0] - w[1]) if w[0] > w[1] else None, 100 * w[6] / w[0])
                for k, w in want.items()}
    got = {tuple(r)[:3]: tuple(r)[3:] for r in release_notes(spark, odd_root).collect()}
    assert got.keys() == expected.keys()
    for key, values in got.items():
        assert values == pytest.approx(expected[key]), key


def test_late_dictionaries_whatever_the_order(spark, tmp_path):
    start = datetime(2024, 5, 1, 12)
    at = lambda minutes: start + timedelta(minutes=minutes)
    listed = [("d1", "processed", "990", 2020, at(0)), ("n1", "dictionary", "990", 2020, at(5)),      # just in time
              ("n1b", "dictionary", "990", 2020, at(1)),
              ("d2", "processed", "990", 2021, at(0)), ("n2", "dictionary", "990", 2021, at(5.1)),    # late
              ("d3", "processed", "990", 2022, at(9)), ("n3", "dictionary", "990", 2022, at(8)),      # older than its data
              ("d4", "processed", "990ez", 2020, at(90)),                                             # none
              ("d5", "processed", "990ez", 2021, at(3)), ("n5", "dictionary", "990ez", 2021, at(3)),  # same moment
              ("r1", "raw", "990", 2020, at(0))]
    schema = "path string, tier string, series string, year int, modified_at timestamp"
    feed, out, ckpt = (str(tmp_path / name) for name in ("feed", "out", "ckpt"))
    for wave in (listed[1::2], listed[::2]):
        spark.createDataFrame(wave, schema).coalesce(1).write.mode("append").parquet(feed)
        watch_dictionaries_stream(spark.readStream.schema(schema).parquet(feed), out, ckpt).awaitTermination()
    late = read_late_dictionaries(spark, out)
    assert sorted(r.path for r in late.collect()) == ["d2", "d3", "d4"]
    assert late.columns == ["path", "series", "year", "modified_at"]
    assert sorted(r.path for r in read_late_dictionaries(spark, out, until=at(60)).collect()) == ["d2", "d3"]
