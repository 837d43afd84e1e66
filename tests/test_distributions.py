"""Distribution drift, range quartiles and codes as of a year, against plain versions."""

from __future__ import annotations

import math
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from panelforge.plans import distributions, panel
from panelforge.plans.current import current_filings
from panelforge.plans.legacy import harmonized_legacy


def test_drift_equals_comparing_all_values(spark):
    r = random.Random(1)
    rows = [("a", y, float(r.choice([r.gauss(y % 3, 1), 0.0, -0.0, 5]))) for y in (2012, 2013, 2015, 2016) for _ in range(400)]
    rows += [("b", 2012, 1.0), ("b", 2014, 1.0), ("c", 2012, 1.0)]
    found = distributions.drift_between(spark.createDataFrame(rows, "name string, year int, x double"), ("name",), "year")
    values = defaultdict(list)
    for name, year, x in rows:
        values[name, year].append(x)
    share = lambda some, x: sum(v <= x for v in some) / len(some)
    got = {(f.name, f.year): f for f in found.collect()}
    assert {k: f.prior_year for k, f in got.items()} == {
        ("a", 2013): 2012, ("a", 2015): 2013, ("a", 2016): 2015, ("b", 2014): 2012}
    for (name, year), f in got.items():
        now, prior = values[name, year], values[name, f.prior_year]
        distance = max(abs(share(now, x) - share(prior, x)) for x in {*now, *prior})
        assert (f.n, f.prior_n) == (len(now), len(prior)) and f.distance == pytest.approx(distance, abs=1e-12)
        assert f.drifted == (distance > 1.358 * math.sqrt((f.n + f.prior_n) / (f.n * f.prior_n)))


def test_drift_brings_no_column_into_one_task(spark, capsys):
    """The small tables go to the values, also where Spark would not choose so by itself."""
    threshold = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(threshold)
    spark.conf.set(threshold, "-1")
    try:
        rows = spark.createDataFrame([("a", 2012 + i % 2, float(i)) for i in range(100)], "name string, year int, x double")
        distributions.drift_between(rows, ("name",), "year").explain()
    finally:
        spark.conf.set(threshold, before)
    plan = capsys.readouterr().out
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_range_quartiles_are_near_the_exact_ranks(spark, odd_root):
    values = defaultdict(list)
    for r in distributions.numbers_of(current_filings(spark, odd_root).where("tax_year IS NOT NULL"), "form", "tax_year").collect():
        values[r.form, r.column_name, r.tax_year].append(r.x)
    found = distributions.year_range_quantiles(spark, odd_root).collect()
    assert len({(r.form, r.column_name, r.from_year, r.to_year) for r in found}) == len(found) > 1000
    far = 0
    for r in random.Random(2).sample(found, 300):
        some = [x for y in range(r.from_year, r.to_year + 1) for x in values[r.form, r.column_name, y]]
        assert r.n == len(some) and r.q1 <= r.median <= r.q3
        for q, x in ((0.25, r.q1), (0.5, r.median), (0.75, r.q3)):
            low, high = sum(v < x for v in some), sum(v <= x for v in some)
            far += not low - max(1, 0.01 * r.n) <= q * r.n <= high + max(1, 0.01 * r.n)
    assert far <= 9


def test_codes_are_those_known_in_the_year(spark, odd_root):
    found = panel.activity_as_of(spark, odd_root)
    assert found.columns == ["tax_year", "ein", "tax_period", "activity_code", "reported_year", "age"]
    reports = defaultdict(list)
    for r in harmonized_legacy(spark, odd_root, carry=("NTEECC",), clamp=False).where(F.col("series") == panel.COMBINED).collect():
        code = (r.NTEECC or "").strip(" \t\r\n").upper()
        if r.ein and "A" <= code[:1] <= "Z":
            reports[r.ein].append((r.tax_year, r.source_file, r.line_no, code))
    rows = found.collect()
    assert len(rows) == panel.build_panel(spark, odd_root).count()
    for r in rows:
        last = max((x for x in reports[r.ein] if r.tax_year and x[0] <= r.tax_year), default=None)
        assert (r.activity_code, r.reported_year, r.age) == (
            (last[3], last[0], r.tax_year - last[0]) if last else (None, None, None))
    assert sum(r.age is not None and r.age > 0 for r in rows) > 50
