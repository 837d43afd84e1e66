"""Precedence merge, overlap counts, conflict audit and version picks on small tables."""

from __future__ import annotations

from pyspark.sql import functions as F
from pyspark.sql import types as T
from panelforge.operators.harmonize import flag_amendments
from panelforge.operators.versions import pick_by_key

SIDE = "tax_year int, ein string, tax_period string, source_file string, line_no bigint, assets double"


def _sides(spark):
    """One filer on both sides (delivered twice by the old one), one on each side, and rows without a key."""
    old = spark.createDataFrame([
        (2009, "50-0000001", "200906", "old", 8, 40.5, "N"), (2009, "50-0000001", "200906", "old", 3, 41.5, "S"),
        (2009, "50-0000002", "200912", "old", 4, None, "E"), (None, None, None, "old", 5, 9.0, "W"),
    ], SIDE + ", region string")
    new = spark.createDataFrame([
        (2009, "50-0000001", "200906", "new", 1, None, True), (2009, "50-0000003", "200903", "new", 2, 7.0, False),
        (None, None, None, "new", 9, 9.5, None),
    ], SIDE + ", audited boolean")
    return new, old


def test_amendment_flag_null_keys_match(spark):
    df = spark.createDataFrame(
        [("990", "1", "201512", 2016), ("990", "1", "201512", 2018), ("990", None, None, 2017),
         ("990", None, None, 2019), ("990ez", "1", "201512", 2019)],
        "form string, ein string, tax_period string, extract_year int")
    got = sorted((r["form"], r["extract_year"], r["is_amendment"])
                 for r in flag_amendments(df).collect())
    assert got == [("990", 2016, False), ("990", 2017, False), ("990", 2018, True),
                   ("990", 2019, True), ("990ez", 2019, False)]


def test_pick_latest_by_key(spark):
    df = spark.createDataFrame(
        [("k", 2015, "f1", 3, 1.0), ("k", 2016, "f0", 1, 2.0), ("k", 2016, "f0", 2, 3.0)],
        "key string, extract_year int, source_file string, line_no bigint, v double")
    out = pick_by_key(df, ["key"], ["extract_year", "source_file", "line_no"], ["v"],
                      count_as="n").collect()
    assert (out[0]["v"], out[0]["n"]) == (3.0, 3)
    first = pick_by_key(df, ["key"], ["extract_year"], ["v"], latest=False).collect()
    assert first[0]["v"] == 1.0
    assert df.where(F.col("v") > 5).count() == 0

