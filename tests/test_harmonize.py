"""Crosswalk mapping and typing on small hand-made extracts."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from panelforge.operators import harmonize as H
from panelforge.plans.current import CurrentInputs, harmonized_current
from panelforge.sources.crosswalk import Crosswalk, CrosswalkRow

WHITELIST = [3, 4, 92]


def _xwalk(*rows):
    return Crosswalk([CrosswalkRow(series=s, source_var=v, harmonized_name=t) for s, v, t in rows])


STANDARD = _xwalk(("990", "EIN", "ein"), ("990", "tax_prd", "tax_period"),
                  ("990", "TAX_PD", "tax_period"), ("990", "SubSecCd", "subsection_cd"),
                  ("990", "totrev", "total_revenue"), ("990", "unused", "never_delivered"))


def _extract(spark, rows):
    return spark.createDataFrame(
        rows, "source_file string, line_no bigint, extract_year int, form string, ein string, "
              "subseccd string, tax_pd string, tax_prd string, totrev string")


def test_synonyms_take_first_non_blank_in_table_order(spark):
    ex = _extract(spark, [("f", 1, 2023, "990", "1", "3", "202312", "", "10"),
                          ("f", 2, 2023, "990", "2", "3", "", "202206", "20"),
                          ("f", 3, 2023, "990", "3", "3", None, "202112", "30"),
                          ("f", 4, 2023, "990", "4", "3", "201901", "202001", "40")])
    m = H.map_text(ex, STANDARD, F.col("form"), ["990"])
    got = [r[0] for r in ex.orderBy("line_no").select(m.text["tax_period"]).collect()]
    # tax_pd comes before tax_prd among the table's columns, so it wins when both are filled.
    assert got == ["202312", "202206", "202112", "201901"]
    assert [r[0] for r in ex.orderBy("line_no").select(m.text["never_delivered"]).collect()] == [None] * 4


def test_unmapped_identity_column_is_an_error(spark):
    ex = _extract(spark, [("f", 1, 2023, "990", "1", "3", "202312", "", "10")])
    no_ein = _xwalk(("990", "tax_prd", "tax_period"), ("990", "subseccd", "subsection_cd"))
    with pytest.raises(ValueError, match="ein"):
        H.map_text(ex, no_ein, F.col("form"), ["990"])


def test_harmonized_rows_typed_clamped_and_flagged(spark):
    ex = _extract(spark, [
        ("a", 1, 2015, "990", "12-3456789", "03", "201412", None, "$1,000"),
        ("b", 1, 2017, "990", "123456789", "3.0", "201412", None, "(5)"),   # amended re-delivery
        ("b", 2, 2017, "990", "123456789", "99", "200912", None, "1"),      # before 2012: dropped
        ("b", 3, 2017, "990", "junk", "", "2014x", None, "bad"),            # invalid period: kept
    ])
    inp = CurrentInputs(ex, STANDARD, WHITELIST, ["990"], 2027)
    rows = sorted(harmonized_current(inp).collect(), key=lambda r: (r["source_file"], r["line_no"]))
    assert [(r["source_file"], r["line_no"]) for r in rows] == [("a", 1), ("b", 1), ("b", 3)]
    a, b, c = rows
    assert (a["ein"], a["tax_year"], a["tax_month"], a["subsection_cd"], a["is_501c3"],
            a["total_revenue"], a["is_amendment"]) == ("12-3456789", 2014, 12, 3, True, 1000.0, False)
    assert (b["total_revenue"], b["is_amendment"]) == (-5.0, True)
    assert (c["ein"], c["tax_period"], c["tax_year"], c["subsection_cd"], c["is_501c3"],
            c["total_revenue"]) == (None, "2014x", None, None, False, None)
    assert c["never_delivered"] is None


def test_money_text_is_cleaned_once(spark):
    df = spark.createDataFrame([(" $1,200 ",), ("(7)",), ("(7",), ("",)], "totrev string")
    text, mapping = H.with_text(df, H.Mapping(["total_revenue"], {"total_revenue": F.col("totrev")}), [])
    rows = text.select(*H.typed_columns(mapping, [3])).select("total_revenue")
    assert [r[0] for r in rows.collect()] == [1200.0, -7.0, None, None]
    typed, cleaned = [line for line in rows._jdf.queryExecution().optimizedPlan().toString().splitlines() if "Project" in line]
    assert "replace(" in cleaned and "replace(" not in typed and "trim(" not in typed
