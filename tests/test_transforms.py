"""Normalization rules on small hand-made rows, including odd ones."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from panelforge.functions import normalize as N
from panelforge.functions.categories import location_category
from panelforge.functions.years import collapse_years, years_array

WHITELIST = [*range(1, 30), 40, 50, 60, 70, 71, 80, 81, 82, 90, 91, 92, 93]


def _one_col(spark, values, expr):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    return [r[0] for r in df.orderBy("i").select(expr(F.col("v"))).collect()]


def test_employer_ids_keep_up_to_nine_digits(spark):
    """Digits alone count; fewer than nine are padded in front, more are no id."""
    cases = {"77-1": "00-0000771", "id 4 0 4": "00-0000404", "98 7654 321": "98-7654321", "9876543210": None,
             "--": None, "\u0663": None, None: None}
    assert _one_col(spark, list(cases), N.norm_ein) == list(cases.values())


def test_periods_give_year_and_month_only_when_both_are_valid(spark):
    """Six digits, month 1 to 12, a year from 1985 to the given last one; the trimmed text stays."""
    cases = {" 198501 ": (1985, 1), "198412": (None, None), "202812": (2028, 12), "202901": (None, None),
             "200000": (None, None), "2000-1": (None, None), "": (None, None)}
    years = _one_col(spark, list(cases), lambda c: N.tax_year_of(N.norm_tax_period(c), 2028))
    months = _one_col(spark, list(cases), lambda c: N.tax_month_of(N.norm_tax_period(c), 2028))
    assert list(zip(years, months)) == list(cases.values())
    assert _one_col(spark, ["\n20x \t"], N.norm_tax_period) == ["20x"]


def test_subsection_codes_must_be_listed(spark):
    """Whole numbers of the list in any spelling; the charity flag is never null."""
    cases = {"0029": (29, False), "30": (None, False), "93.0": (93, False), "3.00": (3, True), "-3": (None, False),
             "III": (None, False), None: (None, False)}
    code = lambda c: N.norm_subsection(c, WHITELIST)
    assert list(zip(_one_col(spark, list(cases), code),
                    _one_col(spark, list(cases), lambda c: N.is_501c3(code(c))))) == list(cases.values())


def test_money_text(spark):
    """Currency signs and thousands marks go, parentheses mean negative, other text is no amount."""
    cases = {"$9,876,543": 9876543.0, "$ 1": None, "($12,000.75)": -12000.75, "0.5": 0.5, "-8": -8.0, "(0)": 0.0, "12 USD": None,
             "n/a": None, "--": None, None: None}
    assert _one_col(spark, list(cases), N.norm_amount) == list(cases.values())


def test_flags_and_electronic_filing_markers(spark):
    """2 means no only as a flag; E and P count only as filing markers."""
    values = ["n", "TRUE", "False", "2", "E", "p", "yes", " ", None]
    assert _one_col(spark, values, N.norm_indicator) == [False, True, False, False, None, None, None, None, None]
    assert _one_col(spark, values, N.norm_efile) == [False, True, False, None, True, False, None, None, None]


def test_first_non_blank_column_wins(spark):
    df = spark.createDataFrame([("", None, "c"), ("a", "b", ""), (None, "b", "c"), (None, "", None)],
                               "x string, y string, z string")
    assert [r[0] for r in df.select(N.first_non_blank(["x", "y", "z"])).collect()] == ["c", "a", "b", None]


@pytest.mark.parametrize("text,years", [
    ("2012,2014-2015", [2012, 2014, 2015]),
    ("2013, 2015-2017", [2013, 2015, 2016, 2017]),
    ("2015", [2015]),
    ("", []),
    (None, []),
    ("2014-x, 2016", [2016]),
    ("2012-2013,2013", [2012, 2013]),
    ("abc", []),
])
def test_years_array(spark, text, years):
    got = _one_col(spark, [text], years_array)[0]
    assert sorted(got) == years


def test_collapse_years(spark):
    df = spark.createDataFrame([([1990, 1991, 1992, 1995],), ([2001],), ([],), ([3, 1, 2, 2],)],
                               "y array<int>")
    got = [r[0] for r in df.select(collapse_years("y")).collect()]
    assert got == ["1990-1992, 1995", "2001", "", "1-3"]


def test_location_category(spark):
    vals = ["Form 990 Header", "990 Sch A_Pt I-2", "990 Sch B", "990 Core_Pt VIII-12(A)",
            "Part 4 line 2", None, "", "n/a", "Classification"]
    got = _one_col(spark, vals, location_category)
    assert got == ["header", "sched_a", "sched_b", "part_viii", "part_4", "other", "other",
                   "other", "header"]


def test_amounts_with_odd_characters(spark):
    from panelforge.functions import normalize as N

    expected = {"$1,234.50": 1234.5, " (12) ": -12.0, "1e3": 1000.0, "(-5)": 5.0, "1-2": None, "NaN": None, "1d": None, "0x1p3": None,
                "1]": None, "\\1": None, "^1": None, "1\n2": None, "1 2": None, "٣": None, "": None, "$": None, "()": None}
    df = spark.createDataFrame([(x,) for x in expected], "x string")
    assert {r.x: r.v for r in df.select("x", N.norm_amount("x").alias("v")).collect()} == expected


def test_typing_lets_spark_split_code_that_the_jvm_would_interpret(spark, small_root):
    from panelforge.plans.current import load_current, typed_rows

    limit = "spark.sql.codegen.hugeMethodLimit"
    before = spark.conf.get(limit)
    inp = load_current(spark, small_root)
    try:
        for own, then in ((65535, "8000"), (4000, "4000")):
            spark.conf.set(limit, own)
            typed_rows(inp)
            assert spark.conf.get(limit) == then
    finally:
        spark.conf.set(limit, before)
