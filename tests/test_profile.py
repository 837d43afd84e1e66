"""Column statistics helpers on small hand-made rows."""

from __future__ import annotations

from panelforge.operators import profile as P
from panelforge.operators.profile import date_stats


def test_date_stats(spark):
    df = spark.createDataFrame([("a", "2020-01-01"), ("a", "2020-03-01"), ("a", "not a date"),
                                ("a", None), ("b", None)], "g string, d string")
    got = {r["g"]: r for r in date_stats(df, ["g"], "d").collect()}
    assert (str(got["a"]["min_date"]), str(got["a"]["max_date"]), got["a"]["range_days"],
            got["a"]["n_valid"]) == ("2020-01-01", "2020-03-01", 60, 2)
    assert got["b"]["n_valid"] == 0 and got["b"]["range_days"] is None


def test_top_values(spark):
    from panelforge.operators.profile import top_values

    df = spark.createDataFrame(
        [("a", "x"), ("a", "x"), ("a", "y"), ("a", "z"), ("a", ""), ("a", None), ("b", "q")],
        "g string, v string")
    got = [(r["g"], r["rank"], r["v"], r["n"], r["share_pct"])
           for r in top_values(df, ["g"], "v", k=2).orderBy("g", "rank").collect()]
    assert got == [("a", 1, "x", 2, 50.0), ("a", 2, "y", 1, 25.0), ("b", 1, "q", 1, 100.0)]


def test_panel_dictionary_counts_match_the_merged_panel(spark, small_root):
    from pyspark.sql import functions as F

    from panelforge.plans import panel, quality

    merged = panel.merged_panel(spark, small_root).where(F.col("tax_year").isNotNull())
    want = {r["tax_year"]: (r["n"], r["rev"]) for r in merged.groupBy("tax_year").agg(
        F.count(F.lit(1)).alias("n"), F.count("total_revenue").alias("rev")).collect()}
    d = quality.panel_data_dictionary(spark, small_root).where(
        F.col("column_name") == "total_revenue").collect()
    assert {r["tax_year"]: (r["n_rows"], r["n_non_blank"]) for r in d} == want
    assert all(r["series"] == "990combined" and r["data_type"] == "double" for r in d)
    assert all(r["description"] is not None for r in d)


def test_legacy_dictionary_counts_match_the_legacy_rows(spark, small_root):
    from pyspark.sql import functions as F

    from panelforge.plans import legacy, quality

    rows = legacy.harmonize_legacy(spark, small_root)
    want = {(r["series"], r["tax_year"]): (r["n"], r["rev"]) for r in rows.groupBy(
        "series", "tax_year").agg(F.count(F.lit(1)).alias("n"),
                                  F.count("total_revenue").alias("rev")).collect()}
    d = quality.legacy_data_dictionary(spark, small_root).where(
        F.col("column_name") == "total_revenue").collect()
    assert {(r["series"], r["tax_year"]): (r["n_rows"], r["n_non_blank"]) for r in d} == want
    assert all(r["source_vars"] == "TOTREV" and r["location"] for r in d)


def test_dictionary_counts_numbers_without_writing_them_as_text(spark, capsys):
    rows = [(1, 0.0, "x", True), (1, -0.0, "", None), (1, 2.5, None, False), (1, float("nan"), "x", True), (1, None, "2.5", None)]
    df = spark.createDataFrame(rows, "g int, a double, t string, b boolean")
    found = P.dictionary(P.long_values(df, ["g"], ["a", "t", "b"]), ["g"])
    assert {r.column_name: (r.n_rows, r.n_non_blank, r.n_distinct) for r in found.collect()} == {
        "a": (5, 4, 3), "t": (5, 3, 2), "b": (5, 3, 2)}
    capsys.readouterr()
    found.explain()
    assert " as string)" not in capsys.readouterr().out


def test_table_dictionary_equals_that_of_the_long_form(spark, capsys):
    rows = [(1, 0.0, "x", True, 7), (1, -0.0, "", None, 7), (1, 2.5, None, False, None), (1, float("nan"), "x", True, 8),
            (1, None, "2.5", None, 9), (None, None, None, None, None), (None, None, "", False, 1)]
    df = spark.createDataFrame(rows, "g int, a double, t string, b boolean, i int")
    columns = ["g", "a", "t", "b", "i"]
    found = P.table_dictionary(df, ["g"], columns)
    plain = lambda d: sorted(map(repr, d.collect()))
    assert plain(found) == plain(P.dictionary(P.long_values(df, ["g"], columns), ["g"]))
    capsys.readouterr()
    found.explain("formatted")
    # Different values are told apart without the names of their columns.
    keys = [line for line in capsys.readouterr().out.splitlines() if line.startswith("Keys") and "_num" in line]
    assert keys and not any("column_name" in line or "data_type" in line for line in keys)


def test_flags_and_blanks_get_no_rows_of_their_own(spark, capsys):
    n = P.MAX_PACKED_FLAGS + 2
    names = [f"f{i}" for i in range(n)]
    rows = [(1, None, *[(None, True, False)[(i + j) % 3] for i in range(n)]) for j in range(2)] + [(2, "", *[None] * n)]
    df = spark.createDataFrame(rows, f"g int, t string, {', '.join(f'{c} boolean' for c in names)}")
    found = P.table_dictionary(df, ["g"], ["t", *names])
    plain = lambda d: sorted(map(repr, d.collect()))
    assert plain(found) == plain(P.dictionary(P.long_values(df, ["g"], ["t", *names]), ["g"]))
    capsys.readouterr()
    found.explain()
    cells = capsys.readouterr().out.split("Generate inline(array(")[-1].splitlines()[0]
    # One for all packed flags, one for the text and one for each other flag.
    assert cells.count("struct(_at") == 4


def test_profile_of_every_kind_of_column(spark, capsys):
    rows = [(1, 4.0, "ab", True, None), (1, -1.0, "", None, None), (1, 0.0, None, False, None), (1, None, "abcd", True, None),
            (None, 2.0, "x", None, None)]
    df = spark.createDataFrame(rows, "g int, a double, t string, b boolean, e double")
    found = P.profile(df, ["g"], ["a", "t", "b", "e"])
    got = {(r.g, r.column_name): {k: v for k, v in r.asDict().items() if v is not None} for r in found.collect()}
    assert len(got) == 8
    first = {k: got[1, "a"][k] for k in ("n_rows", "n_non_blank", "n_null", "n_empty", "pct_complete", "min", "max", "mean", "median",
                                         "q1", "q3", "iqr", "n_zero", "n_negative")}
    assert list(first.values()) == [4, 3, 1, 0, 75.0, -1.0, 4.0, 1.0, 0.0, -0.5, 2.0, 2.5, 1, 1]
    text = got[1, "t"]
    assert [text[k] for k in ("n_non_blank", "n_null", "n_empty", "n_distinct", "min_len", "max_len", "mean_len")] == [2, 1, 1, 2, 2, 4, 3.0]
    assert (got[1, "b"]["n_true"], got[1, "b"]["n_false"], got[1, "b"]["n_null"]) == (2, 1, 1)
    assert got[1, "e"]["n_zero"] == 0 and "min" not in got[1, "e"] and got[None, "a"]["median"] == 2.0
    capsys.readouterr()
    found.explain("formatted")
    # Values travel without the names of their columns.
    keys = [line for line in capsys.readouterr().out.splitlines() if line.startswith("Keys")]
    assert keys and not any("column_name" in line or "data_type" in line for line in keys)
