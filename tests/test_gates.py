"""File gates and drift status on small hand-made listings."""

from __future__ import annotations

import datetime as dt

from panelforge.plans.quality import drift, precheck

CATALOG = ("path string, tier string, series string, year int, byte_size bigint, "
           "modified_at timestamp, header_line string, line_count bigint")
T0 = dt.datetime(2024, 1, 1)


def _catalog(spark, rows):
    return spark.createDataFrame([(p, "raw", "990", 2019, b, T0, h, n) for p, b, h, n in rows],
                                 CATALOG)


def test_precheck_cases(spark):
    var_map = spark.createDataFrame(
        [("990", v, v, "2019") for v in ("ein", "tax_pd", "subseccd", "totrev")],
        "series string, source_var string, harmonized_name string, years_present string")
    files = _catalog(spark, [
        ("good.csv", 100, "EIN,TAX_PD,SUBSECCD,TOTREV", 10),
        ("bom.csv", 100, "\ufeffEIN,TAX_PD,SUBSECCD,TOTREV", 10),
        ("trailing.csv", 100, "EIN,TAX_PD,SUBSECCD,TOTREV,,", 10),
        ("empty.csv", 0, None, 0),
        ("header_only.csv", 40, "EIN,TAX_PD,SUBSECCD,TOTREV", 1),
        ("dupes.csv", 100, "EIN,TAX_PD,SUBSECCD,EIN", 10),
        ("short.csv", 100, "EIN,TAX_PD", 10),
        ("spaces.dat", 100, "EIN TAX_PD SUBSECCD TOTREV", 10),
    ])
    got = {r["path"]: r for r in precheck(files, var_map).collect()}
    assert {p for p, r in got.items() if r["passed"]} == {"good.csv", "bom.csv", "trailing.csv",
                                                           "spaces.dat"}
    assert not got["empty.csv"]["exists_nonempty"] and not got["empty.csv"]["has_header"]
    assert not got["header_only.csv"]["has_rows"]
    assert not got["dupes.csv"]["no_duplicate_names"]
    assert not got["short.csv"]["count_ok"]
    assert got["good.csv"]["n_expected"] == 4 and got["trailing.csv"]["n_names"] == 4


def test_drift_status(spark):
    counts = spark.createDataFrame([("990", 2019, 1150), ("990", 2020, 1300), ("990", 2021, 10),
                                    ("990", 2022, 10), ("990", 2023, 10)],
                                   "series string, tax_year int, n_rows bigint")
    prior = spark.createDataFrame(
        [("990", 2019, "1000", T0), ("990", 2020, "1000", T0), ("990", 2021, "n/a", T0),
         ("990", 2022, "0", T0), ("990", 2022, " 5 ", T0 - dt.timedelta(days=1))],
        "series string, tax_year int, row_count string, recorded_at timestamp")
    got = {r["tax_year"]: (r["status"], r["baseline"]) for r in drift(counts, prior).collect()}
    assert got == {2019: ("ok", 1000), 2020: ("outside_bounds", 1000),
                   2021: ("invalid_baseline", None), 2022: ("invalid_baseline", 0),
                   2023: ("no_baseline", None)}


def test_gates_stop_the_run(spark, small_root):
    import os
    import tempfile

    import pytest

    from panelforge.plans import quality

    stale = quality.dictionary_staleness(spark, small_root)
    with pytest.raises(RuntimeError, match="dictionaries"):
        quality.require_fresh_dictionaries(stale)
    quality.require_fresh_dictionaries(stale.limit(0))
    report = quality.precheck_files(spark, small_root)
    with pytest.raises(RuntimeError, match="gate"):
        quality.require_prechecks(report)
    quality.require_prechecks(report.where("passed"))
    dest = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    with pytest.raises(RuntimeError, match="quality"):
        quality.run_quality(spark, small_root, dest, strict=True)
    # Reports and profiles are saved before a strict run fails.
    assert os.path.isdir(os.path.join(dest, "reports"))
    assert os.path.isdir(os.path.join(dest, "profiles"))


def test_report_stores_only_what_it_reads(spark, small_root, monkeypatch):
    from panelforge.plans import quality

    stored = []
    monkeypatch.setattr(quality, "reusable", lambda df: stored.append(df) or df)
    report = quality.quality_report(spark, small_root)
    assert [df.columns for df in stored] == [[*quality.PARTITION, *quality.CHECKED]]
    plan = stored[0]._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan parquet") == 1 and "Exchange" not in plan
    assert "total_assets_eoy" not in plan and report.columns[-1] == "revenue_median"


def test_missing_target_fails_its_series_alone(spark):
    from panelforge.plans import quality

    rows = spark.createDataFrame(
        [("990", 2020, "12-3456789", "202012", 12, 3, True, 5.0), ("990ez", 2020, None, "2020", 12, 99, True, 7.0)],
        "series string, tax_year int, ein string, tax_period string, tax_month int, subsection_cd int, is_501c3 boolean, "
        "total_revenue double")
    prior = spark.createDataFrame([("990", 2020, "1", None)], "series string, tax_year int, row_count string, recorded_at timestamp")
    targets = {"990": ["ein", "total_revenue", "total_assets_eoy"], "990ez": ["ein", "total_revenue"]}
    found = {r.series: r for r in quality.quality_checks(rows, targets, [3, 4], prior, 2025).collect()}
    assert (found["990"].schema_ok, found["990"].ein_bad, found["990"].types_ok, found["990"].passed) == (False, 0, True, False)
    ez = found["990ez"]
    assert (ez.schema_ok, ez.ein_bad, ez.period_bad, ez.subsection_bad, ez.passed) == (True, 1, 1, 1, False)
    assert ez.revenue_median == 7.0
