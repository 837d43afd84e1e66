"""End-to-end runs write the expected trees; rewriting a tree drops stale year partitions."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from panelforge.plans import analytics, current, flows, quality
from panelforge.session import SMALL_TASK_BYTES, TASK_SIZES, small_tasks
from panelforge.sources.sinks import write_partitioned


def _years(path):
    return sorted(int(d.split("=")[1]) for d in os.listdir(path) if d.startswith("tax_year="))


def test_run_current_writes_trees(spark, small_root):
    dest = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    reports = flows.run_current(spark, small_root, dest, check_files=False)
    assert reports.count() > 0
    rows = current.harmonize_current(spark, small_root)
    for form in ("990", "990ez"):
        want = sorted(r[0] for r in rows.where((F.col("form") == form) & F.col("tax_year").isNotNull())
                      .select("tax_year").distinct().collect())
        assert _years(os.path.join(dest, "current", f"form={form}")) == want
    written = spark.read.parquet(os.path.join(dest, "current", "form=990"))
    assert written.count() == rows.where("form = '990' AND tax_year IS NOT NULL").count()
    dictionaries = os.path.join(dest, "dictionaries")
    for series in os.listdir(dictionaries):
        if not series.startswith("series="):
            continue
        for year in os.listdir(os.path.join(dictionaries, series)):
            files = [f for f in os.listdir(os.path.join(dictionaries, series, year))
                     if f.endswith(".csv")]
            assert len(files) == 1, (series, year, files)
    assert spark.read.parquet(os.path.join(dest, "rejects")).count() > 0
    assert spark.read.parquet(os.path.join(dest, "baseline")).count() == reports.count()


def test_rewrite_replaces_stale_years(spark):
    dest = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    first = spark.createDataFrame([(2014, 1), (2015, 2), (None, 3)], "tax_year int, v int")
    write_partitioned(first, dest)
    assert _years(dest) == [2014, 2015]
    write_partitioned(spark.createDataFrame([(2016, 4)], "tax_year int, v int"), dest)
    assert _years(dest) == [2016]


def test_reports_without_amendments_scan_the_extract_once(spark, small_root):
    for report in (quality.row_drift, analytics.balance_mismatch, quality.subsection_distribution, analytics.latest_filing):
        plan = report(spark, small_root)._jdf.queryExecution().optimizedPlan().toString()
        assert sum("Relation" in line and "source_file" in line for line in plan.splitlines()) == 1, report.__name__


def test_release_of_a_new_year_types_the_extract_once(spark, small_root, monkeypatch):
    from panelforge.plans import current, flows

    typed, released, plain = [], [], current.typed_rows
    flagged, flag = [], flows.flag_amendments
    monkeypatch.setattr(current, "typed_rows", lambda *a, **k: typed.append(1) or plain(*a, **k))
    monkeypatch.setattr(flows, "flag_amendments", lambda df: flagged.append(1) or flag(df))

    def release(rows, *_, **__):
        released.append(rows.agg({"extract_year": "max"}).first()[0])
        return spark.createDataFrame([], "series string, tax_year int, n_rows long, baseline long, pct_change double, "
                                         "status string, passed boolean")

    monkeypatch.setattr(flows, "release", release)
    flows.release_current(spark, small_root)
    assert len(typed) == len(flagged) == 1 and released[0] < released[1]


def test_newer_extracts_do_not_change_the_flags_of_older_rows(spark):
    keys = [("990", "11-1111111", "201412"), ("990", None, "201412"), ("990", "11-1111111", None), (None, None, None)]
    years = [(2015, 2016, 2017), (2016, 2017), (2017, 2017), (2015, 2015, 2016, None)]
    rows = spark.createDataFrame([(*key, y) for key, some in zip(keys, years) for y in some],
                                 "form string, ein string, tax_period string, extract_year int")
    older = F.col("extract_year") < 2017
    found = sorted(map(repr, flows.flag_amendments(rows).where(older).collect()))
    assert found == sorted(map(repr, flows.flag_amendments(rows.where(older)).collect())) and len(found) == 6


def test_dictionaries_and_copies_of_a_release_are_made_in_small_tasks(spark, small_root, tmp_path, monkeypatch):
    size, seen = "spark.sql.files.maxPartitionBytes", {}
    for owner, name in ((quality, "write_dictionaries"), (flows, "write_partitioned")):
        monkeypatch.setattr(owner, name, lambda df, dest, *a, plain=getattr(owner, name), **k: (
            seen.update({os.path.basename(dest): spark.conf.get(size)}), plain(df, dest, *a, **k)))
    usual = spark.conf.get(size)
    flows.release_legacy(spark, small_root, str(tmp_path))
    small = str(SMALL_TASK_BYTES)
    assert seen == {"data": usual, "reports": usual, "dictionaries": small, "published": small}
    assert spark.conf.get(size) == usual


def test_small_tasks_keep_lower_settings_and_give_back_the_others(spark):
    files, shuffled = TASK_SIZES
    spark.conf.set(files, "1m")
    try:
        usual = spark.conf.get(shuffled)
        with pytest.raises(ZeroDivisionError), small_tasks(spark):
            assert (spark.conf.get(files), spark.conf.get(shuffled)) == ("1m", str(SMALL_TASK_BYTES))
            1 / 0
        assert (spark.conf.get(files), spark.conf.get(shuffled)) == ("1m", usual)
    finally:
        spark.conf.unset(files)
