"""Updated releases equal full ones and leave untouched partitions alone."""

from __future__ import annotations

import os
import tempfile
from collections import Counter
from dataclasses import replace

from pyspark.sql import functions as F

from panelforge.plans import updates
from panelforge.plans.current import harmonized_current, load_current
from panelforge.plans.panel import COMBINED
from panelforge.session import SMALL_TASK_BYTES
from panelforge.sources.tables import read_ordered


def _files(dest: str) -> dict[str, float]:
    return {os.path.join(d, f): os.path.getmtime(os.path.join(d, f)) for d, _, fs in os.walk(dest) for f in fs}


def test_updates_equal_a_full_release(spark, odd_root):
    """One file arrives, one changes some values, one is withdrawn: only their partitions are written."""
    dest = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    inp, var_map = load_current(spark, odd_root), read_ordered(spark, odd_root, "var_map")
    names = [r[0] for r in inp.extract.select("source_file").distinct().orderBy("source_file").collect()]
    # Made up for the test: later deliveries of the stored extract.
    without = inp.extract.where(F.col("source_file") != names[-1])
    edited = inp.extract.withColumn("ein", F.when(
        (F.col("source_file") == names[3]) & (F.col("line_no") < 9), F.lit("77")).otherwise(F.col("ein")))
    withdrawn = edited.where(F.col("source_file") != names[0])

    def released() -> dict:
        return {(r.series, r.tax_year): r for r in updates.last_release(spark, dest).collect()}

    first = {(r.series, r.tax_year): r for r in updates.update_release(
        replace(inp, extract=without), dest, var_map).collect()}
    assert {r.action for r in first.values()} == {"added"}
    for extract in (inp.extract, edited, withdrawn):
        before, old_files = released(), _files(f"{dest}/data")
        updates.update_release(replace(inp, extract=extract.orderBy(F.rand(1))), dest, var_map)
        now = released()
        full = harmonized_current(replace(inp, extract=extract)).where("tax_year IS NOT NULL").withColumn(
            "series", F.col("form"))
        got = updates.released_rows(spark, dest, full.schema, updates.last_release(spark, dest))
        forms = got.where(F.col("series") != COMBINED)
        assert forms.exceptAll(full).isEmpty() and full.exceptAll(forms).isEmpty()
        counts = Counter()
        for r in full.groupBy(*updates.PARTITION).count().collect():
            counts[r.series, r.tax_year] += r["count"]
            counts[COMBINED, r.tax_year] += r["count"]
        assert {k: r.n_rows for k, r in now.items()} == counts
        for key, r in now.items():
            assert r.prior_rows == (before[key].n_rows if key in before else None)
            changed = key not in before or before[key].print != r.print
            assert r.action == ("added" if key not in before else "rewritten" if changed else "kept")
            assert (r.folder == before[key].folder) == (not changed) if key in before else True
        assert {r.action for r in now.values()} > {"kept"}
        assert old_files.items() <= _files(f"{dest}/data").items()
    files = _files(dest)
    again = updates.update_release(replace(inp, extract=withdrawn), dest, var_map).collect()
    assert {r.action for r in again} == {"kept"} and _files(dest) == files
    reports = spark.read.parquet(f"{dest}/reports").groupBy("folder").count()
    assert reports.count() == 4


def test_written_partitions_are_described_in_small_tasks(spark, small_root, tmp_path, monkeypatch):
    size, seen = "spark.sql.files.maxPartitionBytes", []
    usual, plain = spark.conf.get(size), updates.quality.write_dictionaries
    monkeypatch.setattr(updates.quality, "write_dictionaries", lambda *a: seen.append(spark.conf.get(size)) or plain(*a))
    updates.update_release(load_current(spark, small_root), str(tmp_path), read_ordered(spark, small_root, "var_map"))
    assert seen == [str(SMALL_TASK_BYTES)] and spark.conf.get(size) == usual


def test_fingerprints_tell_rows_copies_and_places_of_nulls_apart(spark, capsys):
    tables = [[("a", None)], [(None, "a")], [("a", "b")], [("a", "b"), ("a", "b")], [("a", "b"), ("b", "a")], [(None, None)]]
    df = spark.createDataFrame([(i, *row) for i, rows in enumerate(tables) for row in rows], "i int, x string, y string")
    prints = df.groupBy("i").agg(updates.fingerprint(["x", "y"]).alias("p"))
    found = {r.i: r.p for r in prints.collect()}
    assert len(set(found.values())) == len(tables)
    assert found == {r.i: r.p for r in df.orderBy(F.desc("x")).groupBy("i").agg(updates.fingerprint(["y", "x"]).alias("p")).collect()}
    capsys.readouterr()
    prints.explain()
    assert "decimal" not in capsys.readouterr().out
