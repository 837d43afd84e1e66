"""Delivered text extracts and partitioned trees read back as expected."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from panelforge.sources import files
from panelforge.sources.files import MAX_COLUMNS, merged_names, most_cells, read_deliveries
from panelforge.sources.sinks import write_partitioned
from panelforge.sources.tables import read_partitions


def _deliver(root, year, form, name, text):
    folder = os.path.join(root, f"extract_year={year}", f"form={form}", f"source_file={name}")
    os.makedirs(folder)
    with open(os.path.join(folder, "delivered.txt"), "w", encoding="utf-8", newline="") as fh:
        fh.write(text)


def test_deliveries_with_different_headers(spark):
    d = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    _deliver(d, 2019, "990", "eo_2019.csv",
             'EIN,TotRev,Note\n123456789,100,"a ""b"", c\nd"\n,NA,.\n987654321, 5\n')
    _deliver(d, 2013, "990ez", "eo_2013.dat", "\ufeffEIN TAX_PD\n123456789 201312\n")
    rows = read_deliveries(spark, d)
    assert set(rows.columns) == {"extract_year", "form", "source_file", "line_no", "ein", "totrev", "note", "tax_pd"}
    got = {(r.extract_year, r.form, r.source_file, r.line_no): (r.ein, r.totrev, r.note, r.tax_pd)
           for r in rows.collect()}
    assert got == {
        (2019, "990", "eo_2019.csv", 2): ("123456789", "100", 'a "b", c\nd', None),
        (2019, "990", "eo_2019.csv", 3): (None, None, None, None),
        (2019, "990", "eo_2019.csv", 4): ("987654321", " 5", None, None),
        (2013, "990ez", "eo_2013.dat", 2): ("123456789", None, None, "201312"),
    }


def test_delivered_lines_are_stored_only_once(spark, tmp_path, monkeypatch):
    stored, plain = [], files.reusable
    monkeypatch.setattr(files, "reusable", lambda df: stored.append(plain(df)) or stored[-1])
    # The lines are made up for the test: one comes twice, one is short and one has only blanks.
    _deliver(str(tmp_path), 2019, "990", "a.csv", "EIN,TotRev\n1,5\n1,5\n2\nNA,.\n")
    rows = sorted(((r.line_no, r.ein, r.totrev) for r in read_deliveries(spark, str(tmp_path)).collect()))
    assert rows == [(2, "1", "5"), (3, "1", "5"), (4, "2", None), (5, None, None)]
    # All lines with the header, and one row per file for its header.
    assert [df.count() for df in stored] == [5, 1]


def test_too_wide_a_delivery_is_an_error(spark):
    d = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    names = ",".join(f"c{k}" for k in range(MAX_COLUMNS + 1))
    _deliver(d, 2019, "990", "wide.csv", f"{names}\n1,2\n")
    with pytest.raises(ValueError, match="columns"):
        read_deliveries(spark, d)


def test_columns_keep_the_order_of_their_files():
    names = merged_names([["ein", "elf"], ["ein", "tax_pd", "totrev", "elf"], ["ein", "tax_prd", "totrev", "note"]])
    assert sorted(names) == ["ein", "elf", "note", "tax_pd", "tax_prd", "totrev"]
    assert names.index("ein") < names.index("tax_prd") < names.index("totrev") < names.index("elf")


def test_read_partitions_prunes(spark):
    d = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    df = spark.createDataFrame([("990", 2015, 1), ("990", 2016, 2), ("990ez", 2015, 3)],
                               "form string, tax_year int, v int")
    write_partitioned(df, d, ("form", "tax_year"))
    got = read_partitions(spark, d, form="990", tax_year=2015)
    assert [r["v"] for r in got.collect()] == [1]
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "tax_year" in plan
    assert read_partitions(spark, d).where(F.col("form") == "990ez").count() == 1


def test_form_folders_stay_text_with_a_schema(spark):
    d = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    df = spark.createDataFrame([("990", 2015, 1)], "form string, tax_year int, v int")
    write_partitioned(df, d, ("form", "tax_year"))
    assert read_partitions(spark, d, schema=df.schema).first()["form"] == "990"


def test_deliveries_are_read_no_wider_than_their_headers(spark, tmp_path):
    # The lines are made up for the test.
    root = str(tmp_path)
    deliver = lambda name, text: _deliver(root, 2015, "990", name, text)
    deliver("a.csv", '\n"EIN",b\n1,"x, y, z\nw"\n2\n')
    deliver("b.dat", 'ein c d\n3 "" 5 6 7 8\n')
    assert most_cells(spark, root) == 3
    read = lambda: {(r.source_file, r.line_no): (r.ein, r.b, r.c, r.d) for r in read_deliveries(spark, root).collect()}
    expected = {("a.csv", 2): ("1", "x, y, z\nw", None, None), ("a.csv", 3): ("2", None, None, None),
                ("b.dat", 2): ("3", None, None, "5")}
    assert read() == expected
    # The end of this header is not in its first line.
    deliver("c.csv", '"ein","e\ne",b,c,d\n4,,,,5\n')
    assert most_cells(spark, root) == MAX_COLUMNS + 1
    assert read() == {**expected, ("c.csv", 2): ("4", None, None, "5")}
