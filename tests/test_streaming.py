"""Streaming jobs resume from their checkpoint and end equal to the batch jobs."""

from __future__ import annotations

import tempfile
from collections import Counter

from pyspark.sql import functions as F

from panelforge.plans import analytics, current
from panelforge.sources.tables import read_table
from panelforge.streaming import jobs as J


def _rows(df, cols):
    return Counter(tuple(r[c] for c in cols) for r in df.select(*cols).collect())


def _feed_in_two_waves(spark, root):
    """Later vintages first, then earlier ones, appended to one delivery folder."""
    src = read_table(spark, root, "filing_extract")
    feed = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    late = F.col("extract_year") >= 2018
    return src, feed, [src.where(late), src.where(~late)]


def _stream(spark, schema, feed):
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(feed)


def test_harmonize_stream_resumes_and_fixes_amendments(spark, small_root):
    inp = current.load_current(spark, small_root)
    src, feed, waves = _feed_in_two_waves(spark, small_root)
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    ckpt = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for wave in waves:
        wave.repartition(2).write.mode("append").parquet(feed)
        # A new query on the same checkpoint resumes after the last committed batch.
        J.harmonize_stream(_stream(spark, src.schema, feed), inp.crosswalk, inp.whitelist,
                           out, ckpt, inp.max_year).awaitTermination()
    schema = current.typed_rows(inp).schema
    got = J.read_harmonized_stream(spark, out, schema)
    want = current.harmonize_current(spark, small_root)
    cols = ["source_file", "line_no", "form", "extract_year", "ein", "tax_period", "tax_year",
            "is_amendment", "total_revenue"]
    assert _rows(got, cols) == _rows(want, cols)


def test_upsert_resumes_without_double_apply(spark, small_root):
    inp = current.load_current(spark, small_root)
    src, feed, waves = _feed_in_two_waves(spark, small_root)
    table = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    ckpt = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for wave in waves:
        wave.repartition(2).write.mode("append").parquet(feed)
        J.upsert_latest_stream(_stream(spark, src.schema, feed), inp.crosswalk, inp.whitelist,
                               table, ckpt, merge_every=3, max_year=inp.max_year).awaitTermination()
    # Running again with nothing new changes nothing.
    J.upsert_latest_stream(_stream(spark, src.schema, feed), inp.crosswalk, inp.whitelist,
                           table, ckpt, merge_every=3, max_year=inp.max_year).awaitTermination()
    got = J.read_upserted(spark, table)
    want = analytics.latest_filing(spark, small_root)
    assert _rows(got, got.columns) == _rows(want, got.columns)


def test_failed_files_are_quarantined(spark, small_root):
    catalog = read_table(spark, small_root, "file_catalog")
    feed, out, ckpt = (tempfile.mkdtemp(prefix="run-", dir="/tmp") for _ in range(3))
    catalog.write.mode("append").parquet(feed)
    J.precheck_stream(_stream(spark, catalog.schema, feed), read_table(spark, small_root, "var_map"),
                      out, ckpt).awaitTermination()
    held = {r.path for r in J.read_precheck(spark, out, quarantine=True).collect()}
    empty = {r.path for r in catalog.where("tier = 'raw' AND line_count < 2").collect()}
    assert empty and empty <= held
    assert held == {r.path for r in J.read_precheck(spark, out).where("NOT passed").collect()}
