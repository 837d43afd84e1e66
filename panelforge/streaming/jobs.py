"""Incremental harmonization, upserts, gates and counts on Structured Streaming.

Every job is a ``foreachBatch`` sink whose output for micro-batch ``n``
lives under ``batch=n`` partitions written with dynamic overwrite.  A batch
replayed after a stop therefore replaces its own earlier attempt instead of
adding to it, and the streaming checkpoint makes a restart resume after the
last committed batch.  Results are read back with a plain batch read.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery
from pyspark.errors import AnalysisException

from panelforge.operators.harmonize import flag_amendments
from panelforge.operators.versions import pick_by_key
from panelforge.plans.current import (CURRENT_FORMS, CURRENT_MIN_EXCLUSIVE_YEAR, CurrentInputs,
                                      order_current, typed_rows)
from panelforge.plans.legacy import legacy_typed
from panelforge.plans.quality import precheck
from panelforge.sources.crosswalk import Crosswalk

BATCH = "batch"
LATEST_KEY = ("form", "ein", "tax_period")
LATEST_ORDER = ("extract_year", "source_file", "line_no")
LATEST_VALUES = ("extract_year", "source_file", "line_no", "tax_year", "total_revenue",
                 "total_assets_eoy")


def _write_batch(df: DataFrame, path: str, batch_id: int, partition_by: Sequence[str] = ()) -> None:
    (df.withColumn(BATCH, F.lit(batch_id)).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_by, BATCH).parquet(path))


def _start(stream: DataFrame, fn, checkpoint: str, available_now: bool) -> StreamingQuery:
    w = stream.writeStream.foreachBatch(fn).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="30 seconds")
    return w.start()


def _read(spark: SparkSession, path: str, schema: T.StructType | None) -> DataFrame:
    r = spark.read
    if schema is not None:
        r = r.schema(schema)
    return r.parquet(path)


def with_partition_columns(schema: T.StructType, partition_by: Sequence[str]) -> T.StructType:
    """A stored schema: data columns first, then partition columns and the batch number."""
    data = [f for f in schema.fields if f.name not in partition_by]
    parts = [schema[p] for p in partition_by]
    return T.StructType([*data, *parts, T.StructField(BATCH, T.IntegerType())])


# ---- current extracts ----------------------------------------------------------------


def current_batch_rows(batch: DataFrame, crosswalk: Crosswalk, whitelist: Sequence[int],
                       max_year: int | None = None, forms: Sequence[str] = CURRENT_FORMS) -> DataFrame:
    """Typed and year-filtered rows of one micro-batch (no cross-row state)."""
    inp = CurrentInputs(batch, crosswalk, list(whitelist), forms, max_year)
    rows = typed_rows(inp)
    return rows.where(F.col("tax_year").isNull()
                      | (F.col("tax_year") > CURRENT_MIN_EXCLUSIVE_YEAR))


def harmonize_stream(stream: DataFrame, crosswalk: Crosswalk, whitelist: Sequence[int],
                     out_root: str, checkpoint: str, max_year: int | None = None,
                     available_now: bool = True) -> StreamingQuery:
    """Harmonize delivered rows batch by batch into (form, tax_year) partitions.

    Invalid values become nulls; nothing is quarantined.  The amendment
    flag depends on every vintage of a key, so it is derived when reading.
    """
    def run(batch: DataFrame, batch_id: int) -> None:
        _write_batch(current_batch_rows(batch, crosswalk, whitelist, max_year), out_root,
                     batch_id, ("form", "tax_year"))

    return _start(stream, run, checkpoint, available_now)


def read_harmonized_stream(spark: SparkSession, out_root: str,
                           row_schema: T.StructType | None = None) -> DataFrame:
    """Stored rows with the amendment flag over every vintage received so far."""
    schema = with_partition_columns(row_schema, ("form", "tax_year")) if row_schema else None
    rows = _read(spark, out_root, schema).drop(BATCH)
    return order_current(flag_amendments(rows))


# ---- legacy files ---------------------------------------------------------------------


def harmonize_legacy_stream(stream: DataFrame, crosswalk: Crosswalk, whitelist: Sequence[int],
                            out_root: str, checkpoint: str, max_year: int | None = None,
                            available_now: bool = True) -> StreamingQuery:
    """Harmonize re-delivered legacy rows into (series, tax_year) partitions."""
    def run(batch: DataFrame, batch_id: int) -> None:
        _write_batch(legacy_typed(batch, crosswalk, whitelist, max_year=max_year), out_root,
                     batch_id, ("series", "tax_year"))

    return _start(stream, run, checkpoint, available_now)


def read_legacy_stream(spark: SparkSession, out_root: str,
                       row_schema: T.StructType | None = None) -> DataFrame:
    schema = with_partition_columns(row_schema, ("series", "tax_year")) if row_schema else None
    return _read(spark, out_root, schema).drop(BATCH)


# ---- keyed upsert of definitive filings ---------------------------------------------


def newest_snapshot(spark: SparkSession, table_root: str) -> int:
    """The last batch that the newest complete snapshot covers; -1 before the first one."""
    try:
        listed = spark.read.schema(f"{BATCH} int").json(f"{table_root}/snapshots")
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return -1
    return listed.agg(F.max(BATCH)).first()[0]


def read_latest_table(spark: SparkSession, table_root: str) -> DataFrame:
    """The definitive row of every key, from the newest snapshot and the changes after it.

    Older snapshots, and the changes that the newest one covers, are not opened.
    """
    newest = newest_snapshot(spark, table_root)
    rows = spark.read.parquet(f"{table_root}/changes").where(F.col(BATCH) > newest).drop(BATCH)
    if newest >= 0:
        rows = rows.unionByName(spark.read.parquet(f"{table_root}/merged-{newest}"))
    return pick_by_key(rows, LATEST_KEY, LATEST_ORDER, LATEST_VALUES)


def upsert_latest_stream(stream: DataFrame, crosswalk: Crosswalk, whitelist: Sequence[int],
                         table_root: str, checkpoint: str, merge_every: int = 20,
                         max_year: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Merge each batch into a table of definitive filings keyed by (form, ein, tax_period).

    A batch only adds its own latest row of each key; every ``merge_every``
    batches a new snapshot merges what is stored.  A stored row gives way to a
    newer extract year, or an equal year with a greater (source_file, line_no),
    so the result does not depend on batch order.
    """
    def run(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        rows = current_batch_rows(batch, crosswalk, whitelist, max_year).where(
            F.col("ein").isNotNull() & F.col("tax_period").isNotNull())
        (pick_by_key(rows, LATEST_KEY, LATEST_ORDER, LATEST_VALUES)
         .write.mode("overwrite").parquet(f"{table_root}/changes/{BATCH}={batch_id}"))
        # A batch that runs again after a stop may have its snapshot already.
        if (batch_id + 1) % merge_every == 0 and newest_snapshot(spark, table_root) < batch_id:
            read_latest_table(spark, table_root).write.mode("overwrite").parquet(f"{table_root}/merged-{batch_id}")
            (spark.createDataFrame([(batch_id,)], f"{BATCH} int")
             .write.mode("append").json(f"{table_root}/snapshots"))

    return _start(stream, run, checkpoint, available_now)


def read_upserted(spark: SparkSession, table_root: str) -> DataFrame:
    """The keyed table of definitive filings."""
    cur = read_latest_table(spark, table_root)
    return cur.select("form", "ein", "tax_period", "extract_year", "tax_year",
                      "total_revenue", "total_assets_eoy")


# ---- delivery-listing gate -----------------------------------------------------------


def precheck_stream(stream: DataFrame, var_map: DataFrame, out_root: str, checkpoint: str,
                    available_now: bool = True) -> StreamingQuery:
    """Gate each newly listed raw file; failed files also go to a quarantine listing."""
    def run(batch: DataFrame, batch_id: int) -> None:
        report = precheck(batch, var_map).persist()
        _write_batch(report, f"{out_root}/results", batch_id)
        _write_batch(report.where(~F.col("passed")), f"{out_root}/quarantine", batch_id)
        report.unpersist()

    return _start(stream, run, checkpoint, available_now)


def read_precheck(spark: SparkSession, out_root: str, quarantine: bool = False) -> DataFrame:
    return spark.read.parquet(f"{out_root}/{'quarantine' if quarantine else 'results'}").drop(BATCH)


# ---- dictionaries that did not arrive in time -----------------------------------------


def watch_dictionaries_stream(stream: DataFrame, out_root: str, checkpoint: str,
                              available_now: bool = True) -> StreamingQuery:
    """Keep when each data partition and each dictionary of a growing listing was published.

    Listings arrive in any order, so a watermark would drop entries that
    settle an earlier one; what is late is decided on reading.
    """
    def run(batch: DataFrame, batch_id: int) -> None:
        _write_batch(batch.where(F.col("tier").isin("processed", "dictionary")).select(
            "path", "tier", "series", "year", "modified_at"), out_root, batch_id)

    return _start(stream, run, checkpoint, available_now)


def read_late_dictionaries(spark: SparkSession, out_root: str, wait: str = "5 minutes",
                           until: datetime | None = None) -> DataFrame:
    """Data partitions without a dictionary published within ``wait`` after them.

    An earlier dictionary describes older data and does not count.  With
    ``until``, partitions whose wait is not over by then are left out.
    """
    listed = spark.read.schema(
        "path string, tier string, series string, year int, modified_at timestamp").parquet(out_root).drop(BATCH)
    data = listed.where(F.col("tier") == "processed").drop("tier")
    last = F.col("modified_at") + F.expr(f"INTERVAL {wait}")
    if until is not None:
        data = data.where(last < F.lit(until))
    named = listed.where(F.col("tier") == "dictionary").select(
        F.col("series").alias("_series"), F.col("year").alias("_year"), F.col("modified_at").alias("_at"))
    in_time = ((F.col("series") == F.col("_series")) & (F.col("year") == F.col("_year"))
               & F.col("_at").between(F.col("modified_at"), last))
    return data.join(named, in_time, "left_anti")


# ---- running partition counts --------------------------------------------------------


def partition_counts_stream(stream: DataFrame, crosswalk: Crosswalk, whitelist: Sequence[int],
                            out_root: str, checkpoint: str, max_year: int | None = None,
                            available_now: bool = True) -> StreamingQuery:
    """Running rows per harmonized (form, tax_year) kept in the streaming state store."""
    rows = current_batch_rows(stream, crosswalk, whitelist, max_year).where(
        F.col("tax_year").isNotNull())
    counts = rows.groupBy("form", "tax_year").agg(F.count(F.lit(1)).alias("n_rows"))

    def run(batch: DataFrame, batch_id: int) -> None:
        _write_batch(batch, out_root, batch_id)

    w = (counts.writeStream.outputMode("complete").foreachBatch(run)
         .option("checkpointLocation", checkpoint))
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="30 seconds")
    return w.start()


def read_partition_counts(spark: SparkSession, out_root: str) -> DataFrame:
    """The counts of the newest complete snapshot."""
    stored = spark.read.parquet(out_root)
    newest = stored.agg(F.max(BATCH).alias("_v"))
    return stored.join(F.broadcast(newest), stored[BATCH] == newest["_v"], "left_semi").drop(BATCH)
