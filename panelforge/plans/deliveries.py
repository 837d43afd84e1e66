"""Reports on the listing of delivered files: bursts of deliveries, and files not fully loaded."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelforge.sources.tables import read_table

PAUSE_DAYS = 45


def bursts_of(files: DataFrame, pause_days: int = PAUSE_DAYS) -> DataFrame:
    """Files (series, modified_at, byte_size) grouped into bursts that a pause longer than ``pause_days`` separates.

    Bursts are session windows.
    """
    day = lambda c: F.date_from_unix_date(F.floor(F.unix_seconds(c) / 86400).cast("int"))
    # In days of 24 hours, whatever the time zone does.
    window = F.session_window("modified_at", f"{pause_days * 24} hours")
    found = files.groupBy("series", window).agg(
        F.count("*").alias("n_files"), F.sum("byte_size").alias("n_bytes"),
        day(F.min("modified_at")).alias("first_date"), day(F.max("modified_at")).alias("last_date"))
    # One row per burst, so the window per series is small.
    number = F.row_number().over(Window.partitionBy("series").orderBy("session_window.start"))
    return found.select("series", number.alias("burst_no"), "n_files", "n_bytes", "first_date", "last_date",
                        F.datediff("last_date", "first_date").alias("range_days"))


def delivery_bursts(spark: SparkSession, root: str) -> DataFrame:
    """When the raw files of each series arrived, in bursts."""
    return bursts_of(read_table(spark, root, "file_catalog").where(F.col("tier") == "raw"))


def reconciled(listed: DataFrame, loaded: DataFrame) -> DataFrame:
    """(path, n_listed, n_loaded, status) of every file that is listed or loaded.

    ``listed`` has path and line_count (header included), ``loaded`` the
    source_file of every loaded row.
    """
    lines = listed.select("path", F.greatest(F.col("line_count") - 1, F.lit(0)).cast("long").alias("n_listed"))
    rows = loaded.groupBy(F.col("source_file").alias("path")).agg(F.count("*").alias("_n"))
    n, listed_n = F.coalesce("_n", F.lit(0)), F.col("n_listed")
    status = (F.when(listed_n.isNull(), "unlisted").when((listed_n == 0) & (n == 0), "empty").when(n == 0, "missing")
              .when(n < listed_n, "short").when(n > listed_n, "surplus").otherwise("complete"))
    return lines.join(rows, "path", "full").select("path", "n_listed", n.alias("n_loaded"), status.alias("status"))


def reconcile_deliveries(spark: SparkSession, root: str) -> DataFrame:
    """The listing of delivered files against the lines that were loaded from them."""
    loaded = read_table(spark, root, "filing_extract").select("source_file").union(
        read_table(spark, root, "legacy_extract").select("source_file"))
    return reconciled(read_table(spark, root, "file_catalog").where(F.col("tier") == "raw"), loaded)


def require_complete(report: DataFrame) -> None:
    """Stop a rebuild while a delivered file is missing or only partly loaded."""
    bad = report.where(F.col("status").isin("missing", "short"))
    if some := bad.select("path", "status").limit(20).collect():
        raise RuntimeError(f"{bad.count()} delivered files are not fully loaded, among them: "
                           + ", ".join(f"{r.path} ({r.status})" for r in some))
