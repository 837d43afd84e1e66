"""Checks of a published release as it was written, from its files alone."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelforge.plans import quality
from panelforge.plans.quality import PARTITION
from panelforge.sources.files import partition_files
from panelforge.sources.sinks import write_partitioned

REPORT = ("series string, tax_year int, n_rows_csv bigint, n_rows_parquet bigint, n_missing int, rows_ok boolean, "
          "schema_ok boolean, dictionary_ok boolean, passed boolean")


def publish_copies(rows: DataFrame, dest: str, var_map: DataFrame) -> None:
    """Write the partitions (series, tax_year) of stored ``rows`` as CSV and Parquet, with a dictionary each."""
    write_partitioned(rows, f"{dest}/csv", PARTITION, "csv")
    write_partitioned(rows, f"{dest}/parquet", PARTITION)
    quality.write_dictionaries(quality.data_dictionary_of(rows, var_map), f"{dest}/dictionaries")


def _written_columns(spark: SparkSession, partition: str) -> list[str]:
    """The columns that the Parquet files of one partition have; only their footers are read."""
    return spark.read.option("mergeSchema", "true").parquet(partition).columns


def verify_release(spark: SparkSession, dest: str, columns: Sequence[str], strict: bool = False) -> DataFrame:
    """Compare both copies and the dictionary of every partition under ``dest``; see ``publish_copies``.

    ``columns`` are those that every partition should have; one that folder
    names carry is never missing.  The report is saved as ``verification``,
    one partition each.  In strict mode the run then fails if any did not pass.
    """
    def counts(kind: str, name: str) -> DataFrame:
        # Only lines count, so one column is enough.
        reader = spark.read.schema("source_file string, series string, tax_year int").option("header", "true")
        return reader.format(kind).load(f"{dest}/{kind}").groupBy(*PARTITION).agg(F.count("*").alias(name))

    copies = partition_files(spark, f"{dest}/parquet").select("series", F.col("year").alias("tax_year")).distinct()
    # One entry per partition and column: a schema, not data.
    written = [(r.series, r.tax_year, _written_columns(spark, f"{dest}/parquet/series={r.series}/tax_year={r.tax_year}"))
               for r in copies.collect()]
    schemas = spark.createDataFrame(written, "series string, tax_year int, _columns array<string>")
    named = spark.read.option("header", "true").schema("column_name string, series string, tax_year int").csv(
        f"{dest}/dictionaries").groupBy(*PARTITION).agg(F.sort_array(F.collect_list("column_name")).alias("_named"))
    found = schemas
    for other in (counts("csv", "n_rows_csv"), counts("parquet", "n_rows_parquet"), named):
        found = found.join(other, list(PARTITION), "full")
    in_folders = F.array(*[F.lit(c) for c in PARTITION if c in columns])
    has = F.array_union(F.coalesce("_columns", F.array().cast("array<string>")), in_folders)
    checks = {
        "rows_ok": F.col("n_rows_csv") == F.col("n_rows_parquet"), "schema_ok": F.col("n_missing") == 0,
        "dictionary_ok": F.coalesce(F.col("_named") == F.sort_array("_has"), F.lit(False))}
    report = found.select(
        *PARTITION, F.coalesce("n_rows_csv", F.lit(0)).alias("n_rows_csv"),
        F.coalesce("n_rows_parquet", F.lit(0)).alias("n_rows_parquet"),
        F.size(F.array_except(F.array(*map(F.lit, columns)), has)).alias("n_missing"), "_named", has.alias("_has"),
    ).withColumns(checks).drop("_named", "_has")
    report = report.withColumn("passed", F.col("rows_ok") & F.col("schema_ok") & F.col("dictionary_ok"))
    write_partitioned(report, f"{dest}/verification", PARTITION)
    saved = spark.read.schema(REPORT).parquet(f"{dest}/verification").select(*report.columns)
    if strict:
        quality.require_passed(saved)
    return saved
