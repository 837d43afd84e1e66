"""Scans of delivered files and the Parquet publishing step.

* ``read_deliveries``: delivered text extracts with drifting headers, every
  value as text.
* ``publish_parquet``: Parquet copies of CSV partitions with an explicit
  schema; partitions whose copy is newer than the data are skipped.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelforge.session import reusable

# Text that means "no value" in delivered extracts.
NULL_TOKENS = ("", "NA", ".")

# Columns that a delivered file may have; a longer header is an error.
MAX_COLUMNS = 300


def merged_names(headers: Iterable[Sequence[str]]) -> list[str]:
    """Every name of several headers once, each behind the name that it follows in its file."""
    order: list[str] = []
    for names in sorted(headers, key=lambda h: (-len(h), h)):
        at = 0
        for name in names:
            if name not in order:
                order.insert(at, name)
            at = order.index(name) + 1
    return order


def most_cells(spark: SparkSession, root: str) -> int:
    """At least as many cells as the longest header of the files under ``root`` has, at most one above MAX_COLUMNS.

    Reading short lines as the widest possible table takes many times longer.
    """
    times = lambda mark: F.length("value") - F.length(F.replace("value", F.lit(mark), F.lit("")))
    # A quoted name may go on in the next line; then any number of cells can follow.
    cells = F.when(times('"') % 2 == 0, F.greatest(times(","), times(" ")) + 1).otherwise(F.lit(MAX_COLUMNS + 1))
    lines = spark.read.text(root).where((F.col("value") != "") & (F.col("_metadata.file_block_start") == 0)).select(
        F.col("_metadata.file_path").alias("file"), cells.alias("cells"), F.monotonically_increasing_id().alias("at"))
    headers = lines.groupBy("file").agg(F.min_by("cells", "at").alias("cells"))
    return min(headers.agg(F.max("cells")).first()[0] or 1, MAX_COLUMNS + 1)


def read_deliveries(spark: SparkSession, root: str) -> DataFrame:
    """Every data line of delivered extract files, whatever columns each file has.

    Each file lies alone in ``extract_year=<y>/form=<f>/source_file=<name>``
    under ``root``.  Names ending in ``.dat`` are space-separated, others
    comma-separated.  Columns are those of all headers, lower-cased; a file
    without one has nulls there, and so do short lines.  All values are text,
    and those that read exactly '', 'NA' or '.' are null.  ``line_no`` counts
    a file's lines, the header being line 1.
    """
    cells = [f"_{k}" for k in range(most_cells(spark, root))]
    file = ["extract_year", "form", "source_file"]
    schema = T.StructType([T.StructField(c, T.StringType()) for c in [*cells, *file]])
    schema["extract_year"].dataType = T.IntegerType()

    def lines(separator: str, files: Column) -> DataFrame:
        return (spark.read.schema(schema).option("sep", separator).option("escape", '"')
                .option("multiLine", "true").csv(root).where(files))

    spaced = F.col("source_file").endswith(".dat")
    # One task reads a file from top to bottom, so the ids of its lines follow each other.
    # They are stored, because another reading might number the lines otherwise.
    stored = reusable(lines(" ", spaced).unionByName(lines(",", ~spaced)).select(
        *file, F.monotonically_increasing_id().alias("_at"), F.array(*cells).alias("_values")))
    clean = F.transform("_names", lambda n: F.lower(F.trim(F.replace(n, F.lit("\ufeff"), F.lit("")))))
    headers = reusable(stored.groupBy(*file).agg(
        F.min("_at").alias("_first"), F.min_by("_values", "_at").alias("_names")).withColumn("_names", clean))
    if headers.where(F.get("_names", F.lit(MAX_COLUMNS)).isNotNull()).limit(1).count():
        raise ValueError(f"a delivered file has more than {MAX_COLUMNS} columns")
    # As many layouts as the deliveries had, each a list of names.
    layouts = headers.select(F.array_compact("_names")).distinct().collect()
    names = [n for n in merged_names(r[0] for r in layouts) if n and n not in (*file, "line_no")]
    places = headers.select(*file, "_first", F.struct(*[
        (F.array_position("_names", F.lit(n)) - 1).cast("int").alias(f"_{k}") for k, n in enumerate(names)
    ]).alias("_places"))

    def value(k: int) -> Column:
        found = F.get("_values", F.col("_places")[f"_{k}"])
        return F.when(~found.isin(*NULL_TOKENS), found)

    # Not stored a second time: each reading looks up only the columns that it needs.
    return stored.join(places, file).where(F.col("_at") > F.col("_first")).select(
        *file, (F.col("_at") - F.col("_first") + 1).alias("line_no"),
        *[value(k).alias(n) for k, n in enumerate(names)])


def partition_files(spark: SparkSession, tree: str) -> DataFrame:
    """(series, year, modified_at) of every file of a partitioned tree."""
    schema = T.StructType([
        T.StructField("path", T.StringType()), T.StructField("modificationTime", T.TimestampType()),
        T.StructField("length", T.LongType()), T.StructField("content", T.BinaryType()),
        T.StructField("series", T.StringType()), T.StructField("tax_year", T.IntegerType())])
    return spark.read.format("binaryFile").schema(schema).load(tree).select(
        "series", F.col("tax_year").alias("year"), F.col("modificationTime").alias("modified_at"))


# ---- Parquet publishing --------------------------------------------------------------


def publish_parquet(spark: SparkSession, processed_root: str, parquet_root: str,
                    schema: T.StructType, partition_by: Sequence[str] = ("tax_year",),
                    overwrite: bool = False) -> DataFrame:
    """Copy CSV partitions to Parquet with ``schema``, skipping copies already up to date.

    Returns one row per partition with its action ('written' or 'skipped').
    Only the written partitions are replaced in the Parquet tree.
    """
    part_fields = [schema[p] for p in partition_by]
    listing_schema = T.StructType([T.StructField("path", T.StringType()),
                                   T.StructField("modificationTime", T.TimestampType()),
                                   T.StructField("length", T.LongType()),
                                   T.StructField("content", T.BinaryType()), *part_fields])
    data = (spark.read.format("binaryFile").schema(listing_schema).option("pathGlobFilter", "*.csv")
            .load(processed_root).groupBy(*partition_by)
            .agg(F.max("modificationTime").alias("data_modified_at")))
    copies = None
    try:
        copies = (spark.read.format("binaryFile").schema(listing_schema)
                  .option("pathGlobFilter", "*.parquet").load(parquet_root)
                  .groupBy(*partition_by).agg(F.min("modificationTime").alias("copy_modified_at")))
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
    if copies is None:
        plan = data.withColumn("copy_modified_at", F.lit(None).cast("timestamp"))
    else:
        plan = data.join(copies, list(partition_by), "left")
    stale = F.col("copy_modified_at").isNull() | (F.col("copy_modified_at") < F.col("data_modified_at"))
    if overwrite:
        stale = F.lit(True)
    plan = plan.withColumn("action", F.when(stale, "written").otherwise("skipped"))
    # One row per partition: frozen before writing, so the report shows what
    # this run decided rather than the state after its own copies exist.
    decided = plan.collect()
    plan = spark.createDataFrame(decided, plan.schema)
    todo = [r for r in decided if r["action"] == "written"]
    if todo:
        dirs = [processed_root.rstrip("/") + "/" + "/".join(f"{p}={r[p]}" for p in partition_by)
                for r in todo]
        csv = (spark.read.schema(schema).option("header", "true").option("basePath", processed_root)
               .csv(dirs))
        (csv.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(*partition_by).parquet(parquet_root))
    return plan
