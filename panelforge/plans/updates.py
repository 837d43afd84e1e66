"""Releases that new deliveries update in place of a full rebuild.

Every release lists its partitions (series, tax_year) with a fingerprint of
their rows, and the delivered files it was made from with theirs.  An update
harmonizes only files whose fingerprint is new, joins them with the published
rows of the tax years that they touch, and writes those partitions anew whose
rows differ.  This suffices because the amendment flag looks at rows of
one filing key, and the key's tax period fixes the tax year.

Under the release's folder: ``data`` and ``dictionaries`` and ``reports`` (one
subfolder per release that wrote something), ``files`` and ``partitions``
(what each release consists of).  Nothing is ever overwritten: a release
exists once its list of partitions is written, so a run that stops earlier
leaves the last release as it was.
"""

from __future__ import annotations

import hashlib
import uuid
from dataclasses import replace

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelforge.operators.harmonize import flag_amendments
from panelforge.plans import quality
from panelforge.plans.current import CurrentInputs, harmonized_current, order_current
from panelforge.plans.panel import COMBINED, project_shared, shared_targets
from panelforge.plans.quality import PARTITION
from panelforge.session import reusable, small_tasks

FILES = "source_file string, print string, number int"
PARTITIONS = ("series string, tax_year int, n_rows bigint, print string, folder string, "
              "prior_rows bigint, action string, number int")


def fingerprint(columns: list[str]) -> Column:
    """An aggregate that tells apart any two groups of rows by their values and numbers of copies, in any order."""
    columns = sorted(columns)
    # Nulls do not change a hash, so it also covers where they are, one bit each.
    places = [sum((F.when(F.col(c).isNull(), F.lit(1 << k)).otherwise(F.lit(0)).cast("long") for k, c in enumerate(columns[i:i + 60])),
                  F.lit(0).cast("long")) for i in range(0, len(columns), 60)]
    row = F.xxhash64(F.lit(str(columns)), *map(F.col, columns), *places)
    # Sums of 22 bits at a time fit whole numbers for any number of rows; decimals are many times slower.
    low = F.lit((1 << 22) - 1).cast("long")
    sums = [F.sum(part) for h in (row, F.xxhash64(row)) for part in (
        F.shiftright(h, 44), F.shiftright(h, 22).bitwiseAND(low), h.bitwiseAND(low))]
    return F.concat_ws(" ", *[n.cast("string") for n in (F.count("*"), *sums)])


def _listed(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """What the last release wrote at ``path``; no rows before the first one."""
    try:
        every = spark.read.schema(schema).parquet(path)
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)
    return every.where(F.col("number") == every.agg(F.max("number")).first()[0])


def last_release(spark: SparkSession, dest: str) -> DataFrame:
    """(series, tax_year, n_rows, print, folder, prior_rows, action, number) of the last release's partitions."""
    return _listed(spark, f"{dest}/partitions", PARTITIONS)


def released_rows(spark: SparkSession, dest: str, schema: T.StructType, partitions: DataFrame) -> DataFrame:
    """The rows of the listed ``partitions`` (see ``last_release``); no other partition is read.

    ``schema`` is that of the rows, ``series`` and ``tax_year`` included.
    """
    places = ["folder", *PARTITION]
    stored = T.StructType([*[f for f in schema if f.name not in PARTITION], T.StructField("folder", T.StringType()),
                           T.StructField("series", T.StringType()), T.StructField("tax_year", T.IntegerType())])
    wanted = partitions.where(F.col("n_rows") > 0).select(*places)
    return spark.read.schema(stored).parquet(f"{dest}/data").join(wanted, places, "left_semi").select(*schema.names)


def update_release(inp: CurrentInputs, dest: str, var_map: DataFrame) -> DataFrame:
    """Bring the release at ``dest`` up to date with ``inp``, or make the first one; returns its partitions.

    Partitions are those of both forms and of the combined series, without
    unknown tax years.  ``action`` is 'added', 'rewritten' or 'kept'; only the
    first two are written, with a data dictionary and a quality report.  New,
    changed and withdrawn files count, in whatever order they arrive, and a
    change of the crosswalk, the code list or the year bound touches every
    file.  Without any change nothing is written.  ``var_map`` describes the columns.
    """
    spark = inp.extract.sparkSession
    last = last_release(spark, dest)
    number = last.agg(F.max("number")).first()[0]
    rules = hashlib.sha256(repr((inp.crosswalk.rows, inp.whitelist, inp.max_year, inp.forms)).encode()).hexdigest()
    files = reusable(inp.extract.groupBy("source_file").agg(
        F.concat_ws(" ", F.lit(rules), fingerprint(inp.extract.columns)).alias("print")))
    known = _listed(spark, f"{dest}/files", FILES).where(F.col("number") == F.lit(number)).select("source_file", "print")
    same = files.join(known, ["source_file", "print"])
    changed = reusable(files.select("source_file").union(known.select("source_file")).distinct()
                       .join(same, "source_file", "left_anti"))
    if changed.isEmpty():
        return last.withColumns({"prior_rows": F.col("n_rows"), "action": F.lit("kept")})

    def typed(extract: DataFrame) -> DataFrame:
        rows = harmonized_current(replace(inp, extract=extract), amendments=False)
        return rows.where(F.col("tax_year").isNotNull()).withColumn("series", F.col("form"))

    fresh = reusable(typed(inp.extract.join(changed, "source_file", "left_semi")))
    if number is None:
        together = fresh
    else:
        # Rows published with another crosswalk lack its new columns, but then all files count as changed.
        forms = last.where(F.col("series") != COMBINED)
        published = released_rows(spark, dest, fresh.schema, forms)
        # Whole years, because the combined series needs both forms.
        touched = reusable(fresh.select("tax_year").union(
            published.join(changed, "source_file", "left_semi").select("tax_year")).distinct())
        held = released_rows(spark, dest, fresh.schema, forms.join(touched, "tax_year", "left_semi"))
        together = held.join(changed, "source_file", "left_anti").unionByName(fresh)
    flagged = reusable(order_current(flag_amendments(together.drop("series"))))
    combined = project_shared(flagged, shared_targets(inp.crosswalk)).withColumn("series", F.lit(COMBINED))
    rows = flagged.withColumn("series", F.col("form")).unionByName(combined, allowMissingColumns=True)

    prints = reusable(rows.groupBy(*PARTITION).agg(F.count("*").alias("n_rows"), fingerprint(rows.columns).alias("print")))
    folder = uuid.uuid4().hex
    before = last.select(*PARTITION, F.col("n_rows").alias("prior_rows"), F.col("print").alias("_print"),
                         F.col("folder").alias("_folder"))
    action = (F.when(F.col("prior_rows").isNull(), "added").when(F.col("print") != F.col("_print"), "rewritten")
              .otherwise("kept"))
    now = prints.join(before, list(PARTITION), "left").select(
        *PARTITION, "n_rows", "print", F.when(action == "kept", F.col("_folder")).otherwise(F.lit(folder)).alias("folder"),
        "prior_rows", action.alias("action"))
    if number is not None:
        rest = last.join(touched, "tax_year", "left_anti")
        now = now.unionByName(rest.select(*PARTITION, "n_rows", "print", "folder", F.col("n_rows").alias("prior_rows"),
                                          F.lit("kept").alias("action")))
    now = reusable(now)

    written = now.where(F.col("folder") == F.lit(folder))
    (rows.join(written.select(*PARTITION), list(PARTITION), "left_semi")
     .write.partitionBy(*PARTITION).parquet(f"{dest}/data/folder={folder}"))
    if not written.isEmpty():
        with small_tasks(spark):
            _describe(inp, released_rows(spark, dest, rows.schema, written), written, f"{dest}/%s/folder={folder}", var_map)
    number = (number or 0) + 1
    files.coalesce(1).write.parquet(f"{dest}/files/number={number}")
    now.coalesce(1).write.parquet(f"{dest}/partitions/number={number}")
    return last_release(spark, dest)


def _describe(inp: CurrentInputs, rows: DataFrame, partitions: DataFrame, path: str, var_map: DataFrame) -> None:
    """Write the dictionaries and quality reports of newly written ``partitions``."""
    quality.write_dictionaries(quality.data_dictionary_of(rows, var_map), path % "dictionaries")
    targets = {f: inp.crosswalk.targets(f) for f in inp.forms} | {COMBINED: sorted(shared_targets(inp.crosswalk))}
    before = quality.next_baseline(partitions.where(F.col("prior_rows").isNotNull()).select(
        *PARTITION, F.col("prior_rows").alias("n_rows")))
    quality.quality_checks(rows, targets, inp.whitelist, before, inp.max_year).write.partitionBy(
        *PARTITION).parquet(path % "reports")
