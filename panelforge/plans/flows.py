"""End-to-end runs over the stored input tables under ``root``.

``run_current`` harmonizes and reports on the current extracts; its gates stop
it before harmonization (failed delivered files) and, in strict mode, after
all quality reports are saved.  The ``release_*`` runs take a whole history to
published partitions and compare them with the release before.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelforge.operators import merge as M
from panelforge.operators.harmonize import flag_amendments
from panelforge.plans import current, legacy, panel, quality
from panelforge.plans.quality import PARTITION
from panelforge.session import reusable, small_tasks, work_dir
from panelforge.sources.crosswalk import load_whitelist
from panelforge.sources.files import partition_files
from panelforge.sources.sinks import write_partitioned
from panelforge.sources.tables import read_ordered, read_table


def run_current(spark: SparkSession, root: str, dest_root: str, strict: bool = False,
                check_files: bool = True) -> DataFrame:
    """Gate files, harmonize both forms, derive the combined series, report and describe.

    Writes ``current/form=<f>/tax_year=<y>``, ``combined/tax_year=<y>``,
    ``quality/reports``, ``quality/profiles``, ``dictionaries``, the values
    each typing rule rejected (``rejects``) and the row counts for the next
    run's drift check (``baseline``).  Returns the saved
    quality reports.
    """
    dest = dest_root.rstrip("/")
    if check_files:
        quality.require_prechecks(quality.precheck_files(spark, root))
    inp = current.load_current(spark, root)
    # Harmonized once; every output below reads these rows.
    harmonized = reusable(current.harmonized_current(inp))
    current.write_harmonized_current(harmonized, f"{dest}/current", materialize=False)
    combined = panel.project_shared(harmonized, panel.shared_targets(inp.crosswalk))
    panel.write_combined(combined, f"{dest}/combined")
    reports = quality.run_quality(spark, root, f"{dest}/quality", strict=strict, panel=harmonized)
    dictionary = quality.data_dictionary_of(quality.partitions(harmonized),
                                            read_ordered(spark, root, "var_map"))
    quality.write_dictionaries(dictionary, f"{dest}/dictionaries")
    current.reject_counts(spark, root).write.mode("overwrite").parquet(f"{dest}/rejects")
    counts = reports.select("series", "tax_year", "n_rows")
    quality.next_baseline(counts).write.mode("overwrite").parquet(f"{dest}/baseline")
    return reports


def last_counts(spark: SparkSession, path: str, otherwise: DataFrame) -> DataFrame:
    """Row counts that earlier releases stored at ``path``; ``otherwise`` before the first one."""
    try:
        return spark.read.schema("series string, tax_year int, row_count string, recorded_at timestamp").parquet(path)
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return otherwise


def release(rows: DataFrame, dest: str, var_map: DataFrame, whitelist: Sequence[int], prior_counts: DataFrame,
            *more: Column, strict: bool = False) -> DataFrame:
    """Write, check, document and publish the partitions (series, tax_year) of ``rows``.

    Under ``dest``: ``data``, ``reports``, ``dictionaries``, the ``published``
    copy and the row ``counts`` that the next release there compares itself
    with (the first one takes ``prior_counts``).  Partitions without rows do
    not survive.  Failed checks are reported and stop nothing, or in strict
    mode the release once all reports are saved; a missing or old dictionary
    stops it before it publishes, and a copy with other rows than its data
    after that.  Returns the saved reports: rows, filers, revenue, the rows
    that each check found bad, and the aggregates ``more``.
    """
    spark = rows.sparkSession
    write_partitioned(rows, f"{dest}/data", PARTITION, drop_null_partitions=False)
    rows = spark.read.schema(rows.schema).parquet(f"{dest}/data")
    bad = {"ein_bad": F.col("ein").isNull(),
           "period_bad": F.col("tax_period").isNotNull() & ~F.col("tax_period").rlike("^[0-9]{6}$"),
           "subsection_bad": F.col("subsection_cd").isNotNull() & ~F.col("subsection_cd").isin(*whitelist)}
    report = quality.drift(
        rows.groupBy(*PARTITION).agg(
            F.count("*").alias("n_rows"), F.count_distinct("ein").alias("n_filers"),
            F.sum("total_revenue").alias("revenue"), *[F.count_if(c).alias(name) for name, c in bad.items()],
            (F.count_if(reduce(or_, bad.values())) == 0).alias("passed"), *more),
        last_counts(spark, f"{dest}/counts", prior_counts))
    write_partitioned(report, f"{dest}/reports", PARTITION, drop_null_partitions=False)
    saved = spark.read.schema(report.schema).parquet(f"{dest}/reports")
    if strict:
        quality.require_passed(saved)
    with small_tasks(spark):
        quality.write_dictionaries(quality.data_dictionary_of(rows, var_map), f"{dest}/dictionaries")
    quality.require_fresh_dictionaries(quality.stale_dictionaries(
        partition_files(spark, f"{dest}/data"), partition_files(spark, f"{dest}/dictionaries")))
    # A file of the data holds rows of one partition, so the copies have about as many files as the data at most.
    with small_tasks(spark):
        write_partitioned(rows, f"{dest}/published", PARTITION, drop_null_partitions=False)
    require_same_counts(saved, spark.read.schema(rows.schema).parquet(f"{dest}/published"))
    quality.next_baseline(saved).write.mode("append").parquet(f"{dest}/counts")
    return saved


def require_same_counts(report: DataFrame, published: DataFrame) -> None:
    """Stop the release if a published partition has other rows than its report counted."""
    counts = published.groupBy(*PARTITION).agg(F.count("*").alias("n_rows"))
    wrong = report.select(*counts.columns).exceptAll(counts).limit(20).collect()
    if wrong:
        raise RuntimeError("published copies lack rows: " + ", ".join(f"{r[0]}/{r[1]}" for r in wrong))


def release_current(spark: SparkSession, root: str, dest: str | None = None, strict: bool = False) -> DataFrame:
    """Release all extracts but those of the latest year, then all, and compare the two.

    This is the rollout of a new processing year.  ``dest`` is a new folder
    under the checkpoint folder unless given.
    """
    dest = dest or work_dir(spark, "release")
    inp = current.load_current(spark, root)
    newest = inp.extract.agg(F.max("extract_year")).first()[0]
    none = spark.createDataFrame([], "series string, tax_year int, row_count string, recorded_at timestamp")
    typed = reusable(current.harmonized_current(inp, amendments=False).where("tax_year IS NOT NULL"))
    # Flagged once for both: whether an older extract has a filing does not depend on newer extracts.
    flagged = reusable(current.order_current(flag_amendments(typed)))
    for rows in (flagged.where(F.col("extract_year") < F.lit(newest)), flagged):
        combined = panel.project_shared(rows, panel.shared_targets(inp.crosswalk))
        both = rows.withColumn("series", F.col("form")).unionByName(
            combined.withColumn("series", F.lit(panel.COMBINED)), allowMissingColumns=True)
        report = release(both, dest, read_ordered(spark, root, "var_map"), inp.whitelist, none, strict=strict)
    return report.select(*PARTITION, "n_rows", F.col("baseline").alias("prior_rows"), "pct_change", "status", "passed")


def release_legacy(spark: SparkSession, root: str, dest: str | None = None, strict: bool = False) -> DataFrame:
    """Release the harmonized legacy files; ``dest`` as in ``release_current``."""
    report = release(
        legacy.harmonize_legacy(spark, root), dest or work_dir(spark, "release"),
        quality.descriptions(spark, root, quality.LEGACY_SOURCES),
        load_whitelist(read_table(spark, root, "code_lookup")), read_table(spark, root, "prior_counts"),
        strict=strict)
    return report.select(*PARTITION, "n_rows", "n_filers", "revenue", "status", "passed")


def release_panel(spark: SparkSession, root: str, dest: str | None = None, strict: bool = False) -> DataFrame:
    """Release the merged panel with its conflict audit, and the foundations' own series.

    Foundations have no current side, so the first row of each key passes
    through.  Rows without a tax year are a partition of their own.  ``dest``
    as in ``release_current``.
    """
    dest = dest or work_dir(spark, "release")
    aligned = panel.aligned_panel(spark, root)
    aligned.df = reusable(aligned.df)
    conflicts = M.disagreements(aligned)
    write_partitioned(conflicts, f"{dest}/disagreements", ("tax_year",), drop_null_partitions=False)
    foundations = legacy.harmonized_legacy(spark, root, clamp=False).where(F.col("series") == "990pf")
    rows = M.merged(aligned).withColumn("series", F.lit(panel.COMBINED)).unionByName(
        M.merged(M.align_sides(None, foundations, panel.PANEL_KEY)), allowMissingColumns=True)
    on_current = F.col("source_pipeline") == M.CURRENT
    report = release(
        rows, dest, quality.descriptions(spark, root, {**quality.PANEL_SOURCES, **quality.LEGACY_SOURCES}),
        load_whitelist(read_table(spark, root, "code_lookup")), read_table(spark, root, "prior_counts"),
        F.count_if(~on_current).alias("n_legacy"),
        F.count_if(on_current & ~F.col("has_legacy_augment")).alias("n_current"),
        F.count_if("has_legacy_augment").alias("n_both"), strict=strict)
    audit = spark.read.schema(conflicts.schema).parquet(f"{dest}/disagreements").groupBy(
        F.lit(panel.COMBINED).alias("_series"), F.col("tax_year").alias("_year")).agg(F.count("*").alias("n_conflicts"))
    same = (report["series"] == audit["_series"]) & report["tax_year"].eqNullSafe(audit["_year"])
    return report.join(audit, same, "left").select(
        *PARTITION, "n_rows", "n_legacy", "n_current", "n_both",
        F.coalesce("n_conflicts", F.lit(0)).alias("n_conflicts"), "revenue", "status", "passed")
