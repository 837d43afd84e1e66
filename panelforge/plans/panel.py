"""The combined series and the merged longitudinal panel.

``derive_combined`` stacks the two current forms on the columns both
crosswalks define.  ``build_panel`` merges the legacy and current combined
rows per (tax_year, ein, tax_period) by precedence, current winning, and
reports overlap counts and conflicting values.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelforge.functions.normalize import trim_ws
from panelforge.operators import merge as M
from panelforge.plans.current import harmonized_current, load_current
from panelforge.plans.legacy import harmonized_legacy
from panelforge.sources.crosswalk import Crosswalk
from panelforge.sources.sinks import write_partitioned

COMBINED = "990combined"
PIPELINE_COLUMNS = ("source_file", "line_no", "source_form", "extract_year", "ein",
                    "tax_period", "tax_year", "tax_month", "subsection_cd", "is_501c3",
                    "is_amendment")
PANEL_KEY = ("tax_year", "ein", "tax_period")

# Headline columns of the merged panel report.
PANEL_REPORT_COLUMNS = ("tax_year", "ein", "tax_period", "source_pipeline", "has_legacy_augment",
                        "total_revenue", "total_assets_eoy", "total_contributions",
                        "subsection_cd")


def shared_targets(xwalk: Crosswalk, a: str = "990", b: str = "990ez") -> set[str]:
    return set(xwalk.targets(a)) & set(xwalk.targets(b))


def project_shared(panel: DataFrame, shared: set[str]) -> DataFrame:
    """Shared targets plus pipeline columns, in panel column order; form becomes source_form."""
    df = panel.withColumnRenamed("form", "source_form")
    keep = [c for c in df.columns if c in PIPELINE_COLUMNS or c in shared]
    head = [c for c in PIPELINE_COLUMNS if c in keep]
    return df.select(*head, *[c for c in keep if c not in head])


def combined_rows(spark: SparkSession, root: str, clamp: bool = True, amendments: bool = True) -> DataFrame:
    inp = load_current(spark, root)
    return project_shared(harmonized_current(inp, clamp=clamp, amendments=amendments),
                          shared_targets(inp.crosswalk))


def derive_combined(spark: SparkSession, root: str) -> DataFrame:
    """Every harmonized 990 and 990ez row on the shared columns, tagged with its form."""
    return combined_rows(spark, root)


def write_combined(df: DataFrame, dest_root: str, fmt: str = "parquet") -> None:
    """The combined series, one partition per tax year (null years omitted)."""
    write_partitioned(df, dest_root, ("tax_year",), fmt)


def aligned_panel(spark: SparkSession, root: str, columns: Sequence[str] | None = None) -> M.Aligned:
    """Both sides aligned per key; no year clamp on either side, so they overlap.

    ``columns`` are those a report reads besides the key (default: all).
    """
    amendments = columns is None or "is_amendment" in columns
    current = combined_rows(spark, root, clamp=False, amendments=amendments)
    legacy = harmonized_legacy(spark, root, clamp=False).where(F.col("series") == COMBINED)
    return M.align_sides(current, legacy, PANEL_KEY, columns=columns)


def merged_panel(spark: SparkSession, root: str) -> DataFrame:
    """The full merged panel: every column of either side, current taking precedence."""
    return M.merged(aligned_panel(spark, root))


def build_panel(spark: SparkSession, root: str) -> DataFrame:
    """The merged panel's key, provenance flags and headline values."""
    return M.merged(aligned_panel(spark, root, PANEL_REPORT_COLUMNS)).select(*PANEL_REPORT_COLUMNS)


def merge_disagreements(spark: SparkSession, root: str) -> DataFrame:
    """Where both sides carry different non-blank values for one key and column."""
    legacy = harmonized_legacy(spark, root, clamp=False).columns
    return M.disagreements(aligned_panel(spark, root, [c for c in legacy if c not in M.AUDIT_EXCLUDED]))


def key_overlap(spark: SparkSession, root: str) -> DataFrame:
    """Per tax year, keys on the legacy side only, the current side only, or both."""
    return M.key_overlap(aligned_panel(spark, root, ("line_no",)))


def retention_of(filings: DataFrame) -> DataFrame:
    """Per first tax year: organizations that filed 0, 1, 2, ... years later, and their share.

    ``filings`` has ``ein`` and ``tax_year``; rows without either are left out.
    """
    years = filings.where(F.col("ein").isNotNull() & F.col("tax_year").isNotNull()).select(
        "ein", "tax_year").distinct()
    # At most one row per organization and year, so the window per organization is small.
    cohort = years.withColumn("cohort_year", F.min("tax_year").over(Window.partitionBy("ein")))
    counts = cohort.groupBy("cohort_year", (F.col("tax_year") - F.col("cohort_year")).alias("years_since")).agg(
        F.count("*").alias("n_filers"))
    first = F.max(F.when(F.col("years_since") == 0, F.col("n_filers"))).over(Window.partitionBy("cohort_year"))
    return counts.withColumn("share_pct", F.col("n_filers") * 100.0 / first)


def cohort_retention(spark: SparkSession, root: str) -> DataFrame:
    """Of the organizations that first filed in each tax year, how many filed in later ones."""
    return retention_of(aligned_panel(spark, root, ("line_no",)).df)


def activity_trends(spark: SparkSession, root: str) -> DataFrame:
    """Filers and revenue per tax year and activity major group of the merged panel."""
    code = trim_ws("NTEECC")
    legacy = harmonized_legacy(spark, root, carry=("NTEECC",), clamp=False).where(
        F.col("series") == COMBINED).withColumn(
        "major", F.when(code.rlike("^[A-Za-z]"), F.upper(F.substring(code, 1, 1))))
    return activity_groups(combined_rows(spark, root, clamp=False, amendments=False), legacy)


def activity_groups(current: DataFrame, legacy: DataFrame) -> DataFrame:
    """Merge both sides and count them by ``major``, which only legacy rows carry.

    A filing on the current side without a group takes that of its filer's
    latest legacy row that has one.
    """
    rows = M.merged(M.align_sides(current, legacy, PANEL_KEY, columns=("total_revenue", "major")))
    latest = legacy.where(F.col("major").isNotNull() & F.col("ein").isNotNull()).groupBy("ein").agg(
        F.max_by("major", F.struct("tax_year", "source_file", "line_no")).alias("_latest"))
    carried = F.when(F.col("source_pipeline") == M.CURRENT, F.col("_latest"))
    return (rows.join(latest, "ein", "left").withColumn("major", F.coalesce("major", carried))
            .groupBy("tax_year", "major").agg(
                F.count("*").alias("n_filings"), F.count_distinct("ein").alias("n_filers"),
                F.sum("total_revenue").alias("revenue")))


def with_code_as_of(filings: DataFrame, reports: DataFrame) -> DataFrame:
    """``filings`` with the code last reported for their ``ein`` on or before their ``tax_year``.

    Adds activity_code, reported_year and age (null without such a report).
    ``reports`` has ein, tax_year, code and the file order.  They shrink to one
    per filer and year first, so a filer's list is short and only filings travel
    in numbers.
    """
    yearly = reports.where(F.col("ein").isNotNull() & F.col("tax_year").isNotNull() & F.col("code").isNotNull()).groupBy(
        "ein", "tax_year").agg(F.max_by("code", F.struct(*M.FIRST_ROW_ORDER)).alias("code"))
    known = yearly.groupBy("ein").agg(F.collect_list(F.struct("tax_year", "code")).alias("_known"))
    last = F.array_max(F.filter("_known", lambda r: r["tax_year"] <= F.col("tax_year")))
    return filings.join(known, "ein", "left").withColumn("_last", last).select(
        *filings.columns, F.col("_last.code").alias("activity_code"), F.col("_last.tax_year").alias("reported_year"),
        (F.col("tax_year") - F.col("_last.tax_year")).alias("age"))


def activity_as_of(spark: SparkSession, root: str) -> DataFrame:
    """Every filing of the merged panel with its filer's activity code as known in that tax year."""
    code = F.upper(trim_ws("NTEECC"))
    reports = harmonized_legacy(spark, root, carry=("NTEECC",), clamp=False).where(F.col("series") == COMBINED).withColumn(
        "code", F.when(code.rlike("^[A-Z]"), code))
    return with_code_as_of(aligned_panel(spark, root, ("line_no",)).df.select(*PANEL_KEY), reports)
