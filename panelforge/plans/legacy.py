"""Legacy (pre-2012) files: scan, harmonization and activity-code reports.

Legacy file names carry the file year and the filer class
(``lg_YYYY_CLASS_bNNNN.csv``).  Foundations use their own crosswalk and
output series; charities and other nonprofits share one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelforge.functions import normalize as N
from panelforge.operators import harmonize as H
from panelforge.plans.analytics import pct, top_k_per_group
from panelforge.sources.crosswalk import Crosswalk, load_crosswalk, load_whitelist
from panelforge.sources.sinks import write_by_group
from panelforge.sources.tables import read_ordered, read_table

# Filer class -> (crosswalk series, output series).
FOUNDATION_CLASS = "privfound"
CLASS_SERIES = {"charities": ("legacy_pz", "990combined"),
                "nonprofit": ("legacy_pz", "990combined"),
                "privfound": ("legacy_pf", "990pf")}
LEGACY_XWALK_SERIES = ("legacy_pz", "legacy_pf")

# Classes whose missing subsection code means 501(c)(3).
CHARITABLE_CLASSES = ("charities", "privfound")

LEGACY_MIN_YEAR = 1985
LEGACY_MAX_YEAR = 2011

FILE_PATTERN = r"lg_([0-9]{4})_([A-Za-z]+)_b[0-9]+"

# Output order of the legacy targets after the identity columns: descriptive
# fields, money amounts, the filer flag, then foundation-only amounts.  Targets
# not listed follow in crosswalk order.
LEGACY_TARGET_ORDER = ("org_name", "ntee_code", "total_revenue", "total_expenses",
                       "total_assets_eoy", "total_liabilities_eoy", "total_contributions",
                       "filer_cd", "fair_market_value_assets", "qualifying_distributions")


def file_year(source_file: Column | str = "source_file") -> Column:
    c = F.col(source_file) if isinstance(source_file, str) else source_file
    return F.regexp_extract(c, FILE_PATTERN, 1).try_cast("int")


def file_class(source_file: Column | str = "source_file") -> Column:
    c = F.col(source_file) if isinstance(source_file, str) else source_file
    cls = F.regexp_extract(c, FILE_PATTERN, 2)
    return F.when(cls != "", cls)


def scan_legacy(spark: SparkSession, root: str) -> DataFrame:
    """Per legacy file: year and class from its name, rows, distinct rows, ids present."""
    lg = read_table(spark, root, "legacy_extract")
    per_row = lg.groupBy(*lg.columns).agg(F.count(F.lit(1)).alias("_copies"))
    out = per_row.groupBy("source_file").agg(
        F.sum("_copies").alias("n_rows"),
        F.count(F.lit(1)).alias("n_distinct_rows"),
        F.sum(F.when(F.col("EIN").isNotNull(), F.col("_copies")).otherwise(0)).alias("n_ein"),
    )
    return out.select("source_file", file_year().alias("file_year"),
                      file_class().alias("subsection_class"),
                      "n_rows", "n_distinct_rows", "n_ein")


def legacy_typed(lg: DataFrame, xwalk: Crosswalk, whitelist: Sequence[int],
                 carry: Sequence[str] = (), clamp: bool = True,
                 max_year: int | None = None) -> DataFrame:
    """Legacy rows mapped, typed, subsection-filled and year-completed (row-local)."""
    cls = file_class()
    xseries = F.when(cls == FOUNDATION_CLASS, "legacy_pf").otherwise("legacy_pz")
    mapping = H.map_text(lg, xwalk, xseries, LEGACY_XWALK_SERIES, H.LEGACY_REQUIRED)
    lg, mapping = H.with_text(lg, mapping, ["source_file", "line_no", *carry])
    typed = lg.select(
        "source_file", "line_no",
        F.when(cls == FOUNDATION_CLASS, "990pf").otherwise("990combined").alias("series"),
        cls.alias("source_subsection_class"),
        file_year().alias("_file_year"),
        *H.typed_columns(mapping, whitelist, max_year),
        *[F.col(c) for c in carry],
    )
    sub = F.when(F.col("subsection_cd").isNull()
                 & F.col("source_subsection_class").isin(*CHARITABLE_CLASSES),
                 F.lit(3)).otherwise(F.col("subsection_cd"))
    no_year = F.col("tax_year").isNull()
    head = ["source_file", "line_no", "series", "source_subsection_class"]
    rest = [c for c in typed.columns if c not in (*head, "_file_year", *H.IDENTITY, *carry)]
    rest = ([c for c in LEGACY_TARGET_ORDER if c in rest]
            + [c for c in rest if c not in LEGACY_TARGET_ORDER])
    filled = typed.select(
        *head,
        "ein",
        F.when(no_year, F.lit(None).cast("string")).otherwise(F.col("tax_period")).alias("tax_period"),
        F.coalesce(F.col("tax_year"), F.col("_file_year")).alias("tax_year"),
        "tax_month",
        sub.alias("subsection_cd"),
        N.is_501c3(sub).alias("is_501c3"),
        *rest,
        *[F.col(c) for c in carry],
    )
    if clamp:
        filled = filled.where(F.col("tax_year").between(LEGACY_MIN_YEAR, LEGACY_MAX_YEAR))
    return filled


def legacy_reference(spark: SparkSession, root: str) -> tuple[Crosswalk, list[int]]:
    """The crosswalk and subsection whitelist used by legacy harmonization."""
    return (load_crosswalk(read_ordered(spark, root, "var_map")),
            load_whitelist(read_table(spark, root, "code_lookup")))


def harmonized_legacy(spark: SparkSession, root: str, carry: Sequence[str] = (),
                      clamp: bool = True, max_year: int | None = None) -> DataFrame:
    """Legacy rows of the stored table, harmonized."""
    xwalk, whitelist = legacy_reference(spark, root)
    return legacy_typed(read_table(spark, root, "legacy_extract"), xwalk, whitelist,
                        carry, clamp, max_year)


def harmonize_legacy(spark: SparkSession, root: str) -> DataFrame:
    """All legacy files as typed, crosswalk-named rows per output series."""
    return harmonized_legacy(spark, root)


def write_harmonized_legacy(df: DataFrame, dest_root: str,
                            series: Sequence[str] = ("990combined", "990pf"),
                            fmt: str = "parquet") -> None:
    """One tree per output series, partitioned by tax year; stale years are replaced."""
    write_by_group(df, dest_root, "series", series, ("tax_year",), fmt)


def legacy_filing_lag(spark: SparkSession, root: str) -> DataFrame:
    """Years between a legacy row's tax period and its file year, per filer class.

    Only rows with a valid period count (the others take the file year by
    fallback); the year clamp is not applied.  ``share_pct`` is the share of
    the class's counted rows (half-even, 2 places).  The spread of this lag
    shows how often the file year is a fair stand-in for a missing period.
    """
    rows = harmonized_legacy(spark, root, clamp=False).where(
        F.col("tax_period").isNotNull())
    per = rows.groupBy("source_subsection_class",
                       (file_year() - F.col("tax_year")).alias("lag")).agg(
        F.count(F.lit(1)).alias("n"))
    total = F.sum("n").over(Window.partitionBy("source_subsection_class"))
    return per.select("source_subsection_class", "lag", "n",
                      F.bround(F.col("n") * 100.0 / total, 2).alias("share_pct"))


def legacy_activity_panel(spark: SparkSession, root: str) -> DataFrame:
    """Legacy filers and revenue per (file year, activity major group, state)."""
    rows = harmonized_legacy(spark, root, carry=("NTEECC", "STATE"))
    code = F.upper(N.trim_ws("NTEECC"))
    first = F.substring(code, 1, 1)
    major = F.when(first.rlike("^[A-Z]$"), first)
    return rows.groupBy(
        file_year().alias("file_year"), major.alias("major"), N.trim_ws("STATE").alias("state")
    ).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("ein").alias("n_filers"),
        F.sum("total_revenue").alias("revenue"),
    )


def name_key(name: str = "NAME") -> Column:
    """An organization's name in upper case, its white space collapsed."""
    return F.upper(F.trim(F.regexp_replace(F.col(name), r"(?U)\s+", " ")))


def org_name_variants(spark: SparkSession, root: str) -> DataFrame:
    """Legacy filers whose organization name is spelled differently across files."""
    lg = read_table(spark, root, "legacy_extract")
    ein = N.norm_ein("EIN")
    rows = lg.select(ein.alias("ein"), name_key().alias("name")).where(
        F.col("ein").isNotNull() & F.col("name").isNotNull())
    per = rows.groupBy("ein").agg(
        F.count_distinct("name").cast("int").alias("n_names"),
        F.min("name").alias("first_name"),
        F.max("name").alias("last_name"),
    )
    return per.where(F.col("n_names") >= 2)


# ---- activity codes ------------------------------------------------------------------


def activity_codes(spark: SparkSession, root: str) -> DataFrame:
    """(file_year, code) per legacy row with a non-blank trimmed activity code."""
    lg = read_table(spark, root, "legacy_extract")
    code = N.trim_ws("NTEECC")
    return lg.select(file_year().alias("year"), code.alias("code")).where(
        F.col("code").isNotNull() & (F.col("code") != ""))


def _known_codes(spark: SparkSession, root: str) -> DataFrame:
    codes = read_table(spark, root, "ntee_lookup").select(F.col("code").alias("_known")).distinct()
    return codes


def _with_match(spark: SparkSession, root: str) -> DataFrame:
    codes = activity_codes(spark, root)
    known = _known_codes(spark, root)
    j = codes.join(known, codes["code"] == known["_known"], "left")
    return j.select("year", "code", F.col("_known").isNotNull().alias("matched"))


def lookup_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Share of activity codes (distinct and by rows) found in the code list, per year and overall."""
    m = _with_match(spark, root)
    per_code = m.groupBy("year", "code").agg(
        F.count(F.lit(1)).alias("n"), F.max("matched").alias("matched"))
    g = per_code.rollup("year").agg(
        F.count_distinct("code").alias("n_codes"),
        F.count_distinct(F.when(F.col("matched"), F.col("code"))).alias("n_codes_matched"),
        F.sum("n").alias("n_rows"),
        F.sum(F.when(F.col("matched"), F.col("n")).otherwise(0)).alias("n_rows_matched"),
        F.grouping("year").alias("_total"),
    )
    return g.select(
        F.when(F.col("_total") == 1, F.lit(None)).otherwise(F.col("year")).cast("int").alias("year"),
        "n_codes", "n_codes_matched", pct("n_codes_matched", "n_codes").alias("pct_codes"),
        "n_rows", "n_rows_matched", pct("n_rows_matched", "n_rows").alias("pct_rows"),
    )


def unmatched_codes_top(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    """The ``k`` most frequent activity codes missing from the code list."""
    m = _with_match(spark, root).where(~F.col("matched"))
    counts = m.groupBy("code").agg(F.count(F.lit(1)).alias("n_rows"))
    top = counts.orderBy(F.desc("n_rows"), F.asc("code")).limit(k)
    ranked = top_k_per_group(top.withColumn("_all", F.lit(0)), "_all",
                             [F.desc("n_rows"), F.asc("code")], k)
    return ranked.select("rank", "code", "n_rows")


def approx_top_codes(spark: SparkSession, root: str, k: int = 100) -> DataFrame:
    """Most frequent activity codes per file year with their row counts.

    Counts come from a grouped count combined map-side, so memory per task
    is bounded by the distinct codes it sees; the estimates are exact, which
    meets any over-count tolerance.
    """
    codes = activity_codes(spark, root)
    counts = codes.groupBy(F.col("year").alias("file_year"), "code").agg(
        F.count(F.lit(1)).alias("est_rows"))
    top = top_k_per_group(counts, "file_year", [F.desc("est_rows"), F.asc("code")], k)
    return top.select("file_year", "rank", "code", "est_rows")


# ---- register of filers --------------------------------------------------------------

REGISTER = ("name", "state", "activity_code")


def spells_of(reports: DataFrame, attributes: Sequence[str] = REGISTER) -> DataFrame:
    """Per ``ein``, the years in which its ``attributes`` stayed the same: (ein, valid_from, valid_to, attributes...).

    ``reports`` has ein, year, the file order and the attributes, '' counting as
    null.  Within a year the last value holds; a year without one keeps that of
    the year before.  The last spell has no end.
    """
    order = F.struct("source_file", "line_no")
    filled = lambda c: F.when(F.col(c) != "", F.col(c))
    # One row per filer and year, so the windows per filer are short however often it filed.
    yearly = reports.groupBy("ein", "year").agg(*[
        F.max_by(filled(c), F.when(filled(c).isNotNull(), order)).alias(c) for c in attributes])
    of_filer = Window.partitionBy("ein").orderBy("year")
    held = yearly.select("ein", "year", *[F.last(c, ignorenulls=True).over(of_filer).alias(c) for c in attributes])
    state = F.struct(*attributes)
    marked = held.select("*", F.row_number().over(of_filer).alias("_n"), F.lag(state).over(of_filer).alias("_before"))
    begun = marked.where((F.col("_n") == 1) | ~state.eqNullSafe(F.col("_before")))
    return begun.select("ein", F.col("year").alias("valid_from"), (F.lead("year").over(of_filer) - 1).alias("valid_to"),
                        *attributes)


def filer_register(spark: SparkSession, root: str) -> DataFrame:
    """What name, state and activity code each legacy filer had, and in which years."""
    upper = lambda c: F.upper(N.trim_ws(c))
    rows = read_table(spark, root, "legacy_extract").select(
        "source_file", "line_no", N.norm_ein("EIN").alias("ein"), file_year().alias("year"), name_key().alias("name"),
        upper("STATE").alias("state"), upper("NTEECC").alias("activity_code"))
    return spells_of(rows.where(F.col("ein").isNotNull()))
