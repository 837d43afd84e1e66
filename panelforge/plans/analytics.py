"""Reports over the harmonized current panel: versions, growth, rankings, trends.

Each report starts from the harmonized current rows and reduces it with grouped
aggregates.  Rankings use ``row_number() <= k`` over a window, which Spark
plans with a partial group limit before the shuffle, so only k rows per
group and task travel.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelforge.operators.versions import pick_by_key
from panelforge.plans.current import current_filings, harmonize_current, load_current, typed_rows
from panelforge.sources.tables import read_table

FILING_KEY = ("form", "ein", "tax_period")
VERSION_ORDER = ("extract_year", "source_file", "line_no")


def pct(part: Column | str, whole: Column | str) -> Column:
    """100 * part / whole rounded half-even to 2 places (null when whole is 0)."""
    part = F.col(part) if isinstance(part, str) else part
    whole = F.col(whole) if isinstance(whole, str) else whole
    return F.bround(F.try_divide(part * 100.0, whole), 2)


def keyed(panel: DataFrame) -> DataFrame:
    return panel.where(F.col("ein").isNotNull() & F.col("tax_period").isNotNull())


def latest_filings(panel: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """The definitive row per filing key: latest extract, then file and line."""
    values = ["extract_year", "tax_year", "total_revenue", "total_assets_eoy",
              *extra]
    latest = pick_by_key(keyed(panel), FILING_KEY, VERSION_ORDER, values, latest=True,
                         count_as="n_versions", also=[F.min("extract_year").alias("_first_year")])
    # The key's first vintage comes from the same pass, so the flag needs no join.
    return latest.withColumn("is_amendment", F.col("extract_year") > F.col("_first_year")).select(
        *FILING_KEY, *values[:4], "is_amendment", *extra, "n_versions")


def latest_filing(spark: SparkSession, root: str) -> DataFrame:
    """One row per (form, ein, tax_period) from its latest delivery."""
    return latest_filings(current_filings(spark, root))


def amendment_rate(spark: SparkSession, root: str) -> DataFrame:
    """Share of each vintage's rows that re-deliver a key first seen earlier."""
    panel = harmonize_current(spark, root)
    out = panel.groupBy("form", "extract_year").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("is_amendment")).alias("n_amendments"),
    )
    return out.withColumn("pct", pct("n_amendments", "n_rows"))


def filing_lag(spark: SparkSession, root: str) -> DataFrame:
    """Distribution of extract_year - tax_year per form (typed rows, before the year filter)."""
    rows = typed_rows(load_current(spark, root)).where(F.col("tax_year").isNotNull())
    per = rows.groupBy("form", (F.col("extract_year") - F.col("tax_year")).alias("lag")).agg(
        F.count(F.lit(1)).alias("n"))
    total = F.sum("n").over(Window.partitionBy("form"))
    return per.withColumn("share_pct", F.bround(F.col("n") * 100.0 / total, 2))


def filer_history(spark: SparkSession, root: str) -> DataFrame:
    """Per organization: first and last tax year, years filed, filings, gaps, forms."""
    panel = current_filings(spark, root).where(
        F.col("ein").isNotNull() & F.col("tax_year").isNotNull())
    out = panel.groupBy("ein").agg(
        F.min("tax_year").alias("first_year"),
        F.max("tax_year").alias("last_year"),
        F.count_distinct("tax_year").cast("int").alias("n_years"),
        F.count_distinct("form", "tax_period").alias("n_filings"),
        F.array_join(F.array_sort(F.collect_set("form")), "|").alias("forms"),
    )
    return out.select(
        "ein", "first_year", "last_year", "n_years", "n_filings",
        (F.col("last_year") - F.col("first_year") + 1 - F.col("n_years")).cast("int").alias("n_gaps"),
        "forms",
    )


def _yearly_990_revenue(latest: DataFrame) -> DataFrame:
    rows = latest.where((F.col("form") == "990") & F.col("total_revenue").isNotNull())
    return pick_by_key(rows, ("ein", "tax_year"), ("tax_period",), ("total_revenue",),
                       latest=True).withColumnRenamed("total_revenue", "revenue")


def revenue_growth(spark: SparkSession, root: str) -> DataFrame:
    """Year-over-year revenue change per organization from definitive 990 filings."""
    yearly = _yearly_990_revenue(latest_filings(current_filings(spark, root)))
    # One row per (ein, tax_year), so an organization's window holds at most one
    # row per year: the previous row is the prior year when the years are adjacent.
    by_org = Window.partitionBy("ein").orderBy("tax_year")
    j = yearly.where(F.col("tax_year").isNotNull()).select(
        "*", F.lag("tax_year").over(by_org).alias("_prev_year"),
        F.lag("revenue").over(by_org).alias("_prev_revenue"),
    ).where(F.col("_prev_year") == F.col("tax_year") - 1).withColumnRenamed(
        "_prev_revenue", "prior_revenue")
    change = F.col("revenue") - F.col("prior_revenue")
    return j.select(
        "ein", "tax_year", "revenue", "prior_revenue", change.alias("change"),
        F.when(F.col("prior_revenue") != 0,
               change * 100.0 / F.abs(F.col("prior_revenue"))).alias("pct_change"),
    )


def top_k_per_group(df: DataFrame, group: str, order: list, k: int, rank: str = "rank") -> DataFrame:
    """The first ``k`` rows per group in ``order``, numbered from 1."""
    w = Window.partitionBy(group).orderBy(*order)
    return df.withColumn(rank, F.row_number().over(w)).where(F.col(rank) <= k)


def top_filers(spark: SparkSession, root: str, k: int = 100) -> DataFrame:
    """The ``k`` largest organizations by revenue in each tax year."""
    latest = latest_filings(current_filings(spark, root)).where(
        F.col("total_revenue").isNotNull() & F.col("tax_year").isNotNull())
    per = latest.groupBy("ein", "tax_year").agg(F.max("total_revenue").alias("revenue"))
    top = top_k_per_group(per, "tax_year", [F.desc("revenue"), F.asc("ein")], k)
    return top.select("tax_year", "rank", "ein", "revenue")


def subsection_trends(spark: SparkSession, root: str) -> DataFrame:
    """Filers and revenue by (tax_year, subsection code), with the code's classification."""
    latest = latest_filings(current_filings(spark, root), extra=("subsection_cd",))
    per = latest.groupBy("tax_year", "subsection_cd").agg(
        F.count_distinct("ein").alias("n_filers"),
        F.sum("total_revenue").alias("revenue"),
    )
    lookup = read_table(spark, root, "code_lookup")
    # The smallest cl_code decides; equal cl_codes fall back to the smallest label.
    labels = lookup.groupBy(F.col("subsection_code").alias("_code")).agg(
        F.min_by("classification", F.struct("cl_code", "classification")).alias("classification"))
    j = per.join(labels, per["subsection_cd"] == labels["_code"], "left")
    return j.select("tax_year", "subsection_cd", "classification", "n_filers", "revenue")


def balance_mismatch(spark: SparkSession, root: str, tolerance: float = 1.0) -> DataFrame:
    """990 rows whose assets minus liabilities differ from net assets by more than ``tolerance``."""
    p = current_filings(spark, root).where(
        (F.col("form") == "990") & F.col("total_assets_eoy").isNotNull()
        & F.col("total_liabilities_eoy").isNotNull() & F.col("net_assets_eoy").isNotNull())
    diff = F.col("total_assets_eoy") - F.col("total_liabilities_eoy") - F.col("net_assets_eoy")
    return p.where(F.abs(diff) > tolerance).select(
        "source_file", "line_no", "ein", "tax_period", diff.alias("diff"))


def form_switchers(spark: SparkSession, root: str) -> DataFrame:
    """Organizations whose form (990 vs 990ez) changed between consecutive tax years."""
    latest = latest_filings(current_filings(spark, root)).where(F.col("tax_year").isNotNull())
    yearly = latest.groupBy("ein", "tax_year").agg(
        F.max((F.col("form") == "990").cast("int")).alias("full"))
    # At most one row per organization and year, so the window per organization is small.
    by_org = Window.partitionBy("ein").orderBy("tax_year")
    j = yearly.select("*", F.lag("tax_year").over(by_org).alias("_prev_year"),
                      F.lag("full").over(by_org).alias("_prev_full"))
    switches = j.where((F.col("_prev_year") == F.col("tax_year") - 1)
                       & (F.col("full") != F.col("_prev_full")))
    return switches.groupBy("ein").agg(
        F.count(F.lit(1)).cast("int").alias("n_switches"),
        F.min("tax_year").alias("first_switch_year"),
    )


def amendment_changes(spark: SparkSession, root: str) -> DataFrame:
    """Revenue and asset change between the first and the latest delivery of a filing."""
    panel = keyed(current_filings(spark, root))
    order = F.struct(*[F.col(c) for c in VERSION_ORDER])
    vals = F.struct("extract_year", "total_revenue", "total_assets_eoy")
    per = panel.groupBy(*FILING_KEY).agg(
        F.count_distinct("extract_year").alias("_n"),
        F.min_by(vals, order).alias("_first"),
        F.max_by(vals, order).alias("_latest"),
    ).where(F.col("_n") > 1)
    return per.select(
        *FILING_KEY,
        F.col("_first.extract_year").alias("first_extract_year"),
        F.col("_latest.extract_year").alias("latest_extract_year"),
        (F.col("_latest.total_revenue") - F.col("_first.total_revenue")).alias("revenue_change"),
        (F.col("_latest.total_assets_eoy") - F.col("_first.total_assets_eoy")).alias("assets_change"),
    )


def revisions_of(panel: DataFrame) -> DataFrame:
    """Per (form, tax_year) and extract year: filings known by then, those revised, and their revenue.

    A version of a filing counts from its extract until the filing's next one.
    Versions are summed per such span first, so only that small summary is
    spread over the extract years.
    """
    rows = keyed(panel).where(F.col("tax_year").isNotNull())
    key = (*FILING_KEY, "tax_year")
    versions = pick_by_key(rows, (*key, "extract_year"), ("source_file", "line_no"), ("total_revenue",))
    of_key = Window.partitionBy(*key).orderBy("extract_year")
    spans = versions.select(
        "form", "tax_year", "extract_year", "total_revenue",
        F.lead("extract_year").over(of_key).alias("until"), (F.row_number().over(of_key) > 1).alias("revised"),
    ).groupBy("form", "tax_year", "extract_year", "until", "revised").agg(
        F.count("*").alias("n"), F.sum("total_revenue").alias("revenue"))
    years = rows.select("form", F.col("extract_year").alias("as_of_year")).distinct()
    known = (F.col("as_of_year") >= F.col("extract_year")) & (
        F.col("until").isNull() | (F.col("as_of_year") < F.col("until")))
    return spans.join(years, "form").where(known).groupBy("form", "tax_year", "as_of_year").agg(
        F.sum("n").alias("n_filings"), F.sum(F.when(F.col("revised"), F.col("n")).otherwise(0)).alias("n_revised"),
        F.sum("revenue").alias("revenue"))


def revision_triangle(spark: SparkSession, root: str) -> DataFrame:
    """How the filings and revenue known for each tax year grew with every later extract."""
    return revisions_of(current_filings(spark, root))
