"""Release notes: what a new release changes in each partition and column."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelforge.plans.analytics import FILING_KEY, VERSION_ORDER, keyed
from panelforge.plans.current import harmonized_current, load_current

UNDESCRIBED = ("source_file", "line_no", "form", "extract_year", "ein", "tax_period", "tax_year", "tax_month",
               "is_amendment")


def changes_between(rows: DataFrame, earlier: Column, columns: Sequence[str]) -> DataFrame:
    """Values filled, emptied and revised per form, tax year and column since the ``earlier`` rows alone.

    Both releases keep the latest row of each filing, so one aggregate over
    all rows finds a filing's values in both.  A filing without a tax year
    belongs to no partition.  Completeness before is null where the earlier
    release had no filing.
    """
    order, values = F.struct(*VERSION_ORDER), F.struct(*columns)
    filings = keyed(rows).where(F.col("tax_year").isNotNull()).groupBy(*FILING_KEY, "tax_year").agg(
        F.max_by(values, order).alias("now"), F.max_by(values, F.when(earlier, order)).alias("before"))
    known = F.col("before").isNotNull()
    counts = []
    for c in columns:
        now, before = F.col("now")[c], F.col("before")[c]
        counts.append(F.struct(
            F.lit(c).alias("column_name"),
            F.count_if(known & before.isNull() & now.isNotNull()).alias("n_filled"),
            F.count_if(before.isNotNull() & now.isNull()).alias("n_emptied"),
            F.count_if(before != now).alias("n_changed"),
            F.count(before).alias("had"), F.count(now).alias("has")))
    found = filings.groupBy(F.col("form").alias("series"), "tax_year").agg(
        F.count("*").alias("n_filings"), F.count_if(~known).alias("n_new"), F.array(*counts).alias("_columns"))
    share = lambda part, whole: F.try_divide(part * F.lit(100.0), whole)
    return found.select("series", "tax_year", "n_filings", "n_new", F.inline("_columns")).select(
        "series", "tax_year", "column_name", "n_filings", "n_new", "n_filled", "n_emptied", "n_changed",
        share(F.col("had"), F.col("n_filings") - F.col("n_new")).alias("prior_pct_complete"),
        share(F.col("has"), F.col("n_filings")).alias("pct_complete"))


def release_notes(spark: SparkSession, root: str) -> DataFrame:
    """What the latest year's extracts change against a release without them."""
    inp = load_current(spark, root)
    newest = inp.extract.agg(F.max("extract_year")).first()[0]
    rows = harmonized_current(inp, amendments=False)
    return changes_between(rows, F.col("extract_year") < F.lit(newest), [c for c in rows.columns if c not in UNDESCRIBED])
