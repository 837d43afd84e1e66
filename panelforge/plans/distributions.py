"""How values are distributed: drift from one extract to the next, and quartiles of any range of years."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelforge.plans.current import current_filings
from panelforge.session import reusable, work_dir

# Ranges of values that are ordered apart from each other.
RANGES = 64
# The two-sample Kolmogorov-Smirnov test at 5 %.
CRITICAL = 1.358
# Accuracy of the stored summaries: rank errors stay well under 1 %.
SKETCH_SIZE = 1000


def numbers_of(rows: DataFrame, *keep: str) -> DataFrame:
    """(keep..., column_name, x) of every non-null value in a double column."""
    names = [f.name for f in rows.schema if f.dataType.typeName() == "double"]
    return rows.select(*keep, F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("x")) for c in names]))).where(F.col("x").isNotNull())


def drift_between(values: DataFrame, group: tuple[str, ...], year: str) -> DataFrame:
    """Each year's distribution of ``x`` against the last earlier year that has values.

    Returns (group..., year, prior_year, n, prior_n, distance, drifted).
    Values below each value are counted in two steps, over whole ranges of
    values and inside each, so no task orders all values of a column.
    """
    counts = reusable(values.groupBy(*group, year, (F.col("x") + 0.0).alias("x")).agg(F.count("*").alias("n")))
    # One row per column and year.
    of_group = Window.partitionBy(*group).orderBy(year)
    years = reusable(counts.groupBy(*group, year).agg(F.sum("n").alias("total")).select(
        "*", F.lag(year).over(of_group).alias("prior_year"), F.lag("total").over(of_group).alias("prior_n"),
        F.lead(year).over(of_group).alias("next_year")))
    edges = counts.groupBy(*group).agg(F.percentile_approx("x", [k / RANGES for k in range(1, RANGES)]).alias("edges"))
    # A year's values count once as its own, and once as the prior ones of the next year.
    side = lambda of_year, now, prior: F.struct(of_year.alias("of_year"), now.alias("now"), prior.alias("prior"))
    zero, n = F.lit(0).cast("long"), F.col("n")
    # Years, edges and sums have a fixed number of rows per column and year.  Sent to all tasks, they spare
    # joins that would bring all values of a column into one.
    steps = counts.join(F.broadcast(years), [*group, year]).join(F.broadcast(edges), list(group)).select(
        *group, "x", F.size(F.filter("edges", lambda e: e < F.col("x"))).alias("part"), F.inline(F.array(
            side(F.when(F.col("prior_year").isNotNull(), F.col(year)), n, zero), side(F.col("next_year"), zero, n)))
    ).where(F.col("of_year").isNotNull())
    steps = reusable(steps)
    key = [*group, "of_year", "part"]
    lower = Window.partitionBy(*group, "of_year").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    sums = steps.groupBy(*key).agg(F.sum("now").alias("in_now"), F.sum("prior").alias("in_prior")).select(
        *key, *[F.coalesce(F.sum(f"in_{c}").over(lower), zero).alias(f"lower_{c}") for c in ("now", "prior")])
    # Equal values of both years count together.
    inside = Window.partitionBy(*key).orderBy("x").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    below = steps.join(F.broadcast(sums), key).select(*group, F.col("of_year").alias(year), *[
        (F.col(f"lower_{c}") + F.sum(c).over(inside)).alias(c) for c in ("now", "prior")])
    gap = F.abs(F.col("now") / F.col("total") - F.col("prior") / F.col("prior_n"))
    found = below.join(F.broadcast(years), [*group, year]).groupBy(*group, year, "prior_year", F.col("total").alias("n"), "prior_n").agg(
        F.max(gap).alias("distance"))
    limit = CRITICAL * F.sqrt((F.col("n") + F.col("prior_n")) / (F.col("n") * F.col("prior_n")))
    return found.withColumn("drifted", F.col("distance") > limit)


def distribution_drift(spark: SparkSession, root: str) -> DataFrame:
    """Numeric columns whose values are distributed differently from the extract before, per form."""
    values = numbers_of(current_filings(spark, root), "form", "extract_year")
    return drift_between(values, ("form", "column_name"), "extract_year").select(
        "form", "column_name", "extract_year", "prior_year", "n", "prior_n", "distance", "drifted")


def store_summaries(rows: DataFrame, path: str) -> None:
    """Write one small summary (a KLL sketch and a count) per form, tax year and numeric column, and which years have rows."""
    numbers_of(rows, "form", "tax_year").groupBy("form", "tax_year", "column_name").agg(
        F.count("*").alias("n"), F.kll_sketch_agg_double("x", SKETCH_SIZE).alias("sketch")).write.parquet(f"{path}/values")
    rows.select("form", "tax_year").distinct().write.parquet(f"{path}/years")


def range_quartiles(summaries: DataFrame, years: DataFrame) -> DataFrame:
    """Quartiles of every column over every range between two ``years`` of a form, from stored summaries alone."""
    ranges = years.select("form", F.col("tax_year").alias("from_year")).join(
        years.select("form", F.col("tax_year").alias("to_year")), "form").where("from_year <= to_year")
    merged = summaries.join(ranges, "form").where(F.col("tax_year").between(F.col("from_year"), F.col("to_year"))).groupBy(
        "form", "column_name", "from_year", "to_year").agg(
        F.sum("n").alias("n"), F.kll_merge_agg_double("sketch", SKETCH_SIZE).alias("sketch"))
    return merged.select("form", "column_name", "from_year", "to_year", "n", *[
        F.kll_sketch_get_quantile_double("sketch", F.lit(q)).alias(name)
        for q, name in ((0.25, "q1"), (0.5, "median"), (0.75, "q3"))])


def year_range_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Summarize every tax year once, then answer the quartiles of all ranges of years."""
    path = work_dir(spark, "summaries")
    store_summaries(current_filings(spark, root).where(F.col("tax_year").isNotNull()), path)
    return range_quartiles(spark.read.parquet(f"{path}/values"), spark.read.parquet(f"{path}/years"))
