"""Quality gates, profiles and data dictionaries of the harmonized partitions.

Partitions are (series, tax_year) with a known year; the series of a
current row is its form.  Gates are grouped aggregates over the panel,
profiles and dictionaries run on the long form of every column.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelforge.functions import normalize as N
from panelforge.functions.categories import location_category
from panelforge.functions.years import years_array
from panelforge.operators import profile as P
from panelforge.operators.harmonize import IDENTITY
from panelforge.operators.merge import value_text
from panelforge.operators.quantiles import exact_quantiles
from panelforge.plans.catalog import header_names
from panelforge.plans.current import CurrentInputs, harmonized_current, load_current
from panelforge.plans.legacy import harmonized_legacy, legacy_reference
from panelforge.plans.panel import COMBINED, combined_rows, merged_panel, shared_targets
from panelforge.session import reusable
from panelforge.sources.tables import ROW_ORDER, read_ordered, read_table

PARTITION = ("series", "tax_year")

# Expected types of the identity columns of a harmonized partition.
IDENTITY_TYPES = {"ein": T.StringType(), "tax_period": T.StringType(),
                  "tax_year": T.IntegerType(), "tax_month": T.IntegerType(),
                  "subsection_cd": T.IntegerType(), "is_501c3": T.BooleanType()}

# Columns whose values the quality report reads.
CHECKED = ("ein", "tax_period", "subsection_cd", "is_501c3", "total_revenue")

# Crosswalk series and the output series that each feeds.
LEGACY_SOURCES = {"legacy_pz": COMBINED, "legacy_pf": "990pf"}
PANEL_SOURCES = {"990": COMBINED, "990ez": COMBINED, "legacy_pz": COMBINED}

DRIFT_TOLERANCE = 0.2
COUNT_TOLERANCE = 0.05


def partitions(panel: DataFrame) -> DataFrame:
    """Harmonized rows with known years and a ``series`` (the form of current rows)."""
    known = panel.where(F.col("tax_year").isNotNull())
    return known if "series" in panel.columns else known.withColumn("series", F.col("form"))


def current_partitions(spark: SparkSession, root: str, amendments: bool = True) -> DataFrame:
    return partitions(harmonized_current(load_current(spark, root), amendments=amendments))


# ---- repeated deliveries -------------------------------------------------------------


def repeated_rows(spark: SparkSession, root: str,
                  tables: Sequence[str] = ("filing_extract", "legacy_extract")) -> DataFrame:
    """Rows delivered more than once (all columns equal, nulls equal), with copy counts."""
    out = None
    for name in tables:
        t = read_table(spark, root, name)
        g = t.groupBy(*t.columns).agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") >= 2)
        one = g.select(F.lit(name).alias("table_name"), "source_file", "line_no", "copies")
        out = one if out is None else out.unionByName(one)
    return out


# ---- file gates ----------------------------------------------------------------------


def expected_counts(var_map: DataFrame, series: Sequence[str]) -> DataFrame:
    """Distinct lowercase source names per (series, year) from the crosswalk's year lists."""
    vm = var_map.where(F.col("series").isin(*series))
    return vm.select("series", F.lower("source_var").alias("v"),
                     F.explode(years_array("years_present")).alias("year")).groupBy(
        "series", "year").agg(F.count_distinct("v").cast("int").alias("n_expected"))


def precheck(file_catalog: DataFrame, var_map: DataFrame,
             series: Sequence[str] = ("990", "990ez")) -> DataFrame:
    """Per raw file: non-empty, header, rows, unique names, name count near expected."""
    files = file_catalog.where((F.col("tier") == "raw") & F.col("series").isin(*series))
    names = header_names(files).select(
        "path", F.lower("column_name").alias("name")).where(F.col("name") != "")
    per = names.groupBy("path").agg(
        F.count(F.lit(1)).cast("int").alias("n_names"),
        F.count_distinct("name").cast("int").alias("_n_unique"))
    exp = expected_counts(var_map, series)
    j = (files.select("path", "series", "year", "byte_size", "line_count")
         .join(per, "path", "left").join(exp, ["series", "year"], "left"))
    n = F.coalesce(F.col("n_names"), F.lit(0))
    e = F.coalesce(F.col("n_expected"), F.lit(0))
    checks = {
        "exists_nonempty": F.col("byte_size") > 0,
        "has_header": n > 0,
        "has_rows": F.col("line_count") > 1,
        "no_duplicate_names": n == F.coalesce(F.col("_n_unique"), F.lit(0)),
        "count_ok": F.abs(n - e) <= e * COUNT_TOLERANCE,
    }
    passed = None
    for c in checks.values():
        passed = c if passed is None else (passed & c)
    return j.select("path", "series", "year", n.alias("n_names"), e.cast("int").alias("n_expected"),
                    *[c.alias(k) for k, c in checks.items()], passed.alias("passed"))


def precheck_files(spark: SparkSession, root: str) -> DataFrame:
    """Gate every raw delivered extract file before harmonization."""
    return precheck(read_table(spark, root, "file_catalog"), read_table(spark, root, "var_map"))


def require_prechecks(report: DataFrame) -> None:
    """Stop the run when any file failed its gate."""
    failures = report.where(~F.col("passed")).select("path")
    failed = failures.limit(20).collect()
    if failed:
        raise RuntimeError(f"{failures.count()} files failed their gate, among them: "
                           + ", ".join(r[0] for r in failed))


# ---- partition gates -----------------------------------------------------------------


def drift(counts: DataFrame, prior_counts: DataFrame) -> DataFrame:
    """Each (series, tax_year) count against the previous run's recorded count (±20%)."""
    prior = prior_counts.groupBy(F.col("series").alias("_s"), F.col("tax_year").alias("_y")).agg(
        F.max_by("row_count", "recorded_at").alias("_raw"))
    j = counts.join(prior, (counts["series"] == prior["_s"]) & (counts["tax_year"] == prior["_y"]),
                    "left")
    text = N.trim_ws("_raw")
    whole = text.rlike("^[+-]?[0-9]+$")
    b = F.when(whole, text.try_cast("bigint"))
    valid = b.isNotNull() & (b > 0)
    change = F.abs(F.col("n_rows") - b)
    status = (F.when(F.col("_s").isNull(), F.lit("no_baseline"))
              .when(~valid, F.lit("invalid_baseline"))
              .when(change <= b * DRIFT_TOLERANCE, F.lit("ok"))
              .otherwise(F.lit("outside_bounds")))
    return j.select(*[counts[c] for c in counts.columns], b.alias("baseline"),
                    F.when(valid, (F.col("n_rows") - b) * 100.0 / b).alias("pct_change"),
                    status.alias("status"))


def partition_counts(panel: DataFrame) -> DataFrame:
    return partitions(panel).groupBy(*PARTITION).agg(F.count(F.lit(1)).alias("n_rows"))


def row_drift(spark: SparkSession, root: str) -> DataFrame:
    """Rows per harmonized partition compared with the previous run's counts."""
    counts = partition_counts(harmonized_current(load_current(spark, root), amendments=False))
    return drift(counts, read_table(spark, root, "prior_counts"))


def next_baseline(counts: DataFrame, recorded_at: Column | None = None) -> DataFrame:
    """This run's counts in the shape of the stored baseline, for the next run."""
    ts = recorded_at if recorded_at is not None else F.current_timestamp()
    return counts.select("series", "tax_year", F.col("n_rows").cast("string").alias("row_count"),
                         ts.alias("recorded_at"))


def quality_checks(panel: DataFrame, crosswalk_targets: dict[str, list[str]],
                   whitelist: Sequence[int], prior_counts: DataFrame,
                   max_year: int | None = None) -> DataFrame:
    """The five hard checks, drift and revenue summary per (series, tax_year).

    The columns that they read are stored once; of the others only names and types count.
    """
    max_year = N.default_max_tax_year() if max_year is None else max_year
    types = {f.name: f.dataType for f in panel.schema.fields}
    types_ok = all(types.get(c) == t for c, t in IDENTITY_TYPES.items())
    rows = reusable(partitions(panel).select(*PARTITION, *CHECKED))
    six = F.col("tax_period").rlike("^[0-9]{6}$")
    year = F.substring("tax_period", 1, 4).try_cast("int")
    g = rows.groupBy(*PARTITION).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("ein").isNull()).alias("ein_bad"),
        (F.count(F.lit(1)) - F.count_distinct("ein")).alias("ein_dupes"),
        F.count_if(F.col("tax_period").isNotNull() & ~six).alias("period_bad"),
        F.count_if(six & ~year.between(N.MIN_TAX_YEAR, max_year)).alias("period_out"),
        F.count_if(F.col("subsection_cd").isNotNull()
                   & ~F.col("subsection_cd").isin(*whitelist)).alias("subsection_bad"),
        F.count_if(F.col("is_501c3").isNull()).alias("_null_501c3"),
        F.sum("total_revenue").alias("revenue_sum"),
    )
    medians = exact_quantiles(rows, PARTITION, "total_revenue", (0.5,), ["revenue_median"]).drop("n")
    g = g.join(medians, list(PARTITION), "left")
    schema_ok = F.lit(False)
    for s, targets in crosswalk_targets.items():
        ok = all(t in types for t in targets)
        schema_ok = F.when(F.col("series") == s, F.lit(ok)).otherwise(schema_ok)
    g = g.select("*", schema_ok.alias("schema_ok"),
                 (F.lit(types_ok) & (F.col("_null_501c3") == 0)).alias("types_ok"))
    j = drift(g, prior_counts).withColumnRenamed("status", "drift_status")
    passed = (F.col("schema_ok") & (F.col("ein_bad") == 0) & (F.col("period_bad") == 0)
              & (F.col("subsection_bad") == 0) & F.col("types_ok"))
    return j.select("series", "tax_year", "n_rows", "schema_ok", "ein_bad", "ein_dupes",
                    "period_bad", "period_out", "subsection_bad", "types_ok", "drift_status",
                    passed.alias("passed"), "revenue_sum", "revenue_median")


def quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Per harmonized partition: hard checks, drift status and revenue summary."""
    inp = load_current(spark, root)
    return quality_report_of(spark, root, harmonized_current(inp, amendments=False), inp)


def quality_report_of(spark: SparkSession, root: str, panel: DataFrame,
                      inp: CurrentInputs) -> DataFrame:
    """The quality report of an already harmonized panel."""
    targets = {f: inp.crosswalk.targets(f) for f in inp.forms}
    return quality_checks(panel, targets, inp.whitelist,
                          read_table(spark, root, "prior_counts"), inp.max_year)


def legacy_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """The same checks, drift status and revenue summary on each legacy output partition.

    Legacy rows are checked per output series (990combined for charities and
    other nonprofits, 990pf for foundations) against the targets of the
    crosswalk that produced them, and their counts against the previous run's.
    """
    xwalk, whitelist = legacy_reference(spark, root)
    rows = harmonized_legacy(spark, root)
    targets = {out: xwalk.targets(src) for src, out in (("legacy_pz", "990combined"),
                                                         ("legacy_pf", "990pf"))}
    return quality_checks(rows, targets, whitelist, read_table(spark, root, "prior_counts"))


def panel_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """The same checks on the merged panel's partitions (series 990combined, one row per key).

    The merged panel is what the combined series publishes, so it is checked
    against the targets of both crosswalks that feed it and against the
    previous run's 990combined counts.
    """
    xwalk, whitelist = legacy_reference(spark, root)
    merged = merged_panel(spark, root).withColumn("series", F.lit(COMBINED))
    targets = sorted(shared_targets(xwalk) | set(xwalk.targets("legacy_pz")))
    return quality_checks(merged, {COMBINED: targets}, whitelist,
                          read_table(spark, root, "prior_counts"))


def run_quality(spark: SparkSession, root: str, dest_root: str, strict: bool = False,
                panel: DataFrame | None = None) -> DataFrame:
    """Save every partition's report and column profile; in strict mode fail afterwards.

    ``panel`` is the harmonized current panel when the caller already has it
    (computed once); otherwise it is harmonized here.
    """
    inp = load_current(spark, root)
    if panel is None:
        panel = reusable(harmonized_current(inp))
    report = quality_report_of(spark, root, panel, inp)
    report.write.mode("overwrite").partitionBy(*PARTITION).parquet(f"{dest_root}/reports")
    column_profile_of(panel).write.mode("overwrite").partitionBy(*PARTITION).parquet(
        f"{dest_root}/profiles")
    saved = spark.read.schema(report.schema).parquet(f"{dest_root}/reports")
    if strict:
        require_passed(saved)
    return saved


def require_passed(report: DataFrame) -> None:
    """Stop the run if any partition's saved report did not pass."""
    failed = report.where(~F.col("passed")).select(*PARTITION)
    if some := failed.limit(20).collect():
        raise RuntimeError(f"{failed.count()} partitions failed quality checks, among them: "
                           + ", ".join(f"{r[0]}/{r[1]}" for r in some))


def dictionary_staleness(spark: SparkSession, root: str) -> DataFrame:
    """Published partitions whose dictionary is missing or older than the data."""
    fc = read_table(spark, root, "file_catalog")
    return stale_dictionaries(fc.where(F.col("tier") == "processed"), fc.where(F.col("tier") == "dictionary"))


def stale_dictionaries(data: DataFrame, dictionaries: DataFrame) -> DataFrame:
    """Partitions of ``data`` files without a dictionary at least as new; both list series, year, modified_at."""
    data = data.groupBy("series", "year").agg(F.max("modified_at").alias("data_modified_at"))
    dic = dictionaries.groupBy(F.col("series").alias("_s"), F.col("year").alias("_y")).agg(
        F.max("modified_at").alias("dictionary_modified_at"))
    j = data.join(dic, (data["series"] == dic["_s"]) & data["year"].eqNullSafe(dic["_y"]), "left")
    status = (F.when(F.col("_s").isNull(), F.lit("missing"))
              .when(F.col("dictionary_modified_at") < F.col("data_modified_at"), F.lit("stale")))
    return j.select("series", "year", status.alias("status"), "data_modified_at",
                    "dictionary_modified_at").where(F.col("status").isNotNull())


def require_fresh_dictionaries(report: DataFrame) -> None:
    """Block promotion while any partition's dictionary is missing or stale."""
    bad = report.limit(20).collect()
    if bad:
        raise RuntimeError("dictionaries missing or stale for: "
                           + ", ".join(f"{r['series']}/{r['year']}" for r in bad))


# ---- profiles and dictionaries -------------------------------------------------------


def _long_rows(rows: DataFrame) -> DataFrame:
    cols = [c for c in rows.columns if c != "series"]
    return P.long_values(rows, PARTITION, cols)


def _long_panel(spark: SparkSession, root: str, amendments: bool = True) -> DataFrame:
    return _long_rows(current_partitions(spark, root, amendments))


def column_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per partition and column: completeness and numeric, text or boolean statistics."""
    # The panel feeds the statistics and both quantile passes, so it is computed once.
    return column_profile_of(reusable(current_partitions(spark, root)))


def column_profile_of(panel: DataFrame) -> DataFrame:
    """The column profile of an already harmonized panel."""
    rows = partitions(panel)
    return P.profile(rows, PARTITION, [c for c in rows.columns if c != "series"]).drop("data_type")


def approx_numeric_profile(spark: SparkSession, root: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate quartiles of every numeric column per partition (rank error under 1%)."""
    rows = current_partitions(spark, root, amendments=False)
    numeric = [f.name for f in rows.schema.fields
               if P.type_name(f.dataType) in ("integer", "double") and f.name != "series"]
    lv = P.long_values(rows, PARTITION, numeric)
    g = lv.groupBy(*PARTITION, "column_name").agg(
        F.count("num").alias("n"),
        F.percentile_approx("num", [0.25, 0.5, 0.75], accuracy).alias("_q"))
    return g.select(*PARTITION, "column_name", "n", F.col("_q")[0].alias("q1"),
                    F.col("_q")[1].alias("median"), F.col("_q")[2].alias("q3"))


def crosswalk_metadata(var_map_ordered: DataFrame) -> DataFrame:
    """Per (series, target): first row's description and location, all sources joined by '|'."""
    vm = var_map_ordered.where(F.col("harmonized_name").isNotNull())
    g = vm.groupBy(F.col("series").alias("_s"), F.col("harmonized_name").alias("_c")).agg(
        F.min_by(F.struct("description", "location"), ROW_ORDER).alias("_first"),
        F.array_sort(F.collect_list(F.struct(F.col(ROW_ORDER).alias("o"),
                                             F.col("source_var").alias("v")))).alias("_src"),
    )
    return g.select("_s", "_c", F.col("_first.description").alias("description"),
                    F.col("_first.location").alias("location"),
                    F.array_join(F.transform("_src", lambda x: x["v"]), "|").alias("source_vars"))


def data_dictionary(spark: SparkSession, root: str, approx_rsd: float | None = None) -> DataFrame:
    """Per partition and column: type, counts, null share, distinct count, range, crosswalk text."""
    return data_dictionary_of(current_partitions(spark, root),
                              read_ordered(spark, root, "var_map"), approx_rsd)


def data_dictionary_of(rows: DataFrame, var_map_ordered: DataFrame,
                       approx_rsd: float | None = None) -> DataFrame:
    """The data dictionary of harmonized partitions (``series`` and ``tax_year`` set)."""
    if approx_rsd is None:
        d = P.table_dictionary(rows, PARTITION, [c for c in rows.columns if c != "series"])
    else:
        d = P.dictionary(_long_rows(rows), PARTITION, approx_rsd)
    meta = crosswalk_metadata(var_map_ordered)
    j = d.join(meta, (d["series"] == meta["_s"]) & (d["column_name"] == meta["_c"]), "left")
    return j.select(*PARTITION, "column_name", "data_type", "n_rows", "n_non_blank", "null_pct",
                    "n_distinct", "min_value", "max_value", "description", "location",
                    "source_vars")


def descriptions(spark: SparkSession, root: str, outputs: dict[str, str]) -> DataFrame:
    """Crosswalk rows under the output series they feed; a section stands in for a missing location."""
    names = F.create_map(*[F.lit(x) for pair in outputs.items() for x in pair])
    return (read_ordered(spark, root, "var_map").where(F.col("series").isin(*outputs))
            .withColumn("series", names[F.col("series")])
            .withColumn("location", F.coalesce("location", "section")))


def panel_data_dictionary(spark: SparkSession, root: str) -> DataFrame:
    """The data dictionary of the merged panel per tax year (series 990combined).

    Every merged column is described; its crosswalk text comes from the
    first row naming it among the 990, 990ez and legacy crosswalks (in table
    order; a legacy row's section stands in for its location), and
    ``source_vars`` lists the source names of all three.
    """
    rows = merged_panel(spark, root).where(F.col("tax_year").isNotNull()).withColumn(
        "series", F.lit(COMBINED))
    return data_dictionary_of(rows, descriptions(spark, root, PANEL_SOURCES))


def legacy_data_dictionary(spark: SparkSession, root: str) -> DataFrame:
    """The data dictionary of each legacy output partition (990combined and 990pf by tax year).

    Columns are described from the legacy crosswalk that produced the
    series (charities and nonprofits, or foundations); its section text
    stands in for the location.
    """
    return data_dictionary_of(harmonized_legacy(spark, root), descriptions(spark, root, LEGACY_SOURCES))


def write_dictionaries(df: DataFrame, dest_root: str) -> None:
    """One dictionary file per partition."""
    df.repartition(*PARTITION).write.mode("overwrite").partitionBy(*PARTITION).option(
        "header", "true").csv(dest_root)


def approx_distinct_dictionary(spark: SparkSession, root: str) -> DataFrame:
    """The data dictionary with approximate (HyperLogLog) distinct counts."""
    d = P.dictionary(_long_panel(spark, root), PARTITION, approx_rsd=0.01)
    return d.select(*PARTITION, "column_name", "n_rows", "n_non_blank", "n_distinct")


def subsection_distribution(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """Top ``k`` subsection codes per partition with their share of non-null codes."""
    rows = current_partitions(spark, root, amendments=False)
    return P.top_values(rows, PARTITION, "subsection_cd", k).drop("n_distinct")


def code_values(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """Top ``k`` values of the other code columns per partition.

    These are the reason codes of current filings and the activity codes of
    legacy ones, the latter as delivered because typing does not keep them.
    """
    reason = "non_pf_status_reason"
    current = current_partitions(spark, root, amendments=False)
    current = current.select(*PARTITION, F.lit(reason).alias("column_name"),
                             value_text(F.col(reason), current.schema[reason].dataType).alias("value"))
    legacy = harmonized_legacy(spark, root, carry=("NTEECC",)).select(
        *PARTITION, F.lit("ntee_code").alias("column_name"), N.trim_ws("NTEECC").alias("value"))
    return P.top_values(current.unionByName(legacy), (*PARTITION, "column_name"), "value", k)


def financial_summary_of(rows: DataFrame, revenue: str = "total_revenue",
                         expenses: str = "total_expenses",
                         assets: str = "total_assets_eoy") -> DataFrame:
    """Sums and exact medians of the three columns per partition (absent columns give nulls)."""
    measures = [(label, col) for label, col in
                (("revenue", revenue), ("expenses", expenses), ("assets", assets))]
    present = [(label, col) for label, col in measures if col in rows.columns]
    sums = rows.groupBy(*PARTITION).agg(
        *[F.sum(col).alias(f"{label}_sum") for label, col in present],
        F.count(F.lit(1)).alias("_rows"))
    medians = None
    if present:
        longf = rows.select(*PARTITION, F.inline(F.array(*[
            F.struct(F.lit(label).alias("_m"), F.col(col).cast("double").alias("_x"))
            for label, col in present])))
        q = exact_quantiles(longf, [*PARTITION, "_m"], "_x", (0.5,), ["_median"])
        medians = q.groupBy(*PARTITION).agg(*[
            F.max(F.when(F.col("_m") == label, F.col("_median"))).alias(f"{label}_median")
            for label, _ in present])
    out = sums if medians is None else sums.join(medians, list(PARTITION), "left")
    cols = []
    for label, col in measures:
        for stat in ("sum", "median"):
            name = f"{label}_{stat}"
            cols.append(F.col(name) if name in out.columns
                        else F.lit(None).cast("double").alias(name))
    return out.select(*PARTITION, *cols)


def financial_summary(spark: SparkSession, root: str) -> DataFrame:
    """Sum and median of revenue, expenses and assets per partition."""
    return financial_summary_of(reusable(current_partitions(spark, root, amendments=False).select(
        *PARTITION, "total_revenue", "total_expenses", "total_assets_eoy")))


def category_report(spark: SparkSession, root: str) -> DataFrame:
    """Column completeness rolled up to report categories of the crosswalk locations."""
    # Categories come from the crosswalk, which knows no amendment flag.
    comp = P.completeness(_long_panel(spark, root, amendments=False), PARTITION)
    vm = read_ordered(spark, root, "var_map").where(F.col("harmonized_name").isNotNull())
    cat = vm.groupBy(F.col("series").alias("_s"), F.col("harmonized_name").alias("_c")).agg(
        F.min_by(location_category("location", "section"), ROW_ORDER).alias("category"))
    per_series = cat.groupBy("_s", "category").agg(F.count(F.lit(1)).cast("int").alias("n_columns"))
    present = comp.join(cat, (comp["series"] == cat["_s"]) & (comp["column_name"] == cat["_c"]))
    g = present.groupBy(*PARTITION, "category").agg(
        F.count(F.lit(1)).cast("int").alias("n_present"),
        # Every column of a partition has the same row count, so the mean of the
        # column shares is one division (no summation-order rounding drift).
        F.bround(F.sum("n_non_blank") * 100.0 / (F.max("n_rows") * F.count(F.lit(1))), 2)
        .alias("mean_completeness"))
    j = g.join(per_series, (g["series"] == per_series["_s"]) & (g["category"] == per_series["category"]))
    return j.select(*PARTITION, g["category"], "n_columns", "n_present", "mean_completeness")


def vintage_completeness(spark: SparkSession, root: str) -> DataFrame:
    """Completeness on each vintage's expected columns, per cohort and row-weighted per year."""
    inp = load_current(spark, root)
    rows = combined_rows(spark, root).where(F.col("tax_year").isNotNull())
    shared = shared_targets(inp.crosswalk)
    pipeline = [c for c in (*IDENTITY, "extract_year", "is_amendment", "source_form")
                if c in rows.columns]
    audited = [c for c in rows.columns if c in shared or c in pipeline]
    cohort = ("tax_year", "extract_year", "source_form")
    lv = P.long_values(rows, cohort, audited)
    comp = lv.groupBy(*cohort, "column_name").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_if(F.col("present")).alias("n_non_blank"))
    vm = read_table(spark, root, "var_map").where(F.col("series").isin(*inp.forms))
    expected = vm.where(F.col("harmonized_name").isin(*sorted(shared))).select(
        F.col("series").alias("_f"), F.col("harmonized_name").alias("_c"),
        F.explode(years_array("years_present")).alias("_y")).distinct()
    expected = expected.withColumn("_hit", F.lit(True))
    tagged = comp.join(expected, (comp["source_form"] == expected["_f"])
                       & (comp["extract_year"] == expected["_y"])
                       & (comp["column_name"] == expected["_c"]), "left")
    exp_cols = tagged.where(F.col("_hit").isNotNull() | F.col("column_name").isin(*pipeline))
    per_cohort = exp_cols.groupBy(*cohort).agg(
        F.max("n_rows").alias("n_rows"),
        F.count(F.lit(1)).cast("int").alias("n_expected_cols"),
        F.bround(F.sum("n_non_blank") * 100.0 / (F.max("n_rows") * F.count(F.lit(1))), 2)
        .alias("completeness_pct"))
    # One row per cohort: computed once, then read for the cohort rows and the per-year rows.
    per_cohort = reusable(per_cohort)
    overall = per_cohort.groupBy("tax_year").agg(
        F.sum("n_rows").alias("n_rows"),
        F.bround(F.sum(F.col("completeness_pct") * F.col("n_rows")) / F.sum("n_rows"), 2)
        .alias("completeness_pct"))
    overall = overall.select("tax_year", F.lit(None).cast("int").alias("extract_year"),
                             F.lit(None).cast("string").alias("source_form"), "n_rows",
                             F.lit(None).cast("int").alias("n_expected_cols"), "completeness_pct")
    return per_cohort.select("tax_year", "extract_year", "source_form", "n_rows",
                             "n_expected_cols", "completeness_pct").unionByName(overall)


def legacy_completeness(spark: SparkSession, root: str) -> DataFrame:
    """Completeness of each legacy partition on the columns that its tax year was expected to carry."""
    rows = harmonized_legacy(spark, root)
    counts = reusable(P.completeness(_long_rows(rows), PARTITION))
    return expected_completeness(counts, descriptions(spark, root, LEGACY_SOURCES))


def expected_completeness(counts: DataFrame, var_map: DataFrame) -> DataFrame:
    """Mean completeness per partition over its expected columns.

    ``counts`` has n_rows and n_non_blank per partition and column.  Expected
    are the identity columns and every target that ``var_map`` lists for the
    partition's series and year; one that the rows lack counts as empty.
    """
    sizes = counts.groupBy(*PARTITION).agg(F.max("n_rows").alias("n_rows"))
    listed = var_map.where(F.trim("harmonized_name") != "").select(
        "series", F.explode(years_array("years_present")).alias("tax_year"),
        F.trim("harmonized_name").alias("column_name"))
    always = sizes.select(*PARTITION, F.explode(F.array(*map(F.lit, IDENTITY))).alias("column_name"))
    expected = listed.unionByName(always).distinct()
    found = expected.join(counts.drop("n_rows"), [*PARTITION, "column_name"], "left")
    means = found.groupBy(*PARTITION).agg(
        F.count("*").cast("int").alias("n_expected_cols"),
        F.coalesce(F.sum("n_non_blank"), F.lit(0)).alias("_filled"))
    return sizes.join(means, list(PARTITION)).select(
        *PARTITION, "n_rows", "n_expected_cols",
        F.bround(F.col("_filled") * 100.0 / (F.col("n_rows") * F.col("n_expected_cols")), 2)
        .alias("completeness_pct"))
