"""Current (2012+) extracts: harmonization and its per-vintage reports.

``harmonize_current`` is the backbone: every later report reads its rows.
The plan is one scan of the extract, one projection (crosswalk + typing),
a filter on the year, and one grouped minimum joined back for the
amendment flag.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelforge.functions import normalize as N
from panelforge.operators import harmonize as H
from panelforge.session import reusable
from panelforge.sources.crosswalk import Crosswalk, load_crosswalk, load_whitelist
from panelforge.sources.files import read_deliveries
from panelforge.sources.sinks import write_by_group
from panelforge.sources.tables import read_ordered, read_table

# Crosswalk series of the current extracts, one per form.
CURRENT_FORMS = ("990", "990ez")

# The current panel keeps tax years after this one (and unknown years).
CURRENT_MIN_EXCLUSIVE_YEAR = 2011

# Row provenance columns carried from the extract.
PROVENANCE = ("source_file", "line_no", "form", "extract_year")

# Raw column names of the current extract used by the single-column reports.
AMOUNT_COLUMNS = ("totrev", "totrevnue", "totfuncexp", "totexpns", "totasseteoy",
                  "totassetseoy", "totliabeoy", "netassetseoy", "totcontrib", "contrib",
                  "grsfndrsinc", "compofficers", "progsvcexp", "prgmsvcrev")
INDICATOR_COLUMNS = ("frgnofccd", "unrelbizcd", "operschoolcd", "operschooly70cd",
                     "lobbyingcd", "grntindivcd")
PERIOD_COLUMNS = ("tax_prd", "tax_pd")
EFILE_COLUMNS = ("elf", "efile")


@dataclass
class CurrentInputs:
    """The extract with its crosswalk and code whitelist."""

    extract: DataFrame
    crosswalk: Crosswalk
    whitelist: list[int]
    forms: Sequence[str] = CURRENT_FORMS
    max_year: int | None = None

    def mapping(self) -> H.Mapping:
        return H.map_text(self.extract, self.crosswalk, F.col("form"), self.forms,
                          H.CURRENT_REQUIRED)


def load_current(spark: SparkSession, root: str, max_year: int | None = None) -> CurrentInputs:
    return CurrentInputs(
        extract=read_table(spark, root, "filing_extract"),
        crosswalk=load_crosswalk(read_ordered(spark, root, "var_map")),
        whitelist=load_whitelist(read_table(spark, root, "code_lookup")),
        max_year=max_year,
    )


def typed_rows(inp: CurrentInputs, carry: Sequence[str] = ()) -> DataFrame:
    """Every extract row mapped and typed, before the year filter."""
    text, m = H.with_text(inp.extract, inp.mapping(), [*PROVENANCE, *carry])
    # Standard targets the crosswalk does not define stay in the schema as nulls,
    # so the panel's columns do not change when a crosswalk drops a target.
    missing = [t for t in CURRENT_TARGET_ORDER if t not in m.targets]
    return text.select(
        *PROVENANCE, *H.typed_columns(m, inp.whitelist, inp.max_year),
        *[F.lit(None).cast(_null_type(t)).alias(t) for t in missing], *carry
    )


def _null_type(target: str) -> str:
    return "double" if H.target_kind(target) == "amount" else "boolean"


# Output order of the current targets after the identity columns: money
# amounts, yes/no flags, then the e-file marker.  Targets not listed follow in
# crosswalk order, so the schema does not depend on the crosswalk's row order.
CURRENT_TARGET_ORDER = (
    "total_revenue", "total_functional_expenses", "total_expenses", "total_assets_eoy",
    "total_liabilities_eoy", "net_assets_eoy", "total_contributions",
    "gross_fundraising_income", "officer_compensation", "program_service_expenses",
    "program_service_revenue", "government_grants", "non_pf_status_reason",
    "foreign_office_cd", "unrelated_business_income_cd", "operates_school_cd", "lobbying_cd",
    "grants_to_individuals_cd", "contributor_schedule_cd", "efile_indicator")


def order_current(df: DataFrame) -> DataFrame:
    """Provenance, identity, amendment flag, then the remaining targets in a fixed order."""
    head = [*PROVENANCE, *H.IDENTITY, *(["is_amendment"] if "is_amendment" in df.columns else [])]
    rest = [c for c in df.columns if c not in head]
    known = [c for c in CURRENT_TARGET_ORDER if c in rest]
    return df.select(*head, *known, *[c for c in rest if c not in known])


def harmonized_current(inp: CurrentInputs, carry: Sequence[str] = (),
                       clamp: bool = True, amendments: bool = True) -> DataFrame:
    """The harmonized current panel: typed rows, year filter, amendment flag.

    The flag needs a second look at every filing key; reports that do not
    read it pass ``amendments=False`` and cost one scan.
    """
    rows = typed_rows(inp, carry)
    if clamp:
        rows = rows.where(F.col("tax_year").isNull()
                          | (F.col("tax_year") > CURRENT_MIN_EXCLUSIVE_YEAR))
    return order_current(H.flag_amendments(rows) if amendments else rows)


def harmonize_current(spark: SparkSession, root: str) -> DataFrame:
    """All current extracts of both forms as one typed, crosswalk-named table."""
    return harmonized_current(load_current(spark, root))


def current_filings(spark: SparkSession, root: str) -> DataFrame:
    """The harmonized current panel without the amendment flag."""
    return harmonized_current(load_current(spark, root), amendments=False)


def write_harmonized_current(df: DataFrame, dest_root: str,
                             forms: Sequence[str] = CURRENT_FORMS, fmt: str = "parquet",
                             materialize: bool = True) -> None:
    """One tree per form, partitioned by tax year; a form's stale years are replaced.

    ``materialize=False`` when ``df`` is already stored (read back from a table).
    """
    write_by_group(df, dest_root, "form", forms, ("tax_year",), fmt, materialize)


def ingest_deliveries(spark: SparkSession, deliveries: str, root: str, dest_root: str) -> DataFrame:
    """Take delivered files (see ``read_deliveries``) to the harmonized current panel.

    ``root`` holds the crosswalk and the code list.  Writes one partition per
    form and known tax year under ``dest_root`` and returns all kept rows.
    """
    rows = reusable(harmonized_current(CurrentInputs(
        extract=read_deliveries(spark, deliveries),
        crosswalk=load_crosswalk(read_ordered(spark, root, "var_map")),
        whitelist=load_whitelist(read_table(spark, root, "code_lookup")))))
    write_harmonized_current(rows, dest_root, materialize=False)
    return rows


def year_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Rows per (form, tax_year) of the typed rows before the year filter."""
    rows = typed_rows(load_current(spark, root))
    return rows.groupBy("form", "tax_year").agg(F.count(F.lit(1)).alias("n"))


def filings_per_tax_year(spark: SparkSession, root: str) -> DataFrame:
    """Filings, amendments, distinct filers and revenue per (form, tax_year)."""
    return filings_summary(harmonize_current(spark, root))


def filings_summary(panel: DataFrame) -> DataFrame:
    return panel.groupBy("form", "tax_year").agg(
        F.count(F.lit(1)).alias("n_filings"),
        F.count_if(F.col("is_amendment")).alias("n_amendments"),
        F.count_distinct("ein").alias("n_filers"),
        F.sum("total_revenue").alias("revenue"),
    )


def crosswalk_apply(spark: SparkSession, root: str) -> DataFrame:
    """Mapped text of every target per row, in long form, before typing."""
    inp = load_current(spark, root)
    m = inp.mapping()
    # Each form carries only the targets its own series defines.
    pairs = []
    for t in m.targets:
        forms = [f for f in inp.forms if t in inp.crosswalk.targets(f)]
        pairs.append(F.when(F.col("form").isin(*forms),
                            F.struct(F.lit(t).alias("harmonized_name"),
                                     m.text[t].alias("value"))))
    longf = inp.extract.select(
        "source_file", "line_no", "form",
        F.explode(F.filter(F.array(*pairs), lambda x: x.isNotNull())).alias("kv"),
    )
    return longf.select("source_file", "line_no", "form", "kv.harmonized_name", "kv.value")


def reject_counts(spark: SparkSession, root: str) -> DataFrame:
    """Raw values each typing rule turned into null, per (form, extract_year, target)."""
    inp = load_current(spark, root)
    m = inp.mapping()
    aggs = []
    for t in m.targets:
        raw = m.text[t]
        typed = H.typed_value(t, raw, inp.whitelist, inp.max_year)
        checked = raw.isNotNull() & (raw != "")
        rejected = checked & (N.trim_ws(raw) != "") & typed.isNull()
        aggs.append(F.struct(F.lit(t).alias("column_name"),
                             F.count_if(checked).alias("n_checked"),
                             F.count_if(rejected).alias("n_rejected")))
    per = inp.extract.groupBy("form", "extract_year").agg(F.array(*aggs).alias("cols"))
    out = per.select("form", "extract_year", F.inline("cols"))
    return out.where(F.col("n_rejected") > 0)


# ---- single-column normalization reports -------------------------------------------


def _long(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    present = [c for c in cols if c in df.columns]
    return df.unpivot(["source_file", "line_no"], present, "column_name", "raw_value").where(
        F.col("raw_value").isNotNull()
    )


def norm_ein_rows(extract: DataFrame, column: str = "ein") -> DataFrame:
    return extract.select("source_file", "line_no", F.col(column).alias("raw_ein"),
                          N.norm_ein(column).alias("ein"))


def norm_ein(spark: SparkSession, root: str) -> DataFrame:
    """Employer id of every extract row as XX-XXXXXXX or null."""
    return norm_ein_rows(read_table(spark, root, "filing_extract"))


def norm_tax_period_rows(extract: DataFrame, columns: Sequence[str] = PERIOD_COLUMNS,
                         max_year: int | None = None) -> DataFrame:
    period = N.norm_tax_period(N.first_non_blank([c for c in columns if c in extract.columns]))
    return extract.select(
        "source_file", "line_no", period.alias("tax_period"),
        N.tax_year_of(period, max_year).alias("tax_year"),
        N.tax_month_of(period, max_year).alias("tax_month"),
    )


def norm_tax_period(spark: SparkSession, root: str) -> DataFrame:
    """Trimmed tax period with tax year and month when it is a valid YYYYMM."""
    return norm_tax_period_rows(read_table(spark, root, "filing_extract"))


def norm_subsection_rows(extract: DataFrame, whitelist: Sequence[int],
                         column: str = "subseccd") -> DataFrame:
    sub = N.norm_subsection(column, whitelist)
    return extract.select("source_file", "line_no", F.col(column).alias("raw_subsection"),
                          sub.alias("subsection_cd"), N.is_501c3(sub).alias("is_501c3"))


def norm_subsection(spark: SparkSession, root: str) -> DataFrame:
    """Whitelisted integer subsection code and the never-null 501(c)(3) flag."""
    wl = load_whitelist(read_table(spark, root, "code_lookup"))
    return norm_subsection_rows(read_table(spark, root, "filing_extract"), wl)


def norm_amounts_rows(extract: DataFrame, columns: Sequence[str] = AMOUNT_COLUMNS) -> DataFrame:
    return _long(extract, columns).withColumn("amount", N.norm_amount("raw_value"))


def norm_amounts(spark: SparkSession, root: str) -> DataFrame:
    """Every non-null raw money value of the amount columns, parsed."""
    return norm_amounts_rows(read_table(spark, root, "filing_extract"))


def norm_indicators_rows(extract: DataFrame,
                         columns: Sequence[str] = INDICATOR_COLUMNS) -> DataFrame:
    return _long(extract, columns).withColumn("flag", N.norm_indicator("raw_value"))


def norm_indicators(spark: SparkSession, root: str) -> DataFrame:
    """Every non-null raw yes/no flag value, mapped to boolean."""
    return norm_indicators_rows(read_table(spark, root, "filing_extract"))


def norm_efile_rows(extract: DataFrame, columns: Sequence[str] = EFILE_COLUMNS) -> DataFrame:
    raw: Column = N.first_non_blank([c for c in columns if c in extract.columns])
    return extract.select("source_file", "line_no", raw.alias("raw_value"),
                          N.norm_efile(raw).alias("efile_indicator"))


def norm_efile(spark: SparkSession, root: str) -> DataFrame:
    """Electronic-filing marker of every extract row as boolean."""
    return norm_efile_rows(read_table(spark, root, "filing_extract"))
