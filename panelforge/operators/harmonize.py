"""Crosswalk mapping, typing and amendment flags for extract rows.

The extract is read with every value as text.  Mapping and typing compile
into one projection over the scan: for each target, a CASE over the row's
series picks the first non-blank mapped column, then a typing rule chosen
by the target's name turns the text into a value.  No rows move between
tasks until the amendment flag, which needs the first vintage of each key.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelforge.functions import normalize as N
from panelforge.session import compile_wide_rows
from panelforge.sources.crosswalk import Crosswalk

CURRENT_REQUIRED = ("ein", "tax_period", "subsection_cd")
LEGACY_REQUIRED = ("ein",)

# Identity columns, in output order, produced from the ein, tax_period and subsection_cd targets.
IDENTITY = ("ein", "tax_period", "tax_year", "tax_month", "subsection_cd", "is_501c3")
EFILE_TARGET = "efile_indicator"


def target_kind(name: str) -> str:
    """Typing rule of a target, chosen by its name."""
    if name in ("ein", "tax_period", "subsection_cd"):
        return name
    if name == EFILE_TARGET:
        return "efile"
    if name.endswith("_cd"):
        return "indicator"
    return "amount"


@dataclass(frozen=True)
class Mapping:
    """Text expressions of every target, compiled from a crosswalk."""

    targets: list[str]
    text: dict[str, Column]


def map_text(
    df: DataFrame,
    xwalk: Crosswalk,
    series_of: Column,
    series: Sequence[str],
    required: Sequence[str] = CURRENT_REQUIRED,
) -> Mapping:
    """Per target, the first non-blank mapped column of the row's series (as text).

    ``series_of`` gives each row's crosswalk series.  Raises ``ValueError``
    when a required target has no mapped column in a series.
    """
    columns = df.columns
    targets: dict[str, None] = {}
    for r in xwalk.rows:
        name = (r.harmonized_name or "").strip()
        if r.series in series and name:
            targets.setdefault(name, None)
    for s in series:
        for t in required:
            if not xwalk.mapped_columns(s, t, columns):
                raise ValueError(
                    f"crosswalk series {s!r} maps no column of the extract to required target {t!r}"
                )
    text: dict[str, Column] = {}
    for t in targets:
        expr = None
        for s in series:
            cols = xwalk.mapped_columns(s, t, columns)
            if not cols:
                continue
            value = N.first_non_blank([F.col(f"`{c}`") for c in cols])
            expr = (F.when(series_of == s, value) if expr is None
                    else expr.when(series_of == s, value))
        text[t] = expr if expr is not None else F.lit(None).cast("string")
    return Mapping(list(targets), text)


def with_text(df: DataFrame, mapping: Mapping, keep: Sequence[str | Column]) -> tuple[DataFrame, Mapping]:
    """Project every target's chosen text once, next to the ``keep`` columns, cleaned for ``typed_columns``.

    The typing rules read the text several times; what they read is a plain
    column without surrounding whitespace or money signs.  Catalyst keeps the two
    projections apart (the text choice is referenced several times and is
    not cheap), so each rule's generated code stays small enough for the
    JIT to compile instead of one giant expression per target.
    """
    compile_wide_rows(df.sparkSession)
    names = {t: f"_raw{i}" for i, t in enumerate(mapping.targets)}
    clean = {t: N.amount_text if target_kind(t) == "amount" else N.trim_ws for t in mapping.targets}
    out = df.select(*keep, *[clean[t](mapping.text[t]).alias(names[t]) for t in mapping.targets])
    return out, Mapping(list(mapping.targets), {t: F.col(n) for t, n in names.items()})


def typed_columns(
    mapping: Mapping, whitelist: Sequence[int], max_year: int | None = None
) -> list[Column]:
    """Typed output columns in order: identity, amounts, indicators, e-file marker; ``mapping`` is from ``with_text``."""
    max_year = N.default_max_tax_year() if max_year is None else max_year
    text = mapping.text
    none = F.lit(None).cast("string")
    period = text.get("tax_period", none)
    sub = N.norm_subsection(text.get("subsection_cd", none), whitelist)
    out = [
        N.norm_ein(text.get("ein", none)).alias("ein"),
        period.alias("tax_period"),
        N.tax_year_of(period, max_year).alias("tax_year"),
        N.tax_month_of(period, max_year).alias("tax_month"),
        sub.alias("subsection_cd"),
        N.is_501c3(sub).alias("is_501c3"),
    ]
    kinds = {t: target_kind(t) for t in mapping.targets}
    out += [N.parse_amount(text[t]).alias(t) for t in mapping.targets if kinds[t] == "amount"]
    out += [N.parse_indicator(text[t]).alias(t) for t in mapping.targets if kinds[t] == "indicator"]
    out += [N.parse_efile(text[t]).alias(t) for t in mapping.targets if kinds[t] == "efile"]
    return out


def typed_value(target: str, raw: Column, whitelist: Sequence[int],
                max_year: int | None = None) -> Column:
    """The typed value of one target's raw text (tax_period gives its tax year)."""
    kind = target_kind(target)
    if kind == "ein":
        return N.norm_ein(raw)
    if kind == "tax_period":
        return N.tax_year_of(N.norm_tax_period(raw), max_year)
    if kind == "subsection_cd":
        return N.norm_subsection(raw, whitelist)
    if kind == "efile":
        return N.norm_efile(raw)
    if kind == "indicator":
        return N.norm_indicator(raw)
    return N.norm_amount(raw)


def flag_amendments(
    df: DataFrame,
    key: Sequence[str] = ("form", "ein", "tax_period"),
    vintage: str = "extract_year",
    out: str = "is_amendment",
) -> DataFrame:
    """``out`` = the row's vintage is later than the first vintage of its key.

    Null key parts match each other.  The first vintage per key is a grouped
    minimum (combined map-side, so a hot key costs one row per task) joined
    back on the key; adaptive execution splits a skewed key's join partition.
    """
    first = f"_first_{vintage}"
    k = [f"_k{i}" for i in range(len(key))]
    firsts = df.groupBy(*[F.col(c).alias(a) for c, a in zip(key, k)]).agg(
        F.min(vintage).alias(first)
    )
    cond = [df[c].eqNullSafe(firsts[a]) for c, a in zip(key, k)]
    joined = df.join(firsts, cond, "left")
    return joined.select(
        *[df[c] for c in df.columns],
        (F.col(vintage) > F.col(first)).alias(out),
    )
