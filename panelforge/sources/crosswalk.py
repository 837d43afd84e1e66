"""Crosswalks and code lists: small reference tables compiled into plans.

A crosswalk maps source column names (any case) of one series to
harmonized target names; several sources may feed one target.  It is a
schema, not data: it is read once on the driver (with a hard size bound)
and compiled into a single ``select`` over the extract.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelforge.sources.tables import ROW_ORDER

# Upper bound on crosswalk rows and code-list entries read to the driver.
MAX_CROSSWALK_ROWS = 100_000
MAX_CODES = 10_000


@dataclass(frozen=True)
class CrosswalkRow:
    series: str
    source_var: str
    harmonized_name: str | None
    description: str | None = None
    location: str | None = None
    section: str | None = None
    years_present: str | None = None
    origin: str | None = None


@dataclass
class Crosswalk:
    """Ordered crosswalk rows with lookups by series and target."""

    rows: list[CrosswalkRow] = field(default_factory=list)

    def series_rows(self, series: str) -> list[CrosswalkRow]:
        return [r for r in self.rows if r.series == series]

    def targets(self, series: str) -> list[str]:
        """Non-blank target names of a series in first-appearance order."""
        seen: dict[str, None] = {}
        for r in self.series_rows(series):
            name = (r.harmonized_name or "").strip()
            if name:
                seen.setdefault(name, None)
        return list(seen)

    def sources_for(self, series: str, target: str) -> list[str]:
        return [r.source_var for r in self.series_rows(series) if r.harmonized_name == target]

    def mapped_columns(self, series: str, target: str, columns: list[str]) -> list[str]:
        """Table columns feeding ``target``, in table column order, names matched ignoring case."""
        wanted = {s.lower() for s in self.sources_for(series, target)}
        return [c for c in columns if c.lower() in wanted]

    def dropped_sources(self, series: str) -> set[str]:
        """Lowercase source names whose target is blank (columns to drop)."""
        return {
            r.source_var.lower()
            for r in self.series_rows(series)
            if not (r.harmonized_name or "").strip()
        }


def load_crosswalk(var_map: DataFrame, max_rows: int = MAX_CROSSWALK_ROWS) -> Crosswalk:
    """Read a crosswalk table (in stored order when ``_row_order`` exists)."""
    cols = ["series", "source_var", "harmonized_name", "description", "location",
            "section", "years_present", "origin"]
    present = [c for c in cols if c in var_map.columns]
    df = var_map
    if ROW_ORDER in df.columns:
        df = df.orderBy(ROW_ORDER)
    got = df.select(*present).limit(max_rows + 1).collect()
    if len(got) > max_rows:
        raise ValueError(f"crosswalk has more than {max_rows} rows")
    rows = [CrosswalkRow(**{c: r[c] for c in present}) for r in got]
    return Crosswalk(rows)


def load_whitelist(code_lookup: DataFrame, column: str = "subsection_code",
                   max_codes: int = MAX_CODES) -> list[int]:
    """Distinct valid codes of a code list, bounded in size."""
    got = (code_lookup.where(F.col(column).isNotNull()).select(column).distinct()
           .limit(max_codes + 1).collect())
    if len(got) > max_codes:
        raise ValueError(f"code list has more than {max_codes} codes")
    return sorted(int(r[0]) for r in got)
