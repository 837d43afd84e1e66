"""Report categories derived from a crosswalk row's form location."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Substrings (lowercase) that mark a header field.
HEADER_MARKERS = ("header", "item a", "top of form", "basic info", "classification")

# Form part token: 'pt ' or 'part ' then a roman numeral (i, v, x) or digits.
PART_PATTERN = r"(pt|part) ([ivx]+|[0-9]+)"


def location_category(location: Column | str, section: Column | str | None = None) -> Column:
    """Category of a location text: header, sched_a, sched_b, part_<n> or other.

    The section text is used only when the location is null.
    """
    loc = F.col(location) if isinstance(location, str) else location
    if section is not None:
        sec = F.col(section) if isinstance(section, str) else section
        loc = F.coalesce(loc, sec)
    lo = F.lower(loc)
    part = F.regexp_extract(lo, PART_PATTERN, 2)
    header = None
    for m in HEADER_MARKERS:
        cond = lo.contains(m)
        header = cond if header is None else (header | cond)
    return (
        F.when(lo.isNull() | (lo == ""), F.lit("other"))
        .when(header, F.lit("header"))
        .when(lo.contains("sch a") | lo.contains("schedule a"), F.lit("sched_a"))
        .when(lo.contains("sch b") | lo.contains("schedule b"), F.lit("sched_b"))
        .when(part != "", F.concat(F.lit("part_"), part))
        .otherwise(F.lit("other"))
    )
