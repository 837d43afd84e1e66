"""Year-set expressions: parse year lists like ``2012,2014-2015`` and print runs.

Both directions are pure higher-order SQL expressions over arrays, so they
run inside the JVM and need no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def years_array(text: Column | str) -> Column:
    """Distinct years of a comma list of years and inclusive ``A-B`` ranges.

    Items are trimmed; an item that is not a whole number, or a range with a
    non-integer end, contributes nothing.  Null or '' gives an empty array.
    Years keep first-appearance order.
    """
    items = F.transform(F.split(F.coalesce(_col(text), F.lit("")), ","), lambda x: F.trim(x))

    def item_years(x: Column) -> Column:
        ends = F.split(x, "-")
        lo = F.trim(ends.getItem(0))
        hi = F.trim(ends.getItem(1))
        return (
            F.when(x.rlike("^[0-9]+$"), F.array(x.try_cast("int")))
            .when(
                x.rlike("^[0-9]+ *- *[0-9]+$"),
                F.sequence(lo.try_cast("int"), hi.try_cast("int")),
            )
            .otherwise(F.array().cast("array<int>"))
        )

    return F.array_distinct(F.flatten(F.transform(items, item_years)))


def collapse_years(years: Column | str) -> Column:
    """Sorted distinct years printed as runs: ``1990-1992, 1995``; '' when empty."""
    a = F.array_sort(F.array_distinct(F.filter(_col(years), lambda y: y.isNotNull())))
    n = F.size(a)
    starts = F.filter(
        F.sequence(F.lit(0), F.greatest(n - 1, F.lit(0))),
        lambda i: (i == 0) | (a[i] != a[i - 1] + 1),
    )
    last = F.transform(
        starts,
        lambda s, k: F.when(k + 1 < F.size(starts), starts[k + 1] - 1).otherwise(n - 1),
    )
    parts = F.transform(
        starts,
        lambda s, k: F.when(a[s] == a[last[k]], a[s].cast("string")).otherwise(
            F.concat(a[s].cast("string"), F.lit("-"), a[last[k]].cast("string"))
        ),
    )
    return F.when(n == 0, F.lit("")).otherwise(F.array_join(parts, ", "))
