"""Version selection per key: first / latest row and deduplication.

All selections are grouped aggregates (``min_by`` / ``max_by`` over a
struct), which Spark combines map-side: a key with millions of rows costs
one partial row per task before the shuffle, so hot keys do not pile up in
one task as they would with a window over the key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def pick_by_key(
    df: DataFrame,
    key: Sequence[str],
    order: Sequence[str | Column],
    values: Sequence[str],
    latest: bool = True,
    count_as: str | None = None,
    also: Sequence[Column] = (),
) -> DataFrame:
    """One row per key: the values of the row with the greatest (or least) ``order``.

    Null key parts group together.  ``count_as`` adds the row count per key,
    ``also`` further aggregates over the key's rows (named by their alias).
    """
    ord_struct = F.struct(*[F.col(o) if isinstance(o, str) else o for o in order])
    val_struct = F.struct(*[F.col(v) for v in values])
    pick = F.max_by(val_struct, ord_struct) if latest else F.min_by(val_struct, ord_struct)
    aggs = [pick.alias("_pick")]
    if count_as:
        aggs.append(F.count(F.lit(1)).alias(count_as))
    out = df.groupBy(*key).agg(*aggs, *also)
    more = [c for c in out.columns if c not in (*key, "_pick", count_as)]
    cols = [*key, *[F.col(f"_pick.{v}").alias(v) for v in values if v not in key]]
    if count_as:
        cols.append(count_as)
    return out.select(*cols, *more)
