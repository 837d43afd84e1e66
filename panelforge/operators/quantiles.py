"""Exact quantiles per group without holding a group's values in one task.

Spark's exact ``percentile`` keeps a map of every distinct value of a group
in the task that finishes the aggregate, which does not fit when one
partition of a wide table holds billions of amounts.  Here the exact
order statistics are found in two passes instead:

1. A grouped ``percentile_approx`` (a mergeable sketch, combined map-side)
   gives per group the count ``n`` and, for each probability, two values
   that bracket the wanted ranks: the sketch's rank error is at most
   ``n / accuracy``, so asking for ``p -/+ 3 / accuracy`` brackets rank
   ``p * (n - 1)``.
2. A grouped count folds all values outside the brackets into one row per
   group, which says how many lie below each bracket, so only the values
   inside (about ``8 n / accuracy`` of them per probability) reach the
   ordered window that assigns ranks.

Small groups (``n <= 2 * accuracy``) skip the bracket and rank every value;
that window is bounded by the same size.  The result is linear
interpolation between the two order statistics around ``p * (n - 1)``,
the same definition as Spark's ``percentile``.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


DEFAULT_ACCURACY = 10_000


def exact_quantiles(df: DataFrame, group: Sequence[str], value: str,
                    probs: Sequence[float] = (0.25, 0.5, 0.75),
                    names: Sequence[str] | None = None,
                    accuracy: int = DEFAULT_ACCURACY, few_groups: bool = True) -> DataFrame:
    """One row per group: ``n`` non-null values and the exact quantile at each probability.

    ``few_groups`` broadcasts the per-group brackets to the pass over the
    values; pass False when the number of groups grows with the data, and
    the brackets are joined by a shuffle instead.

    Columns are the group columns, ``n`` and one column per probability
    (named by ``names``, default ``q0``, ``q1``, ...); quantiles are null
    for a group without non-null values.  Groups with no non-null value at
    all are absent.
    """
    group = list(group)
    names = list(names) if names is not None else [f"q{i}" for i in range(len(probs))]
    margin = 3.0 / accuracy
    vals = df.where(F.col(value).isNotNull()).select(*group, F.col(value).cast("double").alias("_v"))
    edges = []
    for p in probs:
        edges += [max(0.0, p - margin), min(1.0, p + margin)]
    stats = vals.groupBy(*group).agg(
        F.count(F.lit(1)).alias("_n"),
        F.percentile_approx("_v", edges, accuracy).alias("_edges"))
    small = F.col("_n") <= 2 * accuracy
    keys = [f"_g{i}" for i in range(len(group))]
    stats = stats.select(
        *[F.col(c).alias(k) for c, k in zip(group, keys)], "_n",
        *[F.when(small, F.lit(float("-inf"))).otherwise(F.col("_edges")[2 * i]).alias(f"_lo{i}") for i in range(len(probs))],
        *[F.when(small, F.lit(float("inf"))).otherwise(F.col("_edges")[2 * i + 1]).alias(f"_hi{i}")
          for i in range(len(probs))])
    if few_groups:
        # One row per group, and the caller vouches that groups are few (such as
        # partitions x columns, which do not grow with the row count).
        stats = F.broadcast(stats)

    cond = [F.col(c).eqNullSafe(F.col(k)) for c, k in zip(group, keys)]
    inside = [(F.col("_v") >= F.col(f"_lo{i}")) & (F.col("_v") <= F.col(f"_hi{i}")) for i in range(len(probs))]
    # Values outside all brackets fold into one row per group (and task), which counts those below each bracket.
    folded = vals.join(stats, cond).groupBy(
        *group, "_n", F.when(reduce(or_, inside), F.col("_v")).alias("_kv"),
        *[hit.alias(f"_in{i}") for i, hit in enumerate(inside)]).agg(
        F.count("*").alias("_all"), *[F.count_if(F.col("_v") < F.col(f"_lo{i}")).alias(f"_less{i}") for i in range(len(probs))])
    per_prob = F.array(*[F.struct(
        F.lit(i).alias("i"), (F.lit(p) * (F.col("_n") - 1)).alias("pos"), (~F.col(f"_in{i}")).alias("_below"),
        F.when(F.col(f"_in{i}"), F.col("_kv")).alias("_kv"),
        F.when(F.col(f"_in{i}"), F.col("_all")).otherwise(F.col(f"_less{i}")).alias("_c")) for i, p in enumerate(probs)])
    counts = folded.select(*group, "_n", F.inline(per_prob)).where(F.col("_c") > 0).groupBy(
        *group, "_n", "i", "pos", "_below", "_kv").agg(F.sum("_c").alias("_c"))
    w = (Window.partitionBy(*group, "i").orderBy(F.desc("_below"), F.asc("_kv"))
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    ranked = counts.select("*", F.sum("_c").over(w).alias("_cum"))
    first = F.col("_cum") - F.col("_c")
    last = F.col("_cum") - 1
    k1, k2 = F.floor("pos"), F.ceil("pos")
    at = ranked.groupBy(*group, "_n", "i", "pos").agg(
        F.max(F.when(~F.col("_below") & (first <= k1) & (k1 <= last), F.col("_kv"))).alias("_v1"),
        F.max(F.when(~F.col("_below") & (first <= k2) & (k2 <= last), F.col("_kv"))).alias("_v2"))
    q = F.col("_v1") + (F.col("pos") - F.floor("pos")) * (F.col("_v2") - F.col("_v1"))
    per = at.select(*group, "_n", "i", q.alias("_q"))
    # Every group with a value reaches this point with all its probabilities,
    # so the count travels along instead of being joined back.
    return per.groupBy(*group).agg(
        F.max("_n").alias("n"),
        *[F.max(F.when(F.col("i") == i, F.col("_q"))).alias(n) for i, n in enumerate(names)])
