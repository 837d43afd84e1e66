"""Finding what belongs together without trusting names or ids: columns by their values, filers by near-equal ids."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelforge.functions import normalize as N
from panelforge.plans.legacy import name_key
from panelforge.sources.tables import read_table


def column_agreement(old: DataFrame, new: DataFrame, key: Sequence[str]) -> DataFrame:
    """(old, new, n_both, n_agree) for all pairs of columns, given by position besides the key.

    Both tables have one row per key and numeric columns.  Tasks count all
    pairs at once over batches of rows and return one count per pair.
    """
    values = lambda df: F.array(*[F.col(c).cast("double") for c in df.columns if c not in key])
    both = old.select(*key, values(old).alias("old")).join(new.select(*key, values(new).alias("new")), list(key))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        together = agree = None
        for batch in batches:
            if not batch.num_rows:
                continue
            # Nulls become NaN, which equals nothing.
            a, b = (c.flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1) for c in batch.columns)
            if together is None:
                together = np.zeros((a.shape[1], b.shape[1]), np.int64)
                agree = np.zeros_like(together)
            together += (~np.isnan(a)).astype(np.int64).T @ (~np.isnan(b)).astype(np.int64)
            for i in range(a.shape[1]):
                agree[i] += (b == a[:, i:i + 1]).sum(axis=0)
        if together is not None:
            i, j = np.indices(together.shape)
            yield pa.RecordBatch.from_arrays(
                [pa.array(x.ravel()) for x in (i, j, together, agree)], names=["old", "new", "n_both", "n_agree"])

    return both.select("old", "new").mapInArrow(count, "old long, new long, n_both long, n_agree long").groupBy(
        "old", "new").agg(F.sum("n_both").alias("n_both"), F.sum("n_agree").alias("n_agree"))


def best_assignment(worth: np.ndarray) -> list[tuple[int, int]]:
    """Pairs (row, column), as many as possible and each used once, of the greatest total worth.

    Rows join one after the other along the cheapest chain of reassignments.
    """
    if worth.shape[0] > worth.shape[1]:
        return [(i, j) for j, i in best_assignment(worth.T)]
    rows, columns = worth.shape
    price_row, price = np.zeros(rows + 1), np.zeros(columns + 1)
    taken = np.full(columns + 1, rows)  # the row of each column; column ``columns`` starts a chain
    for row in range(rows):
        taken[columns], at = row, columns
        least, before = np.full(columns, np.inf), np.full(columns, columns)
        seen = np.zeros(columns + 1, bool)
        while taken[at] != rows:
            seen[at] = True
            slack = -worth[taken[at]] - price_row[taken[at]] - price[:columns]
            better = ~seen[:columns] & (slack < least)
            least[better], before[better] = slack[better], at
            step = np.where(seen[:columns], np.inf, least)
            after = int(step.argmin())
            price_row[taken[seen]] += step[after]
            price[seen] -= step[after]
            least[~seen[:columns]] -= step[after]
            at = after
        while at != columns:
            taken[at], at = taken[before[at]], before[at]
    return [(int(taken[j]), j) for j in range(columns) if taken[j] != rows]


def match_columns(old: DataFrame, new: DataFrame, key: Sequence[str]) -> DataFrame:
    """Columns of two histories paired one to one by how often their values agree on common keys.

    Columns without any value take no part; names are never compared.  Returns
    (old_column, new_column, n_both, n_agree, agreement).
    """
    def filled(df: DataFrame) -> DataFrame:
        names = [c for c in df.columns if c not in key]
        counts = df.agg(*[F.count(c) for c in names]).first() if names else []
        return df.select(*key, *[c for c, n in zip(names, counts) if n])

    old, new = filled(old), filled(new)
    names = [[c for c in df.columns if c not in key] for df in (old, new)]
    both, agree = np.zeros((2, len(names[0]), len(names[1])), np.int64)
    # One row per pair of columns, so their number is that of a schema's columns squared.
    for r in column_agreement(old, new, key).collect():
        both[r.old, r.new], agree[r.old, r.new] = r.n_both, r.n_agree
    share = agree / np.maximum(both, 1)
    rows = [(names[0][i], names[1][j], int(both[i, j]), int(agree[i, j]), float(share[i, j]))
            for i, j in best_assignment(share)]
    return old.sparkSession.createDataFrame(
        rows, "old_column string, new_column string, n_both long, n_agree long, agreement double")


def near_misses(filers: DataFrame) -> DataFrame:
    """Pairs of ids one typing slip apart that share a name: (a, b, kind, n_shared_names).

    ``filers`` has text ids of one length and names.  Ids meet under what a slip
    leaves alone: all digits but one ('digit'), or all but the order of two
    neighbours ('swap').  At most ten ids with one name can meet there, however
    common the name is.
    """
    named = filers.where((F.col("name") != "") & F.col("id").isNotNull()).select("id", "name").distinct()
    common = named.groupBy("name").count().where("count > 1").select("name")
    at = lambda k, n=1: F.substring("id", k, F.lit(n))
    rest = lambda k, n: F.concat(F.substring("id", F.lit(1), k - 1), F.lit("_"), F.substring("id", k + n, F.length("id")))
    places = F.sequence(F.lit(1), F.length("id"))
    # The mark shows the place, and what is left of a swap is one longer, so neither needs a column of its own.
    digit = F.transform(places, lambda k: rest(k, 1))
    swap = F.transform(F.filter(places, lambda k: (k < F.length("id")) & (at(k) != at(k + 1))), lambda k: F.concat(
        F.least(at(k), at(k + 1)), F.greatest(at(k), at(k + 1)), rest(k, 2)))
    # Merged by name, rows with one name lie together already, so the many rows made of each id never move.
    met = (named.join(common.hint("merge"), "name").select("id", "name", F.explode(F.concat(digit, swap)).alias("left"))
           .groupBy("name", "left").agg(F.sort_array(F.collect_set("id")).alias("ids"))
           .where(F.size("ids") > 1))
    kind = F.when(F.length("left") > F.length(F.col("ids")[0]), "swap").otherwise("digit")
    pairs = met.select("name", kind.alias("kind"), "ids", F.explode("ids").alias("a")).select(
        "name", "kind", "a", F.explode(F.filter("ids", lambda b: b > F.col("a"))).alias("b"))
    return pairs.groupBy("a", "b", "kind").agg(F.count_distinct("name").alias("n_shared_names"))


def near_miss_ids(spark: SparkSession, root: str) -> DataFrame:
    """Legacy filers whose ids differ by one typing slip and who share a name; nothing is merged."""
    rows = read_table(spark, root, "legacy_extract").select(N.norm_ein("EIN").alias("ein"), name_key().alias("name")).where(
        F.col("ein").isNotNull())
    pairs = near_misses(rows.select(F.replace("ein", F.lit("-"), F.lit("")).alias("id"), "name"))
    ein = lambda c: F.concat(F.substring(c, 1, 2), F.lit("-"), F.substring(c, 3, 7))
    counts = rows.groupBy("ein").agg(F.count("*").alias("n"))
    found = pairs.select(ein("a").alias("ein_a"), ein("b").alias("ein_b"), "kind", "n_shared_names")
    for side in ("a", "b"):
        found = found.join(counts.select(F.col("ein").alias(f"ein_{side}"), F.col("n").alias(f"n_rows_{side}")), f"ein_{side}")
    return found.select("ein_a", "ein_b", "kind", "n_rows_a", "n_rows_b", "n_shared_names")
