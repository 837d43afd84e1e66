"""Exact nearest vectors by inner product, through quantised approximations.

Candidates lie in cells of a few thousand vectors.  A cell keeps one byte per
component, which bounds every inner product from above.  A query scans the
bytes, reads exact vectors in the order of their bounds, and stops once its
worst kept score exceeds every remaining bound.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelforge.sources.tables import read_table

TOP = 10
SCALE = 1024
# A cell's vectors, and the queries that visit it together.
CELL_VECTORS = 8192
CELL_QUERIES = 1024
LEVELS = 256


class Approximation:
    """One byte per component of integer ``vectors``, and upper bounds from it."""

    def __init__(self, vectors: np.ndarray):
        self.low = vectors.min(axis=0).astype(float)
        self.width = np.maximum((vectors.max(axis=0) - self.low) / (LEVELS - 1), 1e-9)
        self.codes = np.floor((vectors - self.low) / self.width).clip(0, LEVELS - 1).astype(np.uint8)

    def bounds(self, queries: np.ndarray) -> np.ndarray:
        """No inner product of a query (row) and a vector (column) exceeds its bound."""
        middle = queries @ (self.low + self.width / 2)
        spread = np.abs(queries) @ self.width / 2
        scanned = (queries * self.width) @ self.codes.T.astype(float)
        rounding = 1 + 1e-9 * (np.abs(queries) @ (np.abs(self.low) + LEVELS * self.width))
        return scanned + (middle + spread + rounding)[:, None]


def best_in_cell(query: np.ndarray, own: int, ids: np.ndarray, vectors: np.ndarray, bounds: np.ndarray,
                 k: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and scores of the ``k`` best vectors besides the query's own; ties go to smaller ids."""
    order = None
    read = 4 * k
    while True:
        if read < len(ids):
            order = np.argpartition(-bounds, read)
            rest = bounds[order[read]]
            order = order[:read]
        else:
            order, rest = np.arange(len(ids)), -np.inf
        order = order[ids[order] != own]
        scores = vectors[order] @ query
        best = np.lexsort((ids[order], -scores))[:k]
        if rest == -np.inf or len(best) == k and scores[best[-1]] > rest:
            return ids[order][best], scores[best]
        read *= 4


def exact_top_k(vectors: DataFrame, queries: DataFrame, k: int = TOP, id_col: str = "vec_id",
                vector_col: str = "embedding", scale: int = SCALE) -> DataFrame:
    """(query_id, rank, id, score): each query's ``k`` best vectors, the query's own id left out.

    Components become ``floor(scale * x)`` and scores are integer inner
    products (they must fit 64 bits).  Vectors that are null, empty or hold a
    null or non-finite component take no part; vectors of different length are
    never compared.  Of repeated query ids one vector, the smallest, asks.
    Cells of vectors meet blocks of queries in a grid, so neither side has to
    fit in one place.
    """
    finite = (F.size(vector_col) > 0) & ~F.exists(
        vector_col, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    usable = lambda df: df.where(F.col(id_col).isNotNull() & F.coalesce(finite, F.lit(False))).select(
        F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
    asked = usable(queries).groupBy("id").agg(F.min("vector").alias("vector"))
    against = usable(vectors)
    rows = max(1, -(-against.count() // CELL_VECTORS))
    blocks = max(1, -(-asked.count() // CELL_QUERIES))
    size = F.size("vector").alias("size")
    cell = F.pmod(F.xxhash64("id", "vector"), F.lit(rows)).cast("int")
    block = F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int")
    against = against.select("id", "vector", size, cell.alias("cell"),
                             F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"))
    asked = asked.select("id", "vector", size, block.alias("block"),
                         F.explode(F.sequence(F.lit(0), F.lit(rows - 1))).alias("cell"))

    def integers(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        flat = table.column("vector").combine_chunks().flatten().to_numpy(zero_copy_only=False)
        return table.column("id").to_numpy(), np.floor(flat * scale).astype(np.int64).reshape(table.num_rows, -1)

    def search(asked: pa.Table, against: pa.Table) -> pa.Table:
        found = []
        if asked.num_rows and against.num_rows:
            ids, exact = integers(against)
            names, wanted = integers(asked)
            rough = Approximation(exact)
            for at in range(0, len(names), 64):
                some = wanted[at:at + 64]
                for name, query, bounds in zip(names[at:at + 64], some, rough.bounds(some.astype(float))):
                    best, scores = best_in_cell(query, name, ids, exact, bounds, k)
                    found.append((np.full(len(best), name), best, scores))
        columns = [np.concatenate(c) for c in zip(*found)] if found else [np.empty(0, np.int64)] * 3
        return pa.table([pa.array(c, pa.int64()) for c in columns], names=["query_id", id_col, "score"])

    schema = T.StructType([T.StructField(c, T.LongType()) for c in ("query_id", id_col, "score")])
    keys = ["size", "cell", "block"]
    found = asked.groupBy(*keys).cogroup(against.groupBy(*keys)).applyInArrow(search, schema)
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), id_col)
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", id_col, "score"))


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The ten best other vectors of every stored embedding whose id is divisible by 100."""
    vectors = read_table(spark, root, "embeddings")
    return exact_top_k(vectors, vectors.where(F.col("vec_id") % 100 == 0))
