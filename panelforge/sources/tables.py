"""Readers for the stored input tables.

Tables are Parquet datasets named ``<root>/<name>.parquet``.  Small
reference tables (crosswalks, code lists) keep their stored row order in
``_row_order`` because several rules say "the first row in table order".
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

ROW_ORDER = "_row_order"


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A stored table as a DataFrame (lazy; columns are pruned by the plan)."""
    return spark.read.parquet(table_path(root, name))


def read_ordered(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A table with ``_row_order`` (file name, row index) giving its stored order."""
    df = spark.read.parquet(table_path(root, name))
    return df.select(
        "*",
        F.struct(
            F.col("_metadata.file_name").alias("file"),
            F.col("_metadata.row_index").alias("row"),
        ).alias(ROW_ORDER),
    )


def read_partitions(spark: SparkSession, root: str, schema: T.StructType | None = None, **equal) -> DataFrame:
    """A partitioned tree (such as ``<root>/form=990/tax_year=2015``) with partition filters.

    Each keyword is a partition column and the value it must equal; the
    filters prune the listing, so only the matching folders are read.  Pass the
    ``schema``, partition columns included, where a text column's folder names
    may all look like numbers (a tree that holds only form 990).
    """
    reader = spark.read.schema(schema) if schema else spark.read
    df = reader.option("basePath", root).parquet(root)
    for col, value in equal.items():
        df = df.where(F.col(col) == value)
    return df
