"""Partitioned writers for harmonized, merged and audit outputs.

Outputs are Parquet (or CSV) trees partitioned by ``tax_year`` under one
root per series or form.  A static overwrite of that root replaces it as a
whole, so year partitions that no longer have rows do not survive, and a
rerun yields the same partitions.  Rows with a null partition value are
not written.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelforge.session import reusable


def write_partitioned(
    df: DataFrame,
    root: str,
    partition_by: Sequence[str] = ("tax_year",),
    fmt: str = "parquet",
    drop_null_partitions: bool = True,
) -> None:
    """Replace ``root`` with ``df`` partitioned by ``partition_by``.

    No shuffle is added: each task writes its own file per partition it
    holds, so a hot partition is written by many tasks in parallel.
    """
    cols = list(partition_by)
    if drop_null_partitions:
        for c in cols:
            df = df.where(F.col(c).isNotNull())
    writer = (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .partitionBy(*cols)
    )
    if fmt == "csv":
        writer.option("header", "true").csv(root)
    else:
        writer.format(fmt).save(root)


def write_by_group(
    df: DataFrame,
    root: str,
    group: str,
    values: Sequence[str],
    partition_by: Sequence[str] = ("tax_year",),
    fmt: str = "parquet",
    materialize: bool = True,
) -> None:
    """One replaced tree per group value at ``root/<group>=<value>``.

    Writing a group replaces only that group's partitions, so refreshing one
    form never touches another form's output.  With several groups the rows
    are computed once and read back per group, unless ``materialize`` is
    False because ``df`` is already stored.
    """
    values = list(values)
    rows = reusable(df) if materialize and len(values) > 1 else df
    for v in values:
        write_partitioned(rows.where(F.col(group) == v).drop(group),
                          f"{root.rstrip('/')}/{group}={v}", partition_by, fmt)
    if rows is not df and rows.storageLevel.useMemory:
        rows.unpersist()
