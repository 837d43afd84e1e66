"""Faults in published files are found from the files alone."""

from __future__ import annotations

import tempfile

import pytest

from panelforge.plans import verification
from panelforge.plans.legacy import harmonize_legacy
from panelforge.plans.quality import LEGACY_SOURCES, descriptions


def test_lost_columns_rows_and_dictionaries_are_found(spark, odd_root):
    dest = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    rows = harmonize_legacy(spark, odd_root).where("tax_year BETWEEN 2000 AND 2003 AND series = '990pf'").cache()
    columns = [c for c in rows.columns if c != "series"]
    verification.publish_copies(rows, dest, descriptions(spark, odd_root, LEGACY_SOURCES))
    assert all(r.passed for r in verification.verify_release(spark, dest, columns, strict=True).collect())

    def rewrite(year: int, change) -> None:
        part = change(rows.where(f"tax_year = {year}").drop("series", "tax_year"))
        part.write.mode("overwrite").parquet(f"{dest}/parquet/series=990pf/tax_year={year}")

    rewrite(2000, lambda part: part.drop("total_revenue", "ein"))
    rewrite(2001, lambda part: part.limit(3))
    rewrite(2002, lambda part: part.limit(0))
    with pytest.raises(RuntimeError, match="3 partitions"):
        verification.verify_release(spark, dest, columns, strict=True)
    counts = {r.tax_year: r["count"] for r in rows.groupBy("tax_year").count().collect()}
    found = {r.tax_year: tuple(r)[2:] for r in spark.read.schema(verification.REPORT).parquet(
        f"{dest}/verification").select("series", "tax_year", "n_rows_csv", "n_rows_parquet", "n_missing", "rows_ok", "schema_ok",
                                       "dictionary_ok", "passed").collect()}
    assert found == {
        2000: (counts[2000], counts[2000], 2, True, False, False, False),
        2001: (counts[2001], 3, 0, False, True, True, False), 2002: (counts[2002], 0, 0, False, True, True, False),
        2003: (counts[2003], counts[2003], 0, True, True, True, True)}
