"""Exact two-pass quantiles against numpy on groups large enough to use the bracket pass."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from panelforge.operators.quantiles import exact_quantiles


@pytest.mark.parametrize("accuracy", [50, 100, 10_000])
def test_exact_quantiles_match_numpy(spark, accuracy):
    n = 30_000
    df = spark.range(n).select(
        # Group 'hot' holds most rows; 'dup' is mostly one repeated value; 'one' has one row.
        F.when(F.col("id") < 20_000, F.lit("hot"))
         .when(F.col("id") < 29_999, F.lit("dup"))
         .otherwise(F.lit("one")).alias("g"),
        F.when(F.col("id") % 97 == 0, F.lit(None))
         .when((F.col("id") >= 20_000) & (F.col("id") % 5 != 0), F.lit(-0.0) + 7.0)
         .otherwise(F.sin(F.col("id")) * 1000.0 + F.col("id") % 13).alias("v"))
    probs = (0.0, 0.25, 0.5, 0.75, 0.9, 1.0)
    got = {r["g"]: r for r in exact_quantiles(df, ["g"], "v", probs, accuracy=accuracy).collect()}
    pdf = df.toPandas()
    for g, part in pdf.groupby("g"):
        vals = part.v.dropna().to_numpy()
        assert got[g]["n"] == len(vals)
        for i, p in enumerate(probs):
            assert got[g][f"q{i}"] == pytest.approx(float(np.percentile(vals, p * 100)), rel=1e-12, abs=1e-9)


def test_group_without_values_is_absent(spark):
    df = spark.createDataFrame([("a", None), ("b", 1.0)], "g string, v double")
    rows = exact_quantiles(df, ["g"], "v", (0.5,)).collect()
    assert [(r["g"], r["n"], r["q0"]) for r in rows] == [("b", 1, 1.0)]
