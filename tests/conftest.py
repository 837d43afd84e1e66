"""Shared fixtures: one local Spark session and the folder of stored tables."""

from __future__ import annotations

import math
import os
import tempfile

import pytest
from pyspark.sql import SparkSession


def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    ckpt = tempfile.mkdtemp(prefix="panelforge-test-ckpt-")
    s = (SparkSession.builder.master("local[4]").appName("panelforge-tests")
         .config("spark.sql.shuffle.partitions", "8")
         .config("spark.ui.enabled", "false")
         .config("spark.sql.session.timeZone", "UTC")
         .config("spark.sql.adaptive.enabled", "true")
         .config("spark.checkpoint.dir", ckpt)
         .getOrCreate())
    s.sparkContext.setLogLevel("ERROR")
    yield s


@pytest.fixture(scope="session")
def small_root() -> str:
    return os.path.join(data_dir(), "sf0.001")


@pytest.fixture(scope="session")
def odd_root() -> str:
    return os.path.join(data_dir(), "odd")


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist())
    return v


def rows_of(records, columns):
    out = []
    for r in records:
        out.append(tuple(_norm(r[c]) for c in columns))
    return sorted(out, key=repr)


def assert_same_rows(actual, expected, columns, rel=1e-9):
    """Both row lists equal as multisets; floats equal within ``rel``."""
    a, e = rows_of(actual, columns), rows_of(expected, columns)
    assert len(a) == len(e), f"row count {len(a)} != {len(e)}"
    for x, y in zip(a, e):
        for c, u, v in zip(columns, x, y):
            if isinstance(u, float) and isinstance(v, float):
                assert math.isclose(u, v, rel_tol=rel, abs_tol=1e-6), (c, x, y)
            else:
                assert u == v, (c, x, y)
