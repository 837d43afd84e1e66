"""Run reference SQL in DuckDB over the stored tables of one folder."""

from __future__ import annotations

import os

import duckdb

TABLES = ("filing_extract", "legacy_extract", "var_map", "var_catalog", "code_lookup",
          "ntee_lookup", "prior_counts", "file_catalog")


def run_sql(root: str, sql: str) -> list[dict]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return [dict(zip(cols, r)) for r in rel.fetchall()]
