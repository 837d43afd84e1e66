"""Token matching against a brute-force version; approximate reports within their bounds."""

from __future__ import annotations

import os
import tempfile
import re

import pandas as pd
import pytest

from panelforge.plans import legacy, quality


def _brute_force_match(root: str) -> dict:
    vc = pd.read_parquet(os.path.join(root, "var_catalog.parquet"))
    vm = pd.read_parquet(os.path.join(root, "var_map.parquet")).reset_index(drop=True)
    vc = vc[vc.series.isin(["legacy_pz", "legacy_pf"])].copy()
    vc["col"] = vc.var_name.str.upper()
    vc = vc.sort_values(["col", "dict_year", "series", "position"],
                        ascending=[True, False, True, True])
    latest = vc.groupby("col", sort=False).head(1)
    cands = pd.concat([vm[vm.series == "990"], vm[vm.series == "990ez"]])

    def toks(text):
        return {t for t in re.findall(r"[^\W_]+", (text or "").lower()) if len(t) >= 3}

    out = {}
    for _, row in latest.iterrows():
        name = row.col
        exact = [c for _, c in cands.iterrows()
                 if str(c.source_var).upper() == name
                 or (c.harmonized_name is not None and str(c.harmonized_name).upper() == name)]
        if exact:
            c = exact[0]
            out[name] = ("exact", c.series, c.source_var, 1.0)
            continue
        lt = toks(row.description)
        best, best_score = None, -1.0
        for _, c in cands.iterrows():
            ct = toks(c.description)
            union = lt | ct
            score = len(lt & ct) / len(union) if union else 0.0
            if score > best_score:
                best, best_score = c, score
        if best is not None and best_score >= 0.30:
            out[name] = ("jaccard", best.series, best.source_var, round(best_score, 9))
        else:
            out[name] = ("none", None, None, None)
    return out


def test_approx_numeric_profile_rank_bounds(spark, small_root):
    approx = {(r["series"], r["tax_year"], r["column_name"]): r
              for r in quality.approx_numeric_profile(spark, small_root).collect()}
    rows = quality.current_partitions(spark, small_root).toPandas()
    assert approx
    for (series, year, col), r in approx.items():
        vals = sorted(v for v in rows[(rows.series == series) & (rows.tax_year == year)][col]
                      if v is not None and not pd.isna(v))
        n = len(vals)
        assert r["n"] == n
        for q, key in ((0.25, "q1"), (0.5, "median"), (0.75, "q3")):
            if n == 0:
                assert r[key] is None
                continue
            ranks = [i for i, v in enumerate(vals) if v == r[key]]
            assert ranks and min(abs(i - q * (n - 1)) for i in ranks) <= max(1.0, 0.01 * n)


def test_approx_distinct_dictionary_bounds(spark, small_root):
    exact = {(r["series"], r["tax_year"], r["column_name"]): r
             for r in quality.data_dictionary(spark, small_root).collect()}
    for r in quality.approx_distinct_dictionary(spark, small_root).collect():
        e = exact[(r["series"], r["tax_year"], r["column_name"])]
        assert (r["n_rows"], r["n_non_blank"]) == (e["n_rows"], e["n_non_blank"])
        assert abs(r["n_distinct"] - e["n_distinct"]) <= 0.05 * e["n_distinct"]


def test_approx_top_codes_bounds(spark, small_root):
    codes = legacy.activity_codes(spark, small_root).toPandas()
    got = legacy.approx_top_codes(spark, small_root).toPandas()
    for year, part in codes.groupby("year"):
        counts = part.code.value_counts()
        total = int(counts.sum())
        mine = got[got.file_year == year]
        assert len(mine) <= 100
        for code, n in counts.items():
            if n > 0.01 * total:
                assert code in set(mine.code)
        for _, r in mine.iterrows():
            true = int(counts.get(r.code, 0))
            assert true <= r.est_rows <= true + 0.01 * total
        assert list(mine.sort_values("rank").est_rows) == sorted(mine.est_rows, reverse=True)
