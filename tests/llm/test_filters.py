"""Benchmark overlap, URL rules, languages and quality grades."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from panelforge.llm import decontamination, language, quality, urls
from panelforge.sources.tables import read_table
from tests.llm.conftest import prose


def plain_hits(text: str | None, items: list[tuple], window: int) -> tuple[int, int, list[str]]:
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", "".join(c.lower() if c < "[" else c for c in t or ""))
    words, hit, found = split(text), set(), set()
    for item, item_text in items:
        own = split(item_text)
        n = min(window, len(own))
        for at in range(len(own) - n + 1) if n else ():
            for i in range(len(words) - n + 1):
                if words[i:i + n] == own[at:at + n]:
                    hit.update(range(i, i + n))
                    found.add(str(item))
    return len(words), len(hit), sorted(found)


@pytest.mark.parametrize("limits", [{}, {"PART_BYTES": 150, "PIECE_WORDS": 7}])
def test_benchmark_hits_equal_brute_force(spark, monkeypatch, odd_texts, limits):
    """Also when the benchmark is cut and searched in parts."""
    for name, value in limits.items():
        monkeypatch.setattr(decontamination, name, value)
    r = random.Random(1)
    items = [(1, prose(2, 80)[100:260]), (2, None), (3, "!!"), (10, "Ka"), (11, "lo, MI"), (12, prose(9, 15)), (12, "tu")]
    texts = [(i, t) for i, t in odd_texts if i != 6] + [(900, f"x {prose(9, 15).upper()}; y {prose(9, 15)}")]
    texts += [(1000 + n, " ".join(r.choice(["ka", "lo", "mi"]) for _ in range(40))) for n in range(20)]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    bench = spark.createDataFrame(items, "item_id long, text string")
    for window in (3, 10):
        assert len(decontamination.benchmark_parts(bench, window)) > 1 or not limits
        found = {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in
                 decontamination.benchmark_hits(docs, bench, window).collect()}
        assert found == {i: plain_hits(t, items, window) for i, t in texts}
        clean = {r.doc_id for r in decontamination.without_benchmark(docs, bench, window).collect()}
        assert clean == {i for i, f in found.items() if not f[1]}


@pytest.mark.parametrize("url, expected", [
    ("http://A.Example.NET/en/1?q#f", ("a.example.net", "/en/1", "example.net/en/", "allow")),
    ("http://example.net/en", ("example.net", "/en", "net/", "block")),
    ("x://net", ("net", "", None, "allow")),
    ("https://notexample.com/de/", ("notexample.com", "/de/", None, "allow")),
    ("https://example.com/de/?x=://net/", ("example.com", "/de/", "example.com/de/", "block")),
    ("https://b.org?u=/fr/", ("b.org", "", None, "allow")),
    ("no address", ("", "", None, "allow")), ("", ("", "", None, "allow")), (None, ("", "", None, "allow")),
])
def test_url_rules(spark, url, expected):
    rows = urls.judge_urls(spark.createDataFrame([(1, url, "clash")], "page_id long, url string, rule string")).collect()
    assert tuple(rows[0])[1:] == expected


def test_url_rules_match_by_text_prefix():
    rules = [("block", "a.com/x"), ("allow", "a.com/xy/z"), ("block", "b.a.com/"), ("allow", "com/")]
    trie = urls.UrlTrie(rules)
    r = random.Random(3)
    for _ in range(2000):
        host = ".".join(r.choice(["a", "b", "com"]) for _ in range(r.randint(1, 4)))
        path = "/" + "".join(r.choice("xyz/") for _ in range(r.randint(0, 6)))
        fits = [t for _, t in rules if (host == t.split("/")[0] or host.endswith("." + t.split("/")[0]))
                and path.startswith("/" + t.split("/", 1)[1])]
        best = max(fits, key=lambda t: (t.split("/")[0].count("."), len(t)), default=None)
        found = trie.match(host, path)
        assert (found and found.text) == best, (host, path)


def test_best_path_is_the_best_of_all_paths():
    r = np.random.default_rng(0)
    for _ in range(200):
        scores = -r.exponential(4, (6, 3)).astype(np.float32)
        value = lambda p: scores[np.arange(6), p].sum() - 5 * np.count_nonzero(np.diff(p))
        best = max(value(np.array(p)) for p in np.ndindex(*[3] * 6))
        assert value(language.best_path(scores, 5.0)) == pytest.approx(best, abs=1e-4)


def test_languages_of_held_out_and_mixed_texts(spark, small_root, odd_docs):
    docs = read_table(spark, small_root, "documents")
    held_out = language.is_held_out()
    model = language.train(docs.where(~held_out))
    found = docs.where(held_out).select("lang", language.language_column(model).alias("l")).collect()
    assert sum(r.lang == r.l.lang for r in found) >= 0.95 * len(found)
    one = {r.lang: r.text for r in docs.orderBy(F.length("text")).where(F.length("text") > 300).collect()}
    mixed = f"{one['en']} {one['fr']}"
    row = spark.createDataFrame([(mixed,)], "text string").select(language.language_column(model).alias("l")).first()
    assert [s.lang for s in row.l.spans] == ["en", "fr"]
    assert abs(row.l.spans[1].start - len(one["en"])) < 40
    odd = {r.doc_id: r.l for r in odd_docs.select("doc_id", language.language_column(model).alias("l")).collect()}
    assert all(odd[i].lang == "und" and odd[i].score == 0 for i in (1, 2, 3, 7))
    assert all(0 <= v.score <= 1 for v in odd.values())


def test_unlabelled_documents_teach_no_language(spark, odd_docs):
    model = language.train(odd_docs.withColumn("lang", F.lit(None).cast("string")))
    assert {r[0] for r in odd_docs.select(language.language_column(model)["lang"]).collect()} == {"und"}


def test_grades_of_unseen_documents(spark, odd_docs):
    """Ratings follow made-up bad words; the model must find them and spare clean texts."""
    r = random.Random(5)
    rows = []
    for n in range(900):
        grade = r.choice([0, 1, 2, 2])
        words = prose(5000 + n, r.randint(10, 60)).split() + {0: ["vilest", "basest"], 1: ["spam%%", "junk%%"], 2: []}[grade]
        r.shuffle(words)
        rows.append((n, " ".join(words), grade))
    docs = spark.createDataFrame(rows, "doc_id long, text string, grade int")
    model = quality.train(docs.where("doc_id < 600"), docs.select("doc_id", "grade"))
    assert (np.diff(model.thresholds) >= 0).all()
    found = docs.where("doc_id >= 600").select("grade", quality.grade_column(model).alias("g")).collect()
    assert sum(round(f.g.expected_grade) == f.grade for f in found) >= 0.95 * len(found)
    odd = odd_docs.select(quality.grade_column(model).alias("g")).collect()
    assert all(0 <= o.g.expected_grade <= 2 and 0 <= o.g.best_probability <= 1 for o in odd)
