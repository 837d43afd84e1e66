"""Ranked search against scoring every document."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from panelforge.llm import lexical

from .conftest import prose

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms_of(text: str | None) -> list[str]:
    return [re.sub("[A-Z]", lambda c: c[0].lower(), t) for t in TERM.findall(text or "")]


def plain_ranking(docs, items, k=10):
    held = [(i, Counter(terms_of(t))) for i, t in docs]
    full = [c for _, c in held if c]
    n_docs, length = len(full), sum(sum(c.values()) for c in full)
    spread = Counter(t for c in full for t in c)
    out = []
    for item, text in items:
        scores = []
        for i, c in held:
            if i is None or not c:
                continue
            m = 25 + 75 * sum(c.values()) * n_docs // length
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * spread[t] + 1)))
                        * (10 ** 9 * c[t] // (1000 * c[t] + 8 * m)) for t in terms_of(text) if c[t])
            if score > 0:
                scores.append((-score, i))
        out += [(item, rank, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:k], 1)]
    return sorted(out)


@pytest.fixture(scope="module")
def items(odd_texts):
    r = random.Random(4)
    words = [t.split() for _, t in odd_texts if t and len(t) > 100]
    some = [" ".join(r.sample(w, 12) + r.sample(r.choice(words), 5)) for w in words[::3]]
    return [*enumerate(some), (900, "čode ÜNÏ a a a"), (901, "12"), (902, "nowhere-found"), (903, None), (904, ""),
            (905, prose(2, 80)), (906, prose(1, 3000))]


@pytest.mark.parametrize("limits", [{"TREE_DOCUMENTS": 20}, {"PART_BYTES": 9000}])
def test_ranking_equals_scoring_every_document(spark, monkeypatch, odd_docs, odd_texts, items, limits):
    for name, value in limits.items():
        monkeypatch.setattr(lexical, name, value)
    extra = [(None, prose(9, 40)), (4, "a"), (5000, prose(2, 80) + " A")]
    docs = odd_docs.select("doc_id", "text", "score").union(
        spark.createDataFrame([(*e, None) for e in extra], "doc_id long, text string, score string"))
    table = spark.createDataFrame(items + items[:3], "item_id long, text string")
    found = lexical.ranked_search(docs, table).collect()
    assert sorted(map(tuple, found)) == plain_ranking(odd_texts + extra, items)


def test_empty_tables(spark, odd_docs, items):
    table = spark.createDataFrame(items, "item_id long, text string")
    assert lexical.ranked_search(odd_docs.limit(0), table).count() == 0
    assert lexical.ranked_search(odd_docs, table.limit(0)).count() == 0


def test_tree_finds_the_best_of_many_copies():
    import numpy as np

    r = random.Random(1)
    paths = [np.array(sorted(r.sample(range(40), r.randint(1, 12)))) for _ in range(60)]
    paths = [r.choice(paths) for _ in range(3000)]
    counts = [np.array([r.randint(1, 3) for _ in p]) for p in paths]
    ids, lengths = np.array(r.sample(range(10 ** 6), 3000)), np.array([r.randint(25, 28) for _ in paths])
    tree = lexical.DocumentTree(ids, lengths, paths, counts)
    for _ in range(30):
        weights = np.zeros(40, np.int64)
        weights[r.sample(range(40), 6)] = r.randint(1, 5)
        scores = [(int((weights[p] * lexical.saturation(c, m)).sum()), -int(i))
                  for p, c, m, i in zip(paths, counts, lengths, ids)]
        assert sorted(tree.best(weights, 10)) == sorted(s for s in scores if s[0])[-10:]
