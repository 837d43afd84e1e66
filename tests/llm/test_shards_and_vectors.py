"""Shuffled shards and exact nearest vectors."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np

from panelforge.llm import shards, vectors


def test_every_row_lands_in_one_slot(spark, odd_docs, odd_texts, tmp_path):
    repeated = odd_docs.union(odd_docs.where("doc_id = 4"))
    path = str(tmp_path / "shards")
    shards.write_shuffled_shards(repeated, path, 3, bucket_bytes=20_000)
    rows = shards.read_shuffled_shards(spark, path, odd_docs.schema).collect()
    assert Counter((r.row.doc_id, r.row.text) for r in rows) == Counter([*odd_texts, (4, "a")])
    for n in range(3):
        slots = sorted(r.slot for r in rows if r.shard == n)
        assert slots == list(range(len(slots)))
    assert rows[0].row.asDict().keys() == set(odd_docs.columns)


def test_one_more_shard_takes_rows_only_into_itself(spark):
    ids = spark.range(4000)
    moved = ids.select(shards.shard_of("id", 8).alias("old"), shards.shard_of("id", 9).alias("new")).collect()
    assert all(r.new in (r.old, 8) for r in moved)
    assert all(400 < n < 600 for n in Counter(r.old for r in moved).values())


def test_shuffle_leaves_no_order(spark, tmp_path):
    path = str(tmp_path / "order")
    docs = spark.range(2000).selectExpr("id doc_id", "'x' text")
    shards.write_shuffled_shards(docs, path, 1)
    order = [r.row.doc_id for r in shards.read_shuffled_shards(spark, path, docs.schema).orderBy("slot").collect()]
    assert sorted(order) == list(range(2000))
    assert 850 < sum(a < b for a, b in zip(order, order[1:])) < 1150


def test_no_documents_give_no_shards(spark, odd_docs, tmp_path):
    path = str(tmp_path / "none")
    shards.write_shuffled_shards(odd_docs.limit(0), path, 2)
    assert shards.read_shuffled_shards(spark, path, odd_docs.schema).count() == 0


def test_top_vectors_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(vectors, "CELL_VECTORS", 100)
    monkeypatch.setattr(vectors, "CELL_QUERIES", 7)
    r = random.Random(2)
    rows = [(n, [r.gauss(0, 1) for _ in range(8)]) for n in range(400)]
    rows += [(400 + n, rows[7][1]) for n in range(30)]  # ties
    odd = [(900, None), (901, [None] * 8), (902, [math.nan] + [1.0] * 7), (903, [math.inf] * 8), (904, []), (905, [9.0]),
           (None, [1.0] * 8)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    found = vectors.exact_top_k(table, table.where("vec_id % 10 = 0 or vec_id > 899")).collect()
    values = {n: np.floor(1024 * np.array(v, np.float32).astype(float)).astype(int) for n, v in rows}
    expected = []
    for q in range(0, 430, 10):
        best = sorted((-int(values[q] @ v), n) for n, v in values.items() if n != q)[:10]
        expected += [(q, rank, n, -s) for rank, (s, n) in enumerate(best, 1)]
    assert sorted(map(tuple, found)) == expected
    assert vectors.exact_top_k(table.limit(0), table.limit(0)).count() == 0
