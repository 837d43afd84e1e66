"""SimHash fingerprints, close links and components against brute force."""

from __future__ import annotations

import random
import re

import xxhash

from panelforge.llm import simhash
from panelforge.llm.components import connected_components


def plain_fingerprint(text: str | None, n: int = 4) -> int:
    fold = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", fold)
    if not words:
        return 0
    shingles = [" ".join(words[i:i + n]) for i in range(max(1, len(words) - n + 1))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(values: dict, linked) -> dict:
    root = {k: k for k in values}

    def find(k):
        while root[k] != k:
            k = root[k]
        return k

    keys = sorted(values)
    for a in keys:
        for b in keys:
            if a < b and linked(values[a], values[b]):
                x, y = find(a), find(b)
                root[max(x, y)] = min(x, y)
    return {k: find(k) for k in keys}


def test_fingerprints_and_components(spark, odd_docs, odd_texts):
    rows = {r.doc_id: r for r in simhash.near_duplicates(odd_docs).collect()}
    prints = {i: plain_fingerprint(t) for i, t in odd_texts}
    assert {i: r.fingerprint % 2 ** 64 for i, r in rows.items()} == prints
    expected = plain_components(prints, lambda a, b: (a ^ b).bit_count() <= 4)
    assert {i: r.component_id for i, r in rows.items()} == expected


def test_no_close_pair_is_lost(spark, monkeypatch):
    """Clusters, chains and a crowd in one block, with cells so small that meetings are cut."""
    monkeypatch.setattr(simhash, "CELL", 16)
    r = random.Random(7)
    values = {0}
    for _ in range(30):
        value = r.getrandbits(64)
        for _ in range(r.randint(1, 12)):
            values.add(value)
            for _ in range(r.randint(1, 5)):
                value ^= 1 << r.randrange(64)
    crowd = r.getrandbits(64)
    values |= {crowd ^ sum(1 << b for b in r.sample(range(20), 4)) for _ in range(150)}
    signed = {v - 2 ** 64 if v >> 63 else v: v for v in values}
    prints = spark.createDataFrame([(v,) for v in signed], "fingerprint long")
    links = simhash.close_links(prints)
    assert all((signed[a] ^ signed[b]).bit_count() > 0 for a, b in links.collect())
    found = {r.node: r.root for r in connected_components(links).collect()}
    expected = plain_components(signed, lambda a, b: (a ^ b).bit_count() <= 4)
    assert {k: found.get(k, k) for k in signed} == expected


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(n, n + 1) for n in range(100, 160)] + [(5, n) for n in range(200, 260)] + [(7, 7)]
    found = {r.node: r.root for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**{n: 100 for n in range(100, 161)}, 5: 5, **{n: 5 for n in range(200, 260)}}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_one_document_of_each_group_stays(spark):
    docs = spark.createDataFrame(
        [(3, "one two three four five"), (2, "One two three four FIVE"), (2, "one two three four five"),
         (9, "quite another text than that"), (None, "one two three four five"), (2, "a text of its own under an id in use"),
         (9, "quite another text than that")], "doc_id long, text string")
    kept = simhash.keep_one_of_each(docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id or 0) for r in kept.collect()) == [0, 2, 2, 9]
