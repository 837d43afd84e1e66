"""Every column of the jobs over stored tables, against plain versions on tables with odd rows."""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter, defaultdict
from zlib import crc32

import numpy as np
import pytest
import xxhash
from tokenizers import Tokenizer

from panelforge.llm import (decontamination, language, lexical, packing, quality, shards, simhash, token_counts,
                            token_files, toxicity, urls, vectors, whitening)
from panelforge.llm.tokens import tokenizer_file
from panelforge.sources.tables import read_table

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


@pytest.fixture(scope="module")
def texts(spark, odd_root):
    return {r.doc_id: r.text for r in read_table(spark, odd_root, "documents").select("doc_id", "text").collect()}


@pytest.fixture(scope="module")
def items(spark, odd_root):
    return {r.item_id: r.text or "" for r in read_table(spark, odd_root, "benchmark").collect()}


def by_id(df, name="doc_id"):
    rows = df.collect()
    found = {r[name]: r for r in rows}
    assert len(found) == len(rows)
    return found


def token_ids(file, texts):
    tokenizer = Tokenizer.from_str(tokenizer_file(file))
    return {i: np.array([*tokenizer.encode(t or "", add_special_tokens=False).ids, 0], "<u4") for i, t in texts.items()}


def test_languages(spark, odd_root, texts):
    found = by_id(language.document_languages(spark, odd_root))
    assert found.keys() == texts.keys()
    known = {r.doc_id: r.lang for r in read_table(spark, odd_root, "documents").select("doc_id", "lang").collect()}
    right = []
    for i, r in found.items():
        assert r.held_out == (crc32(str(i).encode()) % 5 == 0) and 0 <= r.score <= 1
        has_letters = any(c.isalpha() for c in texts[i] or "")
        assert (r.lang_pred == "und") == (not has_letters)
        assert r.lang_pred in {*known.values(), "und"}
        if r.held_out and has_letters and known[i]:
            right.append(r.lang_pred == known[i])
    assert len(right) > 50 and np.mean(right) > 0.95


def test_packed_documents(spark, odd_root, texts):
    expected, total = {}, 0
    for i, ids in token_ids("word_bpe_49k.json", texts).items():
        total += len(ids)
        for n, at in enumerate(range(0, len(ids), 2048)):
            piece = ids[at:at + 2048]
            expected[i, n] = (at, len(piece), crc32(piece.tobytes()))
    rows = packing.packed_documents(spark, odd_root).collect()
    assert len(rows) == len(expected)
    assert {(r.doc_id, r.piece): (r.start, r.length, r.ids_crc32) for r in rows} == expected
    sequences = defaultdict(list)
    for r in rows:
        sequences[r.sequence_id].append((r.offset, r.length))
    for pieces in sequences.values():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end
            end += length
        assert end <= 2048
    assert len(sequences) <= math.ceil(total / 2048) * 1.02 + 1


def test_near_duplicates(spark, odd_root, texts):
    prints = {}
    for i, text in texts.items():
        words = re.findall("[^\x20\x09-\x0d]+", (text or "").translate(LOWER))
        shingles = [" ".join(words[n:n + 4]) for n in range(max(1, len(words) - 3))] if words else []
        hashes = np.array([xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles], np.uint64)
        ones = [(int((hashes >> np.uint64(b) & np.uint64(1)).sum()) * 2 > len(hashes)) << b for b in range(64)]
        prints[i] = sum(ones)
    ids = sorted(prints)
    values = np.array([prints[i] for i in ids], np.uint64)
    name = {}
    for start in ids:  # ascending, so the first document to reach another one names it
        todo = [] if start in name else [start]
        while todo:
            i = todo.pop()
            if i not in name:
                name[i] = start
                todo += [ids[n] for n in np.flatnonzero(np.bitwise_count(values ^ np.uint64(prints[i])) <= 4)]
    found = by_id(simhash.document_near_duplicates(spark, odd_root))
    assert {i: (r.fingerprint, r.component_id) for i, r in found.items()} == {
        i: (f"{prints[i]:016x}", name[i]) for i in ids}


def test_benchmark_overlap(spark, odd_root, texts, items):
    words = lambda t: re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", (t or "").translate(LOWER))
    windows = defaultdict(set)
    for i, text in items.items():
        w = words(text)
        for n in range(max(1, len(w) - 9) if w else 0):
            windows[tuple(w[n:n + 10])].add(i)
    sizes = {len(w) for w in windows}
    found = by_id(decontamination.benchmark_overlap(spark, odd_root))
    assert found.keys() == texts.keys()
    for i, text in texts.items():
        w, hit, seen = words(text), set(), set()
        for size in sizes:
            for n in range(len(w) - size + 1):
                if some := windows.get(tuple(w[n:n + size])):
                    seen |= some
                    hit.update(range(n, n + size))
        digest = hashlib.sha256(",".join(sorted(map(str, seen))).encode()).hexdigest()
        assert tuple(found[i]) == (i, len(w), len(hit), len(seen), digest, bool(hit))


def test_token_files_and_counts(spark, odd_root, texts):
    expected, start = {}, 0
    encoded = token_ids("byte_bpe_50k.json", texts)
    for i in sorted(encoded):
        expected[i] = (i, start, len(encoded[i]), crc32(encoded[i].tobytes()))
        start += len(encoded[i])
    found = by_id(token_files.token_file_documents(spark, odd_root))
    assert {i: (r.doc_id, r.start, r.n_tokens, r.ids_crc32) for i, r in found.items()} == expected
    lines = defaultdict(list)
    for r in token_counts.document_line_tokens(spark, odd_root).collect():
        lines[r.doc_id].append(r)
    assert {i: sum(r.n_tokens for r in some) + 1 for i, some in lines.items()} == {i: len(e) for i, e in encoded.items()}
    for i, some in lines.items():
        assert "".join((texts[i] or "")[r.start:r.end] for r in sorted(some, key=lambda r: r.section)) == (texts[i] or "")


def test_shards(spark, odd_root, texts):
    found = by_id(shards.document_shards(spark, odd_root))
    assert found.keys() == texts.keys()
    slots = defaultdict(list)
    for i, r in found.items():
        data = (texts[i] or "").encode()
        assert (r.size, r.text_crc32, r.law) == (len(data) + 1, crc32(data), "key")
        assert r.shard in range(8) and r.grown_shard in (r.shard, 8)
        slots[r.shard].append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert 0 < sum(r.grown_shard == 8 for r in found.values()) < len(found) / 4


def usable_vectors(spark, root):
    stored = {r.vec_id: r.embedding for r in read_table(spark, root, "embeddings").collect()}
    return {i: np.array(v, float) for i, v in stored.items()
            if v is not None and all(x is not None and math.isfinite(x) for x in v)}


def test_nearest_embeddings(spark, odd_root):
    values = {i: np.floor(1024 * v).astype(int) for i, v in usable_vectors(spark, odd_root).items()}
    expected = set()
    for q in (i for i in values if i % 100 == 0):
        best = sorted((-int(values[q] @ v), i) for i, v in values.items() if i != q)[:10]
        expected |= {(q, rank, i, -s) for rank, (s, i) in enumerate(best, 1)}
    rows = vectors.nearest_embeddings(spark, odd_root).collect()
    assert len(rows) == len(expected) > 0 and set(map(tuple, rows)) == expected


def test_page_verdicts(spark, odd_root):
    rules = [("block", "net", "/"), ("allow", "example.net", "/en/"), ("block", "example.com", "/de/"),
             ("allow", "org", "/fr/")]
    found = by_id(urls.page_verdicts(spark, odd_root), "page_id")
    pages = {r.page_id: r.url for r in read_table(spark, odd_root, "pages").select("page_id", "url").collect()}
    assert found.keys() == pages.keys()
    for i, url in pages.items():
        rest = url.split("://", 1)[1] if url and "://" in url else ""
        host = re.split("[/?#]", rest)[0]
        path = re.split("[?#]", rest[len(host):])[0]
        host = host.translate(LOWER)
        fits = [r for r in rules if (host == r[1] or host.endswith("." + r[1])) and path.startswith(r[2])]
        best = max(fits, key=lambda r: len(r[1] + r[2]), default=("allow", None, None))
        assert tuple(found[i])[1:5] == (host, path, best[1] and best[1] + best[2], best[0])


def test_grades_and_toxicity(spark, odd_root, texts):
    labels = {r.doc_id: r for r in read_table(spark, odd_root, "labels").collect()}
    graded = by_id(quality.graded_documents(spark, odd_root))
    assert graded.keys() == texts.keys()
    for r in graded.values():
        assert 0 <= r.expected_grade <= 2 and 0 <= r.best_probability <= 1 and r.keep == (r.best_probability >= 0.5)
    good = [graded[i].keep for i, r in labels.items() if i in graded and r.quality == 1 and r.toxic == 0]
    assert np.mean(good) > 0.9
    scored = by_id(toxicity.document_toxicity(spark, odd_root))
    assert scored.keys() == texts.keys()
    for i, r in scored.items():
        assert r.held_out == (crc32(str(i).encode()) % 4 == 2)
        assert 0 <= r.score <= 1 and r.predicted == int(r.score >= 0.3)
    clean = [scored[i].predicted for i, r in labels.items() if i in scored and r.toxic == 0]
    assert np.mean(clean) < 0.02


def test_whitened_embeddings(spark, odd_root):
    fixed = {i: np.floor(64 * v).astype(int) + 1_000_000 for i, v in usable_vectors(spark, odd_root).items()}
    fit = np.array(sorted({tuple(v) for v in fixed.values()}))
    n, sums = len(fit), fit.sum(axis=0)
    centred = fit - sums / n
    cov = centred.T @ centred / n
    values, directions = np.linalg.eigh(cov)
    values, directions = values[::-1], directions[:, ::-1]
    rows = whitening.whitened_embeddings(spark, odd_root).collect()
    some = min(16, len(values))
    assert Counter((r.vec_id, r.component) for r in rows) == Counter((i, c) for i in fixed for c in range(1, some + 1))
    flips = {}
    for r in rows:
        x = fixed[r.vec_id]
        assert r.n == n and r.deviation == sum((n * int(a) - int(s)) ** 2 for a, s in zip(x, sums))
        assert r.explained == pytest.approx(values[r.component - 1] / np.trace(cov), rel=1e-4)
        assert r.identity_error <= 1e-4
        plain = (x - sums / n) @ directions[:, r.component - 1] / math.sqrt(values[r.component - 1])
        if abs(plain) > 1e-3:
            flip = flips.setdefault(r.component, math.copysign(1, plain * r.whitened))
            assert r.whitened == pytest.approx(flip * plain, rel=1e-4, abs=1e-6)


def test_benchmark_matches(spark, odd_root, texts, items):
    terms = lambda t: re.findall("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+", t or "")
    counts = {i: Counter(w.translate(LOWER) for w in terms(t)) for i, t in texts.items()}
    counts = {i: c for i, c in counts.items() if c}
    all_docs, length = len(counts), sum(c.total() for c in counts.values())
    df = Counter(w for c in counts.values() for w in c)
    weight = {w: math.floor(1000 * math.log((2 * all_docs + 2) / (2 * d + 1))) for w, d in df.items()}
    m = {i: 25 + 75 * c.total() * all_docs // length for i, c in counts.items()}
    expected = set()
    for item, text in items.items():
        asked = Counter(w.translate(LOWER) for w in terms(text))
        scores = {i: sum(k * weight[w] * (1_000_000_000 * c[w] // (1000 * c[w] + 8 * m[i]))
                         for w, k in asked.items() if w in c) for i, c in counts.items()}
        best = sorted((-s, i) for i, s in scores.items() if s > 0)[:10]
        expected |= {(item, rank, i, -s) for rank, (s, i) in enumerate(best, 1)}
    rows = lexical.benchmark_matches(spark, odd_root).select("item_id", "rank", "doc_id", "score").collect()
    assert len(rows) == len(expected) and set(map(tuple, rows)) == expected
