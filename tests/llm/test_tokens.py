"""Token ids, packing, token files and section counts against the plain tokenizer."""

from __future__ import annotations

import zlib
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from panelforge.llm import packing, token_counts, token_files
from panelforge.llm.tokens import encode, load_tokenizer, tokenizer_file

FILES = ["byte_bpe_50k.json", "word_bpe_49k.json"]


def plain_ids(spec: str, text: str | None) -> list[int]:
    return load_tokenizer(spec).encode(text or "", add_special_tokens=False).ids + [0]


@pytest.mark.parametrize("name", FILES)
@settings(max_examples=300, deadline=None)
@given(text=st.text(st.one_of(st.characters(exclude_categories=["Cs"]), st.sampled_from(" \n\t'sdé́\x1c\x85.,")), max_size=60))
def test_ids_equal_those_of_the_whole_text(name, text):
    spec = tokenizer_file(name)
    assert np.frombuffer(encode(spec, text), "<u4").tolist() == plain_ids(spec, text)


def best_fit_decreasing(lengths: list[int], capacity: int) -> int:
    gaps: list[int] = []
    for n in sorted(lengths, reverse=True):
        gap = min((g for g in gaps if g >= n), default=None)
        if gap is not None:
            gaps.remove(gap)
        gaps.append((capacity if gap is None else gap) - n)
    return len(gaps)


def test_packing_places_every_piece_once(spark, odd_docs, odd_texts):
    spec = tokenizer_file("word_bpe_49k.json")
    rows = packing.pack_documents(odd_docs, capacity=256).collect()
    pieces = {(r.doc_id, r.piece): r for r in rows}
    assert len(pieces) == len(rows)
    for i, text in odd_texts:
        ids = plain_ids(spec, text)
        for n, at in enumerate(range(0, len(ids), 256)):
            part, r = ids[at:at + 256], pieces.pop((i, n))
            assert (r.start, r.length) == (at, len(part))
            assert r.ids_crc32 == zlib.crc32(np.array(part, "<u4").tobytes())
    assert not pieces
    sequences = defaultdict(list)
    for r in rows:
        sequences[r.sequence_id].append((r.offset, r.length))
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 256
    assert len(sequences) <= best_fit_decreasing([r.length for r in rows], 256)


@settings(max_examples=300, deadline=None)
@given(histogram=st.dictionaries(st.integers(1, 64), st.integers(0, 50), max_size=30))
def test_plan_fills_sequences_without_gap_or_overflow(histogram):
    fill, ranks = defaultdict(list), defaultdict(list)
    for p in packing.plan_sequences(histogram, 64):
        for n in range(p.count):
            ranks[p.length].append(p.first_rank + n)
            fill[p.sequence_id + n // p.per_sequence].append((p.offset + n % p.per_sequence * p.length, p.length))
    assert {n: sorted(r) for n, r in ranks.items()} == {n: list(range(c)) for n, c in histogram.items() if c}
    for places in fill.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 64 and sum(3 * length > 64 for _, length in places) <= 2


def test_pieces_of_an_empty_table(spark, odd_docs):
    assert packing.pack_documents(odd_docs.limit(0)).count() == 0


def test_token_files_round_trip(spark, odd_docs, odd_texts, tmp_path):
    spec = tokenizer_file("byte_bpe_50k.json")
    path = str(tmp_path / "files")
    token_files.write_token_files(odd_docs, path, spec)
    rows = {r.doc_id: r for r in token_files.read_token_files(spark, path).collect()}
    start = 0
    for i, text in sorted(odd_texts):
        ids = plain_ids(spec, text)
        assert rows[i].start == start
        assert np.frombuffer(rows[i].ids, "<u4").tolist() == ids
        start += len(ids)
    assert len(rows) == len(odd_texts)
    token_files.write_token_files(odd_docs.limit(0), path + "-none", spec)
    assert token_files.read_token_files(spark, path + "-none").count() == 0


def test_one_block_is_readable_alone():
    ids = np.arange(10_000, dtype="<u4") * 429_000
    payload, index = token_files.write_blocks(ids, 1024)
    assert len(index) == 10
    assert token_files.read_block(memoryview(payload), index[7]).tolist() == ids[7168:8192].tolist()


def test_section_counts_add_up(spark, odd_docs, odd_texts):
    spec = tokenizer_file("byte_bpe_50k.json")
    rows = token_counts.section_token_counts(odd_docs, spec).orderBy("doc_id", "section").collect()
    found = defaultdict(list)
    for r in rows:
        found[r.doc_id].append(r)
    for i, text in odd_texts:
        text = text or ""
        spans = load_tokenizer(spec).encode(text, add_special_tokens=False).offsets
        assert sum(r.n_tokens for r in found[i]) == len(spans)
        assert "".join(text[r.start:r.end] for r in found[i]) == text
        for r in found[i]:
            assert r.n_tokens == sum(r.start <= a < r.end for a, _ in spans)


def test_crossing_token_goes_to_the_named_side():
    spans = np.array([[0, 3], [3, 7], [7, 9]])
    assert token_counts.attribute(spans, np.array([0, 5]), "first").tolist() == [2, 1]
    assert token_counts.attribute(spans, np.array([0, 5]), "last").tolist() == [1, 2]
