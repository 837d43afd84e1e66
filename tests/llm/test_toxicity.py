"""Toxicity: the term automaton against plain edit distances, and learned scores on invented texts."""

from __future__ import annotations

import random

import pytest

from panelforge.llm import toxicity

from .conftest import prose


def distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_finder_equals_plain_distances():
    r = random.Random(5)
    word = lambda low, high: "".join(r.choice("abc") for _ in range(r.randint(low, high)))
    terms, stems = sorted({word(3, 11) for _ in range(25)}), ["ccab", "bbbbb"]
    finder = toxicity.TermFinder(terms, stems)
    for w in {"", *terms, *(word(1, 14) for _ in range(3000))}:
        stem = next((s for s in stems if w.startswith(s)), None)
        near = [(d, t) for t in terms if (d := distance(w, t)) <= toxicity.allowed_edits(t)]
        assert finder[w] == ((0, stem) if stem else min(near, default=None))


@pytest.fixture(scope="module")
def labelled() -> list[tuple[int, str, int]]:
    """Made-up texts: an invented insult is abuse in toxic ones and only quoted in some clean ones."""
    r = random.Random(6)
    rows = []
    for n in range(600):
        words = prose(n, 60).split()
        kind = n % 6
        if kind == 0:
            for _ in range(3):
                words.insert(r.randrange(60), r.choice(["grubblewit", "snorkface", "blorf" + prose(n, 1)]))
        elif kind == 1:
            words[30:30] = ["the", "word", '"' + r.choice(["grubblewit", "snorkface"]) + '"', "means"]
        rows.append((n, " ".join(words), int(kind == 0)))
    return rows


def test_abuse_is_told_from_quotation_and_slips_are_caught(spark, labelled, odd_texts):
    docs = spark.createDataFrame([(i, t, "x") for i, t, _ in labelled], "doc_id long, text string, score string")
    labels = spark.createDataFrame([(i, y) for i, _, y in labelled] + [(9999, None), (None, 1)], "doc_id long, toxic int")
    model = toxicity.train(docs, labels.where("doc_id is null or doc_id % 4 <> 1"))
    assert {"grubblewit", "snorkface"} <= set(model.terms) and any(s.startswith("blor") for s in model.stems)
    scores = {r.doc_id: r.s for r in docs.select("doc_id", toxicity.score_column(model).alias("s")).collect()}
    held_out = [(scores[i] >= 0.3) == bool(y) for i, _, y in labelled if i % 4 == 1]
    assert sum(held_out) / len(held_out) > 0.97
    scorer = toxicity.ToxicityScorer(model)
    text = lambda insult: " ".join([*prose(999, 15).split(), insult, *prose(998, 15).split()])
    for slip in ("grubblewit", "grublewit", "GRUBBLEWITT", "grobblewit"):
        assert scorer.score(text(slip)) > 0.3
    clean = [scorer.score(t) for i, t in odd_texts]
    assert all(0 <= s < 0.3 for s in clean) and clean[0] == clean[1] == clean[2]


def test_copies_of_a_text_do_not_make_its_words_terms(spark, labelled):
    copied = [(text + " grubblewit", 1) for _, text, toxic in labelled if not toxic][:1] * 80
    sample = spark.createDataFrame([(t, y) for _, t, y in labelled] + copied, "text string, label int")
    terms, _ = toxicity.abusive_terms(toxicity.term_counts(sample), 180, 500)
    assert set(terms) <= {"grubblewit", "snorkface", "blorf"}


def test_tables_that_teach_nothing(spark, labelled):
    docs = spark.createDataFrame([(i, t) for i, t, _ in labelled[:20]], "doc_id long, text string")
    one = spark.createDataFrame([(i, 0) for i, _, _ in labelled[:20]], "doc_id long, toxic int")
    for some_docs, labels in ((docs, one), (docs, one.limit(0)), (docs.limit(0), one)):
        model = toxicity.train(some_docs, labels)
        assert model.share == 0 and model.texts is None
        assert docs.where(toxicity.score_column(model) > 0).count() == 0
