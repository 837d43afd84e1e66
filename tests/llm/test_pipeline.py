"""Every stage of the corpus pipeline on stored, odd and empty documents."""

from __future__ import annotations

import pytest

import corpus_pipeline
from panelforge.llm.decontamination import benchmark_overlap
from panelforge.session import reusable
from panelforge.sources.tables import read_table


@pytest.mark.parametrize("which", ["small_root", "odd_root"])
def test_stages_keep_rows_of_the_stage_before(spark, request, which):
    root = request.getfixturevalue(which)
    docs = read_table(spark, root, "documents")
    columns, left = docs.columns, [docs.count()]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = reusable(stage(spark, docs, root))
        assert kept.columns == columns and kept.exceptAll(docs).isEmpty()
        left.append(kept.count())
        docs = kept
    assert left == sorted(left, reverse=True) and left[-1] > left[0] / 3
    hit = benchmark_overlap(spark, root).where("contaminated")
    assert hit.count() and hit.join(docs, "doc_id").isEmpty()
    pieces = corpus_pipeline.STAGES[-1][1](spark, docs, root)
    assert pieces.select("doc_id").distinct().count() == docs.count()


def test_stages_take_an_empty_table(spark, small_root):
    docs = read_table(spark, small_root, "documents").limit(0)
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, small_root).count() == 0


def test_good_documents_stay_when_all_ratings_are_equal(spark, small_root):
    from panelforge.llm import quality

    docs = read_table(spark, small_root, "documents")
    ratings = quality.document_grades(read_table(spark, small_root, "labels"))
    for some in (ratings.where("grade = 2"), ratings.limit(0)):
        model = quality.train(docs, some)
        assert docs.where(quality.grade_column(model)["best_probability"] < 0.5).isEmpty()
