"""Preparation of a text corpus, stage by stage.

Each stage takes (spark, docs, root) and returns a DataFrame: all but the last
return the rows they keep with the columns of ``documents``, the last the
packed training sequences.  Between stages the rows are written as Parquet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelforge.llm import decontamination, language, packing, quality, simhash
from panelforge.session import reusable
from panelforge.sources.tables import read_table


def known_language(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents whose text has an identifiable language; texts without letters go."""
    model = language.train(docs)
    return docs.where(language.language_column(model)["lang"] != language.UNKNOWN)


def good_quality(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that are more likely of the best grade than not; toxic and poor ones go."""
    model = quality.train(docs, quality.document_grades(read_table(spark, root, "labels")))
    return docs.where(quality.grade_column(model)["best_probability"] >= 0.5)


def near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of near copies, the one with the smallest id."""
    return simhash.keep_one_of_each(docs)


def decontaminated(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents without any benchmark passage."""
    return decontamination.without_benchmark(docs, read_table(spark, root, "benchmark"))


def packed(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Every document's pieces with their training sequence and offset."""
    return packing.pack_documents(docs)


STAGES = [
    ("language", known_language),
    ("quality", good_quality),
    ("near_duplicates", near_duplicates),
    ("decontamination", decontaminated),
    ("packing", packed),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the stored documents."""
    docs = read_table(spark, root, "documents")
    for _, stage in STAGES:
        docs = reusable(stage(spark, docs, root))
    return docs
