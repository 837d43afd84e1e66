"""Graded text quality by ordinal regression on hashed text features.

Ratings are grades 0, 1, ... (worst first).  One weight per feature gives a
text a single score; ascending thresholds cut the score into grades, so that
P(grade > j) = sigmoid(score - threshold j).  Selection uses the expected grade
or the probability of reaching the best grades.
"""

from __future__ import annotations

import operator
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelforge.llm.arrow import slices
from panelforge.sources.tables import read_table

FEATURES = 1 << 18
# At most about this many rated documents, chosen by hash, fit the model.
TRAINING_DOCUMENTS = 10_000
KEPT_WORDS = 300_000
PREFIX = 4


def _bucket(feature: str) -> int:
    return zlib.crc32(feature.encode()) % FEATURES


def word_features(word: str) -> list[int]:
    """Hashed features of one word: its letters, its beginning and its symbols."""
    core = word.strip(".,;:!?()[]{}\"'%&$#*|-_=+~<>/\\").lower()
    symbols = "".join(c for c in word if not c.isalnum())
    found = ["word " + core]
    if len(core) > PREFIX:
        found.append("prefix " + core[:PREFIX])
    if symbols:
        found.append("symbols " + symbols[:3])
    if len(word) > 3 and word.isupper():
        found.append("capitals")
    return [_bucket(f) for f in found]


def shape_features(words: list[str]) -> list[int]:
    """Hashed features of the whole text: how much of it repeats at once, and how many words are distinct."""
    if not words:
        return [_bucket("no words")]
    again = sum(map(operator.eq, words, words[1:])) / len(words)
    return [_bucket(f"again {int(again * 10)}"), _bucket(f"length {len(words).bit_length()}")]


class OrdinalModel(NamedTuple):
    """Weights by feature, ascending thresholds between the grades."""

    weights: np.ndarray
    thresholds: np.ndarray

    def tails(self, scores: np.ndarray) -> np.ndarray:
        """P(grade > j) of each score (row) and threshold (column)."""
        return _sigmoid(np.asarray(scores)[:, None] - self.thresholds)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def fit_ordinal(rows: list[np.ndarray], grades: np.ndarray, epochs: int = 20, batch: int = 100,
                rate: float = 0.3, sparsity: float = 1e-4, least_documents: int = 3) -> OrdinalModel:
    """Fit on documents given by their feature numbers (repeats count).

    Steps in small batches adapt to each feature's gradients, and weights that
    do not pay for themselves go to zero, so rare words add no noise.  Features
    of fewer than ``least_documents`` documents are left out.  Ratings of fewer
    than two grades teach nothing: every text then counts as of the best grade.
    """
    if len(np.unique(grades)) < 2:
        return OrdinalModel(np.zeros(FEATURES, np.float32), np.array([-30.0]))
    levels = int(grades.max()) + 1
    documents = np.bincount(np.concatenate([np.unique(r) for r in rows]), minlength=FEATURES)
    used = np.flatnonzero(documents >= least_documents)
    number = np.full(FEATURES, -1)
    number[used] = np.arange(len(used))
    rows = [n[n >= 0] for n in (number[r] for r in rows)]
    weights, thresholds = np.zeros(len(used)), np.linspace(-1, 1, levels - 1)
    seen, seen_t = np.full(len(used), 1e-2), np.full(levels - 1, 1e-2)
    random = np.random.default_rng(0)
    for _ in range(epochs):
        order = random.permutation(len(rows))
        for some in np.split(order, range(batch, len(order), batch)):
            features = np.concatenate([rows[i] for i in some])
            row = np.repeat(np.arange(len(some)), [len(rows[i]) for i in some])
            scores = np.bincount(row, weights[features], len(some))
            # Bounds 1 and 0 stand for P(grade > -1) and P(grade > highest).
            tails = np.pad(_sigmoid(scores[:, None] - thresholds), ((0, 0), (1, 1)), constant_values=((0, 0), (1, 0)))
            at, grade = np.arange(len(some)), grades[some]
            above, below = tails[at, grade], tails[at, grade + 1]
            chance = np.maximum(above - below, 1e-9)
            up, down = above * (1 - above) / chance, below * (1 - below) / chance
            slope = np.zeros((len(some), levels + 1))
            slope[at, grade] -= up
            slope[at, grade + 1] += down
            step = np.bincount(features, (up - down)[row], len(used)) / len(some)
            step_t = slope.sum(axis=0)[1:-1] / len(some)
            seen += step ** 2
            seen_t += step_t ** 2
            scale = rate / np.sqrt(seen)
            weights += scale * step
            weights = np.sign(weights) * np.maximum(np.abs(weights) - scale * sparsity, 0)
            thresholds = np.maximum.accumulate(thresholds + rate * step_t / np.sqrt(seen_t))
    every = np.zeros(FEATURES, np.float32)
    every[used] = weights
    return OrdinalModel(every, thresholds)


class Scorer(dict):
    """Scores texts; as a dictionary it remembers the weight of each word."""

    def __init__(self, model: OrdinalModel):
        super().__init__()
        self.weights = model.weights

    def __missing__(self, word: str) -> float:
        value = float(self.weights[word_features(word)].sum())
        if len(self) >= KEPT_WORDS:
            self.clear()
        self[word] = value
        return value

    def score(self, text: str | None) -> float:
        words = (text or "").split()
        return sum(map(self.__getitem__, set(words))) + float(self.weights[shape_features(words)].sum())


def document_features(text: str | None) -> np.ndarray:
    """Feature numbers of a text, once for each distinct word that has them."""
    words = (text or "").split()
    return np.array([f for w in set(words) for f in word_features(w)] + shape_features(words), np.int32)


def train(docs: DataFrame, ratings: DataFrame, grade_col: str = "grade", id_col: str = "doc_id",
          text_col: str = "text", documents: int = TRAINING_DOCUMENTS) -> OrdinalModel:
    """Fit the model on about ``documents`` rated rows, chosen by the hash of their id.

    Tasks turn texts into features; only those of the chosen rows reach the
    driver.  Null grades and ids are left out.
    """
    rated = ratings.where(F.col(grade_col).isNotNull() & F.col(id_col).isNotNull()).select(
        id_col, F.col(grade_col).cast("int").alias("grade"))
    share = min(1.0, documents / max(1, rated.count()))
    chosen = rated.where(F.pmod(F.xxhash64(id_col), F.lit(1_000_000)) < int(share * 1_000_000) + 1)

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = [document_features(t).tobytes() for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.binary())],
                                             names=["grade", "features"])

    rows = (docs.select(id_col, text_col).join(chosen, id_col).select("grade", text_col)
            .mapInArrow(features, "grade int, features binary").collect())
    return fit_ordinal([np.frombuffer(r.features, np.int32) for r in rows], np.array([r.grade for r in rows], int))


def grade_column(model: OrdinalModel, text_col: str = "text"):
    """A struct column (expected_grade, best_probability) for each row's whole text.

    ``best_probability`` is the chance of the highest grade.  Null and empty
    texts are graded by the features of a text without words.
    """
    scorers: list[Scorer] = []  # made once in each worker
    shared = SparkSession.active().sparkContext.broadcast(model)

    def grade(text: str | None) -> tuple[float, float]:
        if not scorers:
            scorers.append(Scorer(shared.value))
        tails = shared.value.tails([scorers[0].score(text)])[0]
        return float(tails.sum()), float(tails[-1])

    return F.udf(grade, "expected_grade double, best_probability double", useArrow=True)(F.col(text_col))


def document_grades(labels: DataFrame) -> DataFrame:
    """Grades from quality and toxicity labels: 0 toxic, 1 poor, 2 good; null if neither label says."""
    grade = F.when(F.col("toxic") == 1, 0).when(F.col("quality") == 0, 1).when(F.col("quality") == 1, 2)
    return labels.select("doc_id", grade.alias("grade"))


def graded_documents(spark: SparkSession, root: str) -> DataFrame:
    """Expected grade and chance of the best grade of every stored document; ``keep`` if that is likely.

    Columns: doc_id, expected_grade (0 toxic, 1 poor, 2 good), best_probability, keep.
    """
    docs = read_table(spark, root, "documents")
    model = train(docs, document_grades(read_table(spark, root, "labels")))
    return docs.select("doc_id", grade_column(model).alias("g")).select(
        "doc_id", "g.*", (F.col("g.best_probability") >= 0.5).alias("keep"))
