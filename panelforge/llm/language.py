"""Language of whole texts, span by span where a text mixes several.

A word's script narrows the candidate languages, and its letter sequences
score them.  The best sequence of languages over all words (Viterbi) pays a
penalty for every switch, so single foreign words do not break a span.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelforge.llm.arrow import slices
from panelforge.sources.tables import read_table

UNKNOWN = "und"
FEATURES = 1 << 16
LONGEST = 3
SWITCH_PENALTY = 12.0
# About this many labelled documents, chosen by hash, fit the model.
TRAINING_DOCUMENTS = 20_000
# A language is a candidate for a script that holds at least this share of its words.
SCRIPT_SHARE = 0.005
KEPT_WORDS = 200_000

# First code point of each range, and its script.
SCRIPTS = (
    (0x0041, "latin"), (0x0370, "greek"), (0x0400, "cyrillic"), (0x0530, "armenian"), (0x0590, "hebrew"),
    (0x0600, "arabic"), (0x0900, "devanagari"), (0x0980, "indic"), (0x0E00, "thai"), (0x0E80, "lao"),
    (0x0F00, "tibetan"), (0x1000, "burmese"), (0x10A0, "georgian"), (0x1100, "hangul"), (0x1200, "ethiopic"),
    (0x13A0, "other"), (0x1780, "khmer"), (0x1800, "mongolian"), (0x1E00, "latin"), (0x1F00, "greek"),
    (0x2000, "other"), (0x3040, "kana"), (0x3100, "other"), (0x3130, "hangul"), (0x3190, "other"),
    (0x3400, "han"), (0xA000, "other"), (0xAC00, "hangul"), (0xD7B0, "other"), (0xF900, "han"),
    (0xFB00, "other"), (0xFF21, "latin"), (0xFF66, "kana"), (0xFFA0, "hangul"), (0x10000, "other"),
    (0x20000, "han"),
)
NAMES = tuple(dict.fromkeys(name for _, name in SCRIPTS))
_STARTS = np.array([start for start, _ in SCRIPTS])
_SCRIPT_AT = np.array([NAMES.index("other"), *(NAMES.index(name) for _, name in SCRIPTS)])

_WORD = re.compile(r"[^\W\d_]+")


def letter_features(words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashed letter sequences of 1 to ``LONGEST`` characters of many words at once.

    Returns the feature at each length (row) and character (column) of the
    words written one after the other with their ends marked, where each word
    starts in that row, and each word's script.  Sequences that would leave
    their word have the number ``FEATURES``.
    """
    marked = [f"<{w.lower()}>" for w in words]
    codes = np.frombuffer("".join(marked).encode("utf-32-le"), np.uint32).astype(np.uint64)
    lengths = np.fromiter(map(len, marked), np.int64, len(marked))
    starts = np.cumsum(lengths) - lengths
    owner = np.repeat(np.arange(len(words)), lengths)
    features = np.full((LONGEST, len(codes)), FEATURES)
    hashed = np.zeros(len(codes), np.uint64)
    for k in range(LONGEST):
        n = len(codes) - k
        hashed = (hashed[:n] + codes[k:] + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
        features[k, :n] = np.where(owner[:n] == owner[k:], hashed >> np.uint64(48), FEATURES)
    return features, starts, _SCRIPT_AT[np.searchsorted(_STARTS, codes[starts + 1], side="right")]


class LanguageModel(NamedTuple):
    """Languages, log chance of each letter feature by language (0 for no feature), and candidates by script."""

    languages: tuple[str, ...]
    chances: np.ndarray
    candidates: np.ndarray

    def word_scores(self, words: list[str]) -> np.ndarray:
        """Log score of each language (column), 0 for a word's best; all 0 if no language uses its script."""
        features, starts, scripts = letter_features(words)
        scores = np.add.reduceat(self.chances[features].sum(axis=0), starts, axis=0) / LONGEST
        allowed = self.candidates[scripts]
        scores = np.where(allowed, scores, -np.inf)
        best = np.where(allowed.any(axis=1), scores.max(axis=1), 0)
        return np.where(allowed.any(axis=1)[:, None], np.maximum(scores - best[:, None], -20), 0).astype(np.float32)


def train(docs: DataFrame, lang_col: str = "lang", text_col: str = "text", id_col: str = "doc_id",
          documents: int = TRAINING_DOCUMENTS) -> LanguageModel:
    """Count letter features per language over about ``documents`` labelled rows.

    Rows are chosen by the hash of their id; rows without label, id or text
    are left out.  Tasks add up their counts, so the driver gets one number
    per language and feature at most.
    """
    labelled = docs.where(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull() & F.col(id_col).isNotNull())
    share = min(1.0, documents / max(1, labelled.count()))
    chosen = labelled.where(F.pmod(F.xxhash64(id_col), F.lit(1_000_000)) < int(share * 1_000_000) + 1)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in slices(batches):
            words: dict[str, Counter] = {}
            for lang, text in zip(*(c.to_pylist() for c in batch.columns)):
                words.setdefault(lang, Counter()).update(_WORD.findall(text))
            for lang, counted in words.items():
                if counted:
                    features, starts, scripts = letter_features(list(counted))
                    n = np.fromiter(counted.values(), np.int64, len(counted))
                    each = np.repeat(n, np.diff(np.r_[starts, features.shape[1]]))
                    total = totals.setdefault(lang, np.zeros(FEATURES + len(NAMES), np.int64))
                    total[:FEATURES] += np.bincount(
                        features.ravel(), np.tile(each, LONGEST), FEATURES + 1)[:FEATURES].astype(np.int64)
                    total[FEATURES:] += np.bincount(scripts, n, len(NAMES)).astype(np.int64)
        for lang, total in totals.items():
            at = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(at), pa.string()), pa.array(at, pa.int32()),
                                              pa.array(total[at], pa.int64())], names=["lang", "feature", "n"])

    counts = (chosen.select(lang_col, text_col).mapInArrow(count, "lang string, feature int, n long")
              .groupBy("lang", "feature").agg(F.sum("n").alias("n")).toPandas())
    languages = tuple(sorted(counts["lang"].unique()))
    table = np.zeros((FEATURES + len(NAMES), len(languages)))
    table[counts["feature"], np.searchsorted(languages, counts["lang"])] = counts["n"]
    letters, scripts = table[:FEATURES] + 0.5, table[FEATURES:]
    chances = np.log(letters / letters.sum(axis=0)) if languages else letters
    return LanguageModel(languages, np.pad(chances, ((0, 1), (0, 0))).astype(np.float32),
                         scripts > SCRIPT_SHARE * scripts.sum(axis=0))


def best_path(scores: np.ndarray, penalty: float = SWITCH_PENALTY) -> np.ndarray:
    """The language (column) of each word (row) with the highest total score less switch penalties."""
    main = int(scores.sum(axis=0).argmax())
    if scores.shape[1] == 1:
        return np.zeros(len(scores), int)
    # Leaving the main language pays only if some stretch of words gains more than one penalty.
    gain = np.cumsum(np.delete(scores, main, axis=1).max(axis=1) - scores[:, main], dtype=float)
    if (gain - np.minimum.accumulate(np.r_[0.0, gain[:-1]])).max() <= penalty:
        return np.full(len(scores), main)
    came, total = np.empty(scores.shape, int), np.zeros(scores.shape[1])
    stay = np.arange(scores.shape[1])
    for t, row in enumerate(scores):
        top = total.argmax()
        switch = total[top] - penalty > total
        came[t] = np.where(switch, top, stay)
        total = np.where(switch, total[top] - penalty, total) + row
    path = np.empty(len(scores), int)
    at = int(total.argmax())
    for t in range(len(scores) - 1, -1, -1):
        path[t] = at
        at = came[t, at]
    return path


class Labeller:
    """Labels texts, remembering the scores of each word."""

    def __init__(self, model: LanguageModel, penalty: float = SWITCH_PENALTY):
        self.model, self.penalty = model, penalty
        self.known: dict[str, int] = {}
        self.table = np.empty((KEPT_WORDS, len(model.languages)), np.float32)

    def scores(self, words: list[str]) -> np.ndarray:
        known = self.known
        try:
            return self.table[[known[w] for w in words]]
        except KeyError:
            pass
        new = {w for w in words if w not in known}
        if len(known) + len(new) > KEPT_WORDS:
            known.clear()
            new = set(words)
        if len(new) > KEPT_WORDS:
            return self.model.word_scores(words)
        self.table[len(known):len(known) + len(new)] = self.model.word_scores(list(new))
        known.update(zip(new, range(len(known), len(known) + len(new))))
        return self.table[[known[w] for w in words]]

    def label(self, text: str | None) -> tuple[str, float, list[tuple[str, int, int]]]:
        """(language, its share of the words, spans); spans are (language, start, end) in characters."""
        words = _WORD.findall(text or "")
        if not self.model.languages or not any(c.isalpha() for w in words for c in w):
            return UNKNOWN, 0.0, []
        path = best_path(self.scores(words), self.penalty)
        names = self.model.languages
        share = np.bincount(path, minlength=len(names)) / len(path)
        main = int(share.argmax())
        if share[main] == 1:
            return names[main], 1.0, [(names[main], text.index(words[0]), text.rindex(words[-1]) + len(words[-1]))]
        places = [m.span() for m in _WORD.finditer(text)]
        cuts = [0, *(np.flatnonzero(np.diff(path)) + 1), len(path)]
        return names[main], float(share[main]), [
            (names[path[a]], places[a][0], places[b - 1][1]) for a, b in zip(cuts, cuts[1:])]


def language_column(model: LanguageModel, text_col: str = "text", penalty: float = SWITCH_PENALTY):
    """A struct column (lang, score, spans) for each row's whole text.

    ``score`` is the share of words in spans of that language.  Null texts and
    texts without a letter are ``und`` with score 0 and no span.
    """
    labellers: list[Labeller] = []  # made once in each worker
    shared = SparkSession.active().sparkContext.broadcast(model)

    def label(text: str | None):
        if not labellers:
            labellers.append(Labeller(shared.value, penalty))
        return labellers[0].label(text)

    kind = "lang string, score double, spans array<struct<lang string, start int, end int>>"
    return F.udf(label, kind, useArrow=True)(F.col(text_col))


def is_held_out(id_col: str = "doc_id", folds: int = 5):
    """True for the fifth of documents (by CRC-32 of the id's text) that training never sees."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % folds == 0


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of every stored document; a fifth of them is held out of training.

    Columns: doc_id, held_out, lang_pred, score, spans.
    """
    docs = read_table(spark, root, "documents")
    model = train(docs.where(~is_held_out()))
    return docs.select("doc_id", is_held_out().alias("held_out"), language_column(model).alias("l")).select(
        "doc_id", "held_out", F.col("l.lang").alias("lang_pred"), "l.score", "l.spans")
