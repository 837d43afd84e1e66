"""Toxicity of whole texts: abusive terms, misspelled ones too, judged in their context.

Labelled documents teach which words and word stems are abusive.  These lie in
a trie, and a Levenshtein automaton walks it together with each word of a text,
so a term is found despite typing slips.  A regression on the words and
quotation marks around each occurrence tells abuse from quotation.  A second
one turns the worst occurrence of a text, and how dense they are, into its score.
"""

from __future__ import annotations

import math
import re
import zlib
from collections import Counter
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelforge.llm.arrow import slices
from panelforge.llm.quality import FEATURES, OrdinalModel, fit_ordinal
from panelforge.session import reusable
from panelforge.sources.tables import read_table

# At most about this many labelled documents, chosen by hash, teach the terms and their contexts.
TRAINING_DOCUMENTS = 20_000
# Of one training document at most this many occurrences.
TRAINING_OCCURRENCES = 20
TERMS = 10_000
# A term's odds in toxic texts are, at two standard errors, at least this many times those in clean ones.
LEAST_ODDS = 4.0
STEM_LETTERS = range(4, 9)
# Stems have several forms besides their most frequent one.
STEM_FORMS = 4
WINDOW = 6
KEPT_WORDS = 500_000
KEPT_STATES = 100_000

# Chances of abuse, and their sums per word of a text, told apart in the score of a text.
WORST_LEVELS = np.array([0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9, 0.95, 0.98])
DENSITY_LEVELS = 2.0 ** np.arange(-14, 0.5, 0.5)

TOKEN = re.compile(r'[^\W_]+|["“”„«»]')
QUOTES = frozenset('"“”„«»')


def allowed_edits(term: str) -> int:
    """Letters of a term that may be wrong, missing or too many."""
    return 0 if len(term) < 5 else 1 if len(term) < 9 else 2


class Node:
    """A trie node: its branches, the term that ends here, the stem that ends here, and the edits allowed below."""

    __slots__ = ("next", "term", "stem", "edits")

    def __init__(self):
        self.next: dict[str, Node] = {}
        self.term: str | None = None
        self.stem: str | None = None
        self.edits = 0


class State(dict):
    """A state of the automaton, as a dictionary of the states that follow by letter, made when first reached.

    ``places`` are the trie nodes that the letters so far can have led to, each
    with its least number of edits.
    """

    def __init__(self, places: dict[Node, int], known: dict[frozenset, State]):
        super().__init__()
        self.places, self.known = places, known
        self.stem = next((n.stem for n, e in places.items() if n.stem and not e), None)
        ends = [(e, n.term) for n, e in places.items() if n.term and e <= allowed_edits(n.term)]
        self.end = min(ends, default=None)

    def __missing__(self, letter: str) -> State:
        reached: dict[Node, int] = {}

        def reach(node: Node, edits: int) -> None:
            if edits <= node.edits and edits < reached.get(node, 99):
                reached[node] = edits
                for after in node.next.values():  # letters that the text lacks
                    reach(after, edits + 1)

        for node, edits in self.places.items():
            reach(node, edits + 1)
            for other, after in node.next.items():
                reach(after, edits + (other != letter))
        key = frozenset(reached.items())
        state = self.known.get(key)
        if state is None:
            state = self.known[key] = State(reached, self.known)
        self[letter] = state
        return state


class TermFinder(dict):
    """Finds terms and stems in words; as a dictionary it remembers each word's (edits, term) or none.

    Stems match the beginning of a word exactly, terms match whole words
    within their allowed edits.
    """

    def __init__(self, terms: Iterable[str], stems: Iterable[str]):
        super().__init__()
        self.root = Node()
        for text, stem in [*((t, False) for t in terms), *((s, True) for s in stems)]:
            edits = 0 if stem else allowed_edits(text)
            node = self.root
            node.edits = max(node.edits, edits)
            for letter in text:
                node = node.next.setdefault(letter, Node())
                node.edits = max(node.edits, edits)
            if stem:
                node.stem = text
            else:
                node.term = text
        self._begin()

    def _begin(self) -> None:
        self.known: dict[frozenset, State] = {}
        places = {self.root: 0}
        level = [self.root]
        for edits in range(1, self.root.edits + 1):
            level = [n for node in level for n in node.next.values() if edits <= n.edits]
            places |= dict.fromkeys(level, edits)
        self.start = State(places, self.known)

    def __missing__(self, word: str) -> tuple[int, str] | None:
        if len(self.known) > KEPT_STATES:
            self._begin()
        state, found = self.start, None
        for letter in word:
            state = state[letter]
            if state.stem:
                found = 0, state.stem
                break
            if not state.places:
                break
        else:
            found = state.end
        if len(self) >= KEPT_WORDS:
            self.clear()
        self[word] = found
        return found


def occurrences(tokens: list[str], finder: TermFinder) -> Iterator[list[int]]:
    """Hashed features of every term in a text: the term, its edits, and its surroundings."""
    for at, found in enumerate(map(finder.__getitem__, tokens)):
        if found:
            edits, term = found
            before, after = tokens[max(0, at - WINDOW):at], tokens[at + 1:at + 1 + WINDOW]
            quoted = all(sum(t in QUOTES for t in side) % 2 for side in (before, after))
            features = ["any", f"edits {edits}", f"term {term}", f"quoted {quoted}", *(
                f"near {t}" for t in {*before, *after} if t not in QUOTES)]
            if edits:
                features.append(f"word {tokens[at]}")
            yield [zlib.crc32(f.encode()) % FEATURES for f in features]


def tokens_of(text: str | None) -> list[str]:
    return TOKEN.findall((text or "").lower())


class ToxicityModel(NamedTuple):
    """Terms and stems, weights of their contexts and of whole texts, and the share of toxic training texts.

    Without ``contexts`` every occurrence is abuse; without ``texts`` every text scores ``share``.
    """

    terms: list[str]
    stems: list[str]
    contexts: OrdinalModel | None
    texts: OrdinalModel | None
    share: float


class ToxicityScorer:
    """Scores texts from 0 to 1."""

    def __init__(self, model: ToxicityModel):
        self.model = model
        self.finder = TermFinder(model.terms, model.stems)

    def evidence(self, text: str | None) -> list[int]:
        """Numbers of the levels that the worst occurrence, and their sum over the text's length, reach."""
        tokens = tokens_of(text)
        found = [f for f in occurrences(tokens, self.finder)]
        if not found:
            return [0]
        chances = np.ones(len(found))
        if self.model.contexts:
            chances = self.model.contexts.tails([self.model.contexts.weights[f].sum() for f in found])[:, 0]
        worst, dense = (np.searchsorted(levels, x, side="right") for levels, x in (
            (WORST_LEVELS, chances.max()), (DENSITY_LEVELS, chances.sum() / len(tokens))))
        return [*range(1, 1 + worst), *range(100, 100 + dense)]

    def score(self, text: str | None) -> float:
        if self.model.texts is None:
            return self.model.share
        return float(self.model.texts.tails([self.model.texts.weights[self.evidence(text)].sum()])[0, 0])


def stems_of(word: str) -> list[str]:
    """The beginnings of a word that may be stems, marked by a final ``*``."""
    return [word[:n] + "*" for n in STEM_LETTERS if n < len(word)]


def term_counts(sample: DataFrame) -> DataFrame:
    """(term, toxic, clean): the toxic and clean texts of ``sample`` (text, toxic) that hold each word and stem.

    Toxic texts count no more often than the term has different words in
    front, so that copies of one text count about once.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            clean: Counter[str] = Counter()
            for text, toxic in zip(*(c.to_pylist() for c in batch.columns)):
                tokens = tokens_of(text)
                if not toxic:
                    clean.update({term for word in set(tokens) for term in (word, *stems_of(word))})
                    continue
                found = sorted({(term, zlib.crc32(front.encode())) for front, word in set(zip(["", *tokens], tokens))
                                for term in (word, *stems_of(word))})
                terms = [term for term, _ in found]
                yield pa.RecordBatch.from_pydict({
                    "term": terms, "front": [front for _, front in found], "clean": [0] * len(terms),
                    "toxic": [int(a != b) for a, b in zip([None, *terms], terms)]}, schema)
            yield pa.RecordBatch.from_pydict({"term": list(clean), "front": [None] * len(clean), "toxic": [0] * len(clean),
                                              "clean": list(clean.values())}, schema)

    schema = pa.schema([("term", pa.string()), ("front", pa.int64()), ("toxic", pa.int64()), ("clean", pa.int64())])
    return sample.mapInArrow(run, "term string, front long, toxic long, clean long").groupBy("term").agg(
        F.least(F.sum("toxic"), F.count_distinct("front")).alias("toxic"), F.sum("clean").alias("clean"))


def abusive_terms(counts: DataFrame, toxic: int, clean: int) -> tuple[list[str], list[str]]:
    """Terms and stems that ``counts`` (see ``term_counts``) show to be abusive; ``toxic`` and ``clean`` texts were read."""
    a, b = F.col("toxic") + 0.5, F.col("clean") + 0.5
    # The logarithm of the odds ratio, less two standard errors.
    odds = F.log(a / (toxic + 1)) - F.log(b / (clean + 1)) - 2 * F.sqrt(1 / a + 1 / b)

    def best(found: DataFrame) -> list[str]:
        likely = found.withColumn("odds", odds).where(F.col("odds") > math.log(LEAST_ODDS))
        return [r.term for r in likely.orderBy(F.desc("odds"), "term").limit(TERMS).collect()]

    words, families = counts.where(~F.endswith("term", F.lit("*"))), counts.where(F.endswith("term", F.lit("*")))
    lengths = F.sequence(F.lit(STEM_LETTERS[0]), F.least(F.length("term") - 1, F.lit(STEM_LETTERS[-1])))
    forms = words.where((F.length("term") > STEM_LETTERS[0]) & (F.col("toxic") > 0)).select("toxic", F.explode(
        F.transform(lengths, lambda n: F.concat(F.substring("term", F.lit(1), n), F.lit("*")))).alias("term"))
    main = forms.groupBy("term").agg(F.max("toxic").alias("main"), F.count("*").alias("forms"))
    stems: list[str] = []
    for text in best(families.join(main.where(F.col("forms") > STEM_FORMS), "term").withColumn(
            "toxic", F.greatest(F.col("toxic") - F.col("main"), F.lit(0)))):
        if not any(text[:-1].startswith(s) or s.startswith(text[:-1]) for s in stems):
            stems.append(text[:-1])
    terms = best(words.where(F.length("term") >= STEM_LETTERS[0]))
    return [t for t in terms if not t.startswith(tuple(stems))], stems


def train(docs: DataFrame, labels: DataFrame, label_col: str = "toxic", id_col: str = "doc_id",
          text_col: str = "text", documents: int = TRAINING_DOCUMENTS) -> ToxicityModel:
    """Learn terms and their contexts from about ``documents`` labelled rows, chosen by the hash of their id.

    Labels are 1 (toxic) or 0; null labels and ids are left out.  Without toxic
    or without clean rows all texts score the share of toxic rows (0 if there are none).
    """
    labelled = labels.where(F.col(label_col).isNotNull() & F.col(id_col).isNotNull()).select(
        id_col, F.col(label_col).cast("int").alias("label"))
    share = min(1.0, documents / max(1, labelled.count()))
    chosen = labelled.where(F.pmod(F.xxhash64(id_col), F.lit(1_000_000)) < int(share * 1_000_000) + 1)
    sample = reusable(docs.select(id_col, F.col(text_col).alias("text")).join(chosen, id_col).select("text", "label"))
    toxic, every = sample.agg(F.count_if(F.col("label") == 1), F.count("*")).first()
    if toxic in (0, every):
        return ToxicityModel([], [], None, None, toxic / max(1, every))
    terms, stems = abusive_terms(reusable(term_counts(sample)), toxic, every - toxic)
    model = ToxicityModel(terms, stems, None, None, toxic / every)

    def contexts(scorer: ToxicityScorer, text: str | None) -> list[list[int]]:
        return [f for _, f in zip(range(TRAINING_OCCURRENCES), occurrences(tokens_of(text), scorer.finder))]

    features, labels_of = _training_rows(sample, model, contexts)
    if len(set(labels_of)) == 2:
        model = model._replace(contexts=fit_ordinal(features, labels_of))
    features, labels_of = _training_rows(sample, model, lambda scorer, text: [scorer.evidence(text)])
    return model._replace(texts=fit_ordinal(features, labels_of))


def _training_rows(sample: DataFrame, model: ToxicityModel, features_of) -> tuple[list[np.ndarray], np.ndarray]:
    """Feature numbers and labels from ``features_of(scorer, text)``, which gives any number of rows for a text."""
    shared = sample.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = ToxicityScorer(shared.value)
        for batch in slices(batches):
            found = [[np.array(f, np.int32).tobytes() for f in features_of(scorer, t)]
                     for t in batch.column(0).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(1), pa.array(found, pa.list_(pa.binary()))],
                                             names=["label", "found"])

    rows = sample.mapInArrow(run, "label int, found array<binary>").where(F.size("found") > 0).collect()
    return ([np.frombuffer(f, np.int32) for r in rows for f in r.found],
            np.array([r.label for r in rows for _ in r.found], int))


def score_column(model: ToxicityModel, text_col: str = "text") -> Column:
    """The toxicity (0 to 1) of each row's whole text; null and empty texts score like any without a term."""
    scorers: list[ToxicityScorer] = []  # made once in each worker
    shared = SparkSession.active().sparkContext.broadcast(model)

    def score(text: str | None) -> float:
        if not scorers:
            scorers.append(ToxicityScorer(shared.value))
        return scorers[0].score(text)

    return F.udf(score, "double", useArrow=True)(F.col(text_col))


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every stored document, learned from three quarters of the labelled ids.

    Columns: doc_id, held_out (its label was not used), score, predicted (1 from a score of 0.3).
    """
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    docs = read_table(spark, root, "documents")
    model = train(docs, read_table(spark, root, "labels").where(~held_out))
    return docs.select("doc_id", held_out.alias("held_out"), score_column(model).alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.3).cast("int"))
