"""Benchmark passages inside training documents, found by multi-pattern search.

Every window of consecutive benchmark words is a pattern.  The search looks at
the last word pair under a position: a pair that no pattern contains lets it
jump almost a whole pattern ahead, and a pair near a pattern's start lets it
jump part of the way.  Only where a pair ends some pattern are the patterns
with that ending compared word by word.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelforge.llm.arrow import slices
from panelforge.session import reusable
from panelforge.sources.tables import read_table

WINDOW_WORDS = 10
# Benchmark text in one worker's pattern tables, which take about a hundred times as much
# memory; more text is searched part by part.
PART_BYTES = 4_000_000
# Longer items are cut into overlapping pieces, so that parts can be even.
PIECE_WORDS = 50_000

# A-Z become a-z; every other ASCII character that is no letter or digit ends a word.
_FOLD = bytes(c if c > 127 or chr(c).isalnum() else 32 for c in range(256)).lower()


def words_of(text: str | None) -> list[bytes]:
    """Lower-cased words: runs of ASCII letters, digits and all non-ASCII characters."""
    return (text or "").encode().translate(_FOLD).split()


class PatternGroup:
    """Search tables for patterns of one length."""

    def __init__(self, patterns: dict[tuple[bytes, ...], set[str]], length: int):
        self.length = length
        self.block = min(2, length)
        self.default = length - self.block + 1
        self.shift: dict = {}
        self.endings: dict = defaultdict(dict)
        for pattern, items in patterns.items():
            for end in range(self.block, length + 1):
                pair = pattern[end - self.block:end]
                self.shift[pair] = min(self.shift.get(pair, self.default), length - end)
            self.endings[pattern[-self.block:]][pattern] = items

    def search(self, words: list[bytes]) -> Iterator[tuple[int, set[str]]]:
        """(start, items) of every occurrence."""
        length, block, default, jump = self.length, self.block, self.default, self.shift.get
        end, n = length, len(words)
        while end <= n:
            pair = tuple(words[end - block:end])
            ahead = jump(pair, default)
            if ahead:
                end += ahead
                continue
            items = self.endings[pair].get(tuple(words[end - length:end]))
            if items:
                yield end - length, items
            end += 1


def pattern_groups(items: Iterable[tuple[object, str | None]], window: int = WINDOW_WORDS) -> list[PatternGroup]:
    """Search tables for the windows of all benchmark items, one per pattern length.

    An item shorter than the window is one pattern; one without words is none.
    """
    by_length: dict[int, dict[tuple[bytes, ...], set[str]]] = defaultdict(lambda: defaultdict(set))
    for item, text in items:
        words = words_of(text)
        n = min(window, len(words))
        for at in range(len(words) - n + 1) if n else ():
            by_length[n][tuple(words[at:at + n])].add(str(item))
    return [PatternGroup(patterns, n) for n, patterns in sorted(by_length.items())]


def benchmark_parts(benchmark: DataFrame, window: int = WINDOW_WORDS, item_col: str = "item_id",
                    text_col: str = "text") -> list[DataFrame]:
    """The whole benchmark as tables (item, text), each small enough for a worker.

    Pieces of a long item overlap, so together they have its windows.
    """
    piece = PIECE_WORDS

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            for item, text in zip(*(c.to_pylist() for c in batch.columns)):
                words = words_of(text)
                texts = [b" ".join(words[at:at + piece + window - 1]).decode()
                         for at in range(0, max(1, len(words) - window + 1), piece)]
                yield pa.RecordBatch.from_pydict({"item": [str(item)] * len(texts), "text": texts})

    pieces = benchmark.select(item_col, text_col).mapInArrow(cut, "item string, text string")
    parts = (pieces.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // PART_BYTES + 1
    return [pieces.where(F.pmod(F.xxhash64("item", "text"), F.lit(parts)) == part) for part in range(parts)]


def _searcher(part: DataFrame, window: int):
    """A function of a text that gives (words, spans of words hit, items), for use in tasks."""
    shared = part.sparkSession.sparkContext.broadcast([tuple(r) for r in part.collect()])
    tables: list[list[PatternGroup]] = []  # made once in each worker

    def run(text: str | None) -> tuple[int, list[list[int]], set[str]]:
        if not tables:
            tables.append(pattern_groups(shared.value, window))
        words = words_of(text)
        items: set[str] = set()
        spans: list[list[int]] = []
        for group in tables[0]:
            for start, found in group.search(words):
                items |= found
                if spans and spans[-1][0] <= start <= spans[-1][1]:
                    spans[-1][1] = max(spans[-1][1], start + group.length)
                else:
                    spans.append([start, start + group.length])
        return len(words), spans, items

    return run


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS, id_col: str = "doc_id",
                   text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """Per row of ``docs``: its words, the words inside benchmark windows, and the items found.

    Returns (id, n_words, n_hit, items), ``items`` sorted as text.  Null texts
    have no words.  A benchmark too large for a worker is searched part by
    part, with the same result.
    """
    schema = T.StructType([
        docs.schema[id_col], T.StructField("text", T.StringType()), T.StructField("n_words", T.LongType()),
        T.StructField("spans", T.ArrayType(T.ArrayType(T.LongType()))), T.StructField("items", T.ArrayType(T.StringType()))])
    none = F.lit(None)
    rows = docs.select(F.col(id_col), F.col(text_col).alias("text"), none.cast("long").alias("n_words"),
                       none.cast("array<array<long>>").alias("spans"), none.cast("array<string>").alias("items"))
    parts = benchmark_parts(benchmark, window, item_col, item_text_col)
    for number, part in enumerate(parts, 1):
        run, last = _searcher(part, window), number == len(parts)

        def search(batches: Iterator[pa.RecordBatch], run=run, last=last) -> Iterator[pa.RecordBatch]:
            for batch in slices(batches):
                found = [run(text) for text in batch.column(1).to_pylist()]
                # What earlier parts found stays.
                spans = [[*(old or []), *new] for old, (_, new, _) in zip(batch.column(3).to_pylist(), found)]
                items = [sorted(new.union(old or [])) for old, (_, _, new) in zip(batch.column(4).to_pylist(), found)]
                yield pa.RecordBatch.from_arrays([
                    batch.column(0), pa.nulls(batch.num_rows, pa.string()) if last else batch.column(1), pa.array([n for n, _, _ in found], pa.int64()),
                    pa.array(spans, pa.list_(pa.list_(pa.int64()))), pa.array(items, pa.list_(pa.string()))],
                    names=schema.names)

        rows = (reusable(rows) if number > 1 else rows).mapInArrow(search, schema)
    # Sorted spans: each adds the words behind the furthest end so far.
    step = lambda done, span: F.struct(
        (done["n"] + F.greatest(F.lit(0), span[1] - F.greatest(span[0], done["end"]))).alias("n"),
        F.greatest(done["end"], span[1]).alias("end"))
    start = F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("end"))
    return rows.select(id_col, "n_words", F.aggregate(F.array_sort("spans"), start, step)["n"].alias("n_hit"), "items")


def without_benchmark(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS,
                      text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that contain no window of ``benchmark``, with all their columns."""
    for number, part in enumerate(benchmark_parts(benchmark, window)):
        run = _searcher(part, window)
        clean = F.udf(lambda text, run=run: not run(text)[2], "boolean", useArrow=True)
        docs = (reusable(docs) if number else docs).where(clean(F.col(text_col)))
    return docs


def benchmark_overlap(spark: SparkSession, root: str) -> DataFrame:
    """How much of every stored document occurs in the benchmark, and a digest of the items found.

    Columns: doc_id, n_words, n_hit, n_items, items_sha256 (of the
    comma-joined item ids), contaminated.
    """
    hits = benchmark_hits(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
    return hits.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))
