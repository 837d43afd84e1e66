"""Ranked lexical search: the documents that share the rarest terms with a set of query items.

A document counts only by the terms that some item has.  Ordered by falling
frequency these terms are a path, and documents with equal beginnings share it
in a tree.  Every subtree keeps the highest count of each of its terms and the
least length measure of its documents, which bound all scores in it.  An item
searches depth first, best subtree first, and leaves out subtrees whose bound
is below the worst score it keeps.
"""

from __future__ import annotations

import heapq
import math
from collections import Counter
from collections.abc import Iterator
from functools import reduce
from os.path import commonprefix

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelforge.llm.arrow import slices
from panelforge.llm.decontamination import words_of
from panelforge.session import reusable
from panelforge.sources.tables import read_table

TOP = 10
# Items searched together; more text is searched in several passes over the documents.
PART_BYTES = 8_000_000
# Documents or (document, term) pairs in one tree; bounds a worker's memory.
TREE_DOCUMENTS = 32_768
TREE_PAIRS = 2_000_000
# Subtrees of fewer documents are scored one by one.
LEAF = 16


def term_weight(documents: int, with_term: int) -> int:
    """The weight of a term that ``with_term`` of all ``documents`` hold."""
    return math.floor(1000 * math.log((2 * documents + 2) / (2 * with_term + 1)))


def saturation(count: np.ndarray, length: np.ndarray) -> np.ndarray:
    """What ``count`` occurrences add per unit of weight: more with each one, less in long documents."""
    return 1_000_000_000 * count // (1000 * count + 8 * length)


class DocumentTree:
    """Documents with their terms (numbered by falling frequency), counts and length measures."""

    def __init__(self, ids: np.ndarray, lengths: np.ndarray, terms: list[np.ndarray], counts: list[np.ndarray]):
        paths = [t.astype(">u4").tobytes() for t in terms]
        order = sorted(range(len(ids)), key=lambda i: (paths[i], ids[i]))
        self.ids, self.lengths = ids[order], lengths[order]
        self.starts = np.cumsum([0, *(len(terms[i]) for i in order)])
        self.terms = np.concatenate([terms[i] for i in order])
        self.counts = np.concatenate([counts[i] for i in order])
        shared = np.array([0] + [len(commonprefix([paths[i], paths[j]])) // 4 for i, j in zip(order, order[1:])])
        self._grow(shared)

    def _grow(self, shared: np.ndarray) -> None:
        """Nodes as ranges of documents; the children of a node follow each other."""
        self.ranges = [(0, len(self.ids))]
        self.children: list[tuple[int, int]] = []
        bundles: set[int] = set()
        for node, (low, high) in enumerate(self.ranges):  # grows on the way
            first = len(self.ranges)
            if high - low > LEAF and node not in bundles:
                inner = shared[low + 1:high]
                edges = [low, *(np.flatnonzero(inner == inner.min()) + low + 1), high]
                begin = low
                for a, b in zip(edges, edges[1:]):
                    # Small branches stay together until they fill a leaf.
                    if b - a >= LEAF and a > begin:
                        bundles.add(len(self.ranges))
                        self.ranges.append((begin, a))
                        begin = a
                    if b - begin >= LEAF or b == high:
                        if begin != a:
                            bundles.add(len(self.ranges))
                        self.ranges.append((begin, b))
                        begin = b
                if len(self.ranges) == first + 1:
                    self.ranges.pop()
            self.children.append((first, len(self.ranges)))
        self.least_length = np.array([self.lengths[a:b].min() for a, b in self.ranges])
        self.least_id = [int(self.ids[a:b].min()) for a, b in self.ranges]
        highest: list = [None] * len(self.ranges)
        for node in range(len(self.ranges) - 1, -1, -1):
            a, b = self.children[node]
            if a < b:
                terms, counts = (np.concatenate(c) for c in zip(*highest[a:b]))
            else:
                some = slice(*self.starts[list(self.ranges[node])])
                terms, counts = self.terms[some], self.counts[some]
            by_term = np.argsort(terms, kind="stable")
            terms = terms[by_term]
            begins = np.flatnonzero(np.r_[True, terms[1:] != terms[:-1]])
            highest[node] = terms[begins], np.maximum.reduceat(counts[by_term], begins)
        self.node_starts = np.cumsum([0, *(len(t) for t, _ in highest)])
        self.node_terms, self.node_counts = (np.concatenate(c) for c in zip(*highest))

    @staticmethod
    def _scores(weights: np.ndarray, low: int, high: int, starts: np.ndarray, terms: np.ndarray,
                counts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Scores of the documents (or bounds of the nodes) from ``low`` to ``high``."""
        some = slice(starts[low], starts[high])
        weight = weights[terms[some]]
        at = np.flatnonzero(weight)
        owner = np.searchsorted(starts[low:high + 1], at + starts[low], side="right") - 1
        out = np.zeros(high - low, np.int64)
        np.add.at(out, owner, weight[at] * saturation(counts[some][at], lengths[low + owner]))
        return out

    def best(self, weights: np.ndarray, k: int = TOP) -> list[tuple[int, int]]:
        """(score, -id) of the ``k`` best documents with a score; ``weights`` has one weight per term."""
        kept: list[tuple[int, int]] = []
        waiting = [(2 ** 63, 0)]
        while waiting:
            bound, node = waiting.pop()
            if len(kept) == k and (bound, -self.least_id[node]) < kept[0]:
                continue
            a, b = self.children[node]
            if a < b:
                bounds = self._scores(weights, a, b, self.node_starts, self.node_terms, self.node_counts,
                                      self.least_length)
                least = max(1, kept[0][0] if len(kept) == k else 1)
                waiting += [(int(bounds[i]), a + int(i)) for i in np.argsort(bounds) if bounds[i] >= least]
                continue
            low, high = self.ranges[node]
            scores = self._scores(weights, low, high, self.starts, self.terms, self.counts, self.lengths)
            for i in np.flatnonzero(scores):
                found = int(scores[i]), -int(self.ids[low + i])
                if len(kept) < k:
                    heapq.heappush(kept, found)
                elif found > kept[0]:
                    heapq.heapreplace(kept, found)
        return kept


def term_vectors(docs: DataFrame, vocabulary: dict[bytes, int], id_col: str, text_col: str) -> DataFrame:
    """(id, n, terms, counts): a text's number of terms, and how often it holds those of ``vocabulary``."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = shared.value.get
        for batch in slices(batches):
            n, terms, counts = [], [], []
            for text in batch.column(1).to_pylist():
                words = words_of(text)
                found = Counter(map(number, words))
                found.pop(None, None)
                n.append(len(words))
                terms.append(list(found))
                counts.append(list(found.values()))
            yield pa.RecordBatch.from_arrays([
                batch.column(0).cast(pa.int64()), pa.array(n, pa.int64()), pa.array(terms, pa.list_(pa.int32())),
                pa.array(counts, pa.list_(pa.int32()))], names=["id", "n", "terms", "counts"])

    return docs.select(id_col, text_col).mapInArrow(run, "id long, n long, terms array<int>, counts array<int>")


def _search_part(docs: DataFrame, items: pa.Table, k: int, id_col: str, text_col: str, item_type: T.DataType) -> DataFrame:
    """(item, number, id, score): the best documents of every tree for each of ``items`` (item, text)."""
    spark = docs.sparkSession
    wanted = [Counter(words_of(text)) for text in items.column(1).to_pylist()]
    vocabulary = {word: number for number, word in enumerate(sorted(set().union(*wanted)))}
    vectors = reusable(term_vectors(docs, vocabulary, id_col, text_col))
    documents, length = vectors.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
    frequency = np.zeros(len(vocabulary), np.int64)
    for term, count in vectors.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        frequency[term] = count
    rank = np.empty(len(vocabulary), np.int64)
    rank[np.argsort(-frequency, kind="stable")] = np.arange(len(vocabulary))
    queries = []
    for item in wanted:
        terms = np.array([vocabulary[word] for word in item], np.int64)
        weights = [term_weight(documents, int(frequency[t])) * count for t, count in zip(terms, item.values())]
        queries.append((rank[terms], np.array(weights, np.int64)))
    shared = spark.sparkContext.broadcast((rank, queries, items.column(0).combine_chunks()))
    most_documents, most_pairs = TREE_DOCUMENTS, TREE_PAIRS

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rank, queries, names = shared.value
        ids, lengths, terms, counts, pairs = [], [], [], [], 0

        def search() -> pa.RecordBatch:
            tree = DocumentTree(np.array(ids), np.array(lengths), terms, counts)
            weights, found = np.zeros(len(rank), np.int64), []
            for number, (some, values) in enumerate(queries):
                weights[some] = values
                found += [(number, -name, score) for score, name in tree.best(weights, k)]
                weights[some] = 0
            number, name, score = np.array(found, np.int64).reshape(-1, 3).T
            return pa.RecordBatch.from_arrays(
                [names.take(pa.array(number)), pa.array(number), pa.array(name), pa.array(score)],
                names=["item", "number", "id", "score"])

        for batch in slices(batches):
            for name, n, found, often in zip(*(c.to_pylist() for c in batch.columns)):
                numbers = rank[found]
                order = np.argsort(numbers)
                ids.append(name)
                lengths.append(25 + 75 * n * documents // length)
                terms.append(numbers[order])
                counts.append(np.array(often, np.int64)[order])
                pairs += len(found)
                if len(ids) >= most_documents or pairs >= most_pairs:
                    yield search()
                    pairs = 0
                    for held in (ids, lengths, terms, counts):
                        held.clear()
        if ids:
            yield search()

    schema = T.StructType([T.StructField("item", item_type), *[
        T.StructField(c, T.LongType()) for c in ("number", "id", "score")]])
    return vectors.where(F.col("id").isNotNull() & (F.size("terms") > 0)).mapInArrow(run, schema)


def ranked_search(docs: DataFrame, items: DataFrame, k: int = TOP, id_col: str = "doc_id", text_col: str = "text",
                  item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """(item, rank, id, score): the ``k`` best documents of every item, those without a common term left out.

    Equal scores rank by ascending id; ids are whole numbers.  Null texts have
    no terms.  Rows without an id count in the statistics but are not ranked.
    Equal rows of ``items`` are one item; an item id with several texts gets a
    ranking for each.
    """
    chosen = items.select(F.col(item_col).alias("item"), F.col(item_text_col).alias("text")).where(
        F.col("text").isNotNull()).distinct()
    size = chosen.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = size // PART_BYTES + 1
    found = []
    for part in range(parts):
        some = chosen.where(F.pmod(F.xxhash64("item", "text"), F.lit(parts)) == part).toArrow()
        found.append(_search_part(docs, some, k, id_col, text_col, chosen.schema["item"].dataType)
                     .withColumn("part", F.lit(part)))
    best = Window.partitionBy("part", "number").orderBy(F.desc("score"), "id")
    return reduce(DataFrame.union, found).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select(
        F.col("item").alias(item_col), "rank", F.col("id").alias(id_col), "score")


def benchmark_matches(spark: SparkSession, root: str) -> DataFrame:
    """The ten stored documents most like each benchmark item by its terms."""
    return ranked_search(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
