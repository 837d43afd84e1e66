"""Near-duplicate documents by SimHash fingerprints.

A fingerprint has 64 bits; documents link when few bits differ.  The bits are
split into more blocks than bits may differ, so a close pair agrees on several
whole blocks.  Fingerprints meet under each choice of agreeing blocks, and the
bit distance of those that meet is then checked.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelforge.llm.arrow import slices
from panelforge.llm.components import connected_components
from panelforge.session import reusable
from panelforge.sources.tables import read_table

SHINGLE_WORDS = 4
MAX_BITS = 4
SEED = 42
# Blocks that must agree besides those that differing bits can touch: more of
# them make a meeting by chance rarer, at more choices of blocks.
AGREEING_BLOCKS = 3
# Fingerprints compared with each other in one step; larger meetings are cut into such cells.
CELL = 2048

# Bit k (lowest first) of every byte value.
_BITS = (np.arange(256)[:, None] >> np.arange(8)) & 1


def fingerprint(text: str | None, words_per_shingle: int = SHINGLE_WORDS) -> int:
    """SimHash of a whole text; 0 if it is null or has no word.

    Words are runs without ASCII white space, A-Z lower-cased.  Each shingle
    of consecutive words votes with the bits of its XXH64, as often as it
    occurs; a bit is set if more than half of the votes have it.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    if len(words) > words_per_shingle:
        shingles = map(b" ".join, zip(*(words[k:] for k in range(words_per_shingle))))
    else:
        shingles = [b" ".join(words)]
    votes = np.frombuffer(b"".join(map(xxhash.xxh64_digest, shingles, repeat(SEED))), np.uint8).reshape(-1, 8)
    value = 0
    for column in votes.T:  # most significant byte first
        ones = np.bincount(column, minlength=256) @ _BITS
        value = value << 8 | int(((2 * ones > len(votes)) << np.arange(8)).sum())
    return value


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 words_per_shingle: int = SHINGLE_WORDS) -> DataFrame:
    """(id, fingerprint) of every row; the fingerprint's 64 bits lie in a signed long."""
    schema = T.StructType([docs.schema[id_col], T.StructField("fingerprint", T.LongType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            values = np.array([fingerprint(t, words_per_shingle) for t in batch.column(1).to_pylist()], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(values.view(np.int64))], names=schema.names)

    return docs.select(id_col, text_col).mapInArrow(run, schema)


def block_masks(max_bits: int = MAX_BITS, agreeing: int = AGREEING_BLOCKS) -> list[int]:
    """Masks of every choice of ``agreeing`` blocks out of ``max_bits + agreeing``."""
    n = max_bits + agreeing
    edges = [64 * k // n for k in range(n + 1)]
    blocks = [(1 << hi) - (1 << lo) for lo, hi in zip(edges, edges[1:])]
    return [sum(chosen) for chosen in combinations(blocks, agreeing)]


def _signed(x: int) -> int:
    return x - (1 << 64) if x >> 63 else x


def local_links(values: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """Links (member, first member) that join what is connected among ``values``.

    Each value is compared with those not yet reached, so the result has
    fewer links than values however many pairs are close.
    """
    rest, links = values, []
    while len(rest) > 1:
        root, rest = rest[0], rest[1:]
        frontier = [root]
        while frontier and len(rest):
            near = np.bitwise_count((rest ^ frontier.pop()).view(np.uint64)) <= max_bits
            if near.any():
                frontier += list(rest[near])
                links += [(int(v), int(root)) for v in rest[near]]
                rest = rest[~near]
    return links


def close_links(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints at most ``max_bits`` apart.

    ``prints`` is a stored table with one distinct ``fingerprint`` per row.
    Each meeting returns links that connect its members, not all its pairs.
    A meeting of more than ``CELL`` members is cut into parts, and every two
    parts are compared in a task of their own, so none is left out and no task
    holds it whole.
    """
    masks = [_signed(m) for m in block_masks(max_bits)]
    choice = F.explode(F.array(*(
        F.struct(F.lit(k).cast("short").alias("choice"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("bits"))
        for k, m in enumerate(masks))))
    meetings = prints.select("fingerprint", choice.alias("m")).select("m.choice", "m.bits", "fingerprint")
    crowded = (meetings.groupBy("choice", "bits").count().where(F.col("count") > CELL)
               .select("choice", "bits", F.ceil(F.col("count") * 2 / CELL).cast("int").alias("parts")))
    part = F.pmod(F.xxhash64("fingerprint"), F.col("parts")).cast("int")
    cells = meetings.join(crowded, ["choice", "bits"], "left").select(
        "choice", "bits", "fingerprint",
        F.explode(F.when(F.col("parts").isNull(), F.array(F.lit(0))).otherwise(F.transform(
            F.sequence(F.lit(0), F.col("parts") - 1),
            lambda other: F.least(part, other) * F.col("parts") + F.greatest(part, other)))).alias("cell"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def links_of(keys: np.ndarray, values: np.ndarray) -> pa.RecordBatch:
            starts = np.flatnonzero(np.r_[True, (keys[1:] != keys[:-1]).any(axis=1)])
            ends = np.r_[starts[1:], len(keys)]
            found: list[tuple[int, int]] = []
            for s, e in zip(starts[ends - starts > 1], ends[ends - starts > 1]):
                found += local_links(values[s:e], max_bits)
            a, b = np.array(found, np.int64).reshape(-1, 2).T
            return pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], names=["a", "b"])

        keys, values = np.empty((0, 3), np.int64), np.empty(0, np.int64)
        for batch in batches:
            columns = [np.asarray(c).astype(np.int64) for c in batch.columns]
            keys = np.concatenate([keys, np.stack([columns[0], columns[1], columns[3]], axis=1)])
            values = np.concatenate([values, columns[2]])
            # The last group may go on in the next batch.
            others = np.flatnonzero((keys != keys[-1:]).any(axis=1))
            last = others[-1] + 1 if len(others) else 0
            if last:
                yield links_of(keys[:last], values[:last])
                keys, values = keys[last:], values[last:]
        if len(keys):
            yield links_of(keys, values)

    return (cells.repartition("choice", "bits", "cell").sortWithinPartitions("choice", "bits", "cell")
            .mapInArrow(run, "a long, b long").distinct())


def near_duplicates(docs: DataFrame, words_per_shingle: int = SHINGLE_WORDS, max_bits: int = MAX_BITS,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, fingerprint, component_id) of every row.

    ``component_id`` is the smallest id that links reach, its own included.
    Equal fingerprints are one node, so copies cost nothing beyond their own
    row.  Texts without words share fingerprint 0 and link like any other;
    null ids never name a component unless it has no other id.
    """
    rows = reusable(fingerprints(docs, id_col, text_col, words_per_shingle))
    prints = reusable(rows.groupBy("fingerprint").agg(F.min(id_col).alias("least")))
    roots = connected_components(close_links(prints, max_bits))
    grouped = (prints.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
               .withColumn("root", F.coalesce("root", "fingerprint")))
    names = grouped.groupBy("root").agg(F.min("least").alias("component_id"))
    named = grouped.join(names, "root").select("fingerprint", "component_id")
    return rows.join(named, "fingerprint").select(id_col, "fingerprint", "component_id")


def keep_one_of_each(docs: DataFrame, words_per_shingle: int = SHINGLE_WORDS, max_bits: int = MAX_BITS,
                     id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without near-duplicates: of each component the row with the smallest id stays.

    Rows are told apart by id and text, so different texts with one id count as
    different documents, and repeated rows leave one.  Rows without an id
    cannot name a component, so all of them stay.
    """
    row = F.struct(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text"))
    known = docs.where(F.col(id_col).isNotNull())
    groups = near_duplicates(known.select(row.alias("row"), F.col(text_col).alias("text")), words_per_shingle, max_bits,
                             "row", "text")
    kept = groups.where(F.col("row") == F.col("component_id")).select(
        F.col("row.id").alias("_id"), F.col("row.text").alias("_text")).distinct()
    one = known.join(kept, (F.col(id_col) == F.col("_id")) & (F.xxhash64(text_col) == F.col("_text"))).dropDuplicates(
        ["_id", "_text"]).select(*docs.columns)
    return one.unionByName(docs.where(F.col(id_col).isNull()))


def document_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint (16 hex digits) and near-duplicate component of every stored document."""
    return near_duplicates(read_table(spark, root, "documents")).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
