"""Packing of documents into training sequences of a fixed token capacity.

Only the number of pieces of each length matters for the plan, and a length
is at most the capacity, so the plan is made from a histogram whose size does
not depend on the data.  Pieces then take their places by their rank among
the pieces of equal length.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelforge.llm.arrow import slices
from panelforge.llm.tokens import encode, tokenizer_file
from panelforge.session import reusable
from panelforge.sources.tables import read_table

CAPACITY = 2048


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY,
                 id_col: str = "doc_id", text_col: str = "text", end_id: int = 0) -> DataFrame:
    """Each document's ids, cut into pieces of at most ``capacity`` ids.

    Returns (id, piece, start, length, ids_crc32).  A null or empty text has
    one piece that holds the end id alone; repeated rows each give their own
    pieces.
    """
    key = docs.schema[id_col]
    schema = T.StructType([
        T.StructField(id_col, key.dataType), T.StructField("piece", T.IntegerType()),
        T.StructField("start", T.LongType()), T.StructField("length", T.LongType()),
        T.StructField("ids_crc32", T.LongType()),
    ])
    step = capacity * 4

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            row, piece, length, crc = [], [], [], []
            for i, text in enumerate(batch.column(1).to_pylist()):
                ids = encode(tokenizer, text, end_id)
                for n, at in enumerate(range(0, len(ids), step)):
                    part = ids[at:at + step]
                    row.append(i)
                    piece.append(n)
                    length.append(len(part) // 4)
                    crc.append(zlib.crc32(part))
            yield pa.RecordBatch.from_arrays([
                batch.column(0).take(pa.array(row, pa.int64())), pa.array(piece, pa.int32()),
                pa.array([n * capacity for n in piece], pa.int64()), pa.array(length, pa.int64()),
                pa.array(crc, pa.int64()),
            ], names=schema.names)

    return docs.select(id_col, text_col).mapInArrow(cut, schema)


class Placement(NamedTuple):
    """``count`` pieces of one length, from rank ``first_rank``, ``per_sequence`` to a sequence.

    They fill consecutive sequences from ``sequence_id`` on, each starting at ``offset``.
    """

    length: int
    first_rank: int
    count: int
    per_sequence: int
    sequence_id: int
    offset: int


def plan_sequences(histogram: dict[int, int], capacity: int = CAPACITY) -> list[Placement]:
    """Places for all pieces of a length histogram, in as few sequences as the method finds.

    Pieces over a third of the capacity go at most two to a sequence: the
    longest is matched with the longest other one that fits beside it.  The
    rest fill the remaining gaps, longest first and tightest gap first, and
    open new sequences only when no gap is left for them.

    Sequences with the same contents are handled together as one run, so the
    work depends on the number of lengths, not on the number of pieces.
    """
    left = {n: c for n, c in histogram.items() if c > 0}
    placed: dict[int, int] = defaultdict(int)
    gaps: dict[int, list[tuple[int, int]]] = defaultdict(list)  # gap -> runs (first sequence, sequences)
    plan: list[Placement] = []
    opened = 0

    def place(length: int, count: int, per: int, sequence: int, gap: int) -> None:
        plan.append(Placement(length, placed[length], count, per, sequence, capacity - gap))
        placed[length] += count
        left[length] -= count

    large = sorted((n for n in left if 3 * n > capacity), reverse=True)
    for n in large:
        while left[n]:
            mate = next((m for m in large if m <= n and m <= capacity - n and left[m] > (m == n)), None)
            runs = left[n] if mate is None else left[n] // 2 if mate == n else min(left[n], left[mate])
            place(n, runs, 1, opened, capacity)
            if mate is not None:
                place(mate, runs, 1, opened, capacity - n)
            gaps[capacity - n - (mate or 0)].append((opened, runs))
            opened += runs

    for n in sorted((n for n in left if 3 * n <= capacity), reverse=True):
        while left[n]:
            gap = min((g for g, runs in gaps.items() if g >= n and runs), default=None)
            if gap is None:
                gap, per = capacity, capacity // n
                first, runs = opened, -(-left[n] // per)
                opened += runs
            else:
                per = gap // n
                first, runs = gaps[gap].pop()
            full = min(runs, left[n] // per)
            if full:
                place(n, full * per, per, first, gap)
                gaps[gap - per * n].append((first, full))
            if full < runs:
                rest = left[n]
                if rest:
                    place(n, rest, rest, first + full, gap)
                    gaps[gap - rest * n].append((first + full, 1))
                    full += 1
                if full < runs:
                    gaps[gap].append((first + full, runs - full))
    return plan


def pack(pieces: DataFrame, capacity: int = CAPACITY, order: tuple[str, ...] = ("doc_id", "piece", "ids_crc32"),
         length_col: str = "length") -> DataFrame:
    """``pieces`` (a stored table) with ``sequence_id`` and ``offset`` of each.

    Lengths run from 1 to ``capacity``; offsets in a sequence have no gaps.
    A length that many pieces share is ranked in hash buckets whose counts
    are summed up, so no task holds all pieces of a length.  ``order`` tells
    pieces apart, repeated ids included, so a task that runs again gives each
    the same rank.
    """
    spark = pieces.sparkSession
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    salted = pieces.withColumn("_bucket", F.pmod(F.xxhash64(*order), F.lit(buckets)))
    counts = reusable(salted.groupBy(F.col(length_col).alias("_length"), "_bucket").count())
    histogram = {r[0]: r[1] for r in counts.groupBy("_length").agg(F.sum("count")).collect()}
    plan = spark.createDataFrame(
        plan_sequences(histogram, capacity),
        "_length long, _first long, _count long, _per long, _sequence long, _offset long")
    before = Window.partitionBy("_length").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("_length", "_bucket", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_before"))
    inside = Window.partitionBy(length_col, "_bucket").orderBy(*order)
    ranked = (
        salted.withColumn("_place", F.row_number().over(inside) - 1)
        .join(starts.withColumnRenamed("_length", length_col), [length_col, "_bucket"])
        .withColumn("_rank", F.col("_place") + F.col("_before"))
    )
    # The plan has a few rows per length, whatever the number of pieces.
    fits = ((F.col(length_col) == F.col("_length")) & (F.col("_rank") >= F.col("_first"))
            & (F.col("_rank") < F.col("_first") + F.col("_count")))
    nth = F.col("_rank") - F.col("_first")
    return ranked.join(F.broadcast(plan), fits).select(
        *pieces.columns,
        (F.col("_sequence") + F.floor(nth / F.col("_per"))).cast("long").alias("sequence_id"),
        (F.col("_offset") + nth % F.col("_per") * F.col(length_col)).cast("long").alias("offset"),
    )


def pack_documents(docs: DataFrame, tokenizer: str | None = None, capacity: int = CAPACITY) -> DataFrame:
    """All pieces of ``docs`` with the training sequence and offset each takes.

    Columns: doc_id, piece, start, length, ids_crc32, sequence_id, offset.
    ``tokenizer`` is a tokenizer file's contents (default: the word-end BPE).
    An empty table gives an empty result.
    """
    tokenizer = tokenizer or tokenizer_file("word_bpe_49k.json")
    return pack(reusable(token_pieces(docs, tokenizer, capacity)), capacity)


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every stored document packed into sequences of 2,048 tokens."""
    return pack_documents(read_table(spark, root, "documents"))
