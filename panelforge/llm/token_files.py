"""A compact file format for token ids, written and read by Spark.

A file is a Parquet table of sections.  A section holds whole documents: their
keys and lengths, and their ids in blocks of a fixed number of ids.  The four
bytes of each id lie in four planes (all lowest bytes, then all next ones, and
so on), and each plane is compressed by itself with zstandard; the high planes
of small ids are nearly free.  The section's index says where each block
begins and how long its planes are, so one block can be read alone.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelforge.llm.arrow import slices
from panelforge.llm.tokens import encode, tokenizer_file
from panelforge.session import work_dir
from panelforge.sources.tables import read_table

BLOCK_IDS = 65_536
# A section closes once it holds this many ids; one longer document makes a longer section.
SECTION_IDS = 524_288
PLANES = 4

INDEX = pa.list_(pa.struct([("position", pa.int64()), ("ids", pa.int32()), ("planes", pa.list_(pa.int32()))]))


def write_blocks(ids: np.ndarray, block_ids: int = BLOCK_IDS) -> tuple[bytes, list[dict]]:
    """Compressed planes of all blocks of ``ids`` (unsigned 32-bit), and their index."""
    pack = zstandard.ZstdCompressor(level=1).compress
    parts: list[bytes] = []
    index, position = [], 0
    for at in range(0, len(ids), block_ids):
        block = np.ascontiguousarray(ids[at:at + block_ids], "<u4")
        planes = [pack(p.tobytes()) for p in block.view(np.uint8).reshape(-1, PLANES).T]
        index.append({"position": position, "ids": len(block), "planes": [len(p) for p in planes]})
        parts += planes
        position += sum(map(len, planes))
    return b"".join(parts), index


def read_block(payload: memoryview, entry: dict) -> np.ndarray:
    """The ids of the block that an index entry names."""
    unpack = zstandard.ZstdDecompressor().decompress
    out, at = np.empty((entry["ids"], PLANES), np.uint8), entry["position"]
    for k, size in enumerate(entry["planes"]):
        out[:, k] = np.frombuffer(unpack(payload[at:at + size]), np.uint8)
        at += size
    return out.reshape(-1).view("<u4")


def write_token_files(docs: DataFrame, path: str, tokenizer: str, id_col: str = "doc_id",
                      text_col: str = "text", end_id: int = 0) -> None:
    """Encode every whole text, append ``end_id`` and write all ids in ascending key order.

    A null text counts as empty.  Null keys come first; rows with equal keys
    are neighbours.
    """
    key = docs.schema[id_col].dataType
    key_type = docs.select(id_col).limit(0).toArrow().schema.field(0).type
    schema = T.StructType([
        T.StructField("part", T.IntegerType()), T.StructField("start", T.LongType()),
        T.StructField("n_ids", T.LongType()),
        T.StructField("keys", T.ArrayType(key)), T.StructField("lengths", T.ArrayType(T.LongType())),
        T.StructField("index", T.ArrayType(T.StructType([
            T.StructField("position", T.LongType()), T.StructField("ids", T.IntegerType()),
            T.StructField("planes", T.ArrayType(T.IntegerType()))]))),
        T.StructField("payload", T.BinaryType()),
    ])

    def sections(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, start = TaskContext.get().partitionId(), 0
        keys: list = []
        held: list[bytes] = []

        def close() -> pa.RecordBatch:
            ids = np.frombuffer(b"".join(held), "<u4")
            payload, index = write_blocks(ids)
            return pa.RecordBatch.from_arrays([
                pa.array([part], pa.int32()), pa.array([start], pa.int64()), pa.array([len(ids)], pa.int64()),
                pa.array([keys], pa.list_(key_type)), pa.array([[len(h) // 4 for h in held]], pa.list_(pa.int64())),
                pa.array([index], INDEX), pa.array([payload], pa.binary()),
            ], names=schema.names)

        size = 0
        for batch in slices(batches):
            for k, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                keys.append(k)
                held.append(encode(tokenizer, text, end_id))
                size += len(held[-1]) // 4
                if size >= SECTION_IDS:
                    yield close()
                    start, size = start + size, 0
                    keys.clear()
                    held.clear()
        if held:
            yield close()

    (docs.select(id_col, text_col).repartitionByRange(id_col).sortWithinPartitions(id_col)
     .mapInArrow(sections, schema).write.option("compression", "none").parquet(path))


def read_token_files(spark: SparkSession, path: str, *values: Column, id_col: str = "doc_id") -> DataFrame:
    """Every document in the files: (id, start, ids).

    ``start`` counts the ids of all documents before it; ``ids`` are
    little-endian unsigned 32-bit integers.  ``values`` computed from the
    column ``ids`` replace it; the ids then stay in the task that read them.
    """
    stored = spark.read.parquet(path)
    key = stored.schema["keys"].dataType.elementType
    schema = T.StructType([
        T.StructField("part", T.IntegerType()), T.StructField("start", T.LongType()),
        T.StructField(id_col, key), T.StructField("ids", T.BinaryType()),
    ])

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for section in slices(batches, 1):
            row = {name: section.column(name)[0] for name in section.schema.names}
            payload = memoryview(row["payload"].as_buffer())
            ids = np.concatenate([read_block(payload, entry) for entry in row["index"].as_py()])
            lengths = np.asarray(row["lengths"].values)
            ends = np.cumsum(lengths)
            keys = row["keys"].values
            for at in range(0, len(keys), 1024):
                some = slice(at, at + 1024)
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.full(len(ends[some]), row["part"].as_py()), pa.int32()),
                    pa.array(row["start"].as_py() + ends[some] - lengths[some], pa.int64()),
                    keys.slice(at, 1024),
                    pa.array([ids[e - n:e].tobytes() for e, n in zip(ends[some], lengths[some])], pa.binary()),
                ], names=schema.names)

    # One row per file part: their number follows the number of tasks, not of documents.
    parts = stored.groupBy("part").agg(F.sum("n_ids").alias("n"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = parts.select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    read = stored.mapInArrow(documents, schema).select("part", "start", id_col, *(values or ("ids",)))
    return read.join(offsets, "part").select(
        id_col, (F.col("start") + F.col("before")).alias("start"), *read.columns[3:])


def token_file_documents(spark: SparkSession, root: str, tokenizer: str | None = None) -> DataFrame:
    """Write all stored documents as token files, read them back and sum up each document.

    Columns: doc_id, start, n_tokens (with the end id), ids_crc32.
    """
    path = work_dir(spark, "tokens")
    write_token_files(read_table(spark, root, "documents"), path, tokenizer or tokenizer_file("byte_bpe_50k.json"))
    return read_token_files(spark, path, (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                            F.crc32("ids").alias("ids_crc32"))
