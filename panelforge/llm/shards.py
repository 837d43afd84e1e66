"""Sharding and shuffling of documents too many for one machine's memory.

The first pass scatters rows by seeded hashes into buckets that fit in
memory; the second shuffles each bucket (Spark's ``shuffle`` is a
Fisher-Yates shuffle) and writes it.  Only built-in expressions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelforge.session import work_dir
from panelforge.sources.tables import read_table

BUCKET_BYTES = 16_000_000


def shard_of(key: str, shards: int, seed: int = 0):
    """The shard in which ``key`` has its highest seeded hash (rendezvous hashing).

    Key and shard count alone decide.  Another shard only takes the rows that
    hash highest there; none moves between the old ones.
    """
    bids = [F.struct(F.xxhash64(F.lit(seed), F.lit(n), F.col(key)).alias("bid"), F.lit(n).alias("shard"))
            for n in range(shards)]
    return (F.greatest(*bids) if shards > 1 else bids[0])["shard"]


def write_shuffled_shards(docs: DataFrame, path: str, shards: int, id_col: str = "doc_id", text_col: str = "text",
                          seed: int = 0, bucket_bytes: int = BUCKET_BYTES) -> None:
    """Write every row of ``docs`` to one of ``shards`` folders, in random order.

    The files hold (bucket, place, row): ``row`` is the whole input row, so
    its column names never clash with the others.  Rows go to buckets by all
    their values, so a repeated id does not fill one bucket.
    """
    total = docs.agg(F.sum(F.octet_length(text_col) + F.lit(64))).first()[0] or 0
    buckets = total // (shards * bucket_bytes) + 1
    row = F.struct(*docs.columns)
    scattered = docs.select(
        shard_of(id_col, shards, seed).alias("shard"),
        F.pmod(F.xxhash64(F.lit(seed + 1), *docs.columns), F.lit(buckets)).cast("int").alias("bucket"),
        F.struct(F.col(id_col).alias("id"), row.alias("row")).alias("entry"),
    ).repartition(int(shards * buckets), "shard", "bucket")
    # Sorted first, so that the seed alone decides the order, whatever order rows arrive in.
    shuffled = scattered.groupBy("shard", "bucket").agg(
        F.shuffle(F.sort_array(F.collect_list("entry")), seed).alias("entries"))
    (shuffled.select("shard", "bucket", F.posexplode("entries").alias("place", "entry"))
     .select("shard", "bucket", "place", "entry.row").write.partitionBy("shard").parquet(path))


def read_shuffled_shards(spark: SparkSession, path: str, row: T.StructType, *values: Column) -> DataFrame:
    """(shard, slot, row) of every written row; slots of a shard count from 0 without gaps.

    ``row`` is the schema of the written documents.  ``values`` computed from
    the column ``row`` replace it; only they travel to where slots are counted.
    """
    stored = spark.read.schema(T.StructType([
        T.StructField("bucket", T.IntegerType()), T.StructField("place", T.IntegerType()),
        T.StructField("row", row), T.StructField("shard", T.IntegerType())])).parquet(path)
    before = Window.partitionBy("shard").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = stored.groupBy("shard", "bucket").count().select(
        "shard", "bucket", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("before"))
    taken = stored.select("shard", "bucket", "place", *(values or ("row",)))
    return taken.join(offsets, ["shard", "bucket"]).select(
        "shard", (F.col("before") + F.col("place")).alias("slot"), *taken.columns[3:])


def document_shards(spark: SparkSession, root: str, shards: int = 8) -> DataFrame:
    """Write all stored documents as shuffled shards and list where each row went.

    Columns: doc_id, size (UTF-8 bytes plus 1), text_crc32, law, shard, slot,
    grown_shard (the row's shard if there were one more).  A null text has no
    bytes.
    """
    path = work_dir(spark, "shards")
    docs = read_table(spark, root, "documents")
    write_shuffled_shards(docs, path, shards)
    text = F.coalesce("row.text", F.lit(""))
    return read_shuffled_shards(
        spark, path, docs.schema, F.col("row.doc_id").alias("doc_id"),
        (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
    ).select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot",
             shard_of("doc_id", shards + 1).alias("grown_shard"))
