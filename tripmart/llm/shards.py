"""Shuffling a corpus that is larger than memory into shards of equal row counts.

First a seeded hash scatters all rows evenly over buckets that fit in memory.
Then every bucket is shuffled by itself (Fisher-Yates) and written. The buckets
one after another are the new order, and shards are equal stretches of it.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.llm.exchange import bucket_count
from tripmart.sources.workspace import new_work_dir

SHARDS = 16
BUCKET_BYTES = 64 << 20
"""Text in a bucket, about."""


def write_shuffled_shards(docs: DataFrame, folder: str, shards: int = SHARDS, seed: int = 0, bucket_bytes: int = BUCKET_BYTES) -> None:
    """Write (doc_id, text, shard, slot) as Parquet under ``folder``, one subfolder per shard.

    Row counts of shards differ by one at most; ``slot`` runs from 0 without
    gaps. The order depends on the rows, ``seed`` and the number of buckets
    alone. Null ids and texts stay null, repeated rows are placed each for
    itself, shards may be empty if there are fewer rows than shards.
    """
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = max(bucket_count(docs.sparkSession), -(-size // bucket_bytes))
    bucket = F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(buckets)).cast("int")
    sizes = np.zeros(buckets + 1, np.int64)
    for row in docs.groupBy(bucket.alias("bucket")).count().collect():  # one row per bucket
        sizes[row["bucket"] + 1] = row["count"]
    begins, total = np.cumsum(sizes), int(sizes.sum())
    edges = -(-np.arange(shards + 1) * total // shards)

    def shuffle(batches):
        # Rows arrive in any order, so they are sorted before they are shuffled: a repeated task gives the same result.
        table = pa.Table.from_batches(list(batches), schema).sort_by([("doc_id", "ascending"), ("text", "ascending")])
        number = TaskContext.get().partitionId()
        order = np.random.default_rng([seed, number]).permutation(len(table))
        place = begins[number] + np.arange(len(table))
        shard = np.searchsorted(edges, place, "right") - 1
        for i in range(0, len(table), 2000):
            part = table.take(order[i : i + 2000]).combine_chunks()
            at = slice(i, i + 2000)
            for batch in part.to_batches():
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns, pa.array(shard[at], pa.int32()), pa.array(place[at] - edges[shard[at]], pa.int64())], ["doc_id", "text", "shard", "slot"]
                )

    schema = pa.schema([("doc_id", pa.int64()), ("text", pa.string())])
    scattered = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", bucket.alias("bucket")).repartitionById(buckets, "bucket").select("doc_id", "text")
    scattered.mapInArrow(shuffle, "doc_id long, text string, shard int, slot long").write.partitionBy("shard").parquet(folder)


def shards_job(spark: SparkSession, tables: str) -> DataFrame:
    """Shuffle all documents into 16 shards, then list what the shards hold."""
    folder = new_work_dir(spark, "shards")
    write_shuffled_shards(spark.read.parquet(f"{tables}/documents.parquet"), folder)
    text = F.coalesce("text", F.lit(""))
    return spark.read.schema("doc_id long, text string, slot long, shard int").parquet(folder).select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
