"""Keeping one document of every group of equal texts.

A few texts may make up a large part of a corpus. A Misra-Gries sketch finds
every digest that frequent; the document that stays of each is worked out with
partial sums and broadcast, so their rows are never shuffled. All other digests
are met too rarely to burden a task and take the ordinary way.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripmart.llm.exchange import stored

SKETCH_SIZE = 10_000
"""Digests in the sketch: any held by more than about one in a few thousand rows is found."""

BROADCAST_DIGESTS = 1_000
"""At most so many frequent digests are broadcast, about 100 bytes each."""


def without_white_space(text: Column) -> Column:
    for space in " \n\t\r\x0b\x0c":
        text = F.replace(text, F.lit(space), F.lit(""))
    return text


def group_exact_copies(docs: DataFrame, sketch_size: int = SKETCH_SIZE, broadcast_digests: int = BROADCAST_DIGESTS) -> DataFrame:
    """Per row: (doc_id, keep_id, group_size, kept, text_sha256).

    Texts are equal if they are identical once ASCII white space is deleted.
    Of equal texts the longest as given stays, then the smallest ``doc_id``
    (null last); ``keep_id`` names it, ``kept`` marks it. Of repeated rows one
    is kept. A null text is an empty one. Columns other than ``doc_id`` and
    ``text`` are ignored.
    """
    text = F.coalesce("text", F.lit(""))
    rows = stored(
        docs.select(
            "doc_id",
            F.sha2(without_white_space(text), 256).alias("text_sha256"),
            F.char_length(text).alias("length"),
            F.monotonically_increasing_id().alias("row"),
        )
    )
    frequent = (
        rows.agg(F.expr(f"approx_top_k(text_sha256, {broadcast_digests}, {sketch_size})").alias("top"))
        .select(F.inline("top"))
        .where("count > 1")
        .select(F.col("item").alias("text_sha256"))
    )
    rank = F.struct(-F.col("length"), F.col("doc_id").isNull(), "doc_id", "row")
    winners = (
        rows.join(F.broadcast(frequent), "text_sha256")
        .groupBy("text_sha256")
        .agg(F.min(rank).alias("best"), F.count("*").alias("group_size"))
        .select("text_sha256", F.col("best.doc_id").alias("keep_id"), F.col("best.row").alias("keep_row"), "group_size")
    )
    common = rows.join(F.broadcast(winners), "text_sha256")
    group = Window.partitionBy("text_sha256")
    best = group.orderBy(F.desc("length"), F.asc_nulls_last("doc_id"), "row").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    rare = rows.join(F.broadcast(frequent), "text_sha256", "left_anti").select(
        "*",
        F.first("doc_id").over(best).alias("keep_id"),
        F.first("row").over(best).alias("keep_row"),
        F.count("*").over(group).alias("group_size"),
    )
    return common.unionByName(rare).select("doc_id", "keep_id", "group_size", (F.col("row") == F.col("keep_row")).alias("kept"), "text_sha256")


def drop_exact_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of every group of equal texts, columns unchanged.

    Which row stays is as in :func:`group_exact_copies`.
    """
    rows = group_exact_copies(docs)
    ids = rows.groupBy(F.col("doc_id").alias("id")).agg(F.max("kept").alias("stays"), F.count("*").alias("rows"))
    gone, shared = ids.where("not stays"), ids.where("stays and rows > 1")
    if shared.isEmpty():
        return docs.join(gone, docs.doc_id.eqNullSafe(gone.id), "left_anti")
    # Some ids stand for several rows, so theirs are told apart by text.
    single = ids.where("stays and rows = 1")
    out = docs.join(single, docs.doc_id.eqNullSafe(single.id), "left_semi")
    digest = f"digest_{uuid.uuid4().hex}"
    several = docs.join(shared, docs.doc_id.eqNullSafe(shared.id), "left_semi")
    several = several.withColumn(digest, F.sha2(without_white_space(F.coalesce("text", F.lit(""))), 256))
    kept = rows.where("kept").select(F.col("doc_id").alias("id"), F.col("text_sha256").alias("kept_digest"))
    several = several.join(kept, several.doc_id.eqNullSafe(kept.id) & (several[digest] == kept.kept_digest), "left_semi")
    return out.unionByName(several.dropDuplicates(["doc_id", digest]).drop(digest))


def exact_copies_job(spark: SparkSession, tables: str) -> DataFrame:
    """Every document with the one that stays of its group of equal texts."""
    return group_exact_copies(spark.read.parquet(f"{tables}/documents.parquet"))


EXACT_COPIES_SQL = r"""
WITH d AS (
  SELECT doc_id, coalesce(text, '') AS text,
         sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g')) AS text_sha256
  FROM documents
)
SELECT doc_id,
       first_value(doc_id) OVER best AS keep_id,
       count(*) OVER (PARTITION BY text_sha256) AS group_size,
       row_number() OVER best = 1 AS kept,
       text_sha256
FROM d
WINDOW best AS (PARTITION BY text_sha256 ORDER BY length(text) DESC, doc_id)
"""
