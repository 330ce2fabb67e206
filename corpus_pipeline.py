"""From raw documents to packed training sequences.

Each stage takes what the stage before it kept: language identification, exact
copies, near copies, benchmark passages, packing. Every result is written as
Parquet to the session's shared folder and read again, so a lost executor never
costs more than the stage at hand.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripmart.llm.benchmark_leaks import drop_leaking_documents
from tripmart.llm.exact_copies import drop_exact_copies
from tripmart.llm.languages import keep_identified, train
from tripmart.llm.near_copies import drop_near_copies
from tripmart.llm.packing import pack_documents
from tripmart.llm.tokens import tokenizer_file
from tripmart.sources.workspace import new_work_dir


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop texts without a recognised language, null and empty ones included."""
    return keep_identified(docs, train(docs))


def keep_one_of_equal_texts(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep one of all texts that are equal but for white space, repeated rows included."""
    return drop_exact_copies(docs)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep one of each group of texts that share three quarters of their shingles."""
    return drop_near_copies(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    return drop_leaking_documents(docs, spark.read.parquet(f"{tables}/benchmark.parquet"))


def pack_sequences(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Say where each document goes when all are packed into sequences; an empty table gives an empty result."""
    return pack_documents(docs, tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("known languages", keep_known_languages),
    ("exact copies", keep_one_of_equal_texts),
    ("near copies", keep_one_of_near_copies),
    ("benchmark passages", drop_benchmark_leaks),
    ("packed sequences", pack_sequences),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Apply all stages to the documents of a folder of tables; returns where each kept document was packed."""
    folder = new_work_dir(spark, "pipeline")
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
