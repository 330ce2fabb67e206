"""Small made-up corpora that hold the odd cases operators must handle."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

Rows = list[tuple[int | None, str | None]]


def documents(spark: SparkSession, rows: Rows) -> DataFrame:
    """Rows as a documents table, with columns named like those operators use inside."""
    df = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    for name in ("places", "bucket", "kept", "id", "rows", "n_words", "hot", "key", "length"):
        df = df.withColumn(name, F.lit("of the table"))
    return df


def rows_with_repeats(seed: int = 0, many: int = 60) -> Rows:
    """Texts of few words with shared passages, copies, edits, odd spacing, nulls, and one long text."""
    rng = random.Random(seed)
    word = lambda: rng.choice(["a", "b", "The", "é", "x.", "漢字", "of"]) + str(rng.randrange(30))
    passage = [word() for _ in range(12)]
    texts: list[str | None] = [None, "", " \n ", "one", "one", "Two words", "two WORDS"]
    while len(texts) < many:
        words = [word() for _ in range(rng.randrange(1, 60))]
        if rng.random() < 0.3:
            at = rng.randrange(len(words))
            words[at:at] = passage[: rng.randrange(3, 13)]
        if rng.random() < 0.3 and texts[-1]:
            words = texts[-1].split()
            if rng.random() < 0.7 and words:
                words[rng.randrange(len(words))] = word()
        texts.append(rng.choice([" ", "  ", "\n", " \t"]).join(words))
    texts.append(" ".join(word() for _ in range(5000)))
    rows: Rows = list(enumerate(texts))
    return rows + [rows[20], rows[21]]  # delivered twice
