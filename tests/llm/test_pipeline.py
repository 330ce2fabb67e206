"""The corpus pipeline on a small made-up corpus with nulls, repeated rows and extra columns."""

import corpus_pipeline
from tests.llm.corpora import documents


def test_pipeline_keeps_clean_documents_once(spark, tmp_path):
    story = lambda i: " ".join(f"word{i} of story number {i * 7 + k} and the rest" for k in range(12))
    question = "which made up river runs past the old mill in the northern part of the town"
    rows = [(i, story(i)) for i in range(8)] + [(8, None), (9, ""), (10, story(0)), (11, story(1) + " end"), (12, f"{story(12)} {question}"), (3, story(3))]
    # Half of the texts are labelled, so that a language can be learnt.
    docs = documents(spark, rows).selectExpr("*", "IF(doc_id % 2 = 0, 'en', NULL) AS lang")
    for name, made in (("full", docs), ("none", docs.limit(0))):
        made.write.parquet(str(tmp_path / name / "documents.parquet"))
        spark.createDataFrame([("q1", question), ("q2", None)], "item_id string, text string").write.parquet(str(tmp_path / name / "benchmark.parquet"))
    packed = corpus_pipeline.run(spark, str(tmp_path / "full")).collect()
    kept = sorted(r["doc_id"] for r in packed if r["piece"] == 0)
    assert [i for i in kept if i not in (1, 11)] == [0, 2, 3, 4, 5, 6, 7] and len({1, 11} & set(kept)) == 1
    assert corpus_pipeline.run(spark, str(tmp_path / "none")).count() == 0
