"""The corpus pipeline on documents made up for the test."""

import corpus_pipeline
from tests.llm.rows import documents


def test_stages_keep_columns_and_apply_their_decisions(spark, tmp_path):
    docs = documents(spark)
    root = str(tmp_path)
    docs.write.parquet(f"{root}/documents.parquet")
    docs.selectExpr("doc_id", "IF(text LIKE 'x y%', 0, 1) AS quality").write.parquet(f"{root}/labels.parquet")
    spark.createDataFrame([(1, "another text under a known id")], "item_id bigint, text string").write.parquet(f"{root}/benchmark.parquet")
    before = docs.count()
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, docs, root).write.parquet(f"{root}/{number}")
        after = spark.read.parquet(f"{root}/{number}")
        if number < len(corpus_pipeline.STAGES) - 1:
            assert after.columns == docs.columns
            assert 0 < after.count() <= before
            before = after.count()
            docs = after
    kept = [r["text"] for r in docs.select("text").collect()]
    assert "another text under a known id" not in kept
    assert len([t for t in kept if t]) == len({t for t in kept if t})
    assert after.agg({"length": "sum"}).first()[0] > 0
