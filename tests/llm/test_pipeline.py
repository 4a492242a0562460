"""The corpus pipeline on made-up documents, one for each reason to go."""

import os

import pytest
from pyspark.sql import functions as F

import corpus_pipeline


@pytest.mark.skipif(not os.environ.get("TOKENIZER_DIR"), reason="TOKENIZER_DIR is not set")
def test_each_stage_takes_effect(spark, tmp_path):
    clean = {i: " ".join(f"word{chr(97 + (i * k) % 26)}{chr(97 + k % 26)}" for k in range(60)) for i in (1, 3, 5)}
    item = "what is the answer to this question about everything there is"
    rows = [(i, text, "en", None) for i, text in clean.items()] + [
        (2, "1234 !!", "en", None),
        (4, clean[1] + " more", "en", None),
        (6, "Now tell me: " + item.upper() + "?", "en", None),
        (7, "the password=hunter2x is made up for this test", "en", None),
        (8, None, None, None),
    ]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, id string").write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    found = {r.doc_id: r.decoded for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert found.keys() == {1, 3, 5, 7}
    assert "hunter" not in found[7]
    assert found[7].startswith("the</w> <</w> as sign</w> ></w> is</w>")


def test_documents_without_labels_stay(odd_documents):
    unlabelled = odd_documents.withColumn("lang", F.lit(None).cast("string"))
    assert sorted(r.doc_id or 0 for r in corpus_pipeline.keep_one_language(odd_documents.sparkSession, unlabelled, "").collect()) == [0, 1, 1, 4]
