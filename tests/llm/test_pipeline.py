"""The whole pipeline on the sample documents and on odd rows."""

import os

import corpus_pipeline
from ledgerspark.llm.staging import stored


def test_stages_keep_the_columns_and_pack_what_is_left(spark, data_root, odd_documents):
    sample = os.path.join(data_root, "sf0.001")
    documents = spark.read.parquet(f"{sample}/documents.parquet")
    odd = odd_documents.selectExpr("doc_id + 1000000 as doc_id", "text", "lang", "source", "cast(length(text) as long) as n_chars")
    docs = stored(documents.union(odd), "sample")
    kept = [docs.count()]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stored(stage(spark, docs, sample), "stage")
        assert docs.columns == documents.columns
        kept.append(docs.count())
    assert kept[0] > kept[2] > kept[3] and kept[4] >= kept[3] > 0
    ids = {r["doc_id"] for r in docs.select("doc_id").distinct().collect()}
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, sample)
    assert {r["doc_id"] for r in packed.select("doc_id").distinct().collect()} == ids
