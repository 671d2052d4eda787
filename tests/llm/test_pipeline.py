"""The corpus pipeline as a whole: what each stage keeps, and that every kept token is packed."""

import corpus_pipeline
from pyspark.sql import functions as F


def test_stages_on_odd_rows(spark, odd):
    docs = spark.read.parquet(f"{odd}/documents.parquet")
    columns, kept = docs.dtypes, [docs.count()]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, odd).cache()
        assert docs.dtypes == columns
        kept.append(docs.count())
        assert docs.select("doc_id").distinct().count() == kept[-1]
    assert kept == sorted(kept, reverse=True) and kept[-1] > 0.7 * kept[0]
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, odd)
    whole = packed.groupBy("doc_id").agg(F.sum(F.octet_length("ids") / 4).alias("n"), F.max("doc_tokens").alias("doc_tokens"))
    assert whole.where("n = doc_tokens").count() == kept[-1]


def test_empty_corpus(spark, odd):
    docs = spark.read.parquet(f"{odd}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, odd).count() == 0


def test_corpus_without_languages_stays(spark):
    texts = ["plain words", "слова", "12 34 !!", "", None]
    docs = spark.createDataFrame([(i, t, None) for i, t in enumerate(texts)], "doc_id bigint, text string, lang string")
    assert sorted(r.doc_id for r in corpus_pipeline.language_id(spark, docs, "").collect()) == [0, 1]
