"""Preparation of a training corpus: from raw documents to packed token sequences.

Every stage works on all documents that the one before it kept. Stages take and return the columns of the documents table; the
last returns the packed pieces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callpulse.llm import host_rules, language, minhash_dedup, packing, window_dedup
from callpulse.llm.anchors import with_marks
from callpulse.llm.jobs import rank_file
from callpulse.llm.storage import stored

MIN_LANGUAGE_SHARE = 0.4


def without(spark: SparkSession, docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """The documents whose ids are not rejected; texts stay where they are while the list is small."""
    return with_marks(docs, stored(spark, rejected.select("doc_id"), "rejected"), "left_anti")


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the base rules or come from hosts with a poor record."""
    return without(spark, docs, host_rules.judge(spark, docs).where("NOT kept"))


def language_id(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without a letter, or so mixed that no language has a fair share.

    Without any labelled document no language can be learned, and only those without a letter go.
    """
    names, model = language.fit(spark, docs.select("doc_id", "text", "lang"))
    if not names:
        return without(spark, docs, docs.where(~F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))))
    told = language.predict(spark, docs, names, model)
    return without(spark, docs, told.where((F.col("lang_pred") == language.UNKNOWN) | (F.col("share") < MIN_LANGUAGE_SHARE)))


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document of smallest id of every group of near-duplicates."""
    return without(spark, docs, minhash_dedup.near_duplicates(spark, docs).where("doc_id <> component_id"))


def repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that an earlier document has; the rest of each text keeps its line breaks and indentation."""
    cut = window_dedup.remove_repeats(spark, docs, carry=docs.columns, layout=True)
    text = F.when(F.col("n_removed") > 0, F.col("kept").cast("string")).otherwise(F.col("text"))
    return cut.withColumn("text", text).withColumn("n_chars", F.coalesce(F.length("text"), F.lit(0)).cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token sequences of at most 2048 ids."""
    return packing.pack(spark, docs, rank_file())


STAGES = [
    ("quality rules", quality_rules),
    ("language ID", language_id),
    ("near duplicates", near_duplicates),
    ("repeated passages", repeated_passages),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages on the documents of a folder, each written as Parquet and read again by the next."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(spark, stage(spark, docs, sf_dir), name.replace(" ", "_"))
    return docs
