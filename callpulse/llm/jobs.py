"""Entry points of the corpus operators: each takes the Spark session and a folder with the tables it names."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from callpulse.llm import bpe, fill_middle, host_rules, language, licenses, minhash_dedup, packing, suffix_dedup, token_counts, toxicity, vector_links, window_dedup
from callpulse.llm.storage import documents


def rank_file(tokenizer_dir: str | None = None) -> str:
    """The byte-level vocabulary in a folder of tokenizer files, by default the one that TOKENIZER_DIR names."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def piece_model(tokenizer_dir: str | None = None) -> str:
    """The subword model in a folder of tokenizer files, by default the one that TOKENIZER_DIR names."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def fold(of: int) -> Column:
    """A document's fold: the CRC of its id, as text, modulo the number of folds."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % of


def host_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality counts of every document, and whether its own rules and its host's record let it stay."""
    judged = host_rules.judge(spark, documents(spark, data_dir, "doc_id", "text", "source"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "host_rate")


def token_round_trip(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token count of every document with digests of its ids and of the text decoded from them."""
    coded = bpe.encode_and_decode(spark, documents(spark, data_dir, "doc_id", "text"), rank_file(tokenizer_dir))
    return coded.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def packed_sequences(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Where every piece of every document lies in the training sequences, with a checksum of its ids."""
    pieces = packing.pack(spark, documents(spark, data_dir, "doc_id", "text"), rank_file(tokenizer_dir))
    return pieces.select("doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("length"), F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def document_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main language of every document; fold 2 of 4 is held out from learning."""
    docs = documents(spark, data_dir, "doc_id", "text", "lang").withColumn("held_out", fold(4) == 2)
    names, model = language.fit(spark, docs.where("NOT held_out"))
    return language.predict(spark, docs, names, model).select("doc_id", (fold(4) == 2).alias("held_out"), "lang_pred", "score", "share")


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes removed from every document as parts of 400-byte strings that occur elsewhere, with a digest of the rest."""
    cut = suffix_dedup.remove_strings(spark, documents(spark, data_dir, "doc_id", "text"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document; fold 1 of 3 is held out from learning."""
    docs = documents(spark, data_dir, "doc_id", "text", "lang")
    model = toxicity.fit(spark, docs.where(fold(3) != 1), spark.read.parquet(f"{data_dir}/labels.parquet"))
    scores = toxicity.predict(spark, docs, model)
    return scores.select("doc_id", (fold(3) == 1).alias("held_out"), "score", (F.col("score") >= toxicity.THRESHOLD).cast("int").alias("predicted"))


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and component of every embedding among those of its label."""
    linked = vector_links.linked_vectors(spark, spark.read.parquet(f"{data_dir}/embeddings.parquet"))
    return linked.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words removed from every document as parts of passages that an earlier one has, with a digest of the rest."""
    cut = window_dedup.remove_repeats(spark, documents(spark, data_dir, "doc_id", "text"))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence sentences found in every document and the licences they amount to."""
    return licenses.scan_licenses(documents(spark, data_dir, "doc_id", "text"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate group of every document, by shingles of four words."""
    groups = minhash_dedup.near_duplicates(spark, documents(spark, data_dir, "doc_id", "text"), size=4)
    return groups.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def fill_in_middle(spark: SparkSession, data_dir: str) -> DataFrame:
    """How every document is cut for filling in its middle, with digests of the transformed text and of the one restored from it."""
    made = fill_middle.fill_in_middle(documents(spark, data_dir, "doc_id", "text"))
    return made.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2(F.col("output").cast("binary"), 256).alias("output_sha256"),
                       F.sha2(fill_middle.restored(F.col("output"), F.col("form")).cast("binary"), 256).alias("restored_sha256"))


def document_tokens(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None, limit: int = 4096) -> DataFrame:
    """Size of every document in bytes and subword tokens, and whether it exceeds a context of ``limit`` tokens."""
    docs = documents(spark, data_dir, "doc_id", "text")
    return (token_counts.token_counts(spark, docs, piece_model(tokenizer_dir))
            .select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit")))
