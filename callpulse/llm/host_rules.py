"""Quality rules for documents and for the hosts they come from, with DataFrame functions only.

A document fails the base rules if it is very short or mostly repeats itself. Failures of several softer rules are
counted per host. A host's failure rate is shrunk towards the corpus by a beta prior fitted to all hosts, so that a host
with few documents is not judged by chance; documents of hosts with a high shrunk rate are rejected too.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from callpulse.llm.storage import stored

SPACES = r"[ \t-\r]+"
WINDOW = 8
# Soft rules, as shares of a document's words or characters, and the host rate from which documents go.
MAX_SYMBOL_SHARE = 0.1
MAX_DUP_LINES = 0.3
HOST_MAX_RATE = 0.5


def let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once per row, however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def repeated_words(words: Column) -> Column:
    """Number of words that lie in an 8-word window occurring at least twice in the same text.

    Sorting the windows by hash brings equal ones together; the starts of repeated windows, in order, then give the
    words they cover. Work grows with n log n for a text of n words.
    """
    def covered(starts: Column) -> Column:
        steps = F.transform(starts, lambda at, i: F.least(F.lit(WINDOW), F.coalesce(F.get(starts, i + 1) - at, F.lit(WINDOW))))
        return F.aggregate(steps, F.lit(0).cast("long"), lambda total, x: total + x)

    def repeats(hashes: Column) -> Column:
        ordered = F.array_sort(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        twice = let(ordered, lambda s: F.transform(F.filter(
            F.transform(s, lambda x, i: F.struct(x["i"].alias("at"), ((F.get(s, i - 1)["h"] == x["h"]) | F.coalesce(F.get(s, i + 1)["h"] == x["h"], F.lit(False))).alias("same"))),
            lambda x: x["same"]), lambda x: x["at"]))
        return let(F.sort_array(twice), covered)

    single = F.transform(words, lambda w: F.xxhash64(w))
    windows = let(single, lambda h: F.transform(F.sequence(F.lit(0), F.size(h) - WINDOW), lambda i: F.xxhash64(*[F.get(h, i + k) for k in range(WINDOW)])))
    return F.when(F.size(words) <= WINDOW, F.lit(0).cast("long")).otherwise(
        let(windows, lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), F.lit(0).cast("long")).otherwise(repeats(h))))


def rule_counts(docs: DataFrame) -> DataFrame:
    """Per document: host (``source``), word and symbol counts and repetition. A null text has no words."""
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^ \t-\r]"))
    return (docs.select("doc_id", F.col("source").alias("host"), text.alias("text"))
            .select("doc_id", "host",
                    F.length(F.regexp_replace("text", SPACES, "")).cast("long").alias("word_chars"),
                    (F.length("text") - F.length(F.regexp_replace("text", r"[#*$%&|<>]+", ""))).cast("long").alias("n_symbols"),
                    let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
                    let(F.array_remove(F.split("text", SPACES), ""),
                        lambda w: F.struct(F.size(w).cast("long").alias("n_words"), repeated_words(w).alias("n_repeat_words"))).alias("w"))
            .select("doc_id", "host", "w.n_words", "word_chars", "n_symbols", "n_dup_lines", "w.n_repeat_words"))


def host_verdicts(counts: DataFrame) -> DataFrame:
    """Per host: documents, soft and base failures, the shrunk failure rate and whether its documents are kept.

    The prior's mean and strength come from the mean and variance of the hosts' rates (method of moments), less the
    variance that sampling alone explains. One host, or hosts that do not differ, give a prior as strong as a host of
    average size.
    """
    hosts = counts.where("host IS NOT NULL").groupBy("host").agg(F.count("*").alias("docs"), F.sum(F.col("failed").cast("long")).alias("failures"))
    rate = F.col("failures") / F.col("docs")
    prior = (hosts.agg(F.avg(rate).alias("mean"), F.coalesce(F.var_pop(rate), F.lit(0.0)).alias("spread"),
                       F.avg(1 / F.col("docs")).alias("inverse"), F.avg("docs").alias("size"))
             .withColumn("chance", F.col("mean") * (1 - F.col("mean")) * F.col("inverse"))
             .withColumn("real", F.col("spread") - F.col("chance"))
             .select("mean", F.when(F.col("real") > 1e-9, F.greatest(F.lit(1.0), F.col("mean") * (1 - F.col("mean")) / F.col("real") - 1))
                     .otherwise(F.col("size")).alias("strength")))
    shrunk = (F.col("failures") + F.col("mean") * F.col("strength")) / (F.col("docs") + F.col("strength"))
    return (hosts.join(F.broadcast(prior)).withColumn("host_rate", shrunk)  # the prior is one row
            .select("host", "docs", "failures", "host_rate", (F.col("host_rate") <= HOST_MAX_RATE).alias("host_kept")))


def judge(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """One row per document with its counts, ``base_failed``, its host's shrunk failure rate and ``kept``.

    Documents without a host are judged by the base rules alone. Needs doc_id, text and source; other columns are
    ignored. An empty table gives an empty result.
    """
    counts = rule_counts(docs)
    base = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    symbols = F.col("n_symbols") > MAX_SYMBOL_SHARE * F.col("word_chars")
    counts = stored(spark, counts.withColumn("base_failed", base).withColumn("failed", base | symbols | (F.col("n_dup_lines") * 10 > MAX_DUP_LINES * F.col("n_words"))), "rules")
    verdicts = host_verdicts(counts).select("host", "host_rate", "host_kept")
    return (counts.join(verdicts, "host", "left")  # a hot host's documents are split by adaptive skew handling
            .withColumn("kept", ~F.col("base_failed") & F.coalesce("host_kept", F.lit(True))))
