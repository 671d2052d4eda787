"""Language identification as a mixture: a text may be written in several languages at once.

Each language has a distribution of hashed byte trigrams, learned from labelled documents. Expectation-maximisation finds
the proportions of the languages that explain a document's trigrams best. Languages enter the set one at a time, as long as
the gain in likelihood outweighs a penalty that grows with the document's length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callpulse.llm.textscan import lower_bytes, slices

BUCKETS = 1 << 16
SAMPLE_DOCS = 5_000  # labelled documents per language that the trigram counts come from
PENALTY = 12.0  # log-likelihood that another language must gain, per log of the number of trigrams
ITERATIONS = 12
UNKNOWN = "und"


def trigrams(data: np.ndarray) -> np.ndarray:
    """Buckets of all byte trigrams, with A-Z in lower case."""
    x = lower_bytes(data).astype(np.uint32)
    return ((x[:-2] << np.uint32(16) | x[1:-1] << np.uint32(8) | x[2:]) * np.uint32(0x9E3779B1)) >> np.uint32(16)


def fit(spark: SparkSession, labelled: DataFrame, sample_docs: int = SAMPLE_DOCS) -> tuple[list[str], np.ndarray]:
    """Languages and their log-probabilities per bucket, from (doc_id, text, lang).

    About ``sample_docs`` documents per language are counted, chosen by a hash of the id. Only the sums per language and bucket
    reach the driver. Rows without text or language are left out; without any row there are no languages.
    """
    labelled = labelled.where("lang IS NOT NULL AND text IS NOT NULL")
    sizes = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    if not sizes:
        return [], np.zeros((0, BUCKETS), dtype=np.float32)
    names = sorted(sizes)
    share = F.create_map(*[F.lit(x) for name in names for x in (name, min(1.0, sample_docs / sizes[name]))])
    sample = labelled.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_003)) < share[F.col("lang")] * 1_000_003)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            langs = batch.column(1).to_pylist()
            for part in slices(batch.column(0)):
                for i in range(len(part)):
                    text = part.data[part.offsets[i]:part.offsets[i + 1]]
                    if len(text) > 2:
                        sums.setdefault(langs[part.first + i], np.zeros(BUCKETS, dtype=np.int64))[:] += np.bincount(trigrams(text), minlength=BUCKETS)
        for lang, counts in sums.items():
            used = np.flatnonzero(counts)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(used)), pa.array(used, pa.int32()), pa.array(counts[used])], ["lang", "bucket", "n"])

    rows = sample.select("text", "lang").mapInArrow(count, "lang string, bucket int, n bigint").groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas()
    counts = np.full((len(names), BUCKETS), 0.1)
    counts[[names.index(x) for x in rows["lang"]], rows["bucket"].to_numpy(dtype=int)] += rows["n"].to_numpy(dtype=float)
    return names, np.log(counts / counts.sum(axis=1, keepdims=True)).astype(np.float32)


def mixture(likelihood: np.ndarray, counts: np.ndarray, chosen: list[int]) -> tuple[np.ndarray, float]:
    """Proportions of the chosen languages and the log-likelihood they reach, by expectation-maximisation."""
    part = likelihood[chosen]
    share = np.full(len(chosen), 1 / len(chosen))
    for _ in range(ITERATIONS):
        share = share * (part @ (counts / (share @ part)))
        share /= share.sum()
    return share, float(counts @ np.log(share @ part))


def identify(text: np.ndarray, model: np.ndarray) -> tuple[int, float, float]:
    """Index of the main language, its proportion of the text, and the confidence in the choice (0 to 1)."""
    if len(text) < 3:
        text = np.concatenate([text, np.full(3 - len(text), 32, dtype=np.uint8)])
    buckets, counts = np.unique(trigrams(text), return_counts=True)
    logs = model[:, buckets]
    alone = logs @ counts.astype(np.float64)
    best = int(alone.argmax())
    near = np.exp(np.maximum((alone - alone[best]) / 3, -50))  # a byte lies in three trigrams
    confidence = float(1 / near.sum())
    if len(model) == 1:
        return best, 1.0, confidence
    top = logs.max(axis=0)
    likelihood = np.exp((logs - top).astype(np.float64))
    reached, share, chosen = float(alone[best] - top @ counts), np.ones(1), [best]
    penalty = PENALTY * np.log(counts.sum() + 1)
    whole, _ = mixture(likelihood, counts, list(range(len(model))))
    for other in np.argsort(-whole):
        if other in chosen or whole[other] < 0.02:
            continue
        tried, gained = mixture(likelihood, counts, [*chosen, int(other)])
        if gained - reached <= penalty:
            break
        share, reached, chosen = tried, gained, [*chosen, int(other)]
    main = int(share.argmax())
    return chosen[main], float(share[main]), confidence if len(chosen) == 1 else 1.0


def predict(spark: SparkSession, docs: DataFrame, names: list[str], model: np.ndarray) -> DataFrame:
    """(doc_id, lang_pred, share, score) for every document, from the whole text.

    ``share`` is the main language's proportion and ``score`` that times the confidence. A text that is null or has no letter,
    or any text when no language is known, is ``und`` with score 0.
    """
    sent = spark.sparkContext.broadcast(model)  # languages times buckets, whatever the corpus

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = sent.value
        for batch in batches:
            letters = batch.column(2).to_pylist()
            langs, shares, scores = [UNKNOWN] * len(batch), np.zeros(len(batch)), np.zeros(len(batch))
            for part in slices(batch.column(1)):
                for i in range(len(part)):
                    at = part.first + i
                    if letters[at] and names:
                        main, shares[at], sure = identify(part.data[part.offsets[i]:part.offsets[i + 1]], table)
                        langs[at], scores[at] = names[main], shares[at] * sure
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(langs, pa.string()), pa.array(shares), pa.array(scores)], ["doc_id", "lang_pred", "share", "score"])

    return (docs.select("doc_id", "text", F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("has_letter"))
            .mapInArrow(run, "doc_id bigint, lang_pred string, share double, score double"))
