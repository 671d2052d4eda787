"""Toxicity scores from a small convolutional text classifier, trained with numpy.

Words are hashed to embeddings; filters one to three words wide slide over the whole text, and each keeps its strongest
response. A logistic layer turns these into a probability. Thresholds are calibrated for each language, which is itself told
from the text, on all labelled documents that the filters were not trained on. Scores are stretched so that every language's
threshold lies at ``THRESHOLD``.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callpulse.llm import language
from callpulse.llm.textscan import Slice, slices, words

SAMPLE_DOCS = 4_500  # labelled documents that the filters are trained on, at most about this many, half of them toxic
TRAINED_SHARE = 0.75  # of the labelled documents, at most; the others are left for the thresholds
BINS, LEAST_TOXIC = 1_000, 30  # of a histogram of probabilities; toxic documents that a language needs for a threshold of its own
BUCKETS, WIDTH, FILTERS, SIZES = 1 << 15, 16, 16, (1, 2, 3)
THRESHOLD = 0.7
EPOCHS, BATCH, RATE = 14, 32, 0.05


def tokens(part: Slice) -> tuple[np.ndarray, np.ndarray]:
    """Embedding rows of the words of a slice, and each document's range of words."""
    found = words(part, letters=True)
    return (found.hashes >> np.uint64(49)).astype(np.int32), found.offsets


class TextFilters:
    """Embeddings, filters and output weights, trained by Adagrad on the filters' strongest responses.

    Embeddings start near zero, so that words without evidence hardly move a filter.
    """

    def __init__(self, seed: int = 1) -> None:
        random = np.random.default_rng(seed)
        self.embed = random.normal(0, 0.01, (BUCKETS, WIDTH)).astype(np.float32)
        self.filters = [random.normal(0, 0.5, (size * WIDTH, FILTERS)).astype(np.float32) for size in SIZES]
        self.bias = np.zeros(len(SIZES) * FILTERS, dtype=np.float32)
        self.out = random.normal(0, 0.1, len(SIZES) * FILTERS + 1).astype(np.float32)

    def respond(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For one text, every filter's strongest response and where it starts; short texts are padded with bucket 0."""
        ids = np.concatenate([ids, np.zeros(max(0, SIZES[-1] - len(ids)), dtype=ids.dtype)])
        x = self.embed[ids]
        best, at = [], []
        for size, weights in zip(SIZES, self.filters):
            n = len(x) - size + 1
            z = x[:n] @ weights[:WIDTH]
            for k in range(1, size):
                z += x[k:k + n] @ weights[k * WIDTH:(k + 1) * WIDTH]
            where = z.argmax(axis=0)
            best.append(z[where, np.arange(FILTERS)])
            at.append(where)
        return np.maximum(np.concatenate(best) + self.bias, 0), np.concatenate(at)

    def probability(self, ids: np.ndarray) -> float:
        """Works through long texts in overlapping pieces, so memory does not grow with the text."""
        piece = 20_000
        pooled = np.max([self.respond(ids[i:i + piece + SIZES[-1]])[0] for i in range(0, max(1, len(ids)), piece)], axis=0)
        return float(1 / (1 + np.exp(-np.clip(pooled @ self.out[:-1] + self.out[-1], -30, 30))))

    def train(self, texts: list[np.ndarray], labels: np.ndarray, seed: int = 2) -> None:
        random = np.random.default_rng(seed)
        state = {name: np.full_like(value, 1e-3) for name, value in self.weights().items()}
        for _ in range(EPOCHS):
            order = random.permutation(len(texts))
            for start in range(0, len(order), BATCH):
                grads = {name: np.zeros_like(value) for name, value in self.weights().items() if name != "embed"}
                rows, values = [], []
                for i in order[start:start + BATCH]:
                    ids = np.concatenate([texts[i], np.zeros(max(0, SIZES[-1] - len(texts[i])), dtype=np.int32)])
                    pooled, at = self.respond(ids)
                    slope = 1 / (1 + np.exp(-np.clip(pooled @ self.out[:-1] + self.out[-1], -30, 30))) - labels[i]
                    grads["out"] += slope * np.append(pooled, 1)
                    back = slope * self.out[:-1] * (pooled > 0)
                    grads["bias"] += back
                    for k, size in enumerate(SIZES):
                        part = slice(k * FILTERS, (k + 1) * FILTERS)
                        seen = ids[at[part][:, None] + np.arange(size)]  # filters x words
                        grads[f"filter{k}"] += (self.embed[seen].reshape(FILTERS, -1) * back[part][:, None]).T
                        rows.append(seen.ravel())
                        values.append((self.filters[k].T * back[part][:, None]).reshape(-1, WIDTH))
                used, place = np.unique(np.concatenate(rows), return_inverse=True)
                embed = np.zeros((len(used), WIDTH), dtype=np.float32)
                np.add.at(embed, place, np.concatenate(values))
                state["embed"][used] += embed ** 2
                self.embed[used] -= RATE * embed / np.sqrt(state["embed"][used])
                for name, grad in grads.items():
                    state[name] += grad ** 2
                    self.weights()[name] -= RATE * grad / np.sqrt(state[name])

    def weights(self) -> dict[str, np.ndarray]:
        return {"embed": self.embed, "bias": self.bias, "out": self.out, **{f"filter{k}": f for k, f in enumerate(self.filters)}}


def best_threshold(toxic: np.ndarray, clean: np.ndarray) -> float:
    """Middle of the gap between two occupied bins where the F1 score is highest, from weights by bin of probability."""
    used = np.flatnonzero(toxic + clean)[::-1]
    score = 2 * np.cumsum(toxic[used]) / (np.cumsum((toxic + clean)[used]) + toxic.sum() + 1e-9)
    at = int(score.argmax())
    below = used[at + 1] + 1 if at + 1 < len(used) else 0
    return float(np.clip((used[at] + below) / 2 / BINS, 0.02, 0.98))


def spoken(text: np.ndarray, model: np.ndarray) -> int:
    """Index of the language whose trigrams fit best; -1 without a language or for a text of fewer than three bytes."""
    return int(model[:, language.trigrams(text)].sum(axis=1).argmax()) if len(text) > 2 and len(model) else -1


class Classifier:
    """Trained filters with a threshold for every language."""

    def __init__(self, net: TextFilters, languages: np.ndarray) -> None:
        self.net, self.languages = net, languages
        self.general, self.thresholds = 0.5, {}

    def judge(self, texts: pa.Array) -> Iterator[tuple[float, int]]:
        """Probability and language of every text."""
        for part in slices(texts):
            ids, offsets = tokens(part)
            for i in range(len(part)):
                yield self.net.probability(ids[offsets[i]:offsets[i + 1]]), spoken(part.data[part.offsets[i]:part.offsets[i + 1]], self.languages)

    def calibrate(self, counts: np.ndarray, toxic_weight: float) -> None:
        """Set the thresholds from rows of language, bin, toxic and number of documents."""
        def histogram(rows: np.ndarray) -> list[np.ndarray]:
            return [np.bincount(rows[rows[:, 2] == toxic, 1], rows[rows[:, 2] == toxic, 3] * weight, BINS) for toxic, weight in ((1, toxic_weight), (0, 1.0))]

        if (counts[:, 2] == 1).any():
            self.general = best_threshold(*histogram(counts))
        for spoken_in in np.unique(counts[:, 0]):
            rows = counts[counts[:, 0] == spoken_in]
            if rows[rows[:, 2] == 1, 3].sum() >= LEAST_TOXIC:
                self.thresholds[int(spoken_in)] = best_threshold(*histogram(rows))

    def score(self, probability: float, spoken_in: int) -> float:
        p, t = probability, self.thresholds.get(spoken_in, self.general)
        return THRESHOLD * p / t if p < t else THRESHOLD + (1 - THRESHOLD) * (p - t) / (1 - t)


def fit(spark: SparkSession, docs: DataFrame, labels: DataFrame, sample_docs: int = SAMPLE_DOCS) -> Classifier | None:
    """Train on the texts of ``docs`` (doc_id, text, lang) that ``labels`` (doc_id, toxic) marks 0 or 1; None if a class is missing.

    At most about ``sample_docs`` documents, half of each class and chosen by a hash of the id, reach the driver. They are chosen
    before their texts are read, so no text is shuffled. All other labelled documents are scored where they lie and counted by
    language and probability; only these counts, which do not grow with the corpus, reach the driver for the thresholds.
    ``lang`` teaches the model that tells languages apart and nothing else.
    """
    docs = docs.where("text IS NOT NULL")
    labels = labels.where("toxic IN (0, 1)").select("doc_id", F.col("toxic").cast("int").alias("toxic")).distinct()
    labelled = docs.select("doc_id").join(labels, "doc_id")
    sizes = {r["toxic"]: r["count"] for r in labelled.groupBy("toxic").count().collect()}
    if not sizes.get(0) or not sizes.get(1):
        return None
    share = {k: min(TRAINED_SHARE, sample_docs / 2 / sizes[k]) for k in (0, 1)}
    trained = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_003)) < F.when(F.col("toxic") == 1, share[1]).otherwise(share[0]) * 1_000_003
    sample = F.broadcast(labelled.where(trained).distinct())  # about sample_docs ids
    rows = docs.join(sample, "doc_id").select("doc_id", "text", "toxic").toPandas().sort_values("doc_id")
    _, languages = language.fit(spark, docs.select("doc_id", "text", "lang"), 1_000)
    net = TextFilters()
    ids = []
    for part in slices(pa.array(rows["text"], pa.string())):
        found, offsets = tokens(part)
        ids += [found[a:b] for a, b in zip(offsets[:-1], offsets[1:])]
    net.train(ids, rows["toxic"].to_numpy(dtype=np.float32))
    model = Classifier(net, languages)

    def bins(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            judged = np.array([(spoken_in, min(int(p * BINS), BINS - 1)) for p, spoken_in in model.judge(batch.column(1))], dtype=np.int32).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(judged[:, 0]), pa.array(judged[:, 1])], ["doc_id", "spoken_in", "bin"])

    judged = docs.select("doc_id", "text").mapInArrow(bins, "doc_id bigint, spoken_in int, bin int")
    counts = judged.join(labels.where(~trained), "doc_id").groupBy("spoken_in", "bin", "toxic").count().toPandas()
    # more of the toxic documents were taken for training, so each of those left stands for more
    model.calibrate(counts.to_numpy(dtype=np.int64), (1 - share[0]) / (1 - share[1]))
    return model


def predict(spark: SparkSession, docs: DataFrame, model: Classifier | None) -> DataFrame:
    """(doc_id, score) for every document from its whole text; null counts as empty. Without a model every score is 0."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = np.array([model.score(*judged) for judged in model.judge(batch.column(1))]) if model else np.zeros(len(batch))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores)], ["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id bigint, score double")
