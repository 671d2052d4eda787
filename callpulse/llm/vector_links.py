"""Near-duplicate embeddings by product quantisation, every link confirmed exactly.

The vectors of a label are dealt into inverted lists around coarse centroids. A list that is still long is split again around
centroids of its own, so lists stay short however many vectors there are, and no index passes through the driver. A query is
sent to every list that a linked vector is likely to live in. A link is a short step, and the plane between two centroids is
crossed by the step's part across it: how large that is follows from how the vectors of the list spread in that direction.

In a list, the entries' residuals are coded subspace by subspace. Distances come from lookup tables, less each entry's known
coding error, so nothing within reach is ruled out; what remains is compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from callpulse.llm.components import connected_components
from callpulse.llm.storage import stored

MIN_COSINE = 0.93
LIST_ENTRIES = 1_000  # a list with more entries is split again
FANOUT, LEVELS = 64, 8  # lists that one list is split into at most, and how often
SAMPLE_VECTORS = 4_000  # a list's centroids are fitted to about this many of its entries, chosen by a hash of the id
SUBSPACES, CODES = 8, 32
STEP_DEVIATIONS = 2.5  # how far a step across a plane is followed, in standard deviations
BLOCK = 2_000  # rows that a task deals out, and entries and queries that it compares, at once
ROW = "label string, list string, entry boolean, id bigint, copies bigint, vector binary"


def nearest(x: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return ((centroids ** 2).sum(axis=1) - 2 * x @ centroids.T).argmin(axis=1)


def kmeans(x: np.ndarray, k: int, rounds: int = 8) -> np.ndarray:
    """Centroids by Lloyd's method from a fixed start; fewer than ``k`` if there are fewer vectors."""
    centroids = x[np.random.default_rng(7).permutation(len(x))[:k]]
    for _ in range(rounds):
        member = (nearest(x, centroids)[:, None] == np.arange(len(centroids))).astype(float)
        size = member.sum(axis=0)[:, None]
        centroids = np.where(size > 0, member.T @ x / np.maximum(size, 1), centroids)
    return np.unique(centroids, axis=0)


def unit(packed: pd.Series) -> np.ndarray:
    """Packed vectors of one length as rows of length 1."""
    values = np.frombuffer(b"".join(packed)).reshape(len(packed), -1)
    values = values / np.abs(values).max(axis=1, keepdims=True)  # keeps squares finite
    return values / np.linalg.norm(values, axis=1, keepdims=True)


def slack(sample: np.ndarray, coarse: np.ndarray, reach: float) -> np.ndarray:
    """For every two centroids, how much nearer to the first a vector may be if a linked one is nearer to the second.

    In squared distances. Steps are taken to spread over the directions as the sample does around its centroids.
    """
    residual = sample - coarse[nearest(sample, coarse)]
    total = (residual ** 2).sum()
    along = residual @ coarse.T
    spread = along.T @ along
    across = np.maximum(np.diag(spread)[:, None] + np.diag(spread) - 2 * spread, 0)
    apart = np.sqrt(((coarse[:, None] - coarse[None]) ** 2).sum(axis=2))
    return 2 * reach * (np.minimum(apart, STEP_DEVIATIONS * np.sqrt(across / total)) if total > 0 else apart) + 1e-9


class Codes:
    """Residual codes of a list's entries, one for each subspace, and each entry's distance from what its codes stand for."""

    def __init__(self, entries: np.ndarray) -> None:
        self.centre = entries.mean(axis=0)
        residual = entries - self.centre
        self.parts = [p for p in np.array_split(np.arange(entries.shape[1]), SUBSPACES) if len(p)]
        self.books = [kmeans(residual[:, p], CODES) for p in self.parts]
        self.codes = [nearest(residual[:, p], book) for p, book in zip(self.parts, self.books)]
        self.error = np.sqrt(sum(((residual[:, p] - book[code]) ** 2).sum(axis=1) for p, book, code in zip(self.parts, self.books, self.codes)))

    def close(self, queries: np.ndarray, reach: float) -> np.ndarray:
        """Pairs of query and entry that the codes cannot rule out."""
        distance = np.zeros((len(queries), len(self.error)))
        for p, book, code in zip(self.parts, self.books, self.codes):
            table = (((queries - self.centre)[:, None, p] - book[None]) ** 2).sum(axis=2)
            distance += table[:, code]
        return np.sqrt(distance) <= reach + self.error + 1e-6


def cosines(a: np.ndarray, b: np.ndarray, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """Products of the rows ``i`` of ``a`` with the rows ``j`` of ``b``, a few million components at a time."""
    pieces = np.array_split(np.arange(len(i)), 1 + len(i) * a.shape[1] // 4_000_000)
    return np.concatenate([np.einsum("ij,ij->i", a[i[piece]], b[j[piece]]) for piece in pieces])


def roots(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Smallest position reachable from each of ``n`` positions over the links (a, b)."""
    root = np.arange(n)
    while True:
        low = np.minimum(root[a], root[b])
        new = root.copy()
        np.minimum.at(new, a, low)
        np.minimum.at(new, b, low)
        new = new[new]
        if (new == root).all():
            return root
        root = new


def pack(values: np.ndarray) -> bytes:
    return np.asarray(values, dtype=np.float64).tobytes()


def usable(vector: Column) -> Column:
    """Whether a vector has finite components only, and not all of them zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vector.isNotNull() & finite & F.exists(vector, lambda x: x != 0)


def inverted_lists(spark: SparkSession, classes: DataFrame, reach: float) -> DataFrame:
    """Every vector in the list it lives in (``entry``) and in all others where a vector within ``reach`` is likely to live."""
    def fit(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        sample = unit(rows["vector"])
        coarse = kmeans(sample, int(min(FANOUT, np.ceil(2 * rows["entries"].iloc[0] / LIST_ENTRIES))))
        return pd.DataFrame({"label": [key[0]], "list": [key[1]], "coarse": [pack(coarse)], "slack": [pack(slack(sample, coarse, reach))]})

    def deal(_: tuple, rows: pd.DataFrame, fitted: pd.DataFrame) -> pd.DataFrame:
        if fitted.empty or rows.empty:  # no entry was sampled: the list stays as it is
            return rows[["label", "list", "entry", "id", "copies", "vector"]]
        x = unit(rows["vector"])
        coarse = np.frombuffer(fitted["coarse"].iloc[0]).reshape(-1, x.shape[1])
        allowed = np.frombuffer(fitted["slack"].iloc[0]).reshape(len(coarse), -1)
        far = (coarse ** 2).sum(axis=1) - 2 * x @ coarse.T
        home = far.argmin(axis=1)
        row, place = np.nonzero(far - far.min(axis=1, keepdims=True) <= allowed[home])
        out = rows.iloc[row]
        return out.assign(list=out["list"] + "." + place.astype(str), entry=out["entry"] & (home[row] == place))[["label", "list", "entry", "id", "copies", "vector"]]

    # vectors of different lengths are never linked
    lists = classes.select("label", F.octet_length("vector").cast("string").alias("list"), F.lit(True).alias("entry"), "id", "copies", "vector")
    for level in range(LEVELS):
        sizes = lists.groupBy("label", "list").agg(F.count_if("entry").alias("entries"), F.ceil(F.count("*") / BLOCK).cast("int").alias("parts"))
        long = stored(spark, sizes.where(F.col("entries") > LIST_ENTRIES), "long")
        if long.isEmpty():
            break
        rows = lists.join(long, ["label", "list"])
        chosen = F.pmod(F.xxhash64("id", F.lit(level)), F.lit(1_000_003)) * F.col("entries") <= 1_000_003 * SAMPLE_VECTORS
        fitted = stored(spark, rows.where(F.col("entry") & chosen).select("label", "list", "entries", "vector").groupBy("label", "list")
                        .applyInPandas(fit, "label string, list string, coarse binary, slack binary"), "centroids")
        fitted = fitted.join(long, ["label", "list"]).withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        keys = ["label", "list", "part"]
        dealt = (rows.withColumn("part", F.pmod(F.xxhash64("id"), "parts").cast("int")).groupBy(*keys)
                 .cogroup(fitted.select(*keys, "coarse", "slack").groupBy(*keys)).applyInPandas(deal, ROW))
        lists = stored(spark, dealt.union(lists.join(long, ["label", "list"], "left_anti").select(*dealt.columns)), "lists")
    return lists


def linked_vectors(spark: SparkSession, vectors: DataFrame, min_cosine: float = MIN_COSINE) -> DataFrame:
    """(vec_id, n_links, component_id) for every vector: how many others it is linked with, and the smallest id reachable.

    Vectors are linked if their labels are equal, neither is null, their lengths are equal and their cosine is at least
    ``min_cosine``. Unusable vectors are alone. Equal vectors are one class, compared once and counted as often as they occur.
    """
    reach = float(np.sqrt(2 - 2 * min_cosine))
    every = vectors.select("vec_id", "label", F.col("embedding").cast("array<double>").alias("vector"))

    def to_bytes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch.assign(vector=[pack(v) for v in batch["vector"]])

    good = every.where(F.col("label").isNotNull() & usable(F.col("vector")))
    good = stored(spark, good.select("vec_id", F.col("label").cast("string").alias("label"), "vector").mapInPandas(to_bytes, "vec_id bigint, label string, vector binary"), "vectors")
    classes = stored(spark, good.groupBy("label", "vector").agg(F.min("vec_id").alias("id"), F.count("*").alias("copies")), "classes")
    alone = every.select("vec_id")
    if classes.isEmpty():
        return alone.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))

    def compare(_: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        entries, queries = rows[rows["entry"]], rows[~rows["entry"]]
        if entries.empty or queries.empty:
            return pd.DataFrame({"id": [], "links": [], "root": []}, dtype="int64")
        a, b = unit(queries["vector"]), unit(entries["vector"])
        qi, ei, copies = queries["id"].to_numpy(), entries["id"].to_numpy(), entries["copies"].to_numpy()
        codes, links, found = Codes(b), np.zeros(len(a), dtype=np.int64), []
        for at in range(0, len(a), 256):
            part = slice(at, at + 256)
            i, j = np.nonzero(codes.close(a[part], reach))
            good = (cosines(a[part], b, i, j) >= min_cosine) & (qi[part][i] != ei[j])
            i, j = i[good], j[good]
            np.add.at(links, i + at, copies[j])
            found.append((i + at, j))
        ids, place = np.unique(np.concatenate([qi, ei]), return_inverse=True)
        i, j = (np.concatenate([f[k] for f in found]) for k in (0, 1))
        root = roots(len(ids), place[i], place[len(qi) + j])
        own = pd.DataFrame({"id": qi, "links": links, "root": ids[root[place[:len(qi)]]]})
        return pd.concat([own, pd.DataFrame({"id": ids, "links": 0, "root": ids[root]}).query("id != root")])

    rows = inverted_lists(spark, classes, reach)
    # long lists are compared block by block: every block of entries meets every block of queries
    blocks = [F.ceil(n / BLOCK).cast("int").alias(name) for n, name in ((F.count_if("entry"), "entry_blocks"), (F.count("*"), "query_blocks"))]
    rows = rows.join(rows.groupBy("label", "list").agg(*blocks).where("entry_blocks > 0"), ["label", "list"])
    def part(of: str) -> Column:
        return F.pmod(F.xxhash64("id"), F.col(of)).cast("int")

    entries = rows.where("entry").withColumn("e", part("entry_blocks")).withColumn("q", F.explode(F.sequence(F.lit(0), F.col("query_blocks") - 1)))
    queries = rows.withColumn("entry", F.lit(False)).withColumn("q", part("query_blocks")).withColumn("e", F.explode(F.sequence(F.lit(0), F.col("entry_blocks") - 1)))
    found = stored(spark, entries.unionByName(queries).select("label", "list", "e", "q", "entry", "id", "copies", "vector")
                   .groupBy("label", "list", "e", "q").applyInPandas(compare, "id bigint, links bigint, root bigint"), "found")
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    joined = connected_components(spark, found.where("id <> root").select(F.col("id").alias("a"), F.col("root").alias("b")))
    per_class = (classes.join(links, "id", "left").join(joined, "id", "left")
                 .select("label", "vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "id").alias("component_id")))
    per_vector = good.join(per_class, ["label", "vector"]).select("vec_id", "n_links", "component_id")
    return alone.join(per_vector, "vec_id", "left").select("vec_id", F.coalesce("n_links", F.lit(0).cast("long")).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"))
