"""Near-duplicate documents by minhash with tensored banding, every link confirmed on full shingle sets.

A document gets two small collections of band keys, each key made of a few minhashes. Table keys are pairs, one key from each
collection: 22 + 22 keys make 484 tables, for the minhashes of 44 bands. A pair of documents meets in a table if they agree on
one key of each side; at a similarity of 0.8 all but about one pair in 50,000 do. Keys that only one document has are dropped
before pairs are formed, so documents without near-duplicates cost 44 rows, not 484.

In a table every document is compared with one leader. A share of the tables comes first, led by the document with the fewest
shingles: among documents that share a passage and little else, whoever is similar to any other is similar to the smallest. Then
come another share and all tables of two, if their documents are still in several components, led by the document that is in most
tables, the centre of a family of texts on one template. Documents of tables that are not settled by then are compared by their
rarest shingles, of which any two similar sets share one. So every similar pair that meets in a table is linked or connected.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from callpulse.llm.anchors import BROADCAST_DOCS
from callpulse.llm.components import connected_components
from callpulse.llm.storage import stored
from callpulse.llm.textscan import Slice, as_long, lists, mix, running_sums, slices, span_hashes, window_hashes, words
from callpulse.operators.joins import bounded_broadcast

SHINGLE_WORDS = 5
MIN_PERCENT = 80
BAND = 4  # minhashes in a band key
BANDS = 22  # band keys on each side
CONFIRMED_AT_ONCE = 500  # pairs whose shingle sets are in memory together
FIRST_SHARE = 8  # one table in so many comes first


def shingle_sets(part: Slice, size: int) -> list[np.ndarray]:
    """Each document's distinct shingle hashes, sorted. A text of fewer words is one shingle; without words there is none."""
    found = words(part, lower=True)
    sums = running_sums(found.hashes)
    windows = window_hashes(sums, size)
    first, last = found.offsets[:-1], found.offsets[1:]
    short = span_hashes(sums, first, last)
    return [np.unique(windows[a:b - size + 1]) if b - a >= size else short[i:i + 1] if b > a else windows[:0]
            for i, (a, b) in enumerate(zip(first.tolist(), last.tolist()))]


def band_keys(sets: list[np.ndarray], bands: int, band: int) -> np.ndarray:
    """A row of band keys for every set; none of the sets may be empty."""
    flat = np.concatenate(sets)
    starts = np.cumsum([0, *map(len, sets[:-1])])
    seeds = mix(np.arange(1, 2 * bands * band + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)) | np.uint64(1)
    keys = np.zeros((bands, len(sets)), dtype=np.uint64)
    for i in range(bands * band):
        keys[i // band] = mix(keys[i // band] * np.uint64(31) + np.minimum.reduceat((flat ^ seeds[2 * i]) * seeds[2 * i + 1], starts))
    return keys.T


def sketches(docs: DataFrame, size: int) -> DataFrame:
    """(doc_id, n_shingles, a, b, bands): set size, a 128-bit fingerprint of the set, and the band keys of both sides."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch.column(1)):
                sets = shingle_sets(part, size)
                count = np.array([len(s) for s in sets])
                a = np.array([s.sum(dtype=np.uint64) for s in sets], dtype=np.uint64)
                b = np.array([mix(s).sum(dtype=np.uint64) for s in sets], dtype=np.uint64)
                some = [s for s in sets if len(s)]
                bands = band_keys(some, 2 * BANDS, BAND).ravel() if some else np.zeros(0, np.uint64)
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(part.first, len(part)), pa.array(count, pa.int64()), pa.array(as_long(a)), pa.array(as_long(b)),
                                                  lists(as_long(bands), np.where(count > 0, 2 * BANDS, 0))], ["doc_id", "n_shingles", "a", "b", "bands"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id bigint, n_shingles bigint, a bigint, b bigint, bands array<bigint>")


def tables(sets: DataFrame) -> DataFrame:
    """(key, doc_id): the tables' rows, without keys of a single document."""
    halves = sets.select("doc_id", F.posexplode("bands").alias("side", "band"))
    shared = halves.groupBy("side", "band").agg(F.count("*").alias("n")).where("n > 1").select("side", "band")
    of_side = [F.collect_list(F.when(here, F.struct("side", "band"))) for here in (F.col("side") < BANDS, F.col("side") >= BANDS)]
    left = halves.join(shared, ["side", "band"]).groupBy("doc_id").agg(of_side[0].alias("x"), of_side[1].alias("y"))
    return left.select("doc_id", F.explode("x").alias("x"), "y").select("doc_id", "x", F.explode("y").alias("y")).select(F.xxhash64("x", "y").alias("key"), "doc_id")


def distinct_tables(rows: DataFrame) -> DataFrame:
    """Rows of the tables of two or more documents, one table for each set of documents: others would give the same pairs again."""
    members = rows.groupBy("key").agg(F.count("*").alias("n"), F.bit_xor(F.xxhash64("doc_id")).alias("members")).where("n > 1")
    return rows.join(members.groupBy("n", "members").agg(F.min("key").alias("key")).select("key"), "key")


def near_in_size(percent: int, a: str, b: str) -> Column:
    """Whether two sets of these sizes can be similar enough at all."""
    return 100 * F.least(a, b) >= percent * F.greatest(a, b)


def stars(rows: DataFrame, order: Column, percent: int) -> DataFrame:
    """Pairs (a, b) of every table's first document by ``order`` and each of the others, unless they are joined already."""
    component = F.col("component") if "component" in rows.columns else F.col("doc_id")
    rows = rows.select("key", "doc_id", "n_shingles", component.alias("component"), order.alias("order"))
    first = rows.groupBy("key").agg(F.min_by(F.struct("doc_id", "n_shingles", "component"), "order").alias("first"), F.count("*").alias("n")).where("n > 1")
    return (rows.join(first, "key").where("component <> first.component").where(near_in_size(percent, "n_shingles", "first.n_shingles"))
            .select(F.least("doc_id", "first.doc_id").alias("a"), F.greatest("doc_id", "first.doc_id").alias("b")).distinct())


def unsettled(keys: DataFrame, joined: DataFrame, least: int = 3) -> DataFrame:
    """Rows of the tables of ``least`` or more documents in several components, with the component and the table's size ``n``."""
    rows = keys.join(joined.withColumnRenamed("id", "doc_id"), "doc_id", "left").withColumn("component", F.coalesce("component", "doc_id"))
    mixed = rows.groupBy("key").agg(F.count("*").alias("n"), F.min("component").alias("x"), F.max("component").alias("y")).where((F.col("n") >= least) & (F.col("x") < F.col("y")))
    return rows.join(mixed.select("key", "n"), "key")


def rare_first(spark: SparkSession, docs: DataFrame, members: DataFrame, size: int, percent: int) -> DataFrame:
    """(doc_id, component, n, place, shingle): the rarest shingles of each member, of which two similar sets share at least one.

    Rarity counts among the members. A set of n shingles may miss n - percent * n / 100 of them in another and still be similar, so
    one more than that is enough. Shingles that no other member has keep their place but are left out.
    """
    def shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch.column(1)):
                sets = shingle_sets(part, size)
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(part.first, len(part)), lists(as_long(np.concatenate(sets)), np.array([len(s) for s in sets]))], ["doc_id", "shingles"])

    texts = docs.select("doc_id", "text").join(bounded_broadcast(members.select("doc_id"), BROADCAST_DOCS), "doc_id")
    rows = stored(spark, texts.mapInArrow(shingles, "doc_id bigint, shingles array<bigint>"), "sets").select("doc_id", F.explode("shingles").alias("shingle"))
    counted = rows.join(rows.groupBy("shingle").agg(F.count("*").alias("n_docs")), "shingle")
    ordered = counted.groupBy("doc_id").agg(F.sort_array(F.collect_list(F.struct("n_docs", "shingle"))).alias("rare")).withColumn("n", F.size("rare"))
    kept = F.slice("rare", F.lit(1), F.col("n") - F.ceil(F.col("n") * percent / 100).cast("int") + 1)
    return (ordered.select("doc_id", "n", F.posexplode(kept).alias("place", "rare")).where("rare.n_docs > 1")
            .join(members.select("doc_id", "component"), "doc_id").select("doc_id", "component", "n", "place", "rare.shingle"))


def crossings(spark: SparkSession, docs: DataFrame, rows: DataFrame, size: int, percent: int) -> DataFrame:
    """Pairs (a, b) of documents of unsettled tables, in different components, that can be similar: no similar pair is left out.

    If the first shingle that two sets share, rarest first, has place i in one of them, they share at most n - i. Of a big family
    nearly all documents are in one component by now; it is compared with those outside it only, not with itself.
    """
    members = stored(spark, rows.select("doc_id", "component").distinct(), "members")
    rare = stored(spark, rare_first(spark, docs, members, size, percent), "rare")
    parts = rare.groupBy("shingle", "component").agg(F.count("*").alias("n_docs"), F.min("n").alias("least"))
    held = parts.groupBy("shingle").agg(F.max_by("component", F.struct("n_docs", "component")).alias("main"), F.min("least").alias("least"), F.count("*").alias("n_parts")).where("n_parts > 1")
    # the smallest set that has the shingle asks for the least in common
    enough = (100 + percent) * (F.col("n") - F.col("place")) >= percent * (F.col("n") + F.greatest("least", F.ceil(F.col("n") * percent / 100)))
    found = stored(spark, rare.join(held.select("shingle", "main", "least"), "shingle").where(enough).drop("least"), "found")
    a = found.where("component <> main").select("shingle", *[F.col(c).alias(f"{c}_a") for c in ("doc_id", "component", "n", "place")])
    in_common = F.least(F.col("n") - F.col("place"), F.col("n_a") - F.col("place_a"))
    pairs = a.join(found, "shingle").where("component <> component_a").where((100 + percent) * in_common >= percent * (F.col("n") + F.col("n_a")))
    return pairs.select(F.least("doc_id", "doc_id_a").alias("a"), F.greatest("doc_id", "doc_id_a").alias("b")).distinct()


def confirm(spark: SparkSession, docs: DataFrame, pairs: DataFrame, size: int, percent: int) -> DataFrame:
    """Those of the pairs (a, b) whose shingle sets have at least ``percent`` of their union in common."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (whole.slice(at, CONFIRMED_AT_ONCE) for whole in batches for at in range(0, len(whole), CONFIRMED_AT_ONCE)):
            known = {}
            ids = [batch.column(i).to_pylist() for i in (0, 1)]
            for own, column in zip(ids, (2, 3)):
                for part in slices(batch.column(column)):
                    known.update(zip(own[part.first:part.first + len(part)], shingle_sets(part, size)))
            good = []
            for a, b in zip(*ids):
                common = len(np.intersect1d(known[a], known[b], assume_unique=True))
                good.append(100 * common >= percent * (len(known[a]) + len(known[b]) - common))
            yield pa.RecordBatch.from_arrays(batch.columns[:2], ["a", "b"]).filter(pa.array(good, pa.bool_()))

    pairs = stored(spark, pairs, "pairs")
    wanted = stored(spark, pairs.select(F.col("a").alias("doc_id")).union(pairs.select("b")).distinct(), "wanted")
    texts = stored(spark, docs.select("doc_id", "text").join(bounded_broadcast(wanted, BROADCAST_DOCS), "doc_id"), "texts")
    with_a = pairs.join(texts.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a")), "a")
    both = with_a.join(texts.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b")), "b").select("a", "b", "text_a", "text_b")
    return stored(spark, both.mapInArrow(run, "a bigint, b bigint"), "links")


def near_duplicates(spark: SparkSession, docs: DataFrame, size: int = SHINGLE_WORDS, percent: int = MIN_PERCENT) -> DataFrame:
    """(doc_id, n_shingles, component_id) for every document.

    Documents with at least ``percent`` similarity are linked; component_id is the smallest id reachable. Documents with equal
    sets are one class and are compared once. A text that is null or has no word is alone.
    """
    found = stored(spark, sketches(docs, size), "sketches")
    same = found.where("n_shingles > 0").groupBy("n_shingles", "a", "b").agg(F.min("doc_id").alias("class_id"))
    classes = stored(spark, found.select("doc_id", "n_shingles", "a", "b").join(same, ["n_shingles", "a", "b"], "left")
                     .select("doc_id", "n_shingles", F.coalesce("class_id", "doc_id").alias("class_id")), "classes")
    sizes = classes.where("doc_id = class_id AND n_shingles > 0").select("doc_id", "n_shingles")
    rows = stored(spark, tables(found.join(sizes.select("doc_id"), "doc_id")), "rows")
    keys = stored(spark, distinct_tables(rows).join(sizes, "doc_id"), "tables")
    smallest = F.struct("n_shingles", "doc_id")
    links = confirm(spark, docs, stars(keys.where(F.pmod("key", F.lit(FIRST_SHARE)) == 0), smallest, percent), size, percent)
    rest = stored(spark, unsettled(keys, connected_components(spark, links), least=2), "rest")
    # a share of the tables will do again: what it leaves open is searched in full below, but for tables of two, which all take part
    rest = rest.where((F.col("n") == 2) | (F.pmod("key", F.lit(FIRST_SHARE)) == 1))
    met = rest.groupBy("doc_id").agg(F.count("*").alias("n_tables"))
    links = links.union(confirm(spark, docs, stars(rest.join(met, "doc_id"), F.struct(-F.col("n_tables"), "doc_id"), percent), size, percent))
    rows = unsettled(keys, connected_components(spark, links))
    links = links.union(confirm(spark, docs, crossings(spark, docs, rows, size, percent), size, percent))
    joined = connected_components(spark, links)
    return (classes.join(joined.withColumnRenamed("id", "class_id"), "class_id", "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "class_id").alias("component_id")))
