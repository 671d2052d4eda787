"""Removal of long byte strings that occur more than once, by sorting suffixes.

Suffixes that can matter are sorted by their leading tokens, which are hashes of their first bytes. Spark samples splitters
and deals the suffixes out by range; a tie may be split between tasks, so a frequent passage never sits in one of them. Each
task sorts its bucket by multikey quicksort and compares neighbours. The ends of the buckets are compared afterwards.

Only suffixes near repeated anchors are sorted, and first in blocks of neighbouring ones. The first token of a block is its
core, bytes that all its strings share; the second is the whole block. A block found twice settles all its strings. A core
found once rules them all out. What is between, at the edges of repeated passages, is cut finer, down to single strings.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callpulse.llm.anchors import anchor_runs, marked, repeated_anchors, with_marks
from callpulse.llm.storage import stored
from callpulse.llm.textscan import Slice, as_long, byte_sums, lists, mix, slices, sliding_min, span_hashes, window_hashes, within

MATCH_BYTES = 400
STEPS = (32, 4, 1)  # suffixes in a block at the levels after the first
BUCKET_ROWS = 1_000_000
BLOCK = "doc_id bigint, at bigint, n int, core bigint, whole bigint"


class Scan:
    """All strings of ``length`` bytes in a slice, with the smallest hash of a half-length string in each."""

    def __init__(self, part: Slice, length: int) -> None:
        self.part, self.length = part, length
        self.half = length // 2
        self.width = length - self.half + 1
        self.sums = byte_sums(part)
        self.short = window_hashes(self.sums, self.half)
        self.inside = within(part.offsets, len(part.data), length)
        self.smallest = sliding_min(self.short, self.width)[:len(self.inside)]

    def owners(self, at: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.part.offsets, at, side="right") - 1

    def anchors(self) -> np.ndarray:
        """Positions that have the smallest hash of some string around them."""
        least = np.where(self.inside, self.smallest, np.uint64(0))
        gap = np.zeros(self.width - 1, dtype=np.uint64)
        most = ~sliding_min(~np.concatenate([gap, least, gap]), self.width)
        return np.flatnonzero((most == self.short[:len(most)]) & (most > 0))

    def first_anchors(self, start: int, n: int) -> np.ndarray:
        """For ``n`` strings from ``start`` on that share their smallest hash, the first place of it in each."""
        places = start + np.flatnonzero(self.short[start:start + n - 1 + self.width] == self.smallest[start])
        return places[np.searchsorted(places, np.arange(start, start + n))]

    def wholes(self, start: np.ndarray, n: np.ndarray) -> np.ndarray:
        """Hashes of the blocks of ``n`` strings from ``start`` on; a single string is hashed by its two halves."""
        whole = span_hashes(self.sums, start, start + n - 1 + self.length)
        return np.where(n > 1, whole, mix(self.short[start] * np.uint64(3) ^ self.short[start + n - 1 + self.length - self.half]))


def multikey_order(first: np.ndarray, second: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Order of the rows by two keys, and whether each row in that order equals the one before it in the first key and in both.

    A multikey quicksort, breadth first: all rows are sorted by the first key, then only those that tie by the second.
    """
    order = np.argsort(first)
    value = first[order]
    same = np.append(False, value[1:] == value[:-1])[:len(order)]
    tied = np.flatnonzero(same | np.append(same[1:], False)[:len(order)])
    group = np.cumsum(~same[tied])
    order[tied] = order[tied][np.lexsort((second[order[tied]], group))]
    value = second[order]
    return order, same, same & np.append(False, value[1:] == value[:-1])[:len(order)]


def compare_suffixes(spark: SparkSession, blocks: DataFrame, name: str) -> DataFrame:
    """The blocks with ``shared`` (an equal core lies elsewhere), ``repeated`` (so does an equal block) and ``head`` (first of
    its equals in its bucket)."""
    blocks = stored(spark, blocks, name)
    buckets = blocks.count() // BUCKET_ROWS + spark.sparkContext.defaultParallelism

    def bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if not (batches := [b for b in batches if len(b)]):
            return
        doc_id, at, n, core, whole = (column.to_numpy() for column in pa.Table.from_batches(batches).columns)
        order, same_core, same = multikey_order(core, whole)
        edge = np.zeros(len(order), dtype=bool)
        edge[[0, -1]] = True
        number = np.full(len(order), TaskContext.get().partitionId(), dtype=np.int32)
        columns = [doc_id[order], at[order], n[order], core[order], same_core | np.append(same_core[1:], False), same | np.append(same[1:], False), ~same]
        columns = [*map(pa.array, columns), pa.array(whole[order], mask=~edge), pa.array(number, mask=~edge)]
        yield from pa.Table.from_arrays(columns, ["doc_id", "at", "n", "core", "shared", "repeated", "head", "whole", "bucket"]).to_batches(max_chunksize=100_000)

    found = stored(spark, blocks.repartitionByRange(buckets, "core", "whole", "doc_id", "at").mapInArrow(
        bucket, "doc_id bigint, at bigint, n int, core bigint, shared boolean, repeated boolean, head boolean, whole bigint, bucket int"), name)
    # the first and last row of every bucket: equal ones in two buckets have not been compared yet
    edges = found.where("bucket IS NOT NULL")
    cores = edges.groupBy("core").agg(F.countDistinct("bucket").alias("buckets")).where("buckets > 1").select("core", F.lit(True).alias("core_across"))
    wholes = edges.groupBy("core", "whole").agg(F.countDistinct("bucket").alias("buckets")).where("buckets > 1").select("core", "whole", F.lit(True).alias("across"))
    return (found.join(F.broadcast(cores), "core", "left").join(F.broadcast(wholes), ["core", "whole"], "left")
            .select("doc_id", "at", "n", "core", (F.col("shared") | F.coalesce("core_across", F.lit(False))).alias("shared"),
                    (F.col("repeated") | F.coalesce("across", F.lit(False))).alias("repeated"), "head"))


def repeated_strings(spark: SparkSession, docs: DataFrame, length: int = MATCH_BYTES) -> DataFrame:
    """(doc_id, starts, ends): byte ranges covered by strings of ``length`` bytes that start anywhere else too."""
    docs = docs.select("doc_id", "text").where(F.octet_length("text") >= length)

    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch.column(1)):
                scan = Scan(part, length)
                at = scan.anchors()
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(part.first, len(part)), lists(as_long(scan.short[at]), np.bincount(scan.owners(at), minlength=len(part)))],
                                                 ["doc_id", "anchors"])

    def rows(batch: pa.RecordBatch, scan: Scan, start: np.ndarray, n: np.ndarray, core: np.ndarray) -> pa.RecordBatch:
        owner = scan.owners(start)
        ids = batch.column(0).to_numpy()[scan.part.first + owner]
        return pa.RecordBatch.from_arrays([pa.array(x) for x in (ids, start - scan.part.offsets[owner], n.astype(np.int32), as_long(core), as_long(scan.wholes(start, n)))],
                                          ["doc_id", "at", "n", "core", "whole"])

    def whole_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            marks = batch.column(2).to_pylist()
            for part in slices(batch.column(1)):
                scan = Scan(part, length)
                at = scan.anchors()
                counts = np.bincount(scan.owners(at), minlength=len(part))
                often = np.unique(scan.short[at[np.concatenate([marked(marks[part.first + i], n) for i, n in enumerate(counts)])]])
                windows = np.flatnonzero(scan.inside)
                starts = anchor_runs(scan.smallest[windows], scan.owners(windows))
                n = np.diff(np.append(starts, len(windows)))
                # a text that repeats itself can share one anchor for long; blocks stay shorter than a string
                pieces = -(-n // scan.half)
                first = np.repeat(windows[starts], pieces) + scan.half * (np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces))
                n = np.minimum(scan.half, np.repeat(windows[starts] + n, pieces) - first)
                keep = np.isin(scan.smallest[first], often)
                yield rows(batch, scan, first[keep], n[keep], scan.smallest[first[keep]])

    def finer(step: int):
        def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                blocks = batch.column(2).to_pylist()
                for part in slices(batch.column(1)):
                    scan = Scan(part, length)
                    chosen = [(b["at"] + part.offsets[i], b["n"]) for i in range(len(part)) for b in blocks[part.first + i]]
                    first, n = np.array(chosen, dtype=np.int64).reshape(-1, 2).T
                    windows = np.repeat(first, n) + np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
                    # cuts lie at fixed distances from each string's first anchor, so that equal passages are cut alike
                    anchor = np.concatenate([np.zeros(0, np.int64), *(scan.first_anchors(i, k) for i, k in zip(first, n))])
                    place = (anchor - windows) // step
                    new = np.ones(len(windows), dtype=bool)
                    new[1:] = (place[1:] != place[:-1]) | (anchor[1:] != anchor[:-1]) | (windows[1:] != windows[:-1] + 1)
                    starts = np.flatnonzero(new)
                    latest = anchor[starts] - place[starts] * step  # start of the last string at this distance
                    yield rows(batch, scan, windows[starts], np.diff(np.append(starts, len(windows))), span_hashes(scan.sums, latest, latest - step + 1 + length))
        return cut

    def ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            starts, ends = [], []
            for spans in batch.column(1).to_pylist():
                span = np.array(sorted((s["at"], s["at"] + s["n"] - 1 + length) for s in spans), dtype=np.int64)
                reach = np.maximum.accumulate(span[:, 1])
                cut = np.flatnonzero(span[1:, 0] > reach[:-1]) + 1
                starts.append(span[np.append(0, cut), 0])
                ends.append(reach[np.append(cut, len(span)) - 1])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(starts, pa.list_(pa.int64())), pa.array(ends, pa.list_(pa.int64()))], ["doc_id", "starts", "ends"])

    marks = repeated_anchors(spark, docs.mapInArrow(anchors, "doc_id bigint, anchors array<bigint>"), across_documents=False)
    found = compare_suffixes(spark, with_marks(docs, marks).mapInArrow(whole_blocks, BLOCK), "blocks").withColumn("shared", F.lit(True))  # by their anchors
    covered = found.where("repeated")
    for step in STEPS:
        # a block seen once may hold strings that other blocks with its core have; one of several equal blocks stands for all
        unsettled = found.where("shared AND NOT repeated").select("core").distinct()
        again = found.where("shared AND (head OR NOT repeated)").join(unsettled, "core").groupBy("doc_id").agg(F.collect_list(F.struct("at", "n")).alias("blocks"))
        found = compare_suffixes(spark, with_marks(docs, stored(spark, again, "open")).mapInArrow(finer(step), BLOCK), "blocks")
        covered = covered.union(found.where("repeated"))
    spans = covered.groupBy("doc_id").agg(F.collect_list(F.struct("at", "n")).alias("spans"))
    return stored(spark, spans.mapInArrow(ranges, "doc_id bigint, starts array<bigint>, ends array<bigint>"), "ranges")


def remove_strings(spark: SparkSession, docs: DataFrame, length: int = MATCH_BYTES) -> DataFrame:
    """(doc_id, n_bytes, n_removed, n_spans, kept): what stays of each text's UTF-8 bytes; null counts as empty.

    Every occurrence of a repeated string goes, the first included. A cut may fall inside a character.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t or b"" for t in batch.column(1).cast(pa.binary()).to_pylist()]
            starts, ends = ([x or [] for x in batch.column(i).to_pylist()] for i in (2, 3))
            kept = [b"".join(t[i:j] for i, j in zip([0, *b], [*a, len(t)])) if a else t for t, a, b in zip(texts, starts, ends)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(map(len, texts), pa.int64()), pa.array([len(t) - len(k) for t, k in zip(texts, kept)], pa.int64()),
                                              pa.array(map(len, starts), pa.int64()), pa.array(kept, pa.binary())], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    spans = repeated_strings(spark, docs, length)
    return with_marks(docs.select("doc_id", "text"), spans, "left").mapInArrow(cut, "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary")
