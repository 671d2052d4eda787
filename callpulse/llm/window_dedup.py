"""Removal of word passages that an earlier document already has, by level-wise doubling.

Windows are tested for repetition at growing lengths. First every 13-word window is represented by one of its 4-word windows. Where
that is found in several documents, one of its 8-word windows is tested, and where that is too, the whole 13 words, whose hash is
made from two overlapping windows of 8. Whatever is repeated at 13 words is removed from every document but the one with the
smallest id.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructField, StructType

from callpulse.llm.anchors import anchor_runs, marked, repeated_anchors, with_marks
from callpulse.llm.storage import stored
from callpulse.llm.textscan import Slice, as_long, lists, mix, running_sums, slices, sliding_min, window_hashes, within, words

WINDOW_WORDS = 13
LEVELS = (4, 8)
WORD = re.compile(rb"[^\x20\x09-\x0D]+")


class Scan:
    """The windows of a slice that lie within one document, less those that a level has ruled out."""

    def __init__(self, part: Slice, window: int) -> None:
        found = words(part)
        self.part, self.window, self.offsets = part, window, found.offsets
        self.sums = running_sums(found.hashes)
        self.at = np.flatnonzero(within(found.offsets, len(found.starts), window))
        self.owner = np.repeat(np.arange(len(part)), np.diff(found.offsets))[self.at]

    def level(self, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Anchors of ``length`` words: their hashes, how many each document has, and the first window of each."""
        anchor = sliding_min(window_hashes(self.sums, length), self.window - length + 1)[self.at]
        runs = anchor_runs(anchor, self.owner)
        return anchor[runs], np.bincount(self.owner[runs], minlength=len(self.part)), runs

    def keep(self, length: int, marks: list[bytes | None]) -> None:
        """Keep the windows whose anchors of ``length`` words are marked."""
        _, counts, runs = self.level(length)
        flags = np.concatenate([marked(marks[self.part.first + i], n) for i, n in enumerate(counts)])
        kept = np.repeat(flags, np.diff(np.append(runs, len(self.at))))
        self.at, self.owner = self.at[kept], self.owner[kept]

    def full_hashes(self) -> np.ndarray:
        """Hashes of the windows left, each from two windows of the level below that overlap."""
        half = (self.window + 3) // 2
        level = window_hashes(self.sums, half)
        return mix(level[self.at] * np.uint64(3) ^ level[self.at + self.window - half])


def removable(spark: SparkSession, docs: DataFrame, window: int = WINDOW_WORDS, levels: Sequence[int] = LEVELS) -> DataFrame:
    """(doc_id, starts, ends): the runs of words to remove, for documents that have any; counted in words from 0."""
    docs = docs.select("doc_id", "text").where("text IS NOT NULL")

    def scans(batches: Iterator[pa.RecordBatch], done: Sequence[int]) -> Iterator[tuple[pa.Array, Scan]]:
        for batch in batches:
            marks = [batch.column(f"marks{length}").to_pylist() for length in done]
            for part in slices(batch.column("text")):
                scan = Scan(part, window)
                for length, flags in zip(done, marks):
                    scan.keep(length, flags)
                yield batch.column("doc_id").slice(part.first, len(part)), scan

    def anchors(done: Sequence[int], length: int):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for ids, scan in scans(batches, done):
                hashes, counts, _ = scan.level(length)
                yield pa.RecordBatch.from_arrays([ids, lists(as_long(hashes), counts)], ["doc_id", "anchors"])
        return run

    def extend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, scan in scans(batches, levels):
            counts = np.bincount(scan.owner, minlength=len(scan.part))
            yield pa.RecordBatch.from_arrays([ids, lists((scan.at - scan.offsets[scan.owner]).astype(np.int32), counts), lists(as_long(scan.full_hashes()), counts)], ["doc_id", "at", "hash"])

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            starts, ends = [], []
            for at in batch.column(1).to_pylist():
                at = np.sort(np.array(at, dtype=np.int64))
                cut = np.flatnonzero(np.diff(at) > window) + 1
                starts.append(at[np.append(0, cut)])
                ends.append(at[np.append(cut, len(at)) - 1] + window)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(starts, pa.list_(pa.int64())), pa.array(ends, pa.list_(pa.int64()))], ["doc_id", "starts", "ends"])

    left, marks = docs, None
    for i, length in enumerate(levels):
        found = repeated_anchors(spark, left.mapInArrow(anchors(levels[:i], length), "doc_id bigint, anchors array<bigint>"), across_documents=True).withColumnRenamed("marks", f"marks{length}")
        marks = found if marks is None else stored(spark, marks.join(found, "doc_id"), "marks")
        left = with_marks(docs, marks)
    grown = (left.mapInArrow(extend, "doc_id bigint, at array<int>, hash array<bigint>")
             .select("doc_id", F.explode(F.arrays_zip("at", "hash")).alias("w")).select("doc_id", "w.at", "w.hash"))
    earliest = grown.groupBy("hash").agg(F.min("doc_id").alias("a"), F.max("doc_id").alias("b")).where("a < b").select("hash", "a")
    later = grown.join(earliest, "hash").where("doc_id > a").groupBy("doc_id").agg(F.collect_list("at").alias("at"))
    return stored(spark, later.mapInArrow(runs, "doc_id bigint, starts array<bigint>, ends array<bigint>"), "runs")


def without_runs(text: bytes, starts: list[int], ends: list[int]) -> bytes:
    """The text without some runs of its words, and otherwise byte for byte as it was: line breaks and indentation stay."""
    spans = [found.span() for found in WORD.finditer(text)]
    out, at = [], 0
    for start, end in zip(starts, ends):
        out.append(text[at:spans[start][0]])
        at = spans[end - 1][1]
    return b"".join([*out, text[at:]])


def remove_repeats(spark: SparkSession, docs: DataFrame, window: int = WINDOW_WORDS, carry: Sequence[str] = ("doc_id",), layout: bool = False) -> DataFrame:
    """The columns to carry, n_words, n_removed and kept: the words that stay, joined by single spaces, as UTF-8 bytes; with
    ``layout`` the text keeps its own white space.

    A null text has no words. Windows are judged on the input, so a passage goes from all documents but one even where its
    neighbourhood goes too. Repeats within one document stay.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = batch.column("text").cast(pa.binary()).to_pylist()
            starts, ends = batch.column("starts").to_pylist(), batch.column("ends").to_pylist()
            total, removed, kept = [], [], []
            for text, a, b in zip(found, starts, ends):  # one text's words at a time
                all_words = (text or b"").split()
                left = [w for start, end in zip([0, *b], [*a, len(all_words)]) for w in all_words[start:end]] if a else all_words
                total.append(len(all_words))
                removed.append(len(all_words) - len(left))
                kept.append(without_runs(text or b"", a or [], b or []) if layout else b" ".join(left))
            yield pa.RecordBatch.from_arrays([batch.column("given"), pa.array(total, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.binary())],
                                             ["given", "n_words", "n_removed", "kept"])

    runs = removable(spark, docs, window)
    given = docs.select(F.struct(*carry).alias("given"), "doc_id", "text")
    schema = StructType([given.schema["given"], StructField("n_words", LongType()), StructField("n_removed", LongType()), StructField("kept", BinaryType())])
    return with_marks(given, runs, "left").mapInArrow(cut, schema).select("given.*", "n_words", "n_removed", "kept")
