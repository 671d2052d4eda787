"""Packing of tokenized documents into training sequences.

Every task packs its partition in one pass and bounded space. It cuts full sequences off long documents and keeps a
fixed number of windows open for the rests. A rest goes into the window that it fills best. If none has room, the
fullest window is topped up from it and written. At the end the leftovers are merged: their pieces are strung together
and cut into full sequences, and what remains is cut at powers of two, which need no padding.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import SparkFiles, TaskContext
from pyspark.sql import DataFrame, SparkSession

from callpulse.llm.bpe import SPLIT_PATTERN, Codec, shipped, text_batches

SEQUENCE_TOKENS = 2048
OPEN_WINDOWS = 32
END_ID = 1
END_OF_TEXT = {"<|endoftext|>": 50256}
PIECES = "doc_id bigint, start bigint, ids binary, doc_tokens bigint, sequence_id bigint, offset bigint"


class Packer:
    """Packs pieces of documents into windows of ``size`` tokens; ``done`` gathers the pieces of written windows."""

    def __init__(self, size: int, windows: int, first_sequence: int = 0) -> None:
        self.size, self.windows, self.sequence = size, windows, first_sequence
        self.open: list[tuple[int, list[tuple]]] = []  # tokens used and pieces
        self.done: list[tuple] = []

    def write(self, pieces: list[tuple]) -> None:
        offset = 0
        for doc_id, start, ids, total in pieces:
            self.done.append((doc_id, start, ids.tobytes(), total, self.sequence, offset))
            offset += len(ids)
        self.sequence += 1

    def put(self, used: int, pieces: list[tuple]) -> None:
        self.write(pieces) if used == self.size else self.open.append((used, pieces))

    def add(self, doc_id: int, ids: np.ndarray) -> None:
        at, total = 0, len(ids)
        while total - at >= self.size:
            self.write([(doc_id, at, ids[at:at + self.size], total)])
            at += self.size
        while at < total:
            rest = total - at
            fits = [i for i, (used, _) in enumerate(self.open) if used + rest <= self.size]
            if not fits and len(self.open) < self.windows:
                self.put(rest, [(doc_id, at, ids[at:], total)])
                return
            best = max(fits or range(len(self.open)), key=lambda i: self.open[i][0])
            used, pieces = self.open.pop(best)
            take = min(rest, self.size - used)
            self.put(used + take, [*pieces, (doc_id, at, ids[at:at + take], total)])
            at += take

    def finish(self) -> None:
        left = sum(used for used, _ in self.open)
        window, room = [], min(self.size, 1 << left.bit_length() - 1) if left else 0
        for doc_id, start, ids, total in (piece for _, pieces in sorted(self.open, key=lambda x: -x[0]) for piece in pieces):
            at = 0
            while at < len(ids):
                take = min(room, len(ids) - at)
                window.append((doc_id, start + at, ids[at:at + take], total))
                at, room, left = at + take, room - take, left - take
                if not room:
                    self.write(window)
                    window, room = [], min(self.size, 1 << left.bit_length() - 1) if left else 0
        self.open = []


def pack(spark: SparkSession, docs: DataFrame, rank_file: str, size: int = SEQUENCE_TOKENS, windows: int = OPEN_WINDOWS) -> DataFrame:
    """One row per piece of a document: its first token's position in the document, its ids (packed little-endian
    32-bit), the document's number of tokens, and its place in a sequence.

    ``size`` must be a power of two. Every document ends with ``END_ID``, so an empty or null text is one token long.
    The name of the end-of-text token, found in a text, is that token. Sequence ids are unique but not consecutive:
    the upper bits hold the partition's number.
    """
    name = shipped(spark, rank_file)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranks = Codec.read(SparkFiles.get(name))
        encoding = tiktoken.Encoding("corpus", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=END_OF_TEXT)
        packer = Packer(size, windows, TaskContext.get().partitionId() << 33)

        def written() -> pa.RecordBatch:
            columns = zip(*packer.done) if packer.done else [[]] * 6
            packer.done, types = [], (pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64())
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["doc_id", "start", "ids", "doc_tokens", "sequence_id", "offset"])

        for doc_ids, texts in text_batches(batches):
            for doc_id, text in zip(doc_ids.to_pylist(), texts):
                packer.add(doc_id, np.append(encoding.encode_to_numpy(text, allowed_special="all"), END_ID).astype("<u4"))
            yield written()
        packer.finish()
        yield written()

    return docs.select("doc_id", "text").mapInArrow(run, PIECES)
