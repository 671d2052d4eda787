"""Byte-level BPE encoding and decoding of whole texts.

Encoding is a two-tier lookup. A minimal perfect hash over the vocabulary resolves every pre-token that is a vocabulary
entry as it stands. The others are merged pair by pair: a heap yields the pair of lowest rank, and the bytes form a
linked list so that a merge touches its neighbours only. Each worker remembers a bounded number of results.
"""

from __future__ import annotations

import base64
import os
from array import array
from collections.abc import Iterator
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import regex
import xxhash
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession

from callpulse.llm.storage import per_process

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
REMEMBERED = 600_000
BATCH_CHARS = 2_000_000


class VocabularyHash:
    """Minimal perfect hash: n keys take the slots 0 to n - 1 without a collision.

    Keys fall into buckets; each bucket, largest first, gets the smallest displacement that sends all its keys to free
    slots. A bucket of one key stores its slot itself, as a negative number. Keys outside the vocabulary also get a
    slot, so a lookup compares the key found there.
    """

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self.size = len(ranks)
        self.buckets = max(1, self.size // 4)
        self.keys: list[bytes] = [b""] * self.size
        self.ids = [0] * self.size
        self.displacement = [0] * self.buckets
        groups: dict[int, list[bytes]] = {}
        for key in ranks:
            groups.setdefault(xxhash.xxh3_64_intdigest(key) % self.buckets, []).append(key)
        free = np.ones(self.size, dtype=bool)
        tries = np.arange(1, 513, dtype=np.uint64)
        for bucket, keys in sorted(groups.items(), key=lambda x: -len(x[1])):
            if len(keys) == 1:
                break
            hashes = np.array([xxhash.xxh3_64_intdigest(k) >> 32 for k in keys], dtype=np.uint64)
            first = np.uint64(0)
            while True:
                slots = (hashes * (2 * (tries + first) + np.uint64(1))[:, None] + (tries + first)[:, None] >> np.uint64(7)) % np.uint64(self.size)
                good = free[slots].all(axis=1)
                for row in np.flatnonzero(good):
                    if len(set(slots[row].tolist())) == len(keys):
                        break
                else:
                    first += np.uint64(len(tries))
                    continue
                break
            self.displacement[bucket] = int(tries[row] + first)
            for key, slot in zip(keys, slots[row].tolist()):
                self.keys[slot], self.ids[slot], free[slot] = key, ranks[key], False
        left = iter(np.flatnonzero(free).tolist())
        for bucket, keys in groups.items():
            if len(keys) == 1:
                slot = next(left)
                self.keys[slot], self.ids[slot], self.displacement[bucket] = keys[0], ranks[keys[0]], -1 - slot

    def get(self, key: bytes) -> int | None:
        h = xxhash.xxh3_64_intdigest(key)
        d = self.displacement[h % self.buckets]
        slot = -1 - d if d < 0 else (((h >> 32) * (2 * d + 1) + d & 0xFFFFFFFFFFFFFFFF) >> 7) % self.size
        return self.ids[slot] if self.keys[slot] == key else None


def merge(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Ids of one pre-token: always merges the adjacent pair of lowest rank, the leftmost among equals."""
    n = len(piece)
    end = list(range(1, n + 1))  # end[i]: where the symbol that starts at i ends; the next symbol starts there
    before = list(range(-1, n))  # before[i]: start of the symbol left of i
    get, bits = ranks.get, n.bit_length()
    mask = (1 << bits) - 1
    # a heap entry is one number: rank, start of the pair, end of the pair
    heap = [(rank << bits | i) << bits | i + 2 for i in range(n - 1) if (rank := get(piece[i:i + 2])) is not None]
    heapify(heap)
    while heap:
        entry = heappop(heap)
        i, stop = entry >> bits & mask, entry & mask
        j = end[i]
        if not j or j >= n or end[j] != stop:
            continue  # one of the two symbols has been merged meanwhile
        end[i], end[j] = stop, 0
        if stop < n:
            before[stop] = i
            after = end[stop]
            if (rank := get(piece[i:after])) is not None:
                heappush(heap, (rank << bits | i) << bits | after)
        left = before[i]
        if left >= 0 and (rank := get(piece[left:stop])) is not None:
            heappush(heap, (rank << bits | left) << bits | stop)
    out, i = [], 0
    while i < n:
        out.append(ranks[piece[i:end[i]]])
        i = end[i]
    return out


class Codec:
    """Encoder and decoder for one rank file (lines of a base64 token and its rank)."""

    @staticmethod
    def read(path: str) -> dict[bytes, int]:
        with open(path, "rb") as lines:
            return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}

    def __init__(self, path: str) -> None:
        self.ranks = self.read(path)
        self.whole = VocabularyHash(self.ranks)
        self.tokens = [b""] * (max(self.ranks.values()) + 1)
        for token, rank in self.ranks.items():
            self.tokens[rank] = token
        self.split = regex.compile(SPLIT_PATTERN).findall
        self.known: dict[str, bytes] = {}

    def lookup(self, piece: str) -> bytes:
        raw = piece.encode()
        rank = self.whole.get(raw)
        found = array("I", merge(raw, self.ranks) if rank is None else [rank]).tobytes()
        if len(piece) < 64:
            if len(self.known) >= REMEMBERED:
                self.known.clear()
            self.known[piece] = found
        return found

    def encode(self, text: str) -> bytes:
        """Token ids as packed little-endian unsigned 32-bit integers."""
        known, lookup = self.known.get, self.lookup
        return b"".join([known(piece) or lookup(piece) for piece in self.split(text)])

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids, dtype="<u4").tolist()))


def shipped(spark: SparkSession, path: str) -> str:
    """Send a vocabulary file to all executors; returns the name under which tasks find it."""
    spark.sparkContext.addFile(path)
    return os.path.basename(path)


def text_batches(batches: Iterator[pa.RecordBatch], size: int = BATCH_CHARS) -> Iterator[tuple[pa.Array, list[str]]]:
    """Ids and texts (null as empty) in runs of about ``size`` characters."""
    for batch in batches:
        texts = batch.column(1).to_pylist()
        first = chars = 0
        for i, text in enumerate(texts):
            texts[i] = text = text or ""
            chars += len(text)
            if chars >= size or i + 1 == len(texts):
                yield batch.column(0).slice(first, i + 1 - first), texts[first:i + 1]
                first, chars = i + 1, 0


def encode_and_decode(spark: SparkSession, docs: DataFrame, rank_file: str) -> DataFrame:
    """(doc_id, ids, decoded) for every document: packed little-endian 32-bit token ids, and the bytes they stand for.

    The whole text is encoded and no special token is recognised in it. A null text counts as empty.
    """
    name = shipped(spark, rank_file)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = per_process(("codec", name), lambda: Codec(SparkFiles.get(name)))
        for doc_ids, texts in text_batches(batches):
            ids = [codec.encode(text) for text in texts]
            yield pa.RecordBatch.from_arrays([doc_ids, pa.array(ids, pa.binary()), pa.array(map(codec.decode, ids), pa.binary())], ["doc_id", "ids", "decoded"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id bigint, ids binary, decoded binary")
