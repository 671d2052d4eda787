"""Fill-in-the-middle training texts: a document is cut twice and its middle moves to the end.

The cuts lie between tokens, a word with the white space before it or white space at the end. Where a token ends is looked up in
a learned rank index: straight segments are fitted to all boundary offsets of a slice of texts, each within a bound of error, and
what a segment misses is stored in one byte per boundary. A cut is predicted by its segment and put right by that byte.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callpulse.llm.textscan import Slice, is_space, slices, words

PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
MAX_ERROR = 127  # what a signed byte holds


@dataclass
class RankIndex:
    """Offsets of ranked boundaries as straight segments with a stored correction for each boundary."""

    first: np.ndarray  # rank at which each segment starts
    offset: np.ndarray  # offset there
    slope: np.ndarray
    residual: np.ndarray

    def predict(self, rank: np.ndarray) -> np.ndarray:
        segment = np.searchsorted(self.first, rank, side="right") - 1
        return self.offset[segment] + np.rint(self.slope[segment] * (rank - self.first[segment])).astype(np.int64)

    def __getitem__(self, rank: np.ndarray) -> np.ndarray:
        return self.predict(rank) + self.residual[rank]

    @classmethod
    def fit(cls, offsets: np.ndarray, max_error: int = MAX_ERROR) -> RankIndex:
        """Fit ascending offsets. A segment that misses a boundary by more than ``max_error`` is halved; two boundaries always fit."""
        done, first, last = [], np.zeros(1, dtype=np.int64), np.array([len(offsets) - 1])
        while len(first):
            slope = (offsets[last] - offsets[first]) / np.maximum(last - first, 1)
            length = last - first + 1
            at = np.arange(length.sum()) - np.repeat(np.cumsum(length) - length, length)
            missed = np.abs(np.repeat(offsets[first], length) + np.rint(np.repeat(slope, length) * at).astype(np.int64) - offsets[np.repeat(first, length) + at])
            good = np.maximum.reduceat(missed, np.cumsum(length) - length) <= max_error
            done.append((first[good], slope[good]))
            a, b = first[~good], last[~good]
            half = (a + b) // 2
            # a half ends at the boundary before the next one starts, so every boundary has one segment
            first, last = np.concatenate([a, half + 1]), np.concatenate([half, b])
        first, slope = (np.concatenate(x) for x in zip(*done))
        order = np.argsort(first)
        index = cls(first[order], offsets[first[order]], slope[order], np.zeros(0, np.int8))
        index.residual = (offsets - index.predict(np.arange(len(offsets)))).astype(np.int8)
        return index


def boundaries(part: Slice) -> tuple[np.ndarray, np.ndarray]:
    """Byte offsets of all token boundaries of a slice, the start of each text included, and each text's first rank among them."""
    found = words(part)
    length = np.diff(part.offsets)
    trailing = (length > 0) & is_space(part.data[part.offsets[1:] - 1] if len(part.data) else np.zeros(len(part), np.uint8))
    n_words = np.diff(found.offsets)
    base = np.concatenate([[0], np.cumsum(1 + n_words + trailing)])
    out = np.empty(base[-1], dtype=np.int64)
    out[base[:-1]] = part.offsets[:-1]
    out[np.arange(len(found.ends)) + np.repeat(base[:-1] + 1 - found.offsets[:-1], n_words)] = found.ends
    out[base[1:][trailing] - 1] = part.offsets[1:][trailing]
    return out, base


def draws(seed: int, doc_id: int) -> list[int]:
    """Four unsigned 32-bit numbers that depend on the seed and the document alone."""
    digest = hashlib.sha256(f"{seed}:{doc_id}".encode()).hexdigest()
    return [int(digest[i:i + 8], 16) for i in (0, 8, 16, 24)]


def fill_in_middle(docs: DataFrame, seed: int = 42, percent: int = 50, suffix_first: int = 80) -> DataFrame:
    """(doc_id, n, form, prefix_chars, middle_chars, output) for every document; ``n`` counts its tokens.

    Of all documents ``percent`` in a hundred are transformed, and of these ``suffix_first`` in a hundred as ``spm``: suffix,
    prefix, middle; the others as ``psm``: prefix, suffix, middle. The rest is ``plain`` and stays as it is, as do empty and null
    texts and those that hold a marker already; their character counts are null. An empty table gives an empty table.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_pylist()
            for part in slices(batch.column(1)):
                offsets, base = boundaries(part)
                n = np.diff(base) - 1
                drawn = np.array([draws(seed, i) for i in ids[part.first:part.first + len(part)]], dtype=np.int64)
                cuts = RankIndex.fit(offsets)[base[:-1, None] + np.sort(drawn[:, :2] % (n + 1)[:, None])]
                chars = np.concatenate([[0], np.cumsum((part.data & 0xC0) != 0x80)])
                data, forms, texts = part.data.tobytes(), [], []
                for start, (a, b), end, (_, _, which, order) in zip(part.offsets.tolist(), cuts.tolist(), part.offsets[1:].tolist(), drawn.tolist()):
                    text = data[start:end]
                    if not text or which % 100 >= percent or any(mark in text for mark in (PREFIX, SUFFIX, MIDDLE)):
                        forms.append("plain")
                        texts.append(text)
                        continue
                    prefix, middle, suffix = PREFIX + data[start:a], MIDDLE + data[a:b], SUFFIX + data[b:end]
                    forms.append("spm" if order % 100 < suffix_first else "psm")
                    texts.append((suffix + prefix if forms[-1] == "spm" else prefix + suffix) + middle)
                plain = np.array([form == "plain" for form in forms])
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(part.first, len(part)), pa.array(n, pa.int64()), pa.array(forms),
                                                  pa.array(chars[cuts[:, 0]] - chars[part.offsets[:-1]], pa.int64(), mask=plain), pa.array(chars[cuts[:, 1]] - chars[cuts[:, 0]], pa.int64(), mask=plain),
                                                  pa.array(texts, pa.binary()).view(pa.string())], ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id bigint, n bigint, form string, prefix_chars bigint, middle_chars bigint, output string")


def restored(output: Column, form: Column) -> Column:
    """The original text, from a transformed one and its form."""
    part = F.split(output, "<[PSM]>")
    return F.when(form == "plain", output).when(form == "psm", F.concat(part[1], part[3], part[2])).otherwise(F.concat(part[2], part[3], part[1]))
