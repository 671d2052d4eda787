"""Token counts of whole texts with a subword model, huge documents included.

A huge document is encoded in chunks that overlap. Two neighbours are spliced in their overlap at a boundary that both have and
that is proven stable: no entry of the vocabulary holds the two characters beside it next to each other, so no merge can ever
cross it and neither side depends on the other. Without such a boundary the overlap is widened, up to the rest of the document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from sentencepiece import sentencepiece_model_pb2

from callpulse.llm.bpe import shipped, text_batches
from callpulse.llm.storage import per_process

CHUNK_CHARS = 1 << 16
OVERLAP_CHARS = 1 << 9
SPACE = "▁"  # stands for a space inside vocabulary entries


class Counter:
    """Counts the tokens of texts with one sentencepiece model."""

    def __init__(self, path: str, chunk: int = CHUNK_CHARS, overlap: int = OVERLAP_CHARS) -> None:
        self.chunk, self.overlap = chunk, overlap
        self.model = sentencepiece.SentencePieceProcessor(model_file=path)
        entries = [self.model.id_to_piece(i) for i in range(self.model.get_piece_size()) if not self.model.is_byte(i)]
        self.joined = {entry[i:i + 2] for entry in entries for i in range(len(entry) - 1)}
        proto = sentencepiece_model_pb2.ModelProto()
        with open(path, "rb") as file:
            proto.ParseFromString(file.read())
        rules, trained = proto.normalizer_spec, proto.trainer_spec
        # only then is every token of a text made of its own characters alone
        self.local = not rules.precompiled_charsmap and not rules.remove_extra_whitespaces and not trained.treat_whitespace_as_suffix and trained.byte_fallback

    def counts(self, texts: list[str]) -> list[int]:
        """Token counts of some texts; huge ones go chunk by chunk, if the model allows it."""
        huge = [len(text) > self.chunk + self.overlap and self.local for text in texts]
        short = iter(self.model.encode([text for text, is_huge in zip(texts, huge) if not is_huge], num_threads=1, return_type="numpy"))
        return [self.spliced(text) if is_huge else len(next(short)) for text, is_huge in zip(texts, huge)]

    def starts(self, text: str, begin: int, end: int) -> np.ndarray:
        """Where the tokens of a chunk start in the text, ascending; several may start at one character."""
        found = self.model.encode(text[begin:end], return_type="offset_mapping")["offsets"]
        return np.array(found, dtype=np.int64).reshape(-1, 2)[:, 0] + begin

    def common_boundary(self, text: str, left: np.ndarray, right: np.ndarray, begin: int) -> int | None:
        """The first stable boundary after ``begin`` where tokens of both encodings start."""
        for at in np.intersect1d(left, right).tolist():
            if at > begin and text[at - 1:at + 1].replace(" ", SPACE) not in self.joined:
                return at
        return None

    def spliced(self, text: str) -> int:
        """Token count of a text, encoded in overlapping chunks."""
        total = begin = counted = 0  # characters before ``counted`` are done
        while True:
            middle, overlap, at = begin + self.chunk, self.overlap, None
            while at is None:
                tokens = self.starts(text, begin, middle + overlap)
                tokens = tokens[np.searchsorted(tokens, counted):]
                if middle + overlap >= len(text):
                    return total + len(tokens)
                at = self.common_boundary(text, tokens, self.starts(text, middle, middle + overlap), middle)
                overlap *= 2
            total += int(np.searchsorted(tokens, at))
            begin, counted = max(middle, at - self.overlap), at


def token_counts(spark: SparkSession, docs: DataFrame, model_file: str, chunk: int = CHUNK_CHARS, overlap: int = OVERLAP_CHARS) -> DataFrame:
    """(doc_id, n_bytes, n_tokens) for every document, as the model encodes its whole text without begin and end tokens.

    ``n_bytes`` is its size as UTF-8. Null and empty texts have neither; an empty table gives an empty table. Other columns are ignored.
    """
    name = shipped(spark, model_file)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = per_process(("counter", name, chunk, overlap), lambda: Counter(SparkFiles.get(name), chunk, overlap))
        for ids, texts in text_batches(batches):
            sizes = pa.array([len(text.encode()) for text in texts], pa.int64())
            yield pa.RecordBatch.from_arrays([ids, sizes, pa.array(counter.counts(texts), pa.int64())], ["doc_id", "n_bytes", "n_tokens"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id bigint, n_bytes bigint, n_tokens bigint")
