"""Which parts of which documents can be repeated elsewhere, from a sparse sample of short windows.

Every long window chooses the short window of smallest hash within it, its anchor. Equal long windows choose equal anchors,
so a long window whose anchor occurs once cannot be repeated. Neighbouring windows mostly share their anchor: only a small
share of all positions takes part in the exchange, and nothing is lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callpulse.llm.storage import stored
from callpulse.operators.joins import bounded_broadcast

# A table with a few bytes per document is broadcast up to this many documents, else both sides are shuffled.
BROADCAST_DOCS = 400_000


def anchor_runs(smallest: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """Starts of the runs of consecutive windows of one document that share their anchor's hash."""
    if not len(smallest):
        return np.zeros(0, dtype=np.int64)
    return np.flatnonzero(np.concatenate([[True], (smallest[1:] != smallest[:-1]) | (owner[1:] != owner[:-1])]))


def bitmaps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Lists of positions as bitmaps."""
    for batch in batches:
        packed = []
        for at in batch.column(1).to_pylist():
            bits = np.zeros(max(at) + 1, dtype=np.uint8)
            bits[at] = 1
            packed.append(np.packbits(bits).tobytes())
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(packed, pa.binary())], ["doc_id", "marks"])


def marked(marks: bytes | None, n: int) -> np.ndarray:
    """The first ``n`` bits of a bitmap as booleans."""
    bits = np.unpackbits(np.frombuffer(marks or b"", dtype=np.uint8), count=None)[:n].astype(bool)
    return np.concatenate([bits, np.zeros(n - len(bits), dtype=bool)])


def repeated_anchors(spark: SparkSession, anchors: DataFrame, across_documents: bool) -> DataFrame:
    """(doc_id, marks): for each document that has any, a bitmap of its anchors that occur elsewhere.

    ``anchors`` is (doc_id, anchors: array<bigint>). With ``across_documents`` an anchor must occur in two documents, else
    two occurrences in one document suffice. Counting happens before the shuffle too, so a frequent anchor costs one row
    per task; its occurrences meet the count in a join that adaptive execution can split.
    """
    rows = anchors.select("doc_id", F.posexplode("anchors").alias("at", "anchor"))
    if across_documents:
        often = rows.groupBy("anchor").agg(F.min("doc_id").alias("a"), F.max("doc_id").alias("b")).where("a < b")
    else:
        often = rows.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1")
    found = rows.join(often.select("anchor"), "anchor").groupBy("doc_id").agg(F.collect_list("at").alias("at"))
    return stored(spark, found.mapInArrow(bitmaps, "doc_id bigint, marks binary"), "marks")


def with_marks(docs: DataFrame, marks: DataFrame, how: str = "inner") -> DataFrame:
    """Documents with a small column of another table, without moving the texts while that table is small."""
    return docs.join(bounded_broadcast(marks, BROADCAST_DOCS), "doc_id", how)
