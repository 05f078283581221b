"""Packing tokenized documents into training sequences of fixed capacity."""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stratiform.llm.arrow_text import runs, short_batches, text_bytes
from stratiform.llm.packing_plan import plan_sequences
from stratiform.llm.tokens import vocabulary_path, word_ids
from stratiform.sources.scratch import materialize
from stratiform.sources.tables import read_table

SEQUENCE_TOKENS = 4096
END_ID = 1
VOCABULARY = "word_bpe_49k.json"
BATCH_BYTES = 1 << 20
RANKED_ROWS = 50_000
"""Pieces of one length that a task ranks at a time."""


def _pieces(names: pa.Array, ids: np.ndarray, starts: np.ndarray, capacity: int) -> pa.RecordBatch:
    owners, rows = [], []
    for owner, (low, high) in enumerate(zip(starts[:-1].tolist(), starts[1:].tolist(), strict=True)):
        whole = np.append(ids[low:high], np.uint32(END_ID)).astype("<u4")
        for piece, first in enumerate(range(0, len(whole), capacity)):
            part = whole[first : first + capacity]
            owners.append(owner)
            rows.append((piece, first, len(part), zlib.crc32(part)))
    columns = np.array(rows, np.int64).reshape(-1, 4).T
    return pa.RecordBatch.from_arrays(
        [names.take(pa.array(owners, pa.int64())), *(pa.array(c) for c in columns)],
        ["doc_id", "piece", "start", "length", "ids_crc32"],
    )


def token_pieces(docs: DataFrame, vocabulary: str, capacity: int, id_column: str, text_column: str) -> DataFrame:
    """Every document's pieces: (doc_id, piece, start, length, ids_crc32)."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids_of = word_ids(vocabulary)
        for batch in batches:
            names, texts = batch.columns
            data, offsets = text_bytes(texts)
            for first, end in runs(offsets, BATCH_BYTES):
                at = offsets[first : end + 1]
                ids, starts = ids_of.of_texts(data[at[0] : at[-1]], at - at[0])
                yield _pieces(names.slice(first, end - first), ids, starts, capacity)

    return docs.select(F.col(f"`{id_column}`").cast("long").alias("doc_id"), F.col(f"`{text_column}`").alias("text")).mapInArrow(
        cut, "doc_id long, piece long, start long, length long, ids_crc32 long"
    )


def _ranked(pieces: DataFrame, histogram: DataFrame) -> DataFrame:
    """Number the pieces of each length from 0; a frequent length is numbered by several tasks."""
    shares = histogram.select("length", F.ceil(F.col("count") / RANKED_ROWS).alias("shares"))
    salted = pieces.join(F.broadcast(shares), "length").withColumn(
        "share", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), "shares")
    )
    sizes = salted.groupBy("length", "share").count()
    before = Window.partitionBy("length").orderBy("share").rowsBetween(Window.unboundedPreceding, -1)
    firsts = sizes.select("length", "share", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("first"))
    order = Window.partitionBy("length", "share").orderBy("doc_id", "piece", "ids_crc32")
    numbered = salted.withColumn("place", F.row_number().over(order) - 1)
    return numbered.join(firsts, ["length", "share"]).withColumn("rank", F.col("first") + F.col("place"))


def pack_documents(
    docs: DataFrame,
    vocabulary: str,
    capacity: int = SEQUENCE_TOKENS,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Pack every document's tokens and an end token into few sequences of at most ``capacity`` tokens.

    Returns one row per piece: (doc_id, piece, start, length, ids_crc32, sequence_id, offset). Only
    documents longer than a sequence are cut, into full pieces and a last shorter one. ``start`` is the
    piece's first token in its document, ``offset`` its place in the sequence; sequences have no gaps.

    Only the number of pieces of each length reaches the driver, which plans how lengths combine. A
    null or empty text is a document of the end token alone. Rows with equal or null ids are packed
    separately; other columns are ignored. An empty table gives no rows.
    """
    with short_batches(docs.sparkSession):
        pieces = materialize(token_pieces(docs, vocabulary, capacity, id_column, text_column), "pieces")
    histogram = materialize(pieces.groupBy("length").count(), "lengths")
    plan = plan_sequences({r["length"]: r["count"] for r in histogram.collect()}, capacity)
    slots = plan.slots()

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys = slots[:, 0] << 48 | slots[:, 1]
        for batch in batches:
            length, rank = (batch.column(c).to_numpy() for c in ("length", "rank"))
            slot = np.searchsorted(keys, length << 48 | rank, side="right") - 1
            sequence = slots[slot, 2] + rank - slots[slot, 1]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:5], pa.array(sequence), pa.array(slots[slot, 3])],
                [*batch.schema.names[:5], "sequence_id", "offset"],
            )

    columns = ["doc_id", "piece", "start", "length", "ids_crc32"]
    return _ranked(pieces, histogram).select(*columns, "rank").mapInArrow(
        place, ", ".join(f"{c} long" for c in [*columns, "sequence_id", "offset"])
    )


def document_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All ``documents`` packed into sequences of 4096 tokens."""
    return pack_documents(read_table(spark, folder, "documents"), vocabulary_path(VOCABULARY))
