"""Packing documents into training sequences that all have the same mixture of sources.

Every source is a queue of documents. Each sequence grants every queue its share of the tokens, and queues take
turns (deficit round-robin): one whose credit is too small for a turn keeps it for later sequences. The stream
of tokens is planned in segments, by many tasks. A queue's place in its source tells how much credit it brings
into a segment, so deficits carry over from one task to the next.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stratiform.functions.prefix_sums import add_running_sums
from stratiform.llm.arrow_text import runs, text_bytes
from stratiform.llm.byte_tokens import byte_ids
from stratiform.llm.tokens import vocabulary_path
from stratiform.sources.scratch import materialize
from stratiform.sources.tables import read_table

SEQUENCE_TOKENS = 2048
END_ID = 1
VOCABULARY = "byte_bpe_50k.json"
TURN_TOKENS = 128
"""Credit that a queue needs for a turn."""
SEGMENT_TOKENS = 1 << 22
"""Tokens whose order one task plans."""
PART_TOKENS = 1 << 10
"""Longer documents wait in parts, which may fall into different segments."""
BLOCK_ROWS = 50_000
BATCH_BYTES = 4 << 20


class _Queue:
    """One source's documents within a segment."""

    def __init__(self, rows: np.ndarray, begins: np.ndarray, tokens: np.ndarray):
        self.rows, self.begins, self.tokens = rows.tolist(), begins.tolist(), tokens.tolist()
        self.next = self.start = 0

    def take(self, amount: int, room: int) -> Iterator[tuple[int, int, int]]:
        """Pieces (row, start, length) of ``amount`` tokens; a document's end isn't left behind if there is room."""
        while amount > 0 and self.next < len(self.rows):
            rest = self.tokens[self.next] - self.start
            length = min(rest, room if rest - amount < TURN_TOKENS else amount)
            yield self.rows[self.next], self.begins[self.next] + self.start, length
            amount, room, self.start = amount - length, room - length, self.start + length
            if length == rest:
                self.next, self.start = self.next + 1, 0
            if not room:
                return


def _sequence_ends(tokens: int, capacity: int) -> np.ndarray:
    """Where the sequences after the last full one end: their lengths are powers of two, which need no padding."""
    rest = tokens % capacity
    sizes = [1 << bit for bit in reversed(range(rest.bit_length())) if rest >> bit & 1]
    return tokens - rest + np.cumsum([0, *sizes])


def take_turns(queues: list[_Queue], backlog: np.ndarray, credit: np.ndarray, rate: np.ndarray, at: int, capacity: int, tail: np.ndarray) -> Iterator[tuple]:
    """Serve all queues from stream position ``at``: pieces (row, start, length, sequence, offset)."""
    turn = 0
    while backlog.any():
        if at < tail[0]:
            sequence = at // capacity
            first, end = sequence * capacity, (sequence + 1) * capacity
        else:
            part = int(np.searchsorted(tail, at, side="right"))
            sequence, first, end = int(tail[0]) // capacity + part - 1, int(tail[part - 1]), int(tail[part])
        waiting = backlog > 0
        credit[waiting] += rate[waiting] / rate[waiting].sum() * (end - at)
        ready = np.flatnonzero(waiting & (credit >= TURN_TOKENS))
        order = np.roll(ready, -int(np.searchsorted(ready, turn))).tolist()
        while at < end and backlog.any():
            # Room that no credit claims goes to the queue that is closest to its turn.
            source = order.pop(0) if order else int(np.where(backlog > 0, credit, -np.inf).argmax())
            amount = min(max(int(credit[source]), TURN_TOKENS), end - at)
            for row, start, length in queues[source].take(amount, end - at):
                yield row, start, length, sequence, at - first
                at += length
                credit[source] -= length
                backlog[source] -= length
            turn = source + 1


def _plan(segment: pa.Table, capacity: int, tail: np.ndarray) -> pa.Table:
    """The pieces of one segment's documents."""
    segment = segment.sort_by([("source", "ascending"), ("position", "ascending"), ("row", "ascending"), ("begin", "ascending")])
    tokens, position, share, first = (segment[c].to_numpy() for c in ("tokens", "position", "share", "first"))
    source = segment["source"].combine_chunks().dictionary_encode().indices.to_numpy()
    starts = np.flatnonzero(np.diff(source, prepend=-1))
    queues = [_Queue(*parts) for parts in zip(*(np.split(segment[c].to_numpy(), starts[1:]) for c in ("row", "begin", "tokens")), strict=True)]
    rate = share[starts] / share[starts].sum()
    credit = (first[0] - position[starts]) * rate
    pieces = take_turns(queues, np.add.reduceat(tokens, starts), credit, rate, int(first[0]), capacity, tail)
    names = ["row", "start", "length", "sequence_id", "offset"]
    return pa.table(dict(zip(names, np.array(list(pieces), np.int64).T, strict=True)))


def _tokenized(docs: DataFrame, vocabulary: str) -> DataFrame:
    """(doc_id, source, text) as (doc_id, source, row, tokens, ids), with a number for each row."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids = byte_ids(vocabulary)
        end = END_ID.to_bytes(ids.width, "little")
        row = TaskContext.get().partitionId() << 40
        for batch in batches:
            for low, high in runs(text_bytes(batch.column("text"))[1], BATCH_BYTES):
                part = batch.slice(low, high - low)
                found = [ids.of_text(text or "") + end for text in part.column("text").to_pylist()]
                tokens = [len(one) // ids.width for one in found]
                columns = [*part.columns[:2], np.arange(row, row + len(found)), tokens, pa.array(found, pa.binary())]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["doc_id", "source", "row", "tokens", "ids"])
                row += len(found)

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInArrow(encode, f"doc_id {kind}, source string, row long, tokens long, ids binary")


def _positions(rows: DataFrame, targets: Mapping[str, float] | None) -> DataFrame:
    """``rows`` (row, begin, source, tokens) with their source's ``share`` and ``position``, their due place in the stream."""
    supplies = materialize(rows.groupBy("source").agg(F.sum("tokens").alias("supply")), "supplies")
    total = supplies.agg(F.sum("supply")).first()[0]
    blocks = max(1, (rows.count() // BLOCK_ROWS).bit_length())
    order = F.xxhash64(F.lit(END_ID), "row")
    queued = rows.withColumns({"order": F.struct(order, "row", "begin"), "block": F.shiftright(order, 64 - blocks)})
    queued = add_running_sums(queued, ["source"], "order", {"before": F.col("tokens")}, block_col="block")
    if targets is None:
        shares = supplies.withColumn("share", F.col("supply") / total)
        position = F.col("before") / F.col("share")
    else:
        unknown = supplies.where(~F.col("source").isin([name for name, share in targets.items() if share > 0])).first()
        if unknown:
            raise ValueError(f"source {unknown['source']!r} has no target share")
        shares = supplies.withColumn("share", F.element_at(F.create_map(*(F.lit(x) for pair in targets.items() for x in pair)), F.col("source")).cast("double"))
        # A source that has run out gives no more tokens; the others then share its part.
        known = F.array(*(F.struct(F.lit(float(r["supply"])).alias("supply"), F.lit(r["share"]).alias("share")) for r in shares.collect()))
        time = F.col("before") / F.col("share")
        position = F.aggregate(known, F.lit(0.0), lambda sum_, s: sum_ + F.least(s["supply"], s["share"] * time))
    return queued.join(shares, "source").select(*rows.columns, "share", position.alias("position"))


def pack_mixture(
    docs: DataFrame,
    vocabulary: str,
    capacity: int = SEQUENCE_TOKENS,
    targets: Mapping[str, float] | None = None,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
) -> DataFrame:
    """Pack every document's tokens and an end token into sequences of one mixture.

    Returns one row per piece: (doc_id, start, length, ids, doc_tokens, sequence_id, offset). ``start`` is the
    piece's first token in its document, ``offset`` its place in the sequence, ``ids`` its token ids, four bytes
    each, lowest first. Sequences have no gaps. All are full, except that the stream's end makes up to eleven
    sequences whose lengths are smaller powers of two.

    ``targets`` gives each source's share of a sequence; without it, sources have their share of all tokens and
    so last equally long. A source is off its share by a turn of 128 tokens or by the rest of a document. When a
    source with a large target runs out, the others fill its part. A source without a target is an error.

    Null texts are documents of the end token alone. Rows without a source form one with those of the empty
    name. Rows that repeat an id or have none are packed separately; other columns are ignored. An empty table
    gives no rows.
    """
    source = F.coalesce(F.col(f"`{source_column}`").cast("string"), F.lit(""))
    named = docs.select(F.col(f"`{id_column}`").alias("doc_id"), source.alias("source"), F.col(f"`{text_column}`").alias("text"))
    tokens = materialize(_tokenized(named, vocabulary), "tokens")
    rows = tokens.select("row", "source", "tokens", F.explode(F.expr(f"sequence(0L, tokens - 1, {PART_TOKENS}L)")).alias("begin"))
    rows = rows.withColumn("tokens", F.least(F.lit(PART_TOKENS), F.col("tokens") - F.col("begin")))
    total = rows.agg(F.sum("tokens")).first()[0] or 0
    schema = "row long, start long, length long, sequence_id long, offset long"
    due = _positions(rows, targets) if total else rows.withColumns({"share": F.lit(1.0), "position": F.lit(0.0)})
    due = materialize(due.withColumn("segment", F.floor(F.col("position") / SEGMENT_TOKENS)), "due-documents")
    sums = due.groupBy("segment").agg(F.sum("tokens").alias("sum"))
    sums = sums.select("segment", (F.sum("sum").over(Window.orderBy("segment")) - F.col("sum")).alias("first"))
    tail = _sequence_ends(total, capacity)
    pieces = due.join(sums, "segment").groupBy("segment").applyInArrow(lambda segment: _plan(segment, capacity, tail), schema)
    places = pieces.groupBy("row").agg(F.collect_list(F.struct("start", "length", "sequence_id", "offset")).alias("pieces"))

    columns = ["start", "length", "ids", "doc_tokens", "sequence_id", "offset"]
    kinds = [pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        width = byte_ids(vocabulary).width
        for batch in batches:
            for low, high in runs(text_bytes(batch.column("ids"))[1], BATCH_BYTES):
                part = batch.slice(low, high - low)
                owners, found = [], []
                for owner, (ids, count, places) in enumerate(zip(*(part.column(c).to_pylist() for c in ("ids", "tokens", "pieces")), strict=True)):
                    wide = np.frombuffer(ids, f"<u{width}").astype("<u4")
                    for place in places:
                        start, end = place["start"], place["start"] + place["length"]
                        found.append((start, end - start, wide[start:end].tobytes(), count, place["sequence_id"], place["offset"]))
                        owners.append(owner)
                names = part.column("doc_id").take(pa.array(owners, pa.int64()))
                arrays = [pa.array(values, kind) for values, kind in zip(zip(*found, strict=True), kinds, strict=True)]
                yield pa.RecordBatch.from_arrays([names, *arrays], ["doc_id", *columns])

    kind = tokens.schema["doc_id"].dataType.simpleString()
    types = ", ".join(f"{name} {'binary' if name == 'ids' else 'long'}" for name in columns)
    return tokens.join(places, "row").select("doc_id", "ids", "tokens", "pieces").mapInArrow(cut, f"doc_id {kind}, {types}")


def document_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """All ``documents`` packed into sequences of 2048 tokens that mix the sources as the table does."""
    pieces = pack_mixture(read_table(spark, folder, "documents"), vocabulary_path(VOCABULARY))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
