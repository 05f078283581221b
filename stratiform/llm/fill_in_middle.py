"""Fill-in-the-middle documents: a text's middle lines moved to its end, so that a model learns to infill.

Sentinels are inserted at the two cuts of the text's bytes, and neighbouring segments change places by
rotation. The inverse rotation restores the text exactly.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratiform.llm.arrow_text import runs, text_bytes
from stratiform.sources.tables import read_table

SEED = 7
SENTINELS = ("<P>", "<S>", "<M>")
"""Marks before prefix, suffix and middle."""
BATCH_BYTES = 8 << 20


def _rotate(buffer: bytearray, first: int, middle: int, last: int) -> None:
    """Exchange the neighbouring segments [first, middle) and [middle, last) in place, by three reversals."""
    view = np.frombuffer(buffer, np.uint8)
    for a, b in ((first, middle), (middle, last), (first, last)):
        view[a:b] = view[a:b][::-1].copy()


def _line_ends(text: bytes) -> np.ndarray:
    """0 and the end of every line, the line feed included."""
    ends = np.flatnonzero(np.frombuffer(text, np.uint8) == 10) + 1
    return np.unique(np.concatenate([[0], ends, [len(text)]]))


def _characters(text: bytearray) -> int:
    return int(np.count_nonzero((np.frombuffer(text, np.uint8) & 0xC0) != 0x80))


def rearranged(text: bytes, draws: tuple[int, ...], marks: tuple[bytes, ...], percent: int, spm_percent: int) -> tuple:
    """(text, lines, form, prefix characters, middle characters) by four random numbers."""
    ends = _line_ends(text)
    lines = len(ends) - 1
    if not text or any(mark in text for mark in marks) or draws[2] % 100 >= percent:
        return text, lines, "plain", None, None
    low, high = (int(ends[cut]) for cut in sorted(draw % (lines + 1) for draw in draws[:2]))
    prefix, suffix, middle = marks
    buffer = bytearray(text)
    sizes = _characters(buffer[:low]), _characters(buffer[low:high])
    buffer[high:high] = suffix
    buffer[low:low] = middle
    buffer[:0] = prefix
    low, high = low + len(prefix), high + len(prefix) + len(middle)
    if draws[3] % 100 < spm_percent:
        _rotate(buffer, 0, high, len(buffer))
        return bytes(buffer), lines, "spm", *sizes
    _rotate(buffer, low, high, len(buffer))
    return bytes(buffer), lines, "psm", *sizes


def restored(text: bytes, form: str, marks: tuple[bytes, ...]) -> bytes:
    """The text before :func:`rearranged`."""
    if form == "plain":
        return text
    prefix, suffix, middle = marks
    buffer = bytearray(text)
    if form == "spm":
        moved = buffer.index(prefix)
        _rotate(buffer, 0, moved, len(buffer))
        low = buffer.index(middle)
    else:
        low = buffer.index(suffix)
        moved = buffer.index(middle) - low
        _rotate(buffer, low, low + moved, len(buffer))
    high = buffer.index(suffix, low)
    del buffer[high : high + len(suffix)], buffer[low : low + len(middle)], buffer[: len(prefix)]
    return bytes(buffer)


def _marks(sentinels: tuple[str, str, str]) -> tuple[bytes, ...]:
    """The sentinels' bytes; refused if one could arise where a text and a sentinel meet."""
    rest = "".join(mark[1:] for mark in sentinels)
    if len(set(sentinels)) < 3 or not all(sentinels) or any(mark[0] in rest for mark in sentinels):
        raise ValueError(f"sentinels must differ and start with a character that occurs nowhere else in them: {sentinels}")
    return tuple(mark.encode() for mark in sentinels)


def _appended(rows: DataFrame, text_column: str, added: str, change: Callable[[dict], tuple]) -> DataFrame:
    """``rows`` with the columns that ``change`` derives from each row, a few megabytes of text at a time."""
    types = {"long": pa.int64(), "string": pa.string(), "binary": pa.binary()}
    fields = [(name, types[kind]) for name, kind in (column.split() for column in added.split(", "))]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, offsets = text_bytes(batch.column(text_column))
            for first, end in runs(offsets, BATCH_BYTES):
                part = batch.slice(first, end - first)
                new = zip(*map(change, part.to_pylist()), strict=True)
                for (name, kind), values in zip(fields, new, strict=True):
                    part = part.append_column(name, pa.array(values, kind))
                yield part

    kept = [f"`{field.name}` {field.dataType.simpleString()}" for field in rows.schema]
    return rows.mapInArrow(run, ", ".join([*kept, added]))


def fill_in_middle(
    docs: DataFrame,
    percent: int = 100,
    spm_percent: int = 50,
    seed: int = SEED,
    sentinels: tuple[str, str, str] = SENTINELS,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Rearrange ``percent`` of the texts: (doc_id, lines, form, prefix_chars, middle_chars, text), a row per row.

    A text is cut between lines at two random places into prefix, middle and suffix. In form ``psm`` it becomes
    prefix, suffix, middle, and in form ``spm`` (``spm_percent`` of the rearranged texts) suffix, prefix, middle,
    each part behind its sentinel. Cuts and form depend on seed and id only, so rows that repeat an id, or have
    none, share their random numbers. Parts may be empty.

    Texts that are null, empty or hold a sentinel stay as they are, in form ``plain`` and without part lengths; a
    null text becomes an empty one. Other columns are ignored. An empty table gives no rows.
    """
    marks = _marks(sentinels)

    def change(row: dict) -> tuple:
        digest = hashlib.sha256(f"{seed}:{'' if row['doc_id'] is None else row['doc_id']}".encode()).digest()
        draws = tuple(int.from_bytes(digest[i : i + 4]) for i in range(0, 16, 4))
        return rearranged(row["source_text"], draws, marks, percent, spm_percent)

    text = F.coalesce(F.col(f"`{text_column}`"), F.lit("")).cast("binary")
    rows = docs.select(F.col(f"`{id_column}`").alias("doc_id"), text.alias("source_text"))
    added = "text binary, lines long, form string, prefix_chars long, middle_chars long"
    found = _appended(rows, "source_text", added, change)
    return found.select("doc_id", "lines", "form", "prefix_chars", "middle_chars", F.col("text").cast("string"))


def with_original_text(rows: DataFrame, sentinels: tuple[str, str, str] = SENTINELS) -> DataFrame:
    """Rows of :func:`fill_in_middle` with the column ``original_text``, rebuilt from ``text`` and ``form`` alone."""
    marks = _marks(sentinels)
    found = _appended(
        rows.withColumn("text", F.col("text").cast("binary")),
        "text",
        "original_text binary",
        lambda row: (restored(row["text"], row["form"], marks),),
    )
    return found.withColumns({name: F.col(name).cast("string") for name in ("text", "original_text")})


def documents_for_infilling(spark: SparkSession, folder: str) -> DataFrame:
    """Every document of ``documents`` rearranged for infilling, with digests of its new and its rebuilt text."""
    rows = with_original_text(fill_in_middle(read_table(spark, folder, "documents")))
    return rows.select(
        "doc_id",
        F.col("lines").alias("n"),
        "form",
        "prefix_chars",
        "middle_chars",
        F.sha2("text", 256).alias("output_sha256"),
        F.sha2("original_text", 256).alias("restored_sha256"),
    )
