"""Removal of repeated passages, however their lines are cut.

A passage is a run of lines with 50 words or more in all. The shortest ones that begin or end at each line are
compared; together they cover every repeated passage whole, from its first line to its last. Those that occur
earlier in the corpus are removed.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stratiform.sources.scratch import materialize
from stratiform.sources.tables import read_table

PASSAGE_WORDS = 50

_UNSPACED = "[฀-໿က-႟ក-៿぀-ヿ㐀-鿿豈-﫿\U00020000-\U0003ffff]"
"""Letters of scripts without spaces between words; two count as a word."""


def _words(line: Column) -> Column:
    """How many words the line has; none if it is blank."""
    unspaced = F.ceil(F.regexp_count(line, F.lit(_UNSPACED)) / 2).cast("int")
    return F.regexp_count(line, F.lit(r"\S+")) + F.when(F.octet_length(line) > F.length(line) * 3 / 2, unspaced).otherwise(0)


def _lines_needed(words: Column) -> Column:
    """How many of the first lines make a passage, from the words in each; null if all are too few."""
    full = PASSAGE_WORDS * 1000
    return F.aggregate(
        words,
        F.lit(0).cast("long"),
        lambda all_, more: F.when(all_ < full, all_ + more * F.lit(1000).cast("long") + 1).otherwise(all_),
        lambda all_: F.when(all_ >= full, (all_ % 1000).cast("int")),
    )


def _passages(text: Column) -> Column:
    """The text's shortest passages: (start, end, digest), from line ``start`` to before line ``end``.

    Blank lines belong to the passage before them, and leading ones to the first; they don't enter the digest.
    """
    counted = F.transform(F.split(text, "\n", -1), lambda line, at: F.struct(at.alias("at"), _words(line).alias("words"), line.alias("line")))

    def split_up(all_: Column) -> Column:
        solid = F.filter(all_, lambda line: line["words"] > 0)
        return _with(solid, lambda s: F.struct(s["at"].alias("at"), s["words"].alias("words"), s["line"].alias("line"), F.size(all_).alias("size")))

    def with_ends(text: Column) -> Column:
        words = text["words"]
        ends = F.transform(words, lambda _, i: i + _lines_needed(F.slice(words, i + 1, F.lit(PASSAGE_WORDS))))
        return _with(ends, lambda ends: runs(text, ends))

    def runs(text: Column, ends: Column) -> Column:
        """From each line to where a passage is full, and on to where the next line's passage is not yet."""
        last = lambda end, i: F.greatest(end, F.coalesce(F.get(ends, i + 1) - 1, F.size(ends)))
        each = F.transform(ends, lambda end, i: F.when(end.isNotNull(), F.transform(F.sequence(end, last(end, i)), lambda stop: passage(text, i, stop))))
        return F.flatten(F.filter(each, lambda run: run.isNotNull()))

    def passage(text: Column, first: Column, stop: Column) -> Column:
        digest = F.sha2(F.array_join(F.slice(text["line"], first + 1, stop - first), "\n"), 256)
        return F.struct(
            F.when(first == 0, 0).otherwise(F.get(text["at"], first)).alias("start"),
            F.coalesce(F.get(text["at"], stop), text["size"]).alias("end"),
            F.unhex(F.substring(digest, 1, 32)).alias("digest"),
        )

    return _with(_with(counted, split_up), with_ends)


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value computed once."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _without(text: Column, gone: Column) -> Column:
    """The text without the lines of the passages ``gone``, and how many gaps that leaves: (text, gaps)."""

    def cut(lines: Column) -> Column:
        taken = F.flatten(F.transform(gone, lambda run: F.sequence(run["start"], run["end"] - 1)))
        return _with(F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), taken), lambda left: joined(lines, left))

    def joined(lines: Column, left: Column) -> Column:
        steps = F.transform(F.concat(left, F.array(F.size(lines))), lambda at, i: at - F.coalesce(F.get(left, i - 1), F.lit(-1)))
        return F.struct(
            F.array_join(F.transform(left, lambda at: F.get(lines, at)), "\n").alias("text"),
            F.size(F.filter(steps, lambda step: step > 1)).alias("gaps"),
        )

    return _with(F.split(text, "\n", -1), cut)


def remove_repeated_passages(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``docs`` without passages that stand earlier in the corpus, and two columns about what went.

    A passage is a run of whole lines with 50 words or more in all; blank lines within it don't matter. Shorter
    repeats stay. The first occurrence, by ascending id and place, is kept, and so is a copy that overlaps it.
    Passages are equal if 128 bits of their SHA-256 digests are. ``removed_chunks`` counts the gaps left in the
    text and ``removed_chars`` the characters taken out (columns of those names are replaced). A text that repeats
    others entirely becomes empty.

    Null texts stay null and empty ones empty. Rows with equal id and text keep the same passages; rows
    without an id come last in the order.
    """
    text, ident = F.col(f"`{text_column}`"), F.col(f"`{id_column}`")
    row = [F.xxhash64(ident, text).alias("row_hash"), F.length(text).alias("row_length")]
    passages = docs.where(text.isNotNull()).select(
        *row, F.coalesce(ident, F.lit((1 << 63) - 1)).alias("id"), F.explode(_passages(text)).alias("passage")
    )
    passages = materialize(passages.select("row_hash", "row_length", "id", "passage.*"), "passages")
    repeated = materialize(passages.groupBy("digest").count().where("count > 1").select("digest"), "repeated-passages")
    copies = materialize(passages.join(repeated, "digest"), "copies")
    place = F.struct("id", "row_hash", "start", "end")
    first = copies.groupBy("digest").agg(F.min(place).alias("first"))
    apart = (F.col("row_hash") != F.col("first.row_hash")) | (F.col("id") != F.col("first.id")) | (F.col("start") >= F.col("first.end"))
    later = copies.join(first, "digest").where(apart)
    gone = later.groupBy("row_hash", "row_length").agg(F.collect_set(F.struct("start", "end")).alias("gone"))
    names = [c for c in docs.columns if c not in ("removed_chunks", "removed_chars")]
    return (
        docs.select(F.struct(*(F.col(f"`{c}`") for c in names)).alias("row"), *row, text.alias("whole"))
        .join(gone, ["row_hash", "row_length"], "left")
        .withColumn("cut", F.when(F.col("gone").isNotNull(), _without(F.col("whole"), F.col("gone"))))
        .withColumn("kept", F.when(F.col("gone").isNull(), F.col("whole")).otherwise(F.col("cut.text")))
        .select(
            *(F.col("kept").alias(c) if c == text_column else F.col("row").getField(c).alias(c) for c in names),
            F.coalesce("cut.gaps", F.lit(0)).cast("long").alias("removed_chunks"),
            F.coalesce(F.length("whole") - F.length("kept"), F.lit(0)).cast("long").alias("removed_chars"),
        )
    )


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """All ``documents`` without passages that an earlier document holds."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return remove_repeated_passages(docs)
