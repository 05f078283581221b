"""SimHash fingerprints of documents, and search within a Hamming radius.

Every pair of neighbouring words is a term. Its 64-bit hash votes on each bit of the fingerprint, once per
occurrence, and the majority decides. Counts of four bits share one long, so that a text's votes are 16
sums.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stratiform.sources.scratch import materialize
from stratiform.sources.tables import read_table

BITS = 64
RADIUS = 3
BLOCKS = 6
_SECTION_TERMS = 60_000
_SPREAD = 1 | 1 << 15 | 1 << 30 | 1 << 45
_LANES = 1 | 1 << 16 | 1 << 32 | 1 << 48
_WIDE = 0xFFFF | 0xFFFF << 32


def _terms(text: Column) -> Column:
    """Neighbouring words as structs; the last word stands alone."""
    words = F.split(text, r"[ \t\n\r\f\x0B]+")
    return F.arrays_zip(words.alias("a"), F.slice(words, F.lit(2), F.size(words)).alias("b"))


def fingerprints(texts: DataFrame, keys: list[str], text_column: str = "text") -> DataFrame:
    """One fingerprint per distinct ``keys``, as a long in ``fingerprint``; ``keys`` should identify texts.

    Null texts count as empty, and all empty texts have the same fingerprint. Texts of any length are
    counted in sections, so no sum overflows.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    terms = texts.select(*keys, F.posexplode_outer(_terms(text)).alias("place", "term"))
    hashed = terms.select(
        *keys,
        F.expr(f"place div {_SECTION_TERMS}").alias("section"),
        F.xxhash64("term").alias("hash"),
    )
    votes = [
        F.sum((F.shiftrightunsigned("hash", 4 * g).bitwiseAND(F.lit(15)) * F.lit(_SPREAD)).bitwiseAND(F.lit(_LANES))).alias(f"v{g}")
        for g in range(BITS // 4)
    ]
    sections = hashed.groupBy(*keys, "section").agg(F.count("*").alias("terms"), *votes)
    wide = [
        F.sum(F.shiftrightunsigned(f"v{g}", 16 * odd).bitwiseAND(F.lit(_WIDE))).alias(f"w{g}_{odd}")
        for g in range(BITS // 4)
        for odd in (0, 1)
    ]
    counted = sections.groupBy(*keys).agg(F.sum("terms").alias("terms"), *wide)
    bits = []
    for g in range(BITS // 4):
        for lane in range(4):
            count = F.shiftrightunsigned(f"w{g}_{lane % 2}", 32 * (lane // 2)).bitwiseAND(F.lit(0xFFFFFFFF))
            bits.append(F.shiftleft((2 * count > F.col("terms")).cast("long"), 4 * g + lane))
    while len(bits) > 1:
        bits = [a.bitwiseOR(b) for a, b in zip(bits[::2], bits[1::2], strict=True)]
    return counted.select(*keys, bits[0].alias("fingerprint"))


def likeness(a: Column, b: Column) -> Column:
    """Share of equal bits of two fingerprints."""
    return 1 - F.bit_count(a.bitwiseXOR(b)) / F.lit(float(BITS))


def _table_keys(fingerprint: Column, radius: int, blocks: int) -> Column:
    """One key for every choice of blocks that stay equal when the others hold all differing bits."""
    edges = [BITS * i // blocks for i in range(blocks + 1)]
    masks = [((1 << b) - 1) ^ ((1 << a) - 1) for a, b in zip(edges[:-1], edges[1:], strict=True)]
    keys = []
    for table, chosen in enumerate(combinations(masks, blocks - radius)):
        mask = sum(chosen)
        kept = fingerprint.bitwiseAND(F.lit(mask - (1 << BITS) if mask >> (BITS - 1) else mask))
        keys.append(F.struct(F.lit(table).alias("table"), kept.alias("bits")))
    return F.array(*keys)


def within_radius(queries: DataFrame, known: DataFrame, radius: int = RADIUS, blocks: int = BLOCKS) -> DataFrame:
    """All pairs (query, found) of distinct fingerprints at most ``radius`` bits apart.

    Both inputs have a ``fingerprint`` column; nulls match nothing. ``blocks`` must exceed ``radius``.
    Fingerprints are compared where one of the block tables has them under the same key, which no pair
    within the radius escapes.
    """
    side = lambda df, name: (
        df.where("fingerprint is not null")
        .select(F.col("fingerprint").alias(name))
        .distinct()
        .select(name, F.explode(_table_keys(F.col(name), radius, blocks)).alias("key"))
    )
    near = F.bit_count(F.col("query").bitwiseXOR(F.col("found"))) <= radius
    return side(queries, "query").join(side(known, "found"), "key").where(near).select("query", "found").distinct()


def with_following(docs: DataFrame, buckets: int = 100_000, least_width: int = 1000) -> DataFrame:
    """``docs`` (doc_id, text) with the next document by ascending id, the first following the last.

    Ranges of ids are sorted by one task each; the first row of a range is copied to the one before it.
    Only the ranges' first ids, ``buckets`` at most, are ordered and broadcast together.
    """
    low, high = docs.agg(F.min("doc_id"), F.max("doc_id")).first()
    if low is None:
        return docs.select("*", F.col("doc_id").alias("next_id"), F.col("text").alias("next_text"))
    width = max(least_width, -(-(high - low + 1) // buckets))
    own = F.expr(f"(doc_id - {low}L) div {width}L")
    firsts = docs.groupBy(own.alias("range")).agg(F.min("doc_id").alias("doc_id"))
    order = Window.orderBy("range")
    firsts = materialize(firsts.withColumn("before", F.lag("range").over(order)), "id-ranges")
    last = firsts.agg(F.max("range")).first()[0]
    firsts = firsts.select("doc_id", F.coalesce("before", F.lit(last)).alias("before"))
    places = F.array(F.struct(own.alias("range"), F.lit(False).alias("copy")), F.struct(F.col("before").alias("range"), F.lit(True).alias("copy")))
    there = docs.join(F.broadcast(firsts), "doc_id", "left").select("doc_id", "text", F.explode(places).alias("at"))
    there = there.where("at.range is not null").select("doc_id", "text", "at.range", "at.copy")
    successor = Window.partitionBy("range").orderBy("copy", "doc_id")
    return (
        there.withColumn("next_id", F.lead("doc_id").over(successor))
        .withColumn("next_text", F.lead("text").over(successor))
        .where("not copy")
        .select("doc_id", "text", "next_id", "next_text")
    )


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """How far fingerprints tell an edited text from an unrelated one, for every document.

    In the edited text the start of the next document replaces the last quarter. ``near_documents`` gives
    every twentieth document the number of documents within three bits of it, itself included.
    """
    docs = read_table(spark, folder, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    size = F.length("text")
    cut = F.expr("length(text) div 4").cast("int")
    edited = F.concat(F.expr("left(text, length(text) - cast(length(text) div 4 as int))"), F.substring(F.col("next_text"), F.lit(1), cut))
    both = (
        with_following(docs)
        .withColumn("edited", edited)
        .select(
            "doc_id", "next_id", size.cast("long").alias("n_chars"), F.sha2(F.encode("edited", "UTF-8"), 256).alias("edited_sha256"),
            F.explode(F.array(F.struct(F.lit(False).alias("is_edited"), "text"), F.struct(F.lit(True).alias("is_edited"), F.col("edited").alias("text")))).alias("version"),
        )
        .select("doc_id", "next_id", "n_chars", "edited_sha256", "version.*")
    )
    keys = ["doc_id", "next_id", "n_chars", "edited_sha256", "is_edited"]
    found = materialize(fingerprints(both, keys), "fingerprints")
    plain = found.where("not is_edited").drop("is_edited")
    changed = found.where("is_edited").select("doc_id", F.col("fingerprint").alias("edited"))
    following = plain.select(F.col("doc_id").alias("next_id"), F.col("fingerprint").alias("next"))
    sizes = plain.groupBy(F.col("fingerprint").alias("found")).count()
    queries = plain.where("doc_id % 20 = 0")
    near = within_radius(queries, plain).join(sizes, "found").groupBy(F.col("query").alias("fingerprint")).agg(F.sum("count").alias("near_documents"))
    text = lambda c: F.lpad(F.lower(F.hex(c)), 16, "0")
    return (
        plain.join(changed, "doc_id")
        .join(following, "next_id")
        .join(near, "fingerprint", "left")
        .select(
            "doc_id", "n_chars", "edited_sha256",
            text("fingerprint").alias("fingerprint"), text("edited").alias("edited_fingerprint"),
            likeness(F.col("fingerprint"), F.col("edited")).alias("near_edited"),
            likeness(F.col("fingerprint"), F.col("next")).alias("near_next"),
            F.when(F.col("doc_id") % 20 == 0, F.col("near_documents")).alias("near_documents"),
        )
    )
