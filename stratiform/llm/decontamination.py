"""Benchmark questions in documents, re-parameterised ones included.

Numbers, capitalized names and units become typed placeholders, so questions that differ only in them have the same
template. Windows of template words are joined by hash. Where they meet, each of the question's values must
stand for one value of the document throughout. The same is done with lower-cased texts, where names are plain
words, so that a change of case hides nothing. Questions too short for windows are looked for word by word.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stratiform.sources.scratch import materialize
from stratiform.sources.tables import read_table

WINDOW_WORDS = 8
PLAIN_WORDS = 4
"""Words of a window that must not be placeholders."""
COVERED_SHARE = 0.5
BROADCAST_WINDOWS = 1_000_000

UNITS = (
    "mm cm km ft yd mi mg kg lb lbs oz ml gal sec hr hrs kmh mph kw day days week weeks month months year years"
    " hour hours minute minutes second seconds meter meters metre metres kilometer kilometers kilometre"
    " kilometres mile miles foot feet inch inches gram grams kilogram kilograms pound pounds ounce ounces"
    " liter liters litre litres dollar dollars cent cents euro euros percent degree degrees"
).split()
"""Words taken for units of measure."""

NUMBER, NAME, UNIT = 1, 2, 3
_GAP = r"(?:[^\p{L}0-9.,\x01]|[.,](?![0-9]))+"


def _words(text: Column) -> Column:
    """Words and numbers, without punctuation; neighbouring capitalized words are one name."""
    names = F.regexp_replace(F.translate(text, "\x01", " "), r"(?<![\p{L}0-9])([A-ZÀ-Þ][\p{L}0-9]*)\s+(?=[A-ZÀ-Þ])", "$1\x01")
    return F.split(names, _GAP)


def _placeholder(word: Column) -> Column:
    """The word's type if it is a number, a capitalized name or a unit, else null; by byte order."""
    capital = ((word >= "A") & (word < "[")) | ((word >= "À") & (word < "ß"))
    return F.when(capital, NAME).when((word >= "0") & (word < ":"), NUMBER).when(word.isin(UNITS), UNIT)


def _window_hashes(words: Column) -> Column:
    """A hash for every eight neighbouring words of the template."""
    template = F.transform(words, lambda word: F.coalesce(_placeholder(word).cast("long"), F.xxhash64(word)))
    last = lambda all_: F.greatest(F.size(all_) - WINDOW_WORDS, F.lit(0))
    windows = lambda all_: F.transform(
        F.sequence(F.lit(0), last(all_)), lambda at: F.xxhash64(*(F.get(all_, at + i) for i in range(WINDOW_WORDS)))
    )
    return F.get(F.transform(F.array(template), windows), F.lit(0))


def benchmark_windows(benchmark: DataFrame, id_column: str = "item_id", text_column: str = "text") -> DataFrame:
    """The questions' windows: (item_id, at, hash, windows), ``windows`` being how many the question has."""
    words = benchmark.where(F.col(text_column).isNotNull() & F.col(id_column).isNotNull()).select(
        F.col(id_column).alias("item_id"), _words(F.col(text_column)).alias("words")
    )
    plain = lambda at: F.size(F.filter(F.slice("words", at + 1, F.lit(WINDOW_WORDS)), lambda w: _placeholder(w).isNull()))
    windows = words.select("item_id", "words", F.posexplode_outer(_window_hashes(F.col("words"))).alias("at", "hash"))
    windows = windows.where(F.size("words") >= WINDOW_WORDS).where(plain(F.col("at")) >= PLAIN_WORDS).select("item_id", "at", "hash").distinct()
    return windows.join(windows.groupBy("item_id").agg(F.countDistinct("hash").alias("windows")), "item_id")


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    item_column: str = "item_id",
    item_text_column: str = "text",
) -> DataFrame:
    """Documents that hold a benchmark question: (doc_id, item_id, covered), one row per pair.

    ``covered`` is the share of the question's template windows that the document has with consistent
    values, at least half. Values are compared along each alignment of the two texts: wherever the question
    repeats a name or number, the document must repeat its own.

    A pair counts if it reaches that with the texts as they are or lower-cased. Questions without a window of
    enough plain words must occur whole, in any case; ``covered`` is then 1.

    Null texts hold nothing. Rows that repeat an id are taken as one document, and so are rows without one
    (``doc_id`` is then null).
    """
    docs = docs.select(F.col(f"`{id_column}`").alias("id"), F.col(f"`{text_column}`").alias("text")).where("text is not null")
    source = _both_cases(docs, "id", "text", "doc_id")
    items = _both_cases(benchmark.where(F.col(item_column).isNotNull() & F.col(item_text_column).isNotNull()), item_column, item_text_column, "item_id")
    windows = materialize(benchmark_windows(items), "benchmark-windows")
    known = F.broadcast(windows) if windows.count() <= BROADCAST_WINDOWS else windows
    hashed = source.select("doc_id", F.posexplode_outer(_window_hashes(_words(F.col("text")))).alias("place", "hash"))
    met = hashed.join(known, "hash").where("doc_id.lowered = item_id.lowered")
    met = materialize(met.select("doc_id", "item_id", "place", "at", "hash", "windows"), "met-windows")
    share = F.countDistinct("hash") / F.first("windows")
    likely = met.groupBy("doc_id", "item_id").agg(share.alias("share")).where(F.col("share") >= COVERED_SHARE)
    met = met.join(likely.select("doc_id", "item_id"), _same("doc_id", met, likely) & (met.item_id == likely.item_id), "left_semi")
    found = _consistent(met, docs, items)
    whole = _whole_questions(docs, items.join(windows.select("item_id").distinct(), "item_id", "left_anti"))
    found = found if whole is None else found.unionByName(whole)
    return found.groupBy(F.col("doc_id.id").alias("doc_id"), F.col("item_id.id").alias("item_id")).agg(F.max("covered").alias("covered"))


def _both_cases(rows: DataFrame, id_column: str, text_column: str, name: str) -> DataFrame:
    """Every text as it is and lower-cased, under ids (id, lowered)."""
    text = F.col(f"`{text_column}`")
    both = rows.select(F.col(f"`{id_column}`").alias("id"), text.alias("text"), F.explode(F.array(F.lit(False), F.lit(True))).alias("lowered"))
    return both.select(F.struct("id", "lowered").alias(name), F.when(F.col("lowered"), F.lower("text")).otherwise(F.col("text")).alias("text"))


def _texts_of(found: DataFrame, docs: DataFrame) -> DataFrame:
    """Texts, in both cases, of the documents in ``found`` only; others are left out where they are read."""
    ids = materialize(found.select("doc_id.id").distinct(), "found-documents")
    known = F.broadcast(ids) if ids.count() <= BROADCAST_WINDOWS else ids
    return _both_cases(docs.join(known, docs["id"].eqNullSafe(ids["id"]), "left_semi"), "id", "text", "doc_id")


def _whole_questions(docs: DataFrame, items: DataFrame) -> DataFrame | None:
    """Documents that hold all words of a question in a row; None if there are no such questions."""
    solid = lambda text: F.filter(_words(text), lambda word: word != "")
    items = items.where("item_id.lowered").select("item_id", solid(F.col("text")).alias("item_words")).where(F.size("item_words") > 0)
    start = F.least(F.size("item_words"), F.lit(WINDOW_WORDS))
    items = materialize(items.select("*", start.alias("size"), F.xxhash64(F.slice("item_words", F.lit(1), start)).alias("hash")), "whole-questions")
    sizes = [row["size"] for row in items.select("size").distinct().collect()]
    if not sizes:
        return None
    lowered = lambda source: source.where("doc_id.lowered").select("doc_id", solid(F.col("text")).alias("words"))
    starts = lambda size: F.transform(F.col("words"), lambda _, i: F.xxhash64(F.slice("words", i + 1, F.lit(size))))
    hashes = F.array_distinct(F.concat(*(starts(size) for size in sizes)))
    starting = lowered(_both_cases(docs, "id", "text", "doc_id")).select("doc_id", F.explode(hashes).alias("hash"))
    near = materialize(starting.join(items, "hash").select("doc_id", "item_id", "item_words").distinct(), "likely-documents")
    texts = lowered(_texts_of(near, docs))
    padded = lambda words: F.concat(F.lit(" "), F.array_join(words, " "), F.lit(" "))
    both = near.join(texts, _same("doc_id", near, texts)).drop(texts["doc_id"])
    return both.where(F.contains(padded("words"), padded("item_words"))).select("doc_id", "item_id", F.lit(1.0).alias("covered")).distinct()


def _same(name: str, left: DataFrame, right: DataFrame) -> Column:
    return left[name].eqNullSafe(right[name])


def _consistent(met: DataFrame, docs: DataFrame, items: DataFrame) -> DataFrame:
    """Keep alignments in which every value of the question always meets the same value."""
    runs = met.groupBy("doc_id", "item_id", (F.col("place") - F.col("at")).alias("shift")).agg(
        F.collect_set("at").alias("places"), F.collect_set("hash").alias("hashes"), F.first("windows").alias("windows")
    )
    runs = materialize(runs, "alignments")
    texts = _texts_of(runs, docs).select("doc_id", _words(F.col("text")).alias("words"))
    items = items.select("item_id", _words(F.col("text")).alias("item_words"))
    both = runs.join(texts, _same("doc_id", runs, texts)).drop(texts["doc_id"]).join(items, "item_id")
    spots = F.array_distinct(F.flatten(F.transform("places", lambda at: F.sequence(at, at + WINDOW_WORDS - 1))))
    pairs = F.transform(
        F.filter(spots, lambda at: _placeholder(F.get("item_words", at)).isNotNull()),
        lambda at: F.struct(F.get("item_words", at).alias("item"), F.get("words", at + F.col("shift")).alias("doc")),
    )
    pairs = F.array_distinct(pairs)
    consistent = F.size(pairs) == F.size(F.array_distinct(F.transform(pairs, lambda p: p["item"])))
    return (
        both.where(consistent)
        .select("doc_id", "item_id", "windows", F.explode("hashes").alias("hash"))
        .groupBy("doc_id", "item_id")
        .agg((F.countDistinct("hash") / F.first("windows")).alias("covered"))
        .where(F.col("covered") >= COVERED_SHARE)
    )


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document of ``documents`` that holds a question of ``benchmark``, with the question."""
    return find_contamination(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
