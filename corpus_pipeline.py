"""From raw documents to packed training sequences.

Each stage takes (spark, docs, folder) and returns a DataFrame. ``run`` writes every stage's result and
reads it back for the next, so a lost executor costs no more than the current stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratiform.llm.decontamination import find_contamination
from stratiform.llm.language_id import UNDETERMINED, fit_languages, held_out, language_of
from stratiform.llm.line_dedup import remove_repeated_passages
from stratiform.llm.near_duplicates import near_duplicate_components
from stratiform.llm.packing import VOCABULARY, pack_documents
from stratiform.llm.tokens import vocabulary_path
from stratiform.sources.scratch import materialize
from stratiform.sources.tables import read_table


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Set ``lang`` to each text's predicted language, and drop documents for which there is none.

    The model learns from the stored labels, without those that say undetermined. If no document has a label,
    there is nothing to learn from, and all documents with letters stay as they are.
    """
    # Only texts without letters have no predicted language. A filter on the prediction would run the model twice.
    docs = docs.where(F.col("text").rlike(r"\p{L}"))
    model = fit_languages(docs.where(~held_out(F.col("doc_id")) & (F.col("lang") != UNDETERMINED)))
    if not model.languages:
        return docs
    return docs.withColumn("lang", language_of(model, F.col("text"))["lang_pred"])


def without_repeats(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take out passages that earlier documents hold, and documents of which nothing is left."""
    clean = remove_repeated_passages(docs).where("removed_chars = 0 or trim(text) <> ''")
    return clean.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    kept = near_duplicate_components(docs).where("kept").select("id")
    return docs.join(kept, docs["doc_id"].eqNullSafe(kept["id"]), "left_semi")


def without_benchmarks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a benchmark question."""
    found = find_contamination(docs, read_table(spark, folder, "benchmark")).select("doc_id").distinct()
    return docs.join(found, "doc_id", "left_anti")


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack what is left into training sequences."""
    return pack_documents(docs, vocabulary_path(VOCABULARY))


STAGES = [
    ("language", known_language),
    ("repeated passages", without_repeats),
    ("near duplicates", without_near_duplicates),
    ("benchmarks", without_benchmarks),
    ("packing", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages on the ``documents`` of ``folder``; returns the packed pieces."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
