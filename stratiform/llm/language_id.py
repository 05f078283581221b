"""Language identification with string kernels.

The kernel of two texts counts the byte n-grams (one to three bytes) that occur in both, whatever their
frequency, normalized by the number in each. Landmark texts approximate it (Nyström), and one ridge
regression per language is fitted on them. As the kernel is linear in n-gram presence, the landmarks'
weights fold into one matrix, and a batch of texts is scored by a single matrix product.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stratiform.llm.arrow_text import runs, text_bytes
from stratiform.sources.scratch import materialize
from stratiform.sources.tables import read_table

FEATURES = 1 << 15
GRAM_BYTES = 3
SAMPLE_ROWS = 2048
LANDMARK_SHARE = 4
RIDGE = 1e-3
UNDETERMINED = "und"
BATCH_ROWS = 128
_BLOCK_BYTES = 1 << 20

_FOLD = np.arange(256, dtype=np.uint32)
_FOLD[:128] = [ord(chr(c).lower()) if chr(c).isalpha() else 32 for c in range(128)]


@dataclass(frozen=True)
class LanguageModel:
    """Languages in ascending order, and each one's weight for every n-gram feature."""

    languages: list[str]
    weights: np.ndarray


def gram_presence(column: pa.Array) -> np.ndarray:
    """Which hashed n-grams each whole text holds, as a row of booleans per text."""
    data, offsets = text_bytes(column)
    present = np.zeros((len(column), FEATURES), bool)
    for first, end in runs(offsets, _BLOCK_BYTES):
        for start in range(offsets[first], offsets[end], _BLOCK_BYTES):
            stop = min(offsets[end], start + _BLOCK_BYTES + GRAM_BYTES - 1)
            folded = _FOLD[data[start:stop]]
            grams = np.zeros(len(folded), np.uint32)
            for size in range(1, GRAM_BYTES + 1):
                if len(folded) < size:
                    break
                grams = (grams[: len(folded) - size + 1] << np.uint32(8)) | folded[size - 1 :]
                places = ((grams + np.uint32(size << 24)) * np.uint32(0x9E3779B1)) >> np.uint32(17)
                for row in range(first, end):
                    a, b = max(0, offsets[row] - start), offsets[row + 1] - start - size + 1
                    if b > a:
                        present[row, places[a:b]] = True
    return present


def _normalized(present: np.ndarray) -> np.ndarray:
    counts = np.maximum(present.sum(axis=1, keepdims=True), 1).astype(np.float32)
    rows = present.astype(np.float32)
    rows /= np.sqrt(counts)
    return rows


def _sample(labelled: DataFrame, rows: int) -> DataFrame:
    """About equally many different texts of each language, ``rows`` at most: (lang, order, text)."""
    hashed = labelled.withColumn("order", F.xxhash64("text"))
    sizes = materialize(hashed.groupBy("lang").agg(F.approx_count_distinct("order").alias("texts")), "languages")
    languages = sizes.count()
    if not languages:
        return hashed
    each = max(1, rows // languages)
    chance = F.lit(1.5 * each + 20) / F.col("texts")
    some = hashed.join(F.broadcast(sizes) if languages <= rows else sizes, "lang").where(
        F.col("order") / float(1 << 64) + 0.5 < chance
    )
    rank = F.row_number().over(Window.partitionBy("lang").orderBy("order"))
    return some.dropDuplicates(["lang", "order"]).withColumn("rank", rank).where(F.col("rank") <= each).limit(rows)


def fit_languages(labelled: DataFrame, sample_rows: int = SAMPLE_ROWS) -> LanguageModel:
    """Fit on rows (text, lang); rows with a null in either are ignored.

    At most ``sample_rows`` different texts, about equally many per language, are used; only their
    n-gram bits reach the driver. Every fourth of them is a landmark. Without rows there are no languages.
    """
    sample = _sample(labelled.where("text is not null and lang is not null").select("text", "lang"), sample_rows)

    def bits(batches):
        for batch in batches:
            for first in range(0, batch.num_rows, BATCH_ROWS):
                langs, orders, texts = (c.slice(first, BATCH_ROWS) for c in batch.columns)
                packed = [row.tobytes() for row in np.packbits(gram_presence(texts), axis=1)]
                yield pa.RecordBatch.from_arrays([langs, orders, pa.array(packed, pa.binary())], ["lang", "order", "bits"])

    rows = sample.select("lang", "order", "text").mapInArrow(bits, "lang string, order long, bits binary").collect()
    rows.sort(key=lambda r: (r.order, r.lang))
    languages = sorted({r.lang for r in rows})
    if not languages:
        return LanguageModel([], np.zeros((FEATURES, 0), np.float32))
    packed = np.stack([np.frombuffer(r.bits, np.uint8) for r in rows])
    normalized = lambda part: _normalized(np.unpackbits(part, axis=1).view(bool))
    y = np.array([[1.0 if r.lang == language else -1.0 for language in languages] for r in rows])
    seen = {language: 0 for language in languages}
    chosen = []
    for place, row in enumerate(rows):
        if seen[row.lang] % LANDMARK_SHARE == 0:
            chosen.append(place)
        seen[row.lang] += 1
    landmarks = normalized(packed[chosen])
    blocks = [normalized(packed[first : first + BATCH_ROWS]) @ landmarks.T for first in range(0, len(rows), BATCH_ROWS)]
    to_rows = np.concatenate(blocks).astype(np.float64)
    among = to_rows[chosen]
    system = to_rows.T @ to_rows + RIDGE * len(rows) * (among + 1e-6 * np.eye(len(chosen)))
    weights = np.linalg.solve(system, to_rows.T @ y).astype(np.float32)
    return LanguageModel(languages, landmarks.T @ weights)


def language_of(model: LanguageModel, text: Column) -> Column:
    """Predicted language of whole texts: struct (lang_pred, score), score from 0 to 1.

    A text that is null or has no letter is ``und`` with score 0, as is every text under a model without
    languages. Ties go to the alphabetically first language.
    """
    if not model.languages:
        return F.struct(F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score"))

    @F.arrow_udf("struct<lang_pred string, score double>")
    def predict(texts: pa.Array) -> pa.Array:
        names, scores = [], []
        for first in range(0, len(texts), BATCH_ROWS):
            outputs = _normalized(gram_presence(texts.slice(first, BATCH_ROWS))) @ model.weights
            best = outputs.argmax(axis=1)
            names += [model.languages[i] for i in best]
            scores += np.clip((outputs.max(axis=1) + 1) / 2, 0, 1).tolist()
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores, pa.float64())], ["lang_pred", "score"])

    none = F.struct(F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score"))
    return F.when(F.coalesce(text.rlike(r"\p{L}"), F.lit(False)), predict(text)).otherwise(none)


def held_out(doc_id: Column) -> Column:
    """The quarter of documents, by their id, that no model is fitted on."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every text in ``documents``, by a model fitted on labelled texts that are not held out."""
    docs = read_table(spark, folder, "documents")
    model = fit_languages(docs.where(~held_out(F.col("doc_id"))))
    found = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), language_of(model, F.col("text")).alias("found"))
    return found.select("doc_id", "held_out", "found.lang_pred", "found.score")
