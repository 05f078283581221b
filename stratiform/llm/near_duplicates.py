"""Near-duplicate documents by circulant MinHash.

Two random permutations make a whole signature: the first scatters a document's shingles, the second
is shifted by one place for each coordinate and gives that coordinate's minimum. Bands of coordinates
propose candidates, which are confirmed on their full shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratiform.llm.components import connected_components
from stratiform.llm.shingles import shingle_sets
from stratiform.llm.words import mix64
from stratiform.sources.scratch import materialize
from stratiform.sources.tables import read_table

SIMILARITY_PERCENT = 75
BANDS = 32
BAND_ROWS = 4
PAIRED_GROUP = 24
"""Members of a band group up to which every pair is a candidate at once."""

PARITY_BITS = 1024
FREQUENT_SHINGLES = 1 << 18
"""Shingles whose frequency every task knows while it ranks a text's shingles; others rank as the rarest."""


def _permute(x: np.ndarray) -> np.ndarray:
    """A fixed pseudo-random permutation of the 32-bit values."""
    x = x ^ (x >> np.uint32(16))
    x *= np.uint32(0x85EBCA6B)
    x ^= x >> np.uint32(13)
    x *= np.uint32(0xC2B2AE35)
    x ^= x >> np.uint32(16)
    return x


def circulant_signatures(sets: list[np.ndarray], size: int = BANDS * BAND_ROWS) -> np.ndarray:
    """Signatures (one row per set, all non-empty): coordinate k is the least value that the second
    permutation, shifted by k, gives to the set's scattered shingles."""
    scattered = np.concatenate(sets)
    scattered = _permute((scattered >> np.uint64(32)).astype(np.uint32))
    starts = np.cumsum([0, *(len(s) for s in sets[:-1])])
    out = np.empty((len(sets), size), np.uint32)
    for shift in range(size):
        out[:, shift] = np.minimum.reduceat(_permute(scattered - np.uint32(shift)), starts)
    return out


def _band_keys(signatures: np.ndarray) -> np.ndarray:
    rows = signatures.reshape(len(signatures), BANDS, BAND_ROWS).astype(np.uint64)
    keys = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), rows.shape[:2])
    for row in range(BAND_ROWS):
        keys = mix64(keys * np.uint64(0x9E3779B97F4A7C15) + rows[:, :, row])
    return keys.view(np.int64)


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids, texts = batch.columns
        for first in range(0, len(ids), 256):
            sets = shingle_sets(texts.slice(first, 256))
            full = [s for s in sets if len(s)]
            bands = _band_keys(circulant_signatures(full)).tolist() if full else []
            rest = iter(bands)
            yield pa.RecordBatch.from_arrays(
                [
                    ids.slice(first, 256),
                    pa.array([len(s) for s in sets], pa.int64()),
                    pa.array([xxhash.xxh3_128_digest(s) if len(s) else None for s in sets], pa.binary()),
                    pa.array([next(rest) if len(s) else None for s in sets], pa.list_(pa.int64())),
                ],
                ["id", "n_shingles", "set_key", "bands"],
            )


def _linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Keep the candidate pairs whose full shingle sets are similar enough."""
    for batch in batches:
        a, b, text_a, text_b = batch.columns
        for first in range(0, len(a), 256):
            part = slice(first, min(first + 256, len(a)))
            size = part.stop - part.start
            left, right = (shingle_sets(t.slice(first, size)) for t in (text_a, text_b))
            keep = [_similar(x, y) for x, y in zip(left, right, strict=True)]
            mask = pa.array(keep, pa.bool_())
            yield pa.RecordBatch.from_arrays(
                [c.slice(first, size).filter(mask) for c in (a, b)], ["a", "b"]
            )


def _similar(x: np.ndarray, y: np.ndarray) -> bool:
    """Whether two sorted sets reach the similarity."""
    if not len(x) or not len(y):
        return False
    both = np.sort(np.concatenate([x, y]), kind="stable")
    shared = int((both[1:] == both[:-1]).sum())
    return 100 * shared >= SIMILARITY_PERCENT * (len(x) + len(y) - shared)


def _with_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every text's shingles, and for each of many cells whether an odd number of them falls there.

    Cells in which two texts differ are never more than the shingles that only one of them has.
    """
    for batch in batches:
        for first in range(0, batch.num_rows, 256):
            ids, components, texts = (c.slice(first, 256) for c in batch.columns)
            sets = shingle_sets(texts)
            odd = [np.bincount(s % np.uint64(PARITY_BITS), minlength=PARITY_BITS) % 2 for s in sets]
            parity = np.packbits(np.array(odd, np.uint8), axis=1).view(np.int64)
            lists = pa.array([s.view(np.int64) for s in sets], pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays(
                [ids, components, lists, pa.array(parity.tolist(), pa.list_(pa.int64()))],
                ["id", "component", "shingles", "parity"],
            )


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each shingle once per some thousand texts, with the number of those that hold it."""
    for batch in batches:
        for first in range(0, batch.num_rows, 4096):
            shingles = batch.column(0).slice(first, 4096).flatten().to_numpy()
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in np.unique(shingles, return_counts=True)], ["key", "n"])


def _with_rarest(
    batches: Iterator[pa.RecordBatch], keys: np.ndarray, counts: np.ndarray, others_alone: bool
) -> Iterator[pa.RecordBatch]:
    """Replace every text's shingles by its rarest, as many as a similar text may lack and one more.

    ``keys`` (sorted) and ``counts`` tell frequencies. If all other shingles are in one text alone, they
    are left out, and ``shared`` is the number of the rest. Otherwise it is the number of all.
    """
    for batch in batches:
        sizes, shared, rarest = [], [], []
        for row in batch.column("shingles"):
            own = row.values.to_numpy()
            known = np.zeros(len(own), np.int64)
            if len(keys):
                at = np.minimum(np.searchsorted(keys, own), len(keys) - 1)
                known = np.where(keys[at] == own, counts[at], 0)
            alone = int((known == 0).sum()) if others_alone else 0
            spare = len(own) * (100 - SIMILARITY_PERCENT) // 100 + 1
            sizes.append(len(own))
            shared.append(len(own) - alone)
            rarest.append(own[np.lexsort((own, known))[alone:spare]])
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("id"),
                batch.column("component"),
                pa.array(sizes, pa.int64()),
                pa.array(shared, pa.int64()),
                pa.array(rarest, pa.list_(pa.int64())),
                batch.column("parity"),
            ],
            ["id", "component", "size", "shared", "rarest", "parity"],
        )


def _confirm(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The candidate pairs (a, b) that are near-duplicates."""
    side = lambda end: texts.select(F.col("id").alias(end), F.col("text").alias(f"text_{end}"))
    return (
        pairs.join(side("a"), "a")
        .join(side("b"), "b")
        .select("a", "b", "text_a", "text_b")
        .mapInArrow(_linked, "a long, b long")
    )


def _sizes_allow() -> F.Column:
    """Sets this unequal in size can't be similar enough."""
    low, high = F.least("size_a", "size_b"), F.greatest("size_a", "size_b")
    return 100 * low >= SIMILARITY_PERCENT * high


def _group_pairs(members: DataFrame, groups: DataFrame) -> DataFrame:
    """Candidates of every group: all pairs of a small one, links to a random centre of a large one."""
    small = members.join(groups.where(F.col("members") <= PAIRED_GROUP).select("key"), "key")
    left = small.select("key", F.col("id").alias("a"), F.col("size").alias("size_a"))
    right = small.select("key", F.col("id").alias("b"), F.col("size").alias("size_b"))
    within = left.join(right, "key").where("a < b")
    centre = groups.where(F.col("members") > PAIRED_GROUP).select(
        "key", F.col("centre.id").alias("a"), F.col("centre.size").alias("size_a")
    )
    star = centre.join(members.withColumnsRenamed({"id": "b", "size": "size_b"}), "key").where("a <> b")
    return within.unionByName(star).where(_sizes_allow()).select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    ).distinct()


def _groups(members: DataFrame) -> DataFrame:
    """Per key with several members: their number and a random one of them."""
    order = F.struct(F.xxhash64("key", "id").alias("order"), "id", "size")
    return (
        members.groupBy("key")
        .agg(F.count("*").alias("members"), F.min(order).alias("centre"))
        .where("members > 1")
    )


def _labelled(members: DataFrame, components: DataFrame) -> DataFrame:
    return members.join(components, "id", "left").withColumn("component", F.coalesce("component", "id"))


def _split_groups(members: DataFrame, groups: DataFrame, components: DataFrame) -> DataFrame:
    """Ids in large groups whose members are not all known to be connected."""
    large = members.join(groups.where(F.col("members") > PAIRED_GROUP).select("key"), "key")
    large = _labelled(large, components)
    open_keys = (
        large.groupBy("key")
        .agg(F.min("component").alias("low"), F.max("component").alias("high"))
        .where("low < high")
        .select("key")
    )
    return large.join(open_keys, "key").select("id", "size", "component").distinct()


def _joined(components: DataFrame, links: DataFrame) -> DataFrame:
    """``components`` after joining those that ``links`` connect."""
    for end in ("a", "b"):
        links = _labelled(links.withColumnRenamed(end, "id"), components).drop("id")
        links = links.withColumnRenamed("component", end)
    wider = connected_components(links)
    kept = components.join(wider.select(F.col("id").alias("component"), F.col("component").alias("wider")), "component", "left")
    kept = kept.select("id", F.coalesce("wider", "component").alias("component"))
    return kept.union(wider.join(components.select("id"), "id", "left_anti").select("id", "component"))


def _rare_pairs(rest: DataFrame, texts: DataFrame) -> DataFrame:
    """All candidate pairs across components among ``rest``, by their rarest shingles.

    Similar sets share one of the rarest shingles of both, when each keeps as many of its rarest as may
    be missing from the other and one more. Frequent passages thus propose no pairs. The first shingle
    that two texts share, from the rarest on, bounds what they can share, and so do cells of shingles in
    which they differ; both rule out most pairs of a loose group without reading their texts.

    Any common order of the shingles finds all pairs, so tasks need to know only the most frequent ones.
    Frequencies are added up from counts over many texts, and only the rarest shingles become rows.
    """
    sets = materialize(
        texts.join(rest.select("id", "component").distinct(), "id")
        .select("id", "component", "text")
        .mapInArrow(_with_shingles, "id long, component long, shingles array<long>, parity array<long>"),
        "unconnected-sets",
    )
    total = sets.agg(F.sum(F.size("shingles"))).first()[0]
    # Fewer than FREQUENT_SHINGLES shingles can be more frequent than this.
    seldom = max(1, total // FREQUENT_SHINGLES)
    counts = sets.select("shingles").mapInArrow(_counted, "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))
    frequent = counts.where(F.col("n") > seldom).toArrow().sort_by("key")
    rank = partial(
        _with_rarest, keys=frequent["key"].to_numpy(), counts=frequent["n"].to_numpy(), others_alone=seldom == 1
    )
    cells = [F.get("parity", F.lit(i)).alias(f"cells{i}") for i in range(PARITY_BITS // 64)]
    keys = (
        sets.mapInArrow(
            rank, "id long, component long, size long, shared long, rarest array<long>, parity array<long>"
        )
        .select("id", "component", "size", "shared", *cells, F.posexplode("rarest").alias("place", "key"))
        .withColumn("shared", F.col("shared") - F.col("place"))
        .drop("place")
    )
    keys = materialize(keys, "rare-shingles")
    sizes = keys.groupBy("key", "component").agg(F.count("*").alias("n"))
    main = sizes.groupBy("key").agg(
        F.max(F.struct("n", "component"))["component"].alias("main"), F.count("*").alias("components")
    ).where("components > 1")
    open_keys = keys.join(main, "key")
    side = lambda end: {c: f"{c}_{end}" for c in keys.columns if c != "key"} | {"id": end}
    left = open_keys.where("component <> main").withColumnsRenamed(side("a")).drop("main", "components")
    right = open_keys.withColumnsRenamed(side("b")).drop("main", "components")
    shared = F.least("shared_a", "shared_b")
    total = F.col("size_a") + F.col("size_b")
    allowed = 100 * shared >= SIMILARITY_PERCENT * (total - shared)
    differ = sum(
        F.bit_count(F.col(f"cells{i}_a").bitwiseXOR(F.col(f"cells{i}_b"))) for i in range(PARITY_BITS // 64)
    )
    close = (100 + SIMILARITY_PERCENT) * differ <= (100 - SIMILARITY_PERCENT) * total
    return (
        left.join(right, "key")
        .where("component_a <> component_b")
        .where(allowed & close)
        .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
        .distinct()
    )


def near_duplicate_components(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Group near-duplicate documents: (id, n_shingles, component_id, kept), one row per row of ``docs``.

    Two documents are linked when the Jaccard similarity of their sets of five-word shingles is 0.75 or
    more, confirmed on the full sets; ``component_id`` is the smallest id reachable through links and
    ``kept`` marks the row that bears it. The 32 bands of four coordinates miss a pair of similarity
    0.75 with a probability of about 5 in a million, and a more similar one less often.

    Equal sets are joined first, so a group of copies counts as one document however large it is. In a
    band group of many members each is compared with a random centre; members left unconnected after
    that are compared exactly, through their rarest shingles.

    Null and word-less texts have no shingles and are linked with nothing. Rows without an id are left
    alone too: their ``component_id`` is null and they are kept. Rows that repeat an id are judged each
    by its own text. Ids are integers; other columns are ignored. An empty table gives no rows.
    """
    source = docs.select(F.col(f"`{id_column}`").cast("long").alias("id"), F.col(f"`{text_column}`").alias("text"))
    sketches = materialize(
        source.mapInArrow(_sketch, "id long, n_shingles long, set_key binary, bands array<long>"), "sketches"
    )
    named = sketches.where("id is not null and set_key is not null")
    classes = materialize(
        named.groupBy("set_key").agg(F.min("id").alias("first"), F.first("n_shingles").alias("size"),
                                     F.first("bands").alias("bands")),
        "shingle-sets",
    )
    members = classes.select(F.explode("bands").alias("key"), F.col("first").alias("id"), "size")
    groups = materialize(_groups(members), "band-groups")
    members = materialize(members.join(groups.select("key"), "key"), "band-members")
    pairs = materialize(_group_pairs(members, groups), "candidates")
    texts = materialize(source.join(members.select("id").distinct(), "id"), "candidate-texts")
    links = materialize(_confirm(pairs, texts), "confirmed")
    components = connected_components(links)
    rest = materialize(_split_groups(members, groups, components), "unconnected")
    if not rest.isEmpty():
        more = materialize(_confirm(materialize(_rare_pairs(rest, texts), "candidates"), texts), "confirmed")
        components = _joined(components, more)
    reached = _labelled(classes.select("set_key", F.col("first").alias("id")), components)
    return (
        sketches.join(reached.select("set_key", "component"), "set_key", "left")
        .select(
            "id",
            "n_shingles",
            F.when(F.col("id").isNotNull(), F.coalesce("component", "id")).alias("component_id"),
        )
        .withColumn("kept", F.coalesce(F.col("id") == F.col("component_id"), F.lit(True)))
    )


def document_components(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate components of the whole ``documents`` table."""
    return near_duplicate_components(read_table(spark, folder, "documents")).withColumnRenamed("id", "doc_id")
