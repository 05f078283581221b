"""Merkle manifest of a dataset: one root digest that vouches for every row, and a proof for each row.

The rows' digests are the leaves of one tree per group, and the groups' roots are the leaves of a tree above.
Sixteen neighbouring nodes make a parent. A stretch of 4096 leaves lies in one window partition, sorted: three
levels of siblings are found there at fixed distances, with lag and lead, and the first child of every run
hashes the parent. What is left of each stretch is the input of the next round, so no task holds a whole group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stratiform.sources.scratch import materialize
from stratiform.sources.tables import read_table

FANOUT = 16
LEVELS = 3
"""Levels that one window partition holds."""
STRETCH = FANOUT**LEVELS



def row_digest(values: Sequence[Column]) -> Column:
    """SHA-256 in hex of the values in turn: ``-`` for a null, else UTF-8 byte count, a colon and the value."""
    texts = [value.cast("string") for value in values]
    parts = [F.coalesce(F.concat(F.octet_length(text), F.lit(":"), text), F.lit("-")) for text in texts]
    return F.sha2(F.concat(*parts), 256)


def _placed(leaves: DataFrame) -> DataFrame:
    """Number each group's leaves from 0 (``at``) by (key, leaf), and give the group's ``size``.

    Rows are cut into ranges of equal size first, so a large group is numbered by many tasks. The ranges are
    written out, as they may differ when they are drawn again.
    """
    row = F.monotonically_increasing_id()
    ranges = leaves.withColumn("row", row).repartitionByRange("group", "key", "leaf", "row").drop("row")
    ranges = materialize(ranges.withColumn("range", F.spark_partition_id()), "ordered-leaves")
    group = Window.partitionBy("group")
    before = F.sum("count").over(group.orderBy("range")) - F.col("count")
    sizes = ranges.groupBy("group", "range").count()
    sizes = sizes.select("group", "range", before.alias("first"), F.sum("count").over(group).alias("size"))
    inside = F.row_number().over(Window.partitionBy("group", "range").orderBy("key", "leaf")) - 1
    return ranges.withColumn("place", inside).join(sizes, ["group", "range"]).withColumn("at", F.col("first") + F.col("place")).drop("range", "first", "place")


def _climbed(nodes: DataFrame) -> DataFrame:
    """Up to three levels above ``nodes``: each node's siblings there, and the root of its stretch (``top``)."""
    order = Window.partitionBy("group", "stretch").orderBy("at")
    so_far = order.rowsBetween(Window.unboundedPreceding, 0)
    rows = nodes.withColumns({"stretch": F.expr(f"at div {STRETCH}"), "node": F.col("leaf")})
    for level in range(LEVELS):
        step = FANOUT**level
        place, there = F.expr(f"at div {step}"), F.expr(f"(size + {step - 1}) div {step}")
        slot = place % FANOUT
        run = F.least(F.lit(FANOUT), there - place + slot)
        is_node, has_parent = F.col("at") % step == 0, there > 1
        before = [F.when(slot >= k, F.lag("node", k * step).over(order)) for k in range(FANOUT - 1, 0, -1)]
        after = [F.when(slot + k < run, F.lead("node", k * step).over(order)) for k in range(1, FANOUT)]
        siblings = F.struct(F.concat_ws("", *before).alias("left"), F.concat_ws("", *after).alias("right"))
        rows = rows.withColumn("siblings", F.when(is_node & has_parent, siblings))
        first_child = F.col("at") % (step * FANOUT) == 0
        parent = F.when(has_parent, F.sha2(F.concat("node", "siblings.right"), 256)).otherwise(F.col("node"))
        rows = rows.withColumns({"node": F.when(first_child, parent), f"level{level}": F.last("siblings", True).over(so_far)})
    levels = F.filter(F.array(*(f"level{level}" for level in range(LEVELS))), lambda siblings: siblings.isNotNull())
    return rows.withColumns({"path": levels, "top": F.first("node").over(so_far)}).select(*nodes.columns, "stretch", "path", "top")


def _rooted(nodes: DataFrame) -> DataFrame:
    """``nodes`` (group, at, size, leaf) with the siblings on the way up (``path``) and the group's ``root``."""
    climbed = _climbed(nodes)
    if (nodes.agg(F.max("size")).first()[0] or 0) <= STRETCH:
        return climbed.withColumnRenamed("top", "root").drop("stretch")
    return _below(climbed, _rooted(_stretches(climbed)))


def _stretches(climbed: DataFrame) -> DataFrame:
    """The roots of the stretches, as nodes of the next round."""
    size = F.expr(f"(size + {STRETCH - 1}) div {STRETCH}")
    tops = climbed.where(F.col("at") % STRETCH == 0)
    return materialize(tops.select("group", F.col("stretch").alias("at"), size.alias("size"), F.col("top").alias("leaf")), "stretches")


def _below(climbed: DataFrame, stretches: DataFrame) -> DataFrame:
    """Continue the nodes' paths with those of their stretches."""
    upper = stretches.drop("size", "leaf").withColumnsRenamed({"at": "stretch", "path": "upper"})
    return climbed.join(upper, ["group", "stretch"]).withColumn("path", F.concat("path", "upper")).drop("stretch", "upper", "top")


def merkle_proofs(leaves: DataFrame) -> DataFrame:
    """Place rows (group, key, leaf, ...) in a Merkle tree: all columns, and ``subroot``, ``root``, ``path``.

    ``leaf`` is the row's digest in hex (:func:`row_digest`). Leaves of a group stand in ascending order of
    ``key``, rows without a key first and equal keys by digest. While several nodes remain, every 16 neighbours become their
    parent, the last ones even if fewer. Groups stand in byte order of their names, the null group first.
    ``path`` lists the siblings, from leaf to root: the digests left and right of the node at each level.

    Other columns must not be named ``at``, ``size``, ``stretch``, ``node``, ``top``, ``siblings`` or ``level0`` to
    ``level2``. An empty table gives no rows.
    """
    names = leaves.columns
    group = F.coalesce(F.concat(F.lit("="), F.col("group").cast("string")), F.lit(""))
    placed = materialize(_placed(leaves.withColumns({"name": F.col("group"), "group": group})), "placed-leaves")
    climbed = _climbed(placed)
    stretches = materialize(_rooted(_stretches(climbed)), "paths-in-groups")
    groups = stretches.where("at = 0").select(F.lit("").alias("group"), F.col("group").alias("key"), F.col("root").alias("leaf"))
    above = _rooted(_placed(groups)).select(F.col("key").alias("group"), F.col("path").alias("above"), F.col("root").alias("all"))
    stretches = stretches.withColumnRenamed("root", "subroot").join(above, "group")
    stretches = stretches.withColumn("path", F.concat("path", "above")).withColumnRenamed("all", "root").drop("above")
    rows = _below(climbed, stretches).drop("group").withColumnRenamed("name", "group")
    return rows.select(*names, "subroot", "root", "path")


def folded(leaf: Column, path: Column) -> Column:
    """The root that a leaf has with the siblings of ``path``; only the original leaf gives the original root."""
    return F.aggregate(path, leaf, lambda node, at: F.sha2(F.concat(at["left"], node, at["right"]), 256))


def document_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """The manifest of ``documents``, checked against a copy in which every fifth text or so was lower-cased.

    ``verified`` is false where the copy's row, with the manifest's siblings, doesn't lead to the root.
    """
    changed = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    lowered = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    columns = [F.col(name) for name in ("doc_id", "source", "lang", "n_chars")]
    leaves = read_table(spark, folder, "documents").select(
        F.col("source").alias("group"),
        F.col("doc_id").alias("key"),
        row_digest([*columns, F.col("text")]).alias("leaf"),
        row_digest([*columns, F.when(changed, lowered).otherwise(F.col("text"))]).alias("received"),
    )
    siblings = F.array_join(F.transform("path", lambda at: F.concat(at["left"], at["right"])), "")
    rows = merkle_proofs(materialize(leaves, "leaves")).select(
        F.col("key").alias("doc_id"), "leaf", "subroot", "root", F.sha2(siblings, 256).alias("proof_sha256"), folded(F.col("received"), F.col("path")).alias("folded_root")
    )
    return rows.withColumn("verified", F.col("folded_root") == F.col("root"))
