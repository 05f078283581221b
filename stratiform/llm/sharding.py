"""Random shards of equal row counts by a two-pass external shuffle.

The first pass scatters rows uniformly into buckets that fit in memory, by a seeded hash. The second
shuffles each bucket (Fisher-Yates) and writes it. Buckets in turn make one random order of all rows,
which is cut into shards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stratiform.sources.scratch import fresh_path, materialize
from stratiform.sources.tables import read_table

SHARDS = 8
BUCKET_BYTES = 8 << 20


def write_shards(
    docs: DataFrame,
    path: str,
    shards: int = SHARDS,
    seed: int = 42,
    id_column: str = "doc_id",
    text_column: str = "text",
    bucket_bytes: int = BUCKET_BYTES,
) -> None:
    """Write ``docs`` in random order to ``path`` (which must not exist), one folder per shard.

    Shards ``shard=0`` onwards have row counts at most one apart. Files hold two columns: ``slot``, the
    row's place in its shard, from 0 without gaps, and ``row``, all columns of ``docs``. Null texts count
    no bytes. Buckets are filled by id and text, so only exact repeats of a row are sure to share one. An
    empty table writes no shards.
    """
    size = F.coalesce(F.octet_length(F.col(f"`{text_column}`")), F.lit(0))
    total = docs.agg(F.sum(size + 64)).first()[0] or 0
    buckets = total // bucket_bytes + 1
    place = F.xxhash64(F.lit(seed), F.col(f"`{id_column}`"), F.when(F.col(f"`{id_column}`").isNull(), F.col(f"`{text_column}`")))
    rows = docs.select(F.pmod(place, F.lit(buckets)).alias("bucket"), F.struct(F.col(f"`{id_column}`").alias("key"), F.struct("*").alias("row")).alias("item"))
    counts = materialize(rows.groupBy("bucket").count(), "buckets")
    before = Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    firsts = counts.select("bucket", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("first"))
    rows_in_all = counts.agg(F.sum("count")).first()[0] or 0
    ordered = F.array_sort(F.collect_list("item"), lambda a, b: F.when(a["key"] < b["key"], -1).when(a["key"] > b["key"], 1).otherwise(0))
    shuffled = (
        rows.repartition("bucket")
        .groupBy("bucket")
        .agg(ordered.alias("items"))
        .join(firsts, "bucket")
        .select("first", F.posexplode(F.shuffle("items", seed)).alias("place", "item"))
        .select((F.col("first") + F.col("place")).alias("at"), "item.row")
    )
    shard = F.expr(f"at * {shards} div {max(rows_in_all, 1)}")
    first_of_shard = F.expr(f"(shard * {rows_in_all} + {shards - 1}) div {shards}")
    (
        shuffled.withColumn("shard", shard.cast("int"))
        .select("shard", (F.col("at") - first_of_shard).alias("slot"), "row")
        .sortWithinPartitions("shard", "slot")
        .write.partitionBy("shard")
        .parquet(path)
    )


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All ``documents`` written to eight shards and read back: where each landed, with its size."""
    path, docs = fresh_path(spark, "shards"), read_table(spark, folder, "documents")
    write_shards(docs, path)
    text = F.coalesce(F.col("row.text"), F.lit(""))
    columns = T.StructType([T.StructField("slot", T.LongType()), T.StructField("row", docs.schema), T.StructField("shard", T.IntegerType())])
    return spark.read.schema(columns).parquet(path).select(
        "row.doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"),
        F.lit("rows").alias("law"),
        F.col("shard").cast("int"),
        F.col("slot").cast("long"),
        F.lit(None).cast("int").alias("grown_shard"),
    )
