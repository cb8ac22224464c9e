"""Shuffle whole records into shards with almost equal numbers of records.

The shuffle takes two passes, and no pass holds more than a bucket in memory. The
first scatters the records uniformly over buckets of bounded size by a seeded hash;
the second shuffles each bucket (Fisher-Yates) and writes it. One bucket after the other
then gives a random order of all records, which is cut into equal stretches, the shards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from recordframe.llm.columns import column
from recordframe.session import new_output_path

# Mean size of a bucket's texts.
BUCKET_BYTES = 8 << 20
# With more buckets than this their places are joined by a shuffle, not sent to every executor.
BROADCAST_BUCKETS = 1 << 19


def shuffle_into_shards(
    df: DataFrame, shards: int = 8, seed: int = 0, text_col: str = "text", bucket_bytes: int = BUCKET_BYTES
) -> DataFrame:
    """``record``, the whole input row, with its ``shard`` from 0 and its ``slot`` there, without gaps from 0.

    Shards differ by one record at most, and every order of the records is about
    equally likely; the same seed over the same files gives the same order. ``text_col`` is the
    column that makes up most of a record. Rows count one by one, whatever they hold: equal ones,
    null ids and null texts are spread like all others. ``df`` must list its rows in the
    same order whenever it is read, as tables and checkpoints do. The result is read from
    a table written under the session's shared folder.
    """
    spark = df.sparkSession
    text = column(df, text_col).cast("string")
    count, size = df.agg(F.count("*"), F.sum(F.coalesce(F.octet_length(text), F.lit(0)) + 1)).first()
    buckets = max(1, -(-(size or 0) // bucket_bytes))
    scattered = df.select(
        F.pmod(F.xxhash64(F.lit(seed), F.monotonically_increasing_id()), F.lit(buckets)).alias("bucket"),
        F.monotonically_increasing_id().alias("row"),
        F.struct(*[column(df, name).alias(name) for name in df.columns]).alias("record"),
    )
    path = new_output_path(spark, "shuffled-records")
    (
        scattered.repartition("bucket")
        .sortWithinPartitions("bucket", "row")
        .groupBy("bucket")
        .agg(F.collect_list("record").alias("records"))
        .select("bucket", F.posexplode(F.shuffle("records", seed)).alias("place", "record"))
        .write.parquet(path)
    )
    shuffled = spark.read.parquet(path)
    earlier = Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        shuffled.groupBy("bucket").count().select("bucket", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("before"))
    )
    if buckets <= BROADCAST_BUCKETS:
        starts = F.broadcast(starts)
    place = F.col("before") + F.col("place")
    return (
        shuffled.join(starts, "bucket")
        .select("record", place.alias("place"))
        .select("record", "place", F.expr(f"place * {shards} div {max(1, count)}").cast("int").alias("shard"))
        .select(
            "record", "shard", (F.col("place") - F.expr(f"(shard * {count}L + {shards - 1}) div {shards}")).alias("slot")
        )
    )


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write the records as a new Parquet table with a folder per shard, each file in the order of ``slot``."""
    sharded.select("record.*", "shard", "slot").sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)


def documents_sharded(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents in eight shards of equal numbers, with size and checksum of each text."""
    text = F.coalesce("record.text", F.lit(""))
    return shuffle_into_shards(spark.read.parquet(f"{sf_dir}/documents.parquet")).select(
        "record.doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
