"""Hadoop sequence files of text key and text value."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from recordframe.sources.hadoop_files import TEXT, input_configuration, open_pairs, rows_of, write_text_pairs

SEQUENCE_INPUT = "org.apache.hadoop.mapreduce.lib.input.SequenceFileInputFormat"
SEQUENCE_OUTPUT = "org.apache.hadoop.mapreduce.lib.output.SequenceFileOutputFormat"

RECORD_SCHEMA = T.StructType(
    [T.StructField("key", T.StringType(), False), T.StructField("value", T.StringType(), False)]
)


def _reject_other_than_text(jvm, pairs, conf) -> None:
    """Fail with a clear message if the first file holds other types; any later one fails when it is read."""
    splits = pairs.rdd().partitions()
    if not len(splits):
        return
    path = splits[0].serializableHadoopSplit().value().getPath()
    reader = getattr(jvm.org.apache.hadoop.io, "SequenceFile$Reader")(path.getFileSystem(conf), path, conf)
    kinds = reader.getKeyClassName(), reader.getValueClassName()
    reader.close()
    if kinds != (TEXT, TEXT):
        raise TypeError(f"sequence file key and value must both be Text, got {kinds[0]} and {kinds[1]}")


def scan_sequence_file(spark: SparkSession, path: str, split_size: int | None = None) -> DataFrame:
    """Read sequence files of (Text, Text) under ``path`` as ``key, value`` strings.

    ``path`` may be a file, a folder or a glob; folders are read recursively.
    Repeated keys and repeated pairs are all kept and nothing is decoded. A
    file that is not a sequence file, or whose key or value is not Text, fails
    the read. ``split_size`` caps the bytes of one input split (one task).
    """
    conf = input_configuration(spark, split_size)
    pairs = open_pairs(spark, path, SEQUENCE_INPUT, TEXT, conf)
    _reject_other_than_text(spark.sparkContext._jvm, pairs, conf)
    return rows_of(spark, pairs, TEXT, conf).toDF("key", "value")


def write_sequence_file(
    df: DataFrame,
    path: str,
    key: str = "key",
    value: str = "value",
    compress: bool = True,
) -> None:
    """Write ``key`` and ``value`` as (Text, Text) sequence files into the new folder ``path``.

    Fails if ``path`` already exists. With ``compress``, blocks of records are
    deflate-compressed, which readers undo transparently. A NULL is written as
    the empty string.
    """
    settings = {}
    if compress:
        settings = {
            "mapreduce.output.fileoutputformat.compress": "true",
            "mapreduce.output.fileoutputformat.compress.type": "BLOCK",
        }
    texts = df.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in (key, value)])
    write_text_pairs(texts, path, SEQUENCE_OUTPUT, settings)
