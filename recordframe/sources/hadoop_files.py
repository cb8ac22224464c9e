"""Key-value files of Hadoop's formats as DataFrames, and back.

Spark has no DataFrame source for these formats. Hadoop splits the files across
tasks, and the pairs become rows inside the JVM: no Python process sees them.
The few Spark classes this needs that are not part of its public Python API
are used here and nowhere else.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TEXT = "org.apache.hadoop.io.Text"
LONG = "org.apache.hadoop.io.LongWritable"


def configuration(spark: SparkSession, settings: dict[str, str]):
    """The session's Hadoop configuration with more settings, the session's own left unchanged."""
    jvm = spark.sparkContext._jvm
    conf = jvm.org.apache.hadoop.conf.Configuration(spark.sparkContext._jsc.hadoopConfiguration())
    for name, value in settings.items():
        conf.set(name, value)
    return conf


def input_configuration(spark: SparkSession, split_size: int | None, settings: dict[str, str] | None = None):
    """Settings for reading folders recursively, in splits of at most ``split_size`` bytes."""
    settings = {"mapreduce.input.fileinputformat.input.dir.recursive": "true"} | (settings or {})
    if split_size:
        settings["mapreduce.input.fileinputformat.split.maxsize"] = str(split_size)
    return configuration(spark, settings)


def open_pairs(spark: SparkSession, path: str, input_format: str, key_type: str, conf):
    """The pairs of a key type and Text under ``path``, not yet read."""
    named = spark.sparkContext._jvm.java.lang.Class.forName
    return spark.sparkContext._jsc.newAPIHadoopFile(path, named(input_format), named(key_type), named(TEXT), conf)


def _row_encoder(spark: SparkSession, key_type: str):
    encoders = spark.sparkContext._jvm.org.apache.spark.sql.Encoders
    return encoders.tuple(encoders.LONG() if key_type == LONG else encoders.STRING(), encoders.STRING())


def rows_of(spark: SparkSession, pairs, key_type: str, conf) -> DataFrame:
    """The pairs as rows of two columns, in the order of the files."""
    jvm = spark.sparkContext._jvm
    python = jvm.org.apache.spark.api.python
    shared = spark.sparkContext._jsc.broadcast(jvm.org.apache.spark.util.SerializableConfiguration(conf))
    convert = python.WritableToJavaConverter(shared)
    rows = python.PythonHadoopUtil.convertRDD(pairs.rdd(), convert, convert)
    return DataFrame(spark._jsparkSession.createDataset(rows, _row_encoder(spark, key_type)).toDF(), spark)


def write_text_pairs(df: DataFrame, path: str, output_format: str, settings: dict[str, str]) -> None:
    """Write a frame of two string columns without nulls as pairs of Text into the new folder ``path``."""
    spark = df.sparkSession
    jvm = spark.sparkContext._jvm
    python = jvm.org.apache.spark.api.python
    convert = python.JavaToWritableConverter()
    typed = getattr(df.toDF("_1", "_2")._jdf, "as")(_row_encoder(spark, TEXT))
    rows = python.PythonHadoopUtil.convertRDD(typed.rdd(), convert, convert)
    tag = jvm.scala.reflect.ClassTag.AnyRef()
    named = jvm.java.lang.Class.forName
    jvm.org.apache.spark.api.java.JavaPairRDD.fromRDD(rows, tag, tag).saveAsNewAPIHadoopFile(
        path, named(TEXT), named(TEXT), named(output_format), configuration(spark, settings)
    )
