"""Continuous forms of the jobs over files landing in a folder.

The batch operators take any DataFrame, so the same plans run on streaming
file sources:

* the header-dropping mean over text files: each micro-batch's new lines are
  filtered, decoded and folded into a running (sum, count) per group held in
  Spark's state store, and every trigger stores the updated means;
* the mean over keyed records arriving as Parquet files, kept the same way;
* the selection over keyed records arriving as Parquet files: a stateless
  filter whose kept records are appended as ``key<TAB>value`` text, with the
  file sink's log making each batch's output appear exactly once.

A malformed row stops the stream, as it fails the batch job. Streaming file
sources carry no byte offsets, so the offset-keyed jobs stay batch only.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from recordframe.functions.fields import CENSUS_LAYOUT
from recordframe.plans.jobs import HEADER_MARKER, average_job, selection_job, text_average_job
from recordframe.sources.kv_text import kv_lines
from recordframe.sources.sequence_file import RECORD_SCHEMA
from recordframe.sources.snapshots import write_snapshot
from recordframe.sources.text_lines import without_cr


def stream_text_average(
    spark: SparkSession,
    input_dir: str,
    by: str = "native_country",
    measure: str = "capital_gain",
    header_marker: str = HEADER_MARKER,
    layout: Sequence[str] = CENSUS_LAYOUT,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Streaming mean of ``measure`` per ``by`` over the text files arriving in ``input_dir``."""
    reader = spark.readStream.format("text").option("lineSep", "\n")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    lines = reader.load(input_dir).select(without_cr(F.col("value")).alias("line"))
    return text_average_job(lines, by, measure, header_marker, layout)


def _start_means(means: DataFrame, output_dir: str, checkpoint_dir: str) -> StreamingQuery:
    """Write all means after each trigger as a new state of the table in ``output_dir``."""

    def store(batch: DataFrame, number: int) -> None:
        write_snapshot(batch, output_dir, number)

    return (
        means.writeStream.outputMode("complete").foreachBatch(store).option("checkpointLocation", checkpoint_dir).start()
    )


def start_text_average(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    checkpoint_dir: str,
    **options,
) -> StreamingQuery:
    """Start the streaming mean, storing the full table of means after each trigger.

    ``latest_snapshot(spark, output_dir)`` reads the latest one; progress is kept in ``checkpoint_dir``.
    """
    return _start_means(stream_text_average(spark, input_dir, **options), output_dir, checkpoint_dir)


def _records(spark: SparkSession, input_dir: str, max_files_per_trigger: int | None) -> DataFrame:
    reader = spark.readStream.schema(RECORD_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(input_dir)


def stream_record_average(
    spark: SparkSession,
    input_dir: str,
    by: str = "native_country",
    measure: str = "capital_gain",
    layout: Sequence[str] = CENSUS_LAYOUT,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Streaming mean of ``measure`` per ``by`` over keyed records arriving as Parquet files."""
    return average_job(_records(spark, input_dir, max_files_per_trigger), by, measure, layout)


def start_record_average(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    checkpoint_dir: str,
    **options,
) -> StreamingQuery:
    """Start the streaming record mean, stored and read like that of :func:`start_text_average`."""
    return _start_means(stream_record_average(spark, input_dir, **options), output_dir, checkpoint_dir)


def stream_selection(
    spark: SparkSession,
    input_dir: str,
    attribute: str = "workclass",
    value: str = "Private",
    layout: Sequence[str] = CENSUS_LAYOUT,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Streaming selection over keyed records (``key, value``) arriving as Parquet files."""
    return selection_job(_records(spark, input_dir, max_files_per_trigger), attribute, value, layout)


def start_selection(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    checkpoint_dir: str,
    **options,
) -> StreamingQuery:
    """Start the streaming selection, appending kept records to ``output_dir`` as
    ``key<TAB>value`` text; progress is kept in ``checkpoint_dir``."""
    kept = kv_lines(stream_selection(spark, input_dir, **options)).withColumnRenamed("line", "value")
    return (
        kept.writeStream.outputMode("append")
        .format("text")
        .option("path", output_dir)
        .option("checkpointLocation", checkpoint_dir)
        .start()
    )
