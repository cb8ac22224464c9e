"""Text files read as lines keyed by the byte offset of each line in its file.

Hadoop's ``TextInputFormat`` splits large files across tasks, starts each split
at a line boundary, decompresses gzip and other codecs (offsets then count
uncompressed bytes) and knows where each line starts. Lines end at LF, and one
CR before it belongs to the line end; a CR elsewhere is data.

Hadoop strips a UTF-8 byte-order mark from the first line of a file but keys
that line 0, although its first byte lies at offset 3. The mark shows in the
offset of the next line: 3 bytes more than the first line and its end take up.
When the first line is the only line of its split, the length of the split
stands in for the next offset. Left undecided are a marked first line that
crosses the end of its split (a line about as long as a split) and the only
line of a marked compressed file; those keep offset 0.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from recordframe.sources.hadoop_files import LONG, input_configuration, open_pairs, rows_of

TEXT_INPUT = "org.apache.hadoop.mapreduce.lib.input.TextInputFormat"

# File name endings of the compression codecs Hadoop recognises.
COMPRESSED_SUFFIXES = (".gz", ".bz2", ".deflate", ".zst", ".lz4", ".snappy")


def without_cr(line: Column) -> Column:
    """The line without the CR of a CRLF line end."""
    return F.when(line.endswith("\r"), F.left(line, F.char_length(line) - 1)).otherwise(line)


def _plain_path(uri: Column) -> Column:
    """A file's path as Hadoop names it, from the URI-encoded path of Spark's file sources."""
    decoded = F.url_decode(F.regexp_replace(uri, r"\+", "%2B"))
    return F.regexp_replace(decoded, "^file:///", "file:/")


def _behind_marks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Moves a file's first line from offset 0 to 3 if a byte-order mark stands before it.

    A partition is one split, so only its first line can start at 0.
    ``beyond`` holds, for that line, how far the split reaches past its length.
    """
    batches = (batch for batch in batches if batch.num_rows)
    head = list(islice(batches, 2))
    if head:
        first = head[0]
        offsets = np.array(first.column("byte_offset"))
        following = [o for batch in head for o in batch.column("byte_offset").slice(0, 2).to_pylist()][1:2]
        beyond = first.column("beyond")[0].as_py()
        if following:
            beyond = following[0] - pc.binary_length(first.column("line"))[0].as_py()
        if offsets[0] == 0 and beyond is not None and beyond >= 3:
            offsets[0] = 3
            at = first.schema.get_field_index("byte_offset")
            head[0] = first.set_column(at, "byte_offset", pa.array(offsets))
    for batch in chain(head, batches):
        yield batch.drop_columns(["beyond"])


def scan_text_lines(
    spark: SparkSession,
    path: str | list[str],
    with_file: bool = False,
    split_size: int | None = None,
    offsets: bool = True,
    lone_cr: bool = False,
) -> DataFrame:
    """Read the text files under ``path`` as ``byte_offset, line`` rows.

    ``path`` may be a file, a folder (read recursively) or a glob. Offsets
    restart at 0 in each file and count line ends, byte-order marks and
    multi-byte characters; lines carry no line end and no mark. With
    ``with_file`` a ``file_name`` column holds each line's file path.
    ``split_size`` caps the bytes of one split (one task).

    With ``offsets=False`` only ``line`` (and ``file_name``) is returned, read
    by Spark's own text source, whose splits follow
    ``spark.sql.files.maxPartitionBytes``; ``path`` may then be a list, too. With ``lone_cr`` a CR without LF
    ends a line too.
    """
    if not offsets:
        if split_size:
            raise ValueError("without offsets, set spark.sql.files.maxPartitionBytes instead of split_size")
        reader = spark.read.option("recursiveFileLookup", "true")
        lines = reader.text(path, lineSep=None if lone_cr else "\n")
        name = [_plain_path(F.col("_metadata.file_path")).alias("file_name")] if with_file else []
        return lines.select(*name, without_cr(F.col("value")).alias("line"))

    conf = input_configuration(spark, split_size, {} if lone_cr else {"textinputformat.record.delimiter": "\n"})
    lines = rows_of(spark, open_pairs(spark, path, TEXT_INPUT, LONG, conf), LONG, conf).toDF("byte_offset", "line")
    compressed = F.lower(F.input_file_name()).rlike("(" + "|".join(COMPRESSED_SUFFIXES).replace(".", r"\.") + ")$")
    beyond = F.when(
        (F.col("byte_offset") == 0) & ~compressed, F.input_file_block_length() - F.octet_length("line")
    )
    name = [F.input_file_name().alias("file_name")] if with_file else []
    placed = lines.select(*name, "byte_offset", "line", beyond.alias("beyond")).mapInArrow(
        _behind_marks, ("file_name string, " if with_file else "") + "byte_offset bigint, line string"
    )
    return placed.withColumn("line", without_cr(F.col("line")))
