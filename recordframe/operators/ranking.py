"""Rank of each row by a key compared as text, computed without a single-task window.

``rank() OVER (ORDER BY key)`` with no partitioning runs in one task. Here the
rows are instead range-sorted once (with a tiebreak that lets a hot key span
several partitions) and stored with ``checkpoint()``, so that two passes see
exactly the same partitions. The first pass summarises each partition in one
row (first and last key, row counts); those rows, one per partition, are
combined on the driver into per-partition offsets, which a broadcast join on
the partition number gives back to the rows; the second pass numbers the rows
of each partition from its offset. Both passes work on Arrow
batches with vectorised comparisons. A key cut across partitions keeps
the rank of its first row, carried forward from the partition where it starts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from recordframe.operators.relational import sort_by_text_key
from recordframe.session import ensure_checkpoint_dir

_PART = "__part"
_OFFSET_COLUMNS = ("__before", "__first_rank", "__first_key")

_SUMMARY_SCHEMA = T.StructType(
    [
        T.StructField("part", T.IntegerType()),
        T.StructField("rows", T.LongType()),
        T.StructField("first_key", T.StringType()),
        T.StructField("last_key", T.StringType()),
        T.StructField("last_key_start", T.LongType()),
    ]
)


def _run_starts(keys: pa.Array) -> np.ndarray:
    """True where a key differs from the one before it (NULLs equal each other)."""
    n = len(keys)
    starts = np.ones(n, dtype=bool)
    if n > 1:
        head, tail = keys.slice(0, n - 1), keys.slice(1)
        differ = pc.fill_null(pc.not_equal(tail, head), False)
        one_null = pc.xor(pc.is_null(tail), pc.is_null(head))
        starts[1:] = np.asarray(pc.or_(differ, one_null), dtype=bool)
    return starts


def _summarise(key: str):
    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = None
        rows = 0
        first_key = last_key = None
        last_key_start = 0
        for batch in batches:
            n = batch.num_rows
            if n == 0:
                continue
            keys = batch.column(key)
            if part is None:
                part = batch.column(_PART)[0].as_py()
                first_key = last_key = keys[0].as_py()
            tail = keys[n - 1].as_py()
            if tail != last_key:
                # the run of the batch's last key starts in this batch
                last_key_start = rows + int(np.flatnonzero(_run_starts(keys))[-1])
                last_key = tail
            rows += n
        if part is not None:
            yield pa.RecordBatch.from_pylist(
                [
                    {
                        "part": part,
                        "rows": rows,
                        "first_key": first_key,
                        "last_key": last_key,
                        "last_key_start": last_key_start,
                    }
                ],
                schema=pa.schema(
                    [
                        ("part", pa.int32()),
                        ("rows", pa.int64()),
                        ("first_key", pa.string()),
                        ("last_key", pa.string()),
                        ("last_key_start", pa.int64()),
                    ]
                ),
            )

    return summarise


def _offsets(summaries: list) -> list[tuple[int, int, int, str]]:
    """Per partition: its number, rows before it, rank of its first key, and that key."""
    offsets = []
    before = 0
    nothing = object()
    previous_last_key = nothing
    previous_last_rank = 0
    for s in sorted(summaries, key=lambda r: r["part"]):
        if previous_last_key is not nothing and s["first_key"] == previous_last_key:
            first_rank = previous_last_rank
        else:
            first_rank = before + 1
        if s["last_key"] == s["first_key"]:
            last_rank = first_rank
        else:
            last_rank = before + s["last_key_start"] + 1
        offsets.append((s["part"], before, first_rank, s["first_key"]))
        before += s["rows"]
        previous_last_key = s["last_key"]
        previous_last_rank = last_rank
    return offsets


def _assign(key: str, rank_col: str, names: list[str]):
    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = 0
        run_key = None
        run_rank = 0
        for batch in batches:
            n = batch.num_rows
            if n == 0:
                continue
            before, first_rank, first_key = (batch.column(c)[0].as_py() for c in _OFFSET_COLUMNS)
            keys = batch.column(key)
            starts = _run_starts(keys)
            continues = seen > 0 and keys[0].as_py() == run_key
            position = np.arange(seen, seen + n, dtype=np.int64)
            run_start = np.maximum.accumulate(np.where(starts, position, -1))
            ranks = before + run_start + 1
            if continues:
                # rows before the batch's first new run belong to the previous run
                head = np.flatnonzero(starts[1:])
                ranks[: (head[0] + 1) if len(head) else n] = run_rank
            first = pc.is_null(keys) if first_key is None else pc.fill_null(pc.equal(keys, first_key), False)
            ranks = np.where(np.asarray(first, dtype=bool), first_rank, ranks)
            run_key = keys[n - 1].as_py()
            run_rank = int(ranks[-1])
            seen += n
            columns = [batch.column(name) for name in names]
            yield pa.RecordBatch.from_arrays(
                columns + [pa.array(ranks, pa.int64())], names=names + [rank_col]
            )

    return assign


def with_text_key_rank(df: DataFrame, key: str = "key", rank_col: str = "key_rank") -> DataFrame:
    """All rows of ``df`` ordered by ``key`` as text, with ``rank_col`` added.

    The rank is 1 plus the number of rows whose key sorts strictly before the
    row's key, so equal keys share a rank. The returned frame's partitions are
    in rank order. The sorted rows are checkpointed into the session's
    checkpoint folder.
    """
    if not isinstance(df.schema[key].dataType, T.StringType):
        df = df.withColumn(key, F.col(key).cast("string"))
    ensure_checkpoint_dir(df.sparkSession)
    ordered = sort_by_text_key(df, key).withColumn(_PART, F.spark_partition_id())
    ordered = ordered.checkpoint(eager=True)
    summaries = [
        r.asDict() for r in ordered.select(key, _PART).mapInArrow(_summarise(key), _SUMMARY_SCHEMA).collect()
    ]
    offsets = df.sparkSession.createDataFrame(
        _offsets(summaries), "{} int, {} long, {} long, {} string".format(_PART, *_OFFSET_COLUMNS)
    )
    out_schema = T.StructType(
        [f for f in ordered.schema.fields if f.name != _PART]
        + [T.StructField(rank_col, T.LongType(), False)]
    )
    names = [f.name for f in out_schema.fields[:-1]]
    placed = ordered.join(F.broadcast(offsets), _PART)
    return placed.mapInArrow(_assign(key, rank_col, names), out_schema)
