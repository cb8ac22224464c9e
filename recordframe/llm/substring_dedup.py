"""Passages that occur twice anywhere in a corpus, found by counting hashes.

Only whether two windows of ``length`` bytes are equal matters, not their order.
Hashes of parts and of runs of windows settle most of them:

1. Each window of ``length`` bytes is stood for by one of its shorter grams,
   the one with the least hash. Equal windows have equal grams at equal places,
   so a window whose gram occurs once occurs once itself.
2. Neighbouring windows with one gram form a run. A run whose whole text
   occurs again is repeated as a whole.
3. Only for the rest, at the edges of repeated passages, single windows are
   compared. Those that occur once are taken out of their runs; what is left of
   the runs with a repeated gram are exactly the repeated windows.

Every pass shuffles hashes and counts them; no group is collected. Equal windows agree
in two hashes of 64 bits, one for each block; equal runs in that of the gram and that of the whole run.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordframe.llm.columns import picked
from recordframe.llm.substrings import SubstringHasher
from recordframe.llm.units import text_bytes, text_slices
from recordframe.session import ensure_checkpoint_dir, new_output_path

_SLICE = 2 << 20
# Blocks of a window that are hashed on their own.
BLOCKS = 2


class Runs:
    """Windows of all texts, in runs of neighbours that share a gram."""

    def __init__(self, texts: pa.Array, length: int):
        self.raw, self.offsets = text_bytes(texts)
        self.hashed = SubstringHasher(self.raw)
        gram = length * 3 // 4
        self.starts = self.counts = self.owner = np.zeros(0, np.int64)
        self.keys = np.zeros(0, np.int64)
        if len(self.raw) < length:
            return
        value = self.hashed(np.arange(len(self.raw) - gram + 1), gram)
        at, covered, wanted = np.arange(len(value), dtype=np.int32), 1, length - gram + 1
        while covered < wanted:
            step = min(covered, wanted - covered)
            less = value[step:] < value[:-step]
            value = np.where(less, value[step:], value[:-step])
            at = np.where(less, at[step:], at[:-step])
            covered += step
        ends = np.repeat(self.offsets[1:], np.diff(self.offsets))[: len(at)]
        windows = np.flatnonzero(ends - np.arange(len(at)) >= length)
        if not len(windows):
            return
        first = np.flatnonzero(np.diff(at[windows], prepend=-1))
        self.starts, self.counts = windows[first], np.diff(first, append=len(windows))
        self.owner = np.searchsorted(self.offsets, self.starts, side="right") - 1
        self.keys = value[self.starts].view(np.int64)

    def contexts(self, at: np.ndarray, length: int) -> np.ndarray:
        """Hashes of the given runs' whole texts."""
        return self.hashed(self.starts[at], self.counts[at] - 1 + length).view(np.int64)


def _batch(schema: list[tuple[str, pa.DataType]], *columns) -> pa.RecordBatch:
    arrays = [c if isinstance(c, pa.Array) else pa.array(c, kind) for c, (_, kind) in zip(columns, schema, strict=True)]
    return pa.RecordBatch.from_arrays(arrays, names=[name for name, _ in schema])


def _read_keys(length: int):
    schema = [("row", pa.int64()), ("doc_id", pa.int64()), ("n_bytes", pa.int64()), ("sha256", pa.string()), ("keys", pa.list_(pa.int64()))]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text", limit=_SLICE):
                runs = Runs(part.column("text"), length)
                sizes = np.diff(runs.offsets)
                edges = np.searchsorted(runs.owner, np.arange(len(sizes) + 1)).astype(np.int32)
                digests = [
                    hashlib.sha256(runs.raw[a:b]).hexdigest()
                    for a, b in zip(runs.offsets[:-1], runs.offsets[1:], strict=True)
                ]
                keys = pa.ListArray.from_arrays(edges, pa.array(runs.keys))
                yield _batch(schema, part.column("row"), part.column("doc_id"), sizes, digests, keys)

    return read


def _read_contexts(length: int):
    names = ["row", "key", "context", "start", "windows"]
    schema = [(name, pa.int64()) for name in names]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text", limit=_SLICE):
                runs = Runs(part.column("text"), length)
                wanted = part.column("keys")
                found = []
                edges = np.searchsorted(runs.owner, np.arange(len(wanted) + 1))
                for row in range(len(wanted)):
                    own = runs.keys[edges[row] : edges[row + 1]]
                    found.append(edges[row] + np.flatnonzero(np.isin(own, np.asarray(wanted[row].values))))
                at = np.concatenate(found).astype(np.int64)
                owner = runs.owner[at]
                yield _batch(
                    schema,
                    part.column("row").take(pa.array(owner)),
                    runs.keys[at],
                    runs.contexts(at, length),
                    runs.starts[at] - runs.offsets[owner],
                    runs.counts[at],
                )

    return read


def _blocks() -> list[str]:
    """The columns that hold the hashes of a window's blocks, the leading block first."""
    return [f"block{k}" for k in range(BLOCKS)]


def _read_windows(length: int):
    edges = np.arange(BLOCKS + 1) * length // BLOCKS
    schema = [("row", pa.int64()), ("start", pa.int64()), ("times", pa.int64())]
    schema += [(name, pa.int64()) for name in _blocks()]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text", limit=_SLICE):
                raw, offsets = text_bytes(part.column("text"))
                runs = [(row, *run.values()) for row, some in enumerate(part.column("runs").to_pylist()) for run in some]
                row, start, count, times = (np.array(c, np.int64) for c in zip(*runs, strict=True))
                ahead = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
                row, start, times = (np.repeat(c, count) for c in (row, start, times))
                start = start + ahead
                hashed, at = SubstringHasher(raw), offsets[row] + start
                blocks = [hashed(at + a, b - a).view(np.int64) for a, b in zip(edges[:-1], edges[1:], strict=True)]
                yield _batch(schema, part.column("row").take(pa.array(row)), start, times, *blocks)

    return read


def _cut(length: int):
    schema = [
        ("row", pa.int64()),
        ("n_removed", pa.int64()),
        ("kept_sha256", pa.string()),
        ("removed", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
    ]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text", limit=_SLICE):
                raw, offsets = text_bytes(part.column("text"))
                rows = []
                for row, (runs, single) in enumerate(zip(part.column("runs"), part.column("single"), strict=True)):
                    starts, counts = (np.asarray(runs.values.field(name)) for name in ("start", "windows"))
                    text = raw[offsets[row] : offsets[row + 1]]
                    inside = starts + counts - 1 + length <= len(text)
                    starts, counts = starts[inside], counts[inside]
                    change = np.zeros(len(text) + 1, np.int64)
                    np.add.at(change, starts, 1)
                    np.add.at(change, starts + counts, -1)
                    repeated = np.cumsum(change[:-1]) > 0
                    repeated[np.asarray(single.values)] = False
                    # A byte is covered if one of the last ``length`` windows up to it is repeated.
                    before = np.concatenate([np.zeros(length, np.int64), np.cumsum(repeated)])
                    gone = before[length:] > before[:-length]
                    edges = np.flatnonzero(np.diff(gone, prepend=False, append=False)).reshape(-1, 2)
                    removed = [{"start": a, "end": b} for a, b in edges.tolist()]
                    rows.append((int(gone.sum()), hashlib.sha256(text[~gone]).hexdigest(), removed))
                yield _batch(schema, part.column("row"), *zip(*rows, strict=True))

    return cut


def remove_repeated_passages(
    df: DataFrame, length: int = 400, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per input row: ``removed`` lists the byte ranges that a repeated passage covers.

    A byte of a text's UTF-8 form is covered if some string of ``length`` bytes
    around it also starts at another place of any text, the same text included.
    ``n_bytes``, ``n_removed`` and ``n_spans`` count the bytes, those covered and
    the ranges; ``kept_sha256`` is the SHA-256 of the bytes left. Null texts are
    empty. Ids are whole numbers or null; rows that share an id are still texts of their own.
    """
    ensure_checkpoint_dir(df.sparkSession)
    doc_id, text = F.col("doc_id").cast("long"), F.col("text").cast("string")
    # Numbers near the id take up less room than a plain hash; a few bits keep texts under one id apart.
    mark = F.xxhash64(doc_id, text)
    row = F.coalesce(F.shiftleft(doc_id, 16).bitwiseOR(mark.bitwiseAND(F.lit(0xFFFF))), mark)
    texts = picked(df, doc_id=id_col, text=text_col).select(row.alias("row"), doc_id.alias("doc_id"), text.alias("text"))
    read = texts.mapInArrow(
        _read_keys(length), "row bigint, doc_id bigint, n_bytes bigint, sha256 string, keys array<bigint>"
    ).checkpoint()

    grams = read.select("row", F.explode("keys").alias("key"))
    repeated = grams.groupBy("key").count().where("count > 1").select("key")
    wanted = grams.join(repeated, "key").groupBy("row").agg(F.collect_set("key").alias("keys"))
    # Texts take up far less room in a compressed table than in a checkpoint.
    path = new_output_path(df.sparkSession, "texts-with-repeats")
    texts.select("row", "text").join(wanted, "row").write.parquet(path, compression="zstd")
    work = df.sparkSession.read.parquet(path)

    runs = work.mapInArrow(
        _read_contexts(length), "row bigint, key bigint, context bigint, start bigint, windows bigint"
    ).checkpoint()
    place = F.struct("row", "start", "windows")
    contexts = runs.groupBy("key", "context").agg(F.count("*").alias("times"), F.min(place).alias("place"))
    mixed_keys = contexts.groupBy("key").agg(F.count("*").alias("contexts")).where("contexts > 1").select("key")
    compared = (
        contexts.join(mixed_keys, "key")
        .select("place.row", F.struct("place.start", "place.windows", "times").alias("run"))
        .groupBy("row")
        .agg(F.collect_list("run").alias("runs"))
    )
    blocks = _blocks()
    windows = (
        work.select("row", "text")
        .join(compared, "row")
        .mapInArrow(
            _read_windows(length), "row bigint, start bigint, times bigint, " + ", ".join(f"{b} bigint" for b in blocks)
        )
    )
    # Where a window occurs once, the least row and start are its own: one pass both counts and places it.
    single = (
        windows.groupBy(*blocks)
        .agg(F.sum("times").alias("times"), F.min("row").alias("row"), F.min("start").alias("start"))
        .where("times = 1")
    )
    cut = (
        runs.select("row", "start", "windows")
        .union(single.select("row", "start", F.lit(None)))
        .groupBy("row")
        .agg(
            F.collect_list(F.when(F.col("windows").isNotNull(), F.struct("start", "windows"))).alias("runs"),
            F.collect_list(F.when(F.col("windows").isNull(), F.col("start"))).alias("single"),
        )
    )
    ranges = "array<struct<start:bigint,end:bigint>>"
    changed = (
        work.select("row", "text")
        .join(cut, "row")
        .mapInArrow(_cut(length), f"row bigint, n_removed bigint, kept_sha256 string, removed {ranges}")
        .dropDuplicates(["row"])
    )
    removed = F.coalesce("removed", F.array().cast(ranges))
    return (
        read.select("row", "doc_id", "n_bytes", "sha256")
        .join(changed, "row", "left")
        .select(
            "doc_id",
            "n_bytes",
            F.coalesce("n_removed", F.lit(0)).alias("n_removed"),
            F.size(removed).cast("long").alias("n_spans"),
            F.coalesce("kept_sha256", "sha256").alias("kept_sha256"),
            removed.alias("removed"),
        )
    )


def documents_without_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What is left of every document without passages of 400 bytes that occur again."""
    return remove_repeated_passages(spark.read.parquet(f"{sf_dir}/documents.parquet")).drop("removed")
