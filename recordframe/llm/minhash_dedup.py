"""Near-duplicate texts by banded MinHash, checked with odd sketches and then on full sets.

A text's MinHash values put it into buckets, one per band; texts of a bucket
are candidates. The same values, folded into a bitmap by parity (an odd
sketch), give a precise estimate of high similarities from the number of
differing bits, so that most wrong candidates go before any text is read.
What is left is confirmed on the full sets of shingles.

Texts with equal sets form one class, represented by its smallest id, and only
classes are compared. Inside a bucket every class is first compared with the
smallest one. Classes that buckets connect, but these links do not, form an open group.
Its centre is made of the shingles that most of its texts have, and each text is described
by its differences from the centre: two texts are linked exactly when their
differences are few, or have enough in common. Texts with few differences are linked with
the nearest one at once. For all others, an index of the rarest differences finds the pairs that
can have enough in common. A large group of copies thus costs about as many comparisons as it has
members, and no link is missed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from recordframe.llm.columns import picked
from recordframe.llm.components import connected_components
from recordframe.llm.units import UnitTable, pieces, text_bytes, text_slices
from recordframe.session import ensure_checkpoint_dir

# At a similarity of 0.8 a pair shares no band with probability 2e-5.
BANDS, ROWS = 36, 6
SKETCH_BITS = 512
# Five standard deviations of the estimate below a similarity of 0.8.
SKETCH_SLACK = 0.15

# Members of a group that one task compares with the group's centre.
BLOCK_CLASSES = 4_096

_RANDOM = np.random.default_rng(5)
_SALTS = _RANDOM.integers(0, 1 << 32, BANDS * ROWS, dtype=np.uint32)
_FACTORS = _RANDOM.integers(0, 1 << 31, BANDS * ROWS, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_MIX = np.uint64(0x9E3779B97F4A7C15)
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * _MIX
    return x ^ (x >> np.uint64(29))


class Shingler:
    """Sets of word shingles as sorted distinct 64-bit hashes."""

    def __init__(self, words: int):
        self._width = words
        self._hashes = np.zeros(0, np.uint64)
        self._table = UnitTable(self._add, self._forget)

    def _add(self, words: list[bytes]) -> None:
        new = np.fromiter((xxhash.xxh3_64_intdigest(w.rstrip(b"\t\n\v\f\r ")) for w in words), np.uint64, len(words))
        self._hashes = np.concatenate([self._hashes, new])

    def _forget(self) -> None:
        self._hashes = self._hashes[:0]

    def sets(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """The shingle set of each text. Fewer words than a shingle has are one shingle; no words, none."""
        raw, offsets = text_bytes(texts)
        raw, space = _LOWER[raw], _SPACE[raw]
        first = np.zeros(len(raw) + 1, dtype=bool)
        first[1:-1] = space[:-1]
        first[offsets] = True
        starts = np.flatnonzero(first[:-1] & ~space)
        edges = np.searchsorted(starts, offsets)
        if len(starts):
            words = self._hashes_of(pieces(raw[starts[0] :], starts - starts[0]))
        else:
            words = np.zeros(0, np.uint64)
        width = self._width
        rolled = np.zeros(max(0, len(words) - width + 1), np.uint64)
        for k in range(width):
            rolled = rolled * _MIX + words[k : k + len(rolled)]
        rolled = _mixed(rolled)
        for begin, end in zip(edges[:-1], edges[1:], strict=True):
            if end - begin >= width:
                yield np.unique(rolled[begin : end - width + 1])
            else:
                short = words[begin:end].tobytes()
                yield np.array([xxhash.xxh3_64_intdigest(short)] if short else [], np.uint64)

    def _hashes_of(self, words: pa.Array) -> np.ndarray:
        numbers = self._table.numbers(words)
        return self._hashes[numbers]


def minhashes(shingles: np.ndarray) -> np.ndarray:
    """The least value of the set under each hash function."""
    values = (shingles >> np.uint64(32)).astype(np.uint32)
    least = np.full(BANDS * ROWS, 0xFFFFFFFF, np.uint32)
    for at in range(0, len(values), 1024):
        np.minimum(least, ((values[at : at + 1024, None] ^ _SALTS) * _FACTORS).min(axis=0), out=least)
    return least


def band_keys(least: np.ndarray) -> np.ndarray:
    """One key per row and band."""
    bands = least.reshape(len(least), BANDS, ROWS).astype(np.uint64)
    keys = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), bands.shape[:2])
    for row in range(ROWS):
        keys = _mixed(keys * _MIX + bands[:, :, row] + np.uint64(1))
    return keys.view(np.int64)


def odd_sketches(least: np.ndarray) -> np.ndarray:
    """Per row a bitmap in which each bit is the parity of the MinHash values that fall on it."""
    number = np.arange(least.shape[1], dtype=np.uint64) << np.uint64(32)
    at = (_mixed(least + number) % np.uint64(SKETCH_BITS)).astype(np.int64)
    at += np.arange(len(least))[:, None] * SKETCH_BITS
    odd = np.bincount(at.ravel(), minlength=len(least) * SKETCH_BITS) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64).reshape(len(least), -1)


def sketch_similarity(a: Column, b: Column) -> Column:
    """Estimated similarity of two sets from the number of differing bits of their odd sketches."""
    differing = sum(
        (F.bit_count(F.get(a, i).bitwiseXOR(F.get(b, i))) for i in range(SKETCH_BITS // 64)), start=F.lit(0)
    )
    free = F.greatest(1 - 2 * differing / SKETCH_BITS, F.lit(1e-9))
    return 1 + F.log(free) * SKETCH_BITS / (4 * BANDS * ROWS)


def _lists(values: np.ndarray) -> pa.Array:
    edges = np.arange(len(values) + 1, dtype=np.int32) * values.shape[1]
    return pa.ListArray.from_arrays(edges, pa.array(np.ascontiguousarray(values).ravel()))


def _signatures(words: int):
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingler = Shingler(words)
        for batch in batches:
            for part in text_slices(batch, "text", limit=2 << 20):
                sizes, keys, least = [], [], []
                for shingles in shingler.sets(part.column("text")):
                    sizes.append(len(shingles))
                    keys.append(xxhash.xxh3_128_digest(shingles.tobytes()))
                    least.append(minhashes(shingles))
                least = np.array(least)
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column("doc_id"),
                        pa.array(sizes, pa.int64()),
                        pa.array(keys, pa.binary()),
                        _lists(band_keys(least)),
                        _lists(odd_sketches(least)),
                    ],
                    names=["doc_id", "n_shingles", "set_key", "bands", "sketch"],
                )

    return sign


def _full_sets(words: int):
    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingler = Shingler(words)
        for batch in batches:
            for part in text_slices(batch, "text", limit=2 << 20):
                sets = list(shingler.sets(part.column("text")))
                edges = np.concatenate([[0], np.cumsum([len(s) for s in sets])]).astype(np.int32)
                flat = np.concatenate(sets).view(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.ListArray.from_arrays(edges, pa.array(flat))],
                    names=["doc_id", "shingles"],
                )

    return collect


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs whose full sets are similar enough."""
    one = sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("x"))
    other = sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("y"))
    common = F.size(F.array_intersect("x", "y"))
    union = F.size("x") + F.size("y") - F.col("common")
    return (
        pairs.join(one, "a")
        .join(other, "b")
        .select("a", "b", "x", "y", common.alias("common"))
        .where(100 * F.col("common") >= percent * union)
        .select("a", "b")
    )


def _open_groups(shared: DataFrame, links: DataFrame) -> DataFrame:
    """``rep`` and ``group`` of the classes that buckets connect but ``links`` leave in several components.

    A bucket of two needs no more comparisons.
    """
    together = shared.where("members > 2 and rep <> hub").select(F.col("hub").alias("a"), F.col("rep").alias("b"))
    placed = (
        connected_components(together)
        .toDF("rep", "group")
        .join(connected_components(links).toDF("rep", "component"), "rep", "left")
        .select("rep", "group", F.coalesce("component", "rep").alias("component"))
    )
    ends = placed.groupBy("group").agg(
        F.min("component").alias("low"), F.max("component").alias("high"), F.count("*").alias("members")
    )
    return placed.join(ends.where("low < high"), "group").select("rep", "group", "members")


def _differences(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """``different``: per class, the shingles that either it or its group's centre has.

    ``excess`` grows with their number and falls with the size of the set. A pair is linked if
    its excesses add up to at most ``2 * (100 + percent)`` for each difference in common.
    """
    held = members.join(sets.toDF("rep", "shingles"), "rep").withColumn("blocks", F.ceil(F.col("members") / BLOCK_CLASSES).cast("int"))
    centres = (
        held.select("group", "members", "blocks", F.explode("shingles").alias("shingle"))
        .groupBy("group", "shingle")
        .agg(F.count("*").alias("times"), F.max("members").alias("members"), F.max("blocks").alias("blocks"))
        .where("2 * times > members")
        .groupBy("group")
        .agg(F.collect_list("shingle").alias("centre"), F.max("blocks").alias("blocks"))
        .select("group", "centre", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"))
    )
    dealt = held.withColumn("block", F.pmod(F.xxhash64("rep"), "blocks").cast("int")).join(centres, ["group", "block"], "left")
    centre = F.coalesce("centre", F.array().cast("array<bigint>"))
    different = F.concat(F.array_except("shingles", centre), F.array_except(centre, "shingles"))
    size = F.size("shingles")
    return dealt.select("rep", "group", size.alias("size"), different.alias("different")).withColumn(
        "excess", (100 + percent) * F.size("different") - (100 - percent) * F.col("size")
    )


def _indexed(texts: DataFrame, wanted: DataFrame) -> DataFrame:
    """The rarest differences of each class, one of which it shares with every class that it is linked to.

    ``wanted`` has, per class, how many differences it must have in common with another one.
    """
    each = texts.select("rep", "group", F.explode("different").alias("shingle"))
    times = each.groupBy("group", "shingle").agg(F.count("*").alias("times"))
    ordered = each.join(times, ["group", "shingle"]).groupBy("rep").agg(
        F.sort_array(F.collect_list(F.struct("times", "shingle"))).alias("ordered")
    )
    first = F.slice("ordered", F.lit(1), F.greatest(F.lit(0), F.size("ordered") - F.col("needed") + 1))
    return (
        wanted.join(ordered, "rep")
        .select("rep", "group", "apart", "excess", F.size("ordered").alias("all"), F.posexplode(first).alias("before", "entry"))
        .where("entry.times > 1")
        .select("rep", "group", "apart", "excess", (F.col("all") - F.col("before")).alias("left"), "entry.shingle")
    )


def _links_in_groups(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """All links that connect classes of open groups, but for some between classes linked in another way."""
    texts = _differences(members, sets, percent).checkpoint()
    each_common = 2 * (100 + percent)
    nearest = texts.groupBy("group").agg(F.min(F.struct("excess", "rep")).alias("nearest"))
    placed = (
        texts.select("rep", "group", "size", "excess", F.size("different").alias("n"))
        .join(nearest.select("group", F.col("nearest.rep").alias("centre"), F.col("nearest.excess").alias("least")), "group")
        .withColumn("apart", F.col("excess") + F.col("least") > 0)
        .checkpoint()
    )
    around = placed.where("not apart and rep <> centre").select(F.col("centre").alias("a"), F.col("rep").alias("b"))

    # Links are left to find only with the texts apart from the nearest one. A text of such a link needs
    # enough differences in common with the least excess possible there, and with a set about as large as its own.
    lowest = placed.where("apart").groupBy("group").agg(F.min("excess").alias("least_apart"))
    other = F.when(F.col("apart"), F.col("least")).otherwise(F.col("least_apart"))
    needed = F.greatest(
        F.lit(1),
        F.ceil((F.col("excess") + other) / each_common),
        F.col("n") - F.floor(F.col("size") * (100 - percent) / percent),
    )
    wanted = placed.join(lowest, "group").select("rep", "group", "apart", "excess", needed.cast("int").alias("needed"))
    index = _indexed(texts, wanted).checkpoint()
    one = index.where("apart").select(
        F.col("rep").alias("a"), "group", "shingle", F.col("excess").alias("a_excess"), F.col("left").alias("a_left")
    )
    two = index.select(
        F.col("rep").alias("b"), "group", "shingle", F.col("excess").alias("b_excess"), F.col("left").alias("b_left"), "apart"
    )
    # At the first difference that both have, all others in common are still ahead in both.
    possible = F.col("a_excess") + F.col("b_excess") <= each_common * F.least("a_left", "b_left")
    pairs = one.join(two, ["group", "shingle"]).where(possible & (F.col("a") != F.col("b")) & (~F.col("apart") | (F.col("a") < F.col("b"))))
    described = texts.select("rep", "excess", "different")
    confirmed = (
        pairs.select("a", "b")
        .distinct()
        .join(described.toDF("a", "a_excess", "x"), "a")
        .join(described.toDF("b", "b_excess", "y"), "b")
        .where(F.col("a_excess") + F.col("b_excess") <= each_common * F.size(F.array_intersect("x", "y")))
    )
    return around.union(confirmed.select("a", "b"))


def near_duplicates(
    df: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 5, percent: int = 80
) -> DataFrame:
    """One row per input row: ``n_shingles``, ``component_id`` and ``kept``.

    Two texts are linked if their sets of ``words``-word shingles have a Jaccard
    similarity of ``percent`` per cent or more; ``percent`` should not be far
    below 80, for which the bands are laid out. ``component_id`` is the smallest
    id reachable over links, and the row that bears it is kept. Case of A-Z
    does not matter. Texts without words, and null texts, are linked with
    nothing and kept. Ids are whole numbers; a row with a null id has a null
    component and is kept; rows that repeat an id share its component.
    """
    ensure_checkpoint_dir(df.sparkSession)
    texts = picked(df, doc_id=id_col, text=text_col).select(
        F.col("doc_id").cast("long"), F.col("text").cast("string")
    )
    signed = texts.mapInArrow(
        _signatures(words),
        "doc_id bigint, n_shingles bigint, set_key binary, bands array<bigint>, sketch array<bigint>",
    ).checkpoint()
    classes = (
        signed.where("n_shingles > 0 and doc_id is not null")
        .groupBy("set_key")
        .agg(F.min("doc_id").alias("rep"), F.first("bands").alias("bands"), F.first("sketch").alias("sketch"))
        .checkpoint()
    )
    buckets = classes.select("rep", F.explode("bands").alias("band"))
    hubs = buckets.groupBy("band").agg(F.min("rep").alias("hub"), F.count("*").alias("members")).where("members > 1")
    shared = buckets.join(hubs, "band").checkpoint()

    sketches = classes.select("rep", "sketch")
    alike = sketch_similarity(F.col("p"), F.col("q")) >= percent / 100 - SKETCH_SLACK
    near_hub = (
        shared.where("rep <> hub")
        .select(F.col("hub").alias("a"), F.col("rep").alias("b"))
        .distinct()
        .join(sketches.toDF("a", "p"), "a")
        .join(sketches.toDF("b", "q"), "b")
        .where(alike)
        .select("a", "b")
        .checkpoint()
    )
    readable = texts.join(shared.select(F.col("rep").alias("doc_id")).distinct(), "doc_id", "left_semi")
    sets = (
        readable.mapInArrow(_full_sets(words), "doc_id bigint, shingles array<bigint>")
        .dropDuplicates(["doc_id"])
        .checkpoint()
    )
    links = _confirmed(near_hub, sets, percent).checkpoint()

    members = _open_groups(shared, links).checkpoint()
    links = links.union(_links_in_groups(members, sets, percent)).checkpoint()

    placed = signed.select("doc_id", "n_shingles", "set_key").join(
        classes.select("set_key", "rep")
        .join(connected_components(links).toDF("rep", "component"), "rep", "left")
        .select("set_key", F.coalesce("component", "rep").alias("component")),
        "set_key",
        "left",
    )
    component = F.when((F.col("n_shingles") > 0) & F.col("doc_id").isNotNull(), F.col("component"))
    return placed.select(
        "doc_id", "n_shingles", F.coalesce(component, "doc_id").alias("component_id")
    ).withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def documents_near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Components of near-duplicate documents on four-word shingles."""
    return near_duplicates(spark.read.parquet(f"{sf_dir}/documents.parquet"), words=4)
