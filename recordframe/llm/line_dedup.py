"""Lines that repeat across documents, also when a character was changed, added or lost.

Lines are compared without regard to case of A-Z. Digits count like all other
characters, so that rows of a table stay apart. Equal lines are found by hash.
For near-equal ones, a line is split into one segment more than the edits
allowed: at least one segment then survives unchanged near its old place. Each
line is indexed by its segments and its length, and probes the index with
those of its own substrings that can match at each length. An edit changes
few pairs of neighbouring bytes, so a bitmap of those pairs tells most lines
apart that merely share a segment. Candidates are verified with a bit-parallel
edit distance inside the band of allowed edits.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from recordframe.llm.columns import column, picked
from recordframe.llm.substrings import MULTIPLIER, SubstringHasher, mixed
from recordframe.llm.units import text_bytes, text_slices
from recordframe.session import ensure_checkpoint_dir

# Shorter lines must be equal to count as repeated: one edit changes too much of them.
MIN_BYTES = 30
# Two texts hardly share a line longer than this by chance. The bytes count for scripts without spaces.
LONG_WORDS, LONG_BYTES = 50, 600
# Lines with one segment in common that one task compares with those probing for it.
BLOCK_LINES = 2_048
# Numbers that document ids are folded to when texts are looked for; a task holds at most as many.
SLOTS = 1 << 20

_FOLDED = np.arange(256, dtype=np.uint8)
_FOLDED[65:91] += 32
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
# For each pair of neighbouring bytes, the one of 64 bits it falls on.
_PAIR_BITS = np.uint64(1) << (mixed(np.arange(1 << 16, dtype=np.uint64) * MULTIPLIER) >> np.uint64(58))


def _segments(lengths: np.ndarray, edits: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Start and length of each of the ``edits + 1`` segments of lines of the given lengths."""
    short, longer = np.divmod(lengths, edits + 1)
    found = []
    for i in range(edits + 1):
        before = np.maximum(0, i - (edits + 1 - longer))
        found.append((i * short + before, short + (i >= edits + 1 - longer)))
    return found


def segment_keys(hashed, starts: np.ndarray, lengths: np.ndarray, edits: int) -> np.ndarray:
    """The keys that each line probes for, a row per line; its first ``edits + 1`` keys also index it.

    A probe covers lines as long as its own or up to ``edits`` shorter. Which
    substrings can match a segment follows from how many edits may lie before
    and after it. Probes that do not fit into the line repeat another probe.
    """

    def key(at: np.ndarray, size: np.ndarray, segment: int, length: np.ndarray) -> np.ndarray:
        return mixed(hashed(starts + at, size) * MULTIPLIER + (length * (edits + 1) + segment).astype(np.uint64))

    keys = [key(at, size, i, lengths) for i, (at, size) in enumerate(_segments(lengths, edits))]
    for fewer in range(edits + 1):
        for i, (at, size) in enumerate(_segments(lengths - fewer, edits)):
            low, high = max(-i, fewer - (edits - i)), min(i, fewer + (edits - i))
            for shift in range(low, high + 1):
                if fewer or shift:
                    moved = np.clip(at + shift, 0, lengths - size)
                    keys.append(key(moved, size, i, lengths - fewer))
    return np.stack(keys, axis=1)


def neighbour_parities(raw: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Per line 64 bits, each the parity of the pairs of neighbouring bytes that fall on it.

    One changed, added or lost byte takes away at most two pairs and adds at
    most two, so it flips at most four bits.
    """
    bits = _PAIR_BITS[raw[:-1].astype(np.uint16) << 8 | raw[1:]]
    sums = np.concatenate([np.zeros(1, np.uint64), np.bitwise_xor.accumulate(bits)])
    return sums[starts + lengths - 1] ^ sums[starts]


def long_lines(raw: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Whether each line has more than ``LONG_WORDS`` words or ``LONG_BYTES`` bytes."""
    begins = ~_SPACE[raw]
    begins[1:] &= _SPACE[raw[:-1]]
    begins[starts] = ~_SPACE[raw[starts]]
    words = np.concatenate([[0], np.cumsum(begins)])
    return (words[starts + lengths] - words[starts] > LONG_WORDS) | (lengths > LONG_BYTES)


def within_edits(a: bytes, b: bytes, edits: int) -> bool:
    """Whether ``a`` becomes ``b`` by at most ``edits`` changed, added or lost bytes.

    One small number per count of edits holds, as bits, the diagonals of the
    band that are reachable; a byte of ``b`` moves all of them at once.
    """
    if abs(len(a) - len(b)) > edits:
        return False
    begin, end = 0, min(len(a), len(b))
    while begin < end and a[begin] == b[begin]:
        begin += 1
    tail = 0
    while tail < end - begin and a[-1 - tail] == b[-1 - tail]:
        tail += 1
    a, b = a[begin : len(a) - tail], b[begin : len(b) - tail]
    width = 2 * edits + 1
    band = (1 << width) - 1
    reached = [(1 << (edits + e + 1)) - (1 << edits) for e in range(edits + 1)]
    for j, byte in enumerate(b):
        same = 0
        for d in range(width):
            i = j + d - edits
            if 0 <= i < len(a) and a[i] == byte:
                same |= 1 << d
        moved = [reached[0] & same]
        for e in range(1, edits + 1):
            fewer = reached[e - 1]
            moved.append(((reached[e] & same) | fewer | (fewer >> 1) | (moved[e - 1] << 1)) & band)
        reached = moved
        if not reached[edits]:
            return False
    return bool(reached[edits] >> (len(a) - len(b) + edits) & 1)


def _line_table(edits: int):
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text", limit=512 << 10):
                raw, owner, number, starts, lengths = _lines(part.column("text"))
                hashed = SubstringHasher(raw)
                ids = hashed(starts, lengths).view(np.int64)
                once = np.zeros(len(ids), dtype=bool)
                once[np.unique(ids, return_index=True)[1]] = True
                keyed = np.flatnonzero(once & (lengths >= MIN_BYTES))
                keys = segment_keys(hashed, starts[keyed], lengths[keyed], edits)
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column("doc_id").take(pa.array(owner)),
                        pa.array(number, pa.int32()),
                        pa.array(ids),
                        pa.array(lengths, pa.int32()),
                        pa.array(neighbour_parities(raw, starts, lengths).view(np.int64)),
                        pa.array(long_lines(raw, starts, lengths)),
                        _spread(keys, keyed, len(ids)),
                    ],
                    names=["doc_id", "line", "line_id", "size", "parities", "long", "keys"],
                )

    return read


def _lines(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Folded bytes, and per line with a visible character its text, number in the text, start and length."""
    raw, offsets = text_bytes(texts)
    breaks = np.flatnonzero(raw == 10)
    starts = np.concatenate([offsets[:-1], breaks + 1])
    owner = np.concatenate([np.arange(len(offsets) - 1), np.searchsorted(offsets, breaks, side="right") - 1])
    order = np.lexsort((starts, owner))
    starts, owner = starts[order], owner[order]
    first = np.searchsorted(owner, owner)
    number = np.arange(len(starts)) - first
    ends = np.where(np.append(owner[1:] == owner[:-1], False), np.append(starts[1:], 0) - 1, offsets[owner + 1])
    seen = np.concatenate([[0], np.cumsum(~_SPACE[raw])])
    shown = seen[ends] > seen[starts]
    return _FOLDED[raw], owner[shown], number[shown], starts[shown], (ends - starts)[shown]


def _spread(keys: np.ndarray, rows: np.ndarray, total: int) -> pa.Array:
    """A list per row of the table, empty where the row has no keys."""
    sizes = np.zeros(total + 1, np.int64)
    sizes[rows + 1] = keys.shape[1]
    flat = pa.array(np.ascontiguousarray(keys).ravel().view(np.int64))
    return pa.ListArray.from_arrays(np.cumsum(sizes).astype(np.int32), flat)


def _wanted_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The folded text of the lines that each text's ``wanted`` names."""
    for batch in batches:
        for part in text_slices(batch, "text", limit=512 << 10):
            raw, owner, number, starts, lengths = _lines(part.column("text"))
            place = {
                at: (start, start + length)
                for *at, start, length in zip(owner.tolist(), number.tolist(), starts.tolist(), lengths.tolist(), strict=True)
                for at in [tuple(at)]
            }
            wanted = [
                (line["line_id"], place[row, line["line"]])
                for row, lines in enumerate(part.column("wanted").to_pylist())
                for line in lines
                if (row, line["line"]) in place
            ]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([line_id for line_id, _ in wanted], pa.int64()),
                    pa.array([raw[begin:end].tobytes() for _, (begin, end) in wanted], pa.binary()),
                ],
                names=["line_id", "folded"],
            )


def _near(edits: int):
    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = zip(batch.column("x").to_pylist(), batch.column("y").to_pylist(), strict=True)
            yield batch.select(["a", "b"]).filter(pa.array([within_edits(x, y, edits) for x, y in texts], pa.bool_()))

    return verify


def _texts(df: DataFrame, id_col: str, text_col: str) -> DataFrame:
    return picked(df, doc_id=id_col, text=text_col).select(
        F.col("doc_id").cast("long"), F.col("text").cast("string")
    )


def likely_among(texts: DataFrame, wanted: DataFrame) -> DataFrame:
    """The texts whose ``doc_id`` stands in ``wanted``, and a few others.

    Put before a join, this spares the shuffle most texts without a partner. Only
    the slots that ids fall on are sent to all tasks. Their number is bounded: with
    far more ids than ``SLOTS``, most texts pass and the join alone decides.
    """
    slot = F.pmod(F.xxhash64("doc_id"), F.lit(SLOTS))
    taken = wanted.select(slot.alias("slot")).distinct()
    return texts.join(F.broadcast(taken), slot == F.col("slot"), "left_semi")


def _sharing_a_key(indexed: DataFrame, probing: DataFrame) -> DataFrame:
    """The join of both on ``key``; the indexed lines of a large group are dealt in blocks, which all its probes visit.

    Numbered lines and rows of tables make such groups: they share all but a few bytes.
    """
    blocks = F.ceil(F.count("*") / BLOCK_LINES).cast("int").alias("blocks")
    large = indexed.groupBy("key").agg(blocks).where("blocks > 1").checkpoint()
    if large.isEmpty():
        return indexed.join(probing, "key")
    blocks = F.coalesce("blocks", F.lit(1))
    dealt = indexed.join(large, "key", "left").withColumn("block", (F.pmod(F.xxhash64("a"), blocks) + 1).cast("int"))
    visiting = probing.join(large, "key", "left").withColumn("block", F.explode(F.sequence(F.lit(1), blocks)))
    return dealt.drop("blocks").join(visiting.drop("blocks"), ["key", "block"])


def _in_enough_documents(lines: DataFrame, known: DataFrame, around: DataFrame) -> DataFrame:
    """The rows of ``known`` whose line and its partners stand in ``enough`` different documents.

    The counts of documents settle most lines. Only where no single line has
    enough but their sum does, the documents themselves are compared; each line
    then stands in fewer than ``enough``, so no common line is ever spread out.
    """
    partners = (
        around.join(known.select(F.col("line_id").alias("partner"), F.col("documents").alias("held")), "partner")
        .groupBy("line_id")
        .agg(F.max("held").alias("most"), F.sum("held").alias("more"))
    )
    possible = (
        known.join(partners, "line_id", "left")
        .fillna(0, ["most", "more"])
        .where("documents + more >= enough")
        .withColumn("sure", F.greatest("documents", "most") >= F.col("enough"))
        .checkpoint()
    )
    unsure = possible.where("not sure").select("line_id")
    compared = around.join(unsure, "line_id", "left_semi").union(unsure.select("line_id", "line_id")).checkpoint()
    holders = (
        lines.select(F.col("line_id").alias("partner"), "doc_id")
        .join(compared.select("partner").distinct(), "partner", "left_semi")
        .distinct()
    )
    counted = compared.join(holders, "partner").groupBy("line_id").agg(F.countDistinct("doc_id").alias("different"))
    return possible.join(counted, "line_id", "left").where("sure or different >= enough").select(known.columns)


def _yielding(earlier: DataFrame) -> DataFrame:
    """The lines that go because an earlier partner stays.

    ``earlier`` pairs each repeated line with its partners that come before it.
    A partner that has no such pair left is sure to stay: lines next to it go,
    and with them the pairs they are in, until no pair is left.
    """
    earlier = earlier.checkpoint()
    gone = earlier.select("line_id").limit(0)
    while not earlier.isEmpty():
        undecided = earlier.select(F.col("line_id").alias("partner")).distinct()
        going = earlier.join(undecided, "partner", "left_anti").select("line_id").distinct().checkpoint()
        gone = gone.union(going)
        earlier = (
            earlier.join(going, "line_id", "left_anti")
            .join(going.toDF("partner"), "partner", "left_anti")
            .select("line_id", "partner")
            .checkpoint()
        )
    return gone


def repeated_lines(
    df: DataFrame, edits: int = 1, min_documents: int = 10, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``doc_id`` and ``line`` (from 0) of every line that repeats an earlier one.

    A line is repeated if it and the lines within ``edits`` edits of it stand
    in ``min_documents`` different documents or more; for a line of more than 50 words (or
    600 bytes) two documents are enough. Of equal lines the first stays, by
    document id and line number, unless a near-equal line that stays comes before it.
    Blank lines never count, nor do null and empty texts. Ids are distinct whole
    numbers; lines of rows with a null id are matched by equality alone.
    """
    ensure_checkpoint_dir(df.sparkSession)
    texts = _texts(df, id_col, text_col)
    lines = texts.mapInArrow(
        _line_table(edits),
        "doc_id bigint, line int, line_id bigint, size int, parities bigint, long boolean, keys array<bigint>",
    ).checkpoint()
    key = ["line_id", "size", "parities", "long"]
    enough = F.when(F.col("long"), min(2, min_documents)).otherwise(min_documents)
    distinct = (
        lines.groupBy(*key, "doc_id")
        .agg(F.min("line").alias("line"), F.max("keys").alias("keys"))
        .groupBy(*key)
        .agg(
            F.count("*").alias("documents"),
            F.min(F.struct("doc_id", "line")).alias("first"),
            F.max("keys").alias("keys"),
        )
        .checkpoint()
    )
    index = F.slice("keys", 1, edits + 1)
    indexed = distinct.select(F.col("line_id").alias("a"), F.col("parities").alias("p"), F.explode(index).alias("key"))
    probing = distinct.select(
        F.col("line_id").alias("b"), F.col("parities").alias("q"), F.explode(F.array_distinct("keys")).alias("key")
    )
    candidates = (
        _sharing_a_key(indexed, probing)
        .where((F.col("a") != F.col("b")) & (F.bit_count(F.col("p").bitwiseXOR(F.col("q"))) <= 4 * edits))
        .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
        .distinct()
        .checkpoint()
    )
    ids = candidates.select(F.explode(F.array("a", "b")).alias("line_id")).distinct()
    wanted = (
        distinct.join(ids, "line_id", "left_semi")
        .select("first.doc_id", F.struct("first.line", "line_id").alias("wanted"))
        .groupBy("doc_id")
        .agg(F.collect_list("wanted").alias("wanted"))
        .checkpoint()
    )
    folded = likely_among(texts, wanted).join(wanted, "doc_id").mapInArrow(_wanted_lines, "line_id bigint, folded binary")
    near = (
        candidates.join(folded.toDF("a", "x"), "a")
        .join(folded.toDF("b", "y"), "b")
        .mapInArrow(_near(edits), "a bigint, b bigint")
        .checkpoint()
    )
    around = near.union(near.select("b", "a")).toDF("line_id", "partner")
    known = distinct.drop("keys").withColumn("enough", enough)
    repeated = _in_enough_documents(lines, known, around).checkpoint()
    firsts = distinct.select("line_id", "first")
    earlier = (
        around.join(repeated.select("line_id", "first"), "line_id")
        .join(firsts.toDF("partner", "partner_first"), "partner")
        .where("partner_first < first")
        .select("line_id", "partner")
    )
    yielding = _yielding(earlier).withColumn("yields", F.lit(True))
    repeated = repeated.join(yielding, "line_id", "left").select(
        *key, F.when(F.col("yields").isNull(), F.col("first")).alias("stays")
    )
    here = F.struct("doc_id", "line")
    return lines.join(repeated, key).where(~here.eqNullSafe(F.col("stays"))).select("doc_id", "line")


def _without(text: Column, gone: Column) -> Column:
    """The text without the lines of the given numbers."""
    lines = F.split(text, "\n")
    kept = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), gone)
    return F.array_join(F.transform(kept, lambda i: F.get(lines, i)), "\n")


def drop_repeated_lines(
    df: DataFrame, edits: int = 1, min_documents: int = 10, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``df`` without the lines that :func:`repeated_lines` names; all other columns stay as they are.

    Rows that lose every line they had are dropped: each of their lines stands
    elsewhere. Rows that lose none, null and empty texts included, are unchanged.
    """
    gone = (
        repeated_lines(df, edits, min_documents, id_col, text_col)
        .groupBy(F.col("doc_id").alias("found_in"))
        .agg(F.collect_list("line").alias("gone"))
    )
    joined = df.join(gone, column(df, id_col) == gone["found_in"], "left")
    left = _without(column(df, text_col), gone["gone"])
    text = F.when(gone["gone"].isNull(), column(df, text_col)).otherwise(left)
    return joined.where(gone["gone"].isNull() | left.rlike(r"[^\x20\x09-\x0D]")).select(
        *[text.alias(c) if c == text_col else column(df, c).alias(c) for c in df.columns]
    )


def documents_repeated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document: how many of its lines repeat earlier ones, and which."""
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet")
    gone = repeated_lines(documents).groupBy("doc_id").agg(F.sort_array(F.collect_list("line")).alias("lines"))
    return documents.select("doc_id").join(gone, "doc_id", "left").select(
        "doc_id",
        F.coalesce(F.size("lines"), F.lit(0)).cast("long").alias("n_repeated"),
        F.coalesce("lines", F.array().cast("array<int>")).alias("repeated_lines"),
    )
