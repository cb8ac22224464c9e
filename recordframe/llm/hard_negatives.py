"""Hard negatives: rows of another label that score almost as high for an anchor as its own positives.

Anchors and rows are dealt in groups of bounded size, and every group of anchors meets
every group of rows once. A first pass finds each anchor's positives. Their scores
are the upper limits of as many overlapping windows, and they split the scores below
into slots that do not overlap. A second pass keeps the best few rows of each slot,
per group and then in all. The window below a positive is its own slot and all
lower ones, so its best rows are read off the slots' best, from the top down.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from recordframe.llm.columns import column
from recordframe.session import ensure_checkpoint_dir

# Rows, and anchors, that one task compares with each other.
GROUP_ROWS = 32_768
# Anchors whose scores are held at once.
ANCHORS_AT_ONCE = 128

_FOUND = "anchor_id bigint, slot int, row_id bigint, score double"


def _matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    flat = vectors.combine_chunks().flatten()
    return np.asarray(flat, np.float64).reshape(len(vectors), -1)


def _best(scores: np.ndarray, limits: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Slot and place of the ``most`` best scores of each slot; of equal ones the first.

    ``limits`` are the slots' upper limits in descending order.
    """
    near = np.flatnonzero(scores <= limits[0])
    if len(limits) == 1 and len(near) > most:
        near = near[scores[near] >= np.partition(scores[near], -most)[-most]]
    slot = (limits[None, :] >= scores[near, None]).sum(axis=1)
    order = np.lexsort([-scores[near], slot])
    slot = slot[order]
    first = np.arange(len(slot)) - np.searchsorted(slot, slot) < most
    return slot[first], near[order[first]]


def _compare(same_label: bool, most: int):
    """The best rows of a group for each anchor, with its own label or with others."""

    def compare(anchors: pa.Table, rows: pa.Table) -> Iterator[tuple]:
        rows = rows.sort_by("row_id")
        ids, labels, vectors = rows["row_id"].to_numpy(), rows["label"].to_numpy(), _matrix(rows["vector"])
        for label in np.unique(anchors["anchor_label"].to_numpy()):
            chosen = np.flatnonzero((labels == label) == same_label)
            some = anchors.filter(pa.array(anchors["anchor_label"].to_numpy() == label))
            for at in range(0, some.num_rows if len(chosen) else 0, ANCHORS_AT_ONCE):
                part = some.slice(at, ANCHORS_AT_ONCE)
                scores = _matrix(part["anchor_vector"]) @ vectors[chosen].T
                wanted = [part[name].to_pylist() for name in ("anchor_id", "limits", "hundredfold")]
                for anchor, limits, least, row in zip(*wanted, scores, strict=True):
                    usable = np.flatnonzero((ids[chosen] != anchor) & (100 * row >= least))
                    slot, place = _best(row[usable], np.array(limits), most)
                    place = usable[place]
                    yield np.full(len(slot), anchor), slot.astype(np.int32), ids[chosen[place]], row[place]

    def table(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        found = list(compare(anchors, rows)) if anchors.num_rows and rows.num_rows else []
        columns = [np.concatenate(c) for c in zip(*found, strict=True)] if found else [[]] * 4
        kinds = [pa.int64(), pa.int32(), pa.int64(), pa.float64()]
        return pa.table([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], ["anchor_id", "slot", "row_id", "score"])

    return table


def _best_in_all(rows: DataFrame, anchors: DataFrame, same_label: bool, most: int) -> DataFrame:
    """``_FOUND`` rows: the ``most`` best rows of each anchor and slot, numbered from 1 as ``place``.

    ``anchors`` has the rows' columns, ``limits``, and ``hundredfold``, a hundred times the least score wanted.
    """
    row_groups = max(1, -(-rows.count() // GROUP_ROWS))
    anchor_groups = max(1, -(-anchors.count() // GROUP_ROWS))

    def dealt(name: str, groups: int) -> Column:
        return F.pmod(F.xxhash64(name), F.lit(groups)).cast("int")

    def every(groups: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(groups - 1)))

    keys = ["length", "anchor_group", "row_group"]
    left = (
        anchors.select(
            F.col("row_id").alias("anchor_id"), F.col("label").alias("anchor_label"),
            F.col("vector").alias("anchor_vector"), F.col("size").alias("length"), "limits", "hundredfold",
        )
        .withColumn("anchor_group", dealt("anchor_id", anchor_groups))
        .withColumn("row_group", every(row_groups))
    )
    right = (
        rows.select("row_id", "label", "vector", F.col("size").alias("length"))
        .withColumn("row_group", dealt("row_id", row_groups))
        .withColumn("anchor_group", every(anchor_groups))
    )
    found = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(_compare(same_label, most), _FOUND)
    place = F.row_number().over(Window.partitionBy("anchor_id", "slot").orderBy(F.desc("score"), "row_id"))
    return found.withColumn("place", place).where(F.col("place") <= most)


def hard_negatives(
    df: DataFrame,
    anchor: Column,
    positives: int = 5,
    negatives: int = 5,
    percent: int = 80,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
) -> DataFrame:
    """The best-scoring negatives below each positive of each anchor.

    ``anchor`` says which rows are anchors. A row's score is its inner product with the
    anchor; higher scores come first, and of equal ones the smaller id. An anchor's
    positives are its first ``positives`` other rows of the same label. For each of
    them come the first ``negatives`` rows of another label that score no higher, but at
    least ``percent`` per cent of it, numbered by ``rank`` from 1. An anchor or positive without such rows
    gives none.

    Whole-number components give exact scores. Rows take no part if their id or
    label is null, or their vector is null, empty or holds a null or non-finite component.
    Of rows that share an id one takes part. Vectors of different lengths are not compared.
    """
    ensure_checkpoint_dir(df.sparkSession)
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = (
        df.select(
            column(df, id_col).cast("long").alias("row_id"),
            column(df, label_col).cast("long").alias("label"),
            column(df, vector_col).cast("array<double>").alias("vector"),
            F.coalesce(anchor, F.lit(False)).alias("is_anchor"),
        )
        .where(F.col("row_id").isNotNull() & F.col("label").isNotNull() & finite & (F.size("vector") > 0))
        .groupBy("row_id")
        .agg(F.min(F.struct("is_anchor", "label", "vector")).alias("row"))
        .select("row_id", "row.*", F.size("row.vector").alias("size"))
        .checkpoint()
    )
    anchors = rows.where("is_anchor")
    unlimited = anchors.withColumns({"limits": F.array(F.lit(float("inf"))), "hundredfold": F.lit(float("-inf"))})
    near = (
        _best_in_all(rows, unlimited, True, positives)
        .select("anchor_id", F.col("row_id").alias("positive_id"), F.col("score").alias("positive_score"), "place")
        .checkpoint()
    )
    limits = near.groupBy("anchor_id").agg(F.sort_array(F.collect_list("positive_score"), asc=False).alias("limits"))
    limited = anchors.join(limits.withColumnRenamed("anchor_id", "row_id"), "row_id").withColumn(
        "hundredfold", percent * F.array_min("limits")
    )
    below = (
        _best_in_all(rows, limited, False, negatives)
        .groupBy("anchor_id")
        .agg(F.array_sort(F.collect_list(F.struct((-F.col("score")).alias("less"), "row_id", "slot"))).alias("slots"))
    )
    inside = F.filter("slots", lambda r: (r["slot"] >= F.col("place")) & (-100 * r["less"] >= percent * F.col("positive_score")))
    return (
        near.join(below, "anchor_id")
        .select("anchor_id", "positive_id", "positive_score", F.posexplode(F.slice(inside, 1, negatives)).alias("at", "row"))
        .select(
            "anchor_id",
            "positive_id",
            (F.col("at") + 1).alias("rank"),
            F.col("row.row_id").alias("negative_id"),
            "positive_score",
            (-F.col("row.less")).alias("negative_score"),
        )
    )
