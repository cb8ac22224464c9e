"""Near-duplicate embeddings through an inverted index with product-quantised residuals.

A coarse clustering of a bounded sample gives the index its cells. Each vector
lies in the cell of its nearest centre; what it differs from the centre is
stored as one short code per subspace. A query looks up its distance to each
coded vector in small tables, and only vectors that may be near enough are
compared exactly.

A query probes the nearest cells among those that can hold a vector within reach (the
boundary to that cell is near enough). Nothing is lost within them: a coded distance
rules a vector out only by more than the vector's own coding error. With all cells
probed the search is exact, but its work grows with the square of the input.

Equal vectors are searched once. A task holds a bounded part of one cell while
the queries stream past it.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordframe.llm.columns import picked
from recordframe.llm.components import connected_components
from recordframe.session import ensure_checkpoint_dir

SAMPLE_ROWS = 20_000
VECTORS_PER_CELL = 2_000
MOST_CELLS = 1_024
PART_ROWS = 4_096
SUBSPACES, CODES = 8, 32
# Cells that a query looks into.
PROBES = 8


def _squared_distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.maximum(0, np.square(a).sum(axis=1)[:, None] + np.square(b).sum(axis=1) - 2 * a @ b.T)


def _nearest(vectors: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return _squared_distances(vectors, centres).argmin(axis=1)


def _cluster(vectors: np.ndarray, count: int, random: np.random.Generator, rounds: int = 8) -> np.ndarray:
    """Centres found by k-means from random rows."""
    centres = vectors[random.choice(len(vectors), min(count, len(vectors)), replace=False)]
    for _ in range(rounds):
        nearest = _nearest(vectors, centres)
        sizes = np.bincount(nearest, minlength=len(centres))
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, vectors)
        centres = np.where(sizes[:, None] > 0, sums / np.maximum(sizes, 1)[:, None], centres)
    return centres


@dataclass(frozen=True)
class Index:
    """Cell centres, and per subspace the residuals that codes stand for."""

    centres: np.ndarray
    codebooks: list[np.ndarray]

    @classmethod
    def fit(cls, sample: np.ndarray, cells: int, seed: int = 0) -> Index:
        """Learn centres and codebooks from a sample of unit vectors."""
        random = np.random.default_rng(seed)
        centres = _cluster(sample, cells, random)
        rest = sample - centres[_nearest(sample, centres)]
        parts = np.array_split(rest, min(SUBSPACES, sample.shape[1]), axis=1)
        return cls(centres, [_cluster(part, CODES, random) for part in parts])

    def encode(self, vectors: np.ndarray, cells: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Codes of the vectors' residuals, and the distance from each vector to what its codes stand for."""
        parts = self._parts(vectors - self.centres[cells])
        codes = np.stack([_nearest(part, book) for part, book in zip(parts, self.codebooks, strict=True)], axis=1)
        missed = sum(
            np.square(part - book[codes[:, i]]).sum(axis=1)
            for i, (part, book) in enumerate(zip(parts, self.codebooks, strict=True))
        )
        return codes, np.sqrt(missed)

    def distances(self, queries: np.ndarray, cell: int, codes: np.ndarray) -> np.ndarray:
        """Distance of every query to every coded vector of one cell, by table lookup."""
        total = np.zeros((len(queries), len(codes)))
        parts = self._parts(queries - self.centres[cell])
        for i, (part, book) in enumerate(zip(parts, self.codebooks, strict=True)):
            table = np.square(part[:, None, :] - book[None, :, :]).sum(axis=2)
            total += table[:, codes[:, i]]
        return np.sqrt(total)

    def probed(self, vectors: np.ndarray, reach: float, most: int | None = None) -> np.ndarray:
        """For each vector and cell, whether the cell can hold a vector within ``reach`` and is among the ``most`` nearest."""
        away = _squared_distances(vectors, self.centres)
        home = away.argmin(axis=1)
        between = np.sqrt(_squared_distances(self.centres[home], self.centres))
        beyond = away - away[np.arange(len(vectors)), home][:, None]
        possible = beyond <= 2 * reach * between + 1e-6
        if most is None or most >= len(self.centres):
            return possible
        return possible & (away <= np.partition(away, most - 1, axis=1)[:, most - 1 : most])

    def _parts(self, rest: np.ndarray) -> list[np.ndarray]:
        return np.array_split(rest, len(self.codebooks), axis=1)


def _units(values: pa.Array) -> np.ndarray:
    """The vectors scaled to length 1."""
    flat = np.asarray(values.flatten(), np.float64).reshape(len(values), -1)
    flat = flat / np.abs(flat).max(axis=1, keepdims=True)
    return flat / np.sqrt(np.square(flat).sum(axis=1, keepdims=True))


def _dealt(shared, reach: float, probes: int | None):
    """Each vector once as a member of its cell and once as a query for every part it must see."""

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        centres, codebooks, parts = shared.value
        index = Index(centres, codebooks)
        for whole in batches:
            for at in range(0, whole.num_rows, 256):
                batch = whole.slice(at, 256)
                units = _units(batch.column("vector"))
                home = _nearest(units, centres)
                own_part = np.asarray(batch.column("rep")) % parts[home]
                query, cell = np.nonzero(index.probed(units, reach, probes))
                repeats = parts[cell]
                part = np.arange(repeats.sum()) - np.repeat(np.cumsum(repeats) - repeats, repeats)
                rows = np.concatenate([np.arange(len(units)), np.repeat(query, repeats)])
                taken = batch.take(pa.array(rows))
                yield pa.RecordBatch.from_arrays(
                    [
                        taken.column("label"),
                        pa.array(np.concatenate([home, np.repeat(cell, repeats)]), pa.int32()),
                        pa.array(np.concatenate([own_part, part]), pa.int32()),
                        pa.array(np.arange(len(rows)) >= len(units)),
                        taken.column("rep"),
                        taken.column("copies"),
                        taken.column("vector"),
                    ],
                    names=["label", "cell", "part", "is_query", "rep", "copies", "vector"],
                )

    return deal


class _Part:
    """The members of one part of a cell, which queries are compared with."""

    def __init__(self, index: Index, cell: int, least: float):
        self._index, self._cell, self._least = index, cell, least
        self._reach = math.sqrt(max(0.0, 2 - 2 * least))
        self._batches: list[tuple] = []
        self._ready = False

    def add(self, batch: pa.RecordBatch) -> None:
        """More members."""
        columns = np.asarray(batch.column("rep")), np.asarray(batch.column("copies"))
        self._batches.append((*columns, _units(batch.column("vector"))))

    def search(self, batch: pa.RecordBatch) -> Iterator[tuple[int, int | None, int]]:
        """Per query with links: how many vectors it is linked with; and links that connect all that are linked."""
        if not self._batches:
            return
        if not self._ready:
            self._reps, self._copies, self._units = map(np.concatenate, zip(*self._batches, strict=True))
            cells = np.full(len(self._reps), self._cell)
            self._codes, self._missed = self._index.encode(self._units, cells)
            self._group, self._ready = np.arange(len(self._reps)), True
        reps, units = np.asarray(batch.column("rep")), _units(batch.column("vector"))
        for at in range(0, len(reps), 256):
            some = units[at : at + 256]
            coded = self._index.distances(some, self._cell, self._codes)
            query, member = np.nonzero(coded - self._missed <= self._reach + 1e-6)
            cosine = np.einsum("ij,ij->i", some[query], self._units[member])
            linked = (cosine >= self._least) & (reps[at + query] != self._reps[member])
            query, member = at + query[linked], member[linked]
            edges = np.flatnonzero(np.diff(query, prepend=-1, append=-1))
            for begin, end in zip(edges[:-1], edges[1:], strict=True):
                own = int(reps[query[begin]])
                near = member[begin:end]
                yield own, None, int(self._copies[near].sum())
                groups, first = np.unique(self._group[near], return_index=True)
                for k in first:
                    yield own, int(self._reps[near[k]]), 0
                if len(groups) > 1:
                    self._group[np.isin(self._group, groups)] = groups[0]


def _searched(shared, least: float):
    """Search the dealt rows, which come sorted by part, members before queries."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        centres, codebooks, _ = shared.value
        index, now, part = Index(centres, codebooks), None, None
        for batch in batches:
            keys = np.stack([np.asarray(batch.column(c)).astype(np.int64) for c in ("label", "cell", "part", "is_query")])
            edges = np.concatenate([[0], np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(axis=0)) + 1, [keys.shape[1]]])
            found: list[tuple] = []
            for begin, end in zip(edges[:-1], edges[1:], strict=True):
                if begin == end:
                    continue
                *group, is_query = keys[:, begin].tolist()
                if group != now:
                    now, part = group, _Part(index, group[1], least)
                rows = batch.slice(begin, end - begin)
                if is_query:
                    found.extend(part.search(rows))
                else:
                    part.add(rows)
            a, b, links = zip(*found, strict=True) if found else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [pa.array(a, pa.int64()), pa.array(b, pa.int64()), pa.array(links, pa.int64())], names=["a", "b", "links"]
            )

    return search


def near_duplicate_vectors(
    df: DataFrame,
    least_cosine: float = 0.93,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
    sample_rows: int = SAMPLE_ROWS,
    probes: int | None = PROBES,
) -> DataFrame:
    """One row per input row: ``n_links``, ``component_id`` and ``kept``.

    Vectors of equal, non-null whole-number labels are linked if their cosine,
    in double precision, is at least ``least_cosine``. ``n_links`` counts the
    other rows linked directly, ``component_id`` is the smallest id reachable,
    and the row that bears it is kept. Vectors that are null, empty, zero, or
    hold a null or non-finite component, and rows with a null id, are linked
    with nothing. All vectors must have one length. The index is fitted on about
    ``sample_rows`` vectors and holds every vector. Each vector is compared with those in the
    ``probes`` cells nearest to it; None searches all cells and misses no link.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    rows = picked(df, vec_id=id_col, vector=vector_col, label=label_col).select(
        F.col("vec_id").cast("long"), F.col("vector").cast("array<double>"), F.col("label").cast("long")
    )
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite & F.exists("vector", lambda x: x != 0)
    classes = (
        rows.where(usable)
        .groupBy("label", "vector")
        .agg(F.min("vec_id").alias("rep"), F.count("*").alias("copies"))
        .checkpoint()
    )
    size = classes.count()
    plain = rows.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    if not size:
        return plain.withColumn("kept", F.lit(True))

    drawn = F.pmod(F.xxhash64("rep"), F.lit(1 << 30)) <= int(min(1.0, sample_rows / size) * (1 << 30))
    sample = classes.where(drawn).select("vector").limit(2 * sample_rows).toArrow().column("vector").combine_chunks()
    if not len(sample):
        sample = classes.select("vector").limit(1).toArrow().column("vector").combine_chunks()
    index = Index.fit(_units(sample), max(1, min(MOST_CELLS, size // VECTORS_PER_CELL)))

    def home(batches: Iterator[pa.RecordBatch], centres=index.centres) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cells = _nearest(_units(batch.column("vector")), centres)
            yield pa.RecordBatch.from_arrays([pa.array(cells, pa.int32())], names=["cell"])

    sizes = np.zeros(len(index.centres), np.int64)
    for row in classes.mapInArrow(home, "cell int").groupBy("cell").count().collect():
        sizes[row["cell"]] = row["count"]
    shared = spark.sparkContext.broadcast((index.centres, index.codebooks, np.maximum(1, -(-sizes // PART_ROWS))))

    reach = math.sqrt(max(0.0, 2 - 2 * least_cosine))
    dealt = classes.mapInArrow(
        _dealt(shared, reach, probes),
        "label bigint, cell int, part int, is_query boolean, rep bigint, copies bigint, vector array<double>",
    )
    found = (
        dealt.repartition("label", "cell", "part")
        .sortWithinPartitions("label", "cell", "part", "is_query")
        .mapInArrow(_searched(shared, least_cosine), "a bigint, b bigint, links bigint")
        .checkpoint()
    )
    links = found.groupBy("a").agg(F.sum("links").alias("links"))
    placed = (
        classes.join(links.withColumnRenamed("a", "rep"), "rep", "left")
        .join(connected_components(found.where("b is not null").select("a", "b")).toDF("rep", "component"), "rep", "left")
        .select(
            "label",
            "vector",
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("component", "rep").alias("component_id"),
        )
    )
    return (
        rows.withColumn("usable", F.coalesce(usable, F.lit(False)))
        .join(placed, ["label", "vector"], "left")
        .select(
            "vec_id",
            F.when(F.col("usable"), F.col("n_links")).otherwise(0).alias("n_links"),
            F.when(F.col("usable"), F.col("component_id")).otherwise(F.col("vec_id")).alias("component_id"),
        )
        .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
    )


def embeddings_near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Links and components of all embeddings of equal label."""
    return near_duplicate_vectors(spark.read.parquet(f"{sf_dir}/embeddings.parquet"))
