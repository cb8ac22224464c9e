"""Secrets in texts, told apart by who holds them.

A credential that appears in few repositories of few owners is likely live; the
same string in many repositories or under many owners is a copied example. Texts are scanned once with Spark's
regular-expression functions; what was found (hashes and positions, never the
secrets themselves) is counted over the whole corpus and joined back. Everything
is a DataFrame expression; no Python runs on the executors.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from recordframe.llm.columns import column, let, picked
from recordframe.session import ensure_checkpoint_dir, new_output_path


@dataclass(frozen=True)
class Kind:
    """One kind of secret: matches of ``pattern`` whose ``group`` has at least ``least`` characters."""

    name: str
    pattern: str
    group: int = 0
    least: int = 1


KINDS = (
    Kind(
        "assign",
        r"""((?i)password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        least=12,
    ),
    Kind("access", r"AKIA[A-Z0-9]+", least=18),
    Kind("hex", r"[0-9a-f]{16,}", least=16),
    Kind("github", r"gh[opsur]_[A-Za-z0-9]{30,}"),
    Kind("jwt", r"eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}"),
)
BASE_KINDS = 3
MARK = "[SECRET]"


def running(values: Column, combine: Callable[[Column, Column], Column], doublings: int = 26) -> Column:
    """Running totals of an array under ``combine``, in as many passes as its length has binary digits."""

    def doubled(step: int) -> Callable[[Column], Column]:
        def body(v: Column) -> Column:
            moved = F.transform(v, lambda x, k: F.when(k >= step, combine(F.get(v, k - step), x)).otherwise(x))
            return F.when(F.size(v) > step, moved).otherwise(v)

        return body

    for i in range(doublings):
        values = let(values, doubled(1 << i))
    return values


def _matches(text: Column, whole: Column, order: int, kind: Kind) -> Column:
    """Start, kind, end and value hash of each match; positions are code points, the end exclusive.

    The lengths of the matches and of the text between them add up to the positions.
    """
    pattern = F.lit(kind.pattern)
    lengths = F.transform(whole, F.length)
    between = F.transform(F.split(text, kind.pattern, -1), F.length)
    steps = F.transform(lengths, lambda n, k: n + F.get(between, k))
    values = F.regexp_extract_all(text, pattern, F.lit(kind.group)) if kind.group else whole
    ends = running(steps, lambda a, b: a + b)
    spans = F.transform(
        F.arrays_zip(ends.alias("end"), lengths.alias("length"), values.alias("value")),
        lambda m: F.struct(
            (m["end"] - m["length"]).alias("start"),
            F.lit(order).alias("kind"),
            m["end"].alias("end"),
            F.length(m["value"]).alias("size"),
            F.sha2(m["value"], 256).alias("secret"),
        ),
    )
    return F.filter(spans, lambda m: m["size"] >= kind.least)


def _spans(text: Column) -> Column:
    """All matches of all kinds in order of start, then kind."""

    def of(order: int, kind: Kind) -> Column:
        whole = F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0))
        spans = let(whole, lambda w: F.when(F.size(w) > 0, _matches(text, w, order, kind)))
        return F.coalesce(spans, F.array().cast(_SPANS))

    return F.sort_array(F.concat(*[of(order, kind) for order, kind in enumerate(KINDS)]))


_SPANS = "array<struct<start:int,kind:int,end:int,size:int,secret:string>>"


def _told(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    names = F.array(*[F.lit(kind.name) for kind in KINDS])
    return F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ","
    )


def _scanned(df: DataFrame, id_col: str, text_col: str, repository_col: str, owner_col: str) -> DataFrame:
    """Rows with a number, id and spans, each span marked ``live`` or not."""
    ensure_checkpoint_dir(df.sparkSession)
    rows = picked(df, doc_id=id_col, text=text_col, repository=repository_col, owner=owner_col)
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    return rows.select(
        F.monotonically_increasing_id().alias("row"), "doc_id", "repository", "owner", _spans(text).alias("spans")
    ).checkpoint()


def _verdicts(found: DataFrame, holders: DataFrame, max_owners: int, max_repositories: int) -> DataFrame:
    """Per row with spans: the spans whose secret few enough owners and repositories of ``holders`` have."""
    each = found.select("row", F.explode("spans").alias("span"))
    held = holders.select("repository", "owner", F.explode("spans.secret").alias("secret")).distinct()
    by_owner = held.groupBy("secret", "owner").agg(F.count("*").alias("repositories"))
    spread = by_owner.groupBy("secret").agg(
        F.count("*").alias("n_owners"), F.sum("repositories").alias("n_repositories")
    )
    judged = each.withColumn("secret", F.col("span.secret")).join(spread, "secret")
    live = (F.col("n_owners") <= max_owners) & (F.col("n_repositories") <= max_repositories)
    return judged.groupBy("row").agg(
        F.sort_array(F.collect_list(F.when(live, F.struct("span.start", "span.kind", "span.end")))).alias("live"),
        F.max("n_owners").alias("most_owners"),
        F.max("n_repositories").alias("most_repositories"),
    )


def scan_secrets(
    df: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    repository_col: str = "doc_id",
    owner_col: str = "source",
    max_owners: int = 2,
    max_repositories: int = 10,
) -> DataFrame:
    """One row per input row: counts and positions of its secrets, and which look live.

    ``spans`` lists every secret as ``kind:start:end`` in code points, by start
    and then kind; ``base_sha256`` is the SHA-256 of the same list for the kinds
    assign, access and hex alone. ``live_spans`` lists those held by at most
    ``max_owners`` distinct owners in at most ``max_repositories`` distinct
    repositories; the others are copied examples. A null owner
    or repository counts as one of its own; a null text has no secrets.
    Repeated rows each give a row. Other columns are ignored.
    """
    found = _scanned(df, id_col, text_col, repository_col, owner_col)
    spans = F.col("spans")
    base = F.filter(spans, lambda s: s["kind"] < BASE_KINDS)
    kinds = F.transform(spans, lambda s: s["kind"])
    counts = {
        f"n_{kind.name}": (F.size(kinds) - F.size(F.array_remove(kinds, order))).cast("long")
        for order, kind in enumerate(KINDS)
    }
    live = F.coalesce(F.col("live"), F.array().cast("array<struct<start:int,kind:int,end:int>>"))
    return found.join(_verdicts(found, found, max_owners, max_repositories), "row", "left").select(
        "doc_id",
        *[value.alias(name) for name, value in counts.items()],
        F.sha2(_told(base), 256).alias("base_sha256"),
        _told(spans).alias("spans"),
        F.size(live).cast("long").alias("n_live"),
        _told(live).alias("live_spans"),
        F.coalesce("most_owners", F.lit(0)).alias("most_owners"),
        F.coalesce("most_repositories", F.lit(0)).alias("most_repositories"),
    )


def mask_secrets(
    df: DataFrame,
    text_col: str = "text",
    repository_col: str = "doc_id",
    owner_col: str = "source",
    max_owners: int = 2,
    max_repositories: int = 10,
    more_holders: DataFrame | None = None,
) -> DataFrame:
    """``df`` with every live-looking secret in its texts replaced by ``[SECRET]``.

    ``more_holders`` are further rows with the same columns, whose owners and repositories count, too:
    where copies of a text were dropped from ``df``, they show which secrets are copied examples.

    Each text stays with its own spans throughout, so rows may have null or
    repeated ids. Rows without live secrets pass through unchanged, and so do
    all other columns.
    """
    given = {name: f"given_{i}" for i, name in enumerate(df.columns)}
    text = F.coalesce(column(df, text_col).cast("string"), F.lit(""))
    # Texts take up far less room in a compressed table than in a checkpoint.
    path = new_output_path(df.sparkSession, "scanned-texts")
    df.select(
        F.monotonically_increasing_id().alias("row"),
        *[column(df, name).alias(own) for name, own in given.items()],
        _spans(text).alias("spans"),
    ).write.parquet(path, compression="zstd")
    rows = df.sparkSession.read.parquet(path)
    found = rows.select(
        "row", F.col(given[repository_col]).alias("repository"), F.col(given[owner_col]).alias("owner"), "spans"
    )
    holders = found
    if more_holders is not None:
        more = picked(more_holders, text=text_col, repository=repository_col, owner=owner_col)
        spans = _spans(F.coalesce(F.col("text").cast("string"), F.lit("")))
        holders = found.drop("row").unionByName(more.select("repository", "owner", spans.alias("spans")))
    live = _verdicts(found, holders, max_owners, max_repositories).where(F.size("live") > 0).select("row", "live")
    text = F.col(given[text_col])
    masked = F.when(F.col("live").isNull(), text).otherwise(_masked(text, F.col("live")))
    return rows.join(live, "row", "left").select(
        *[(masked if name == text_col else F.col(own)).alias(name) for name, own in given.items()]
    )


def _masked(text: Column, live: Column) -> Column:
    """The text outside the spans, with one mark for each run of overlapping spans."""

    def rebuilt(reach: Column) -> Column:
        def part(span: Column, k: Column) -> Column:
            before = F.coalesce(F.get(reach, k - 1), F.lit(0))
            kept = F.substring(text, before + 1, span["start"] - before)
            return F.when((k == 0) | (span["start"] >= before), F.concat(kept, F.lit(MARK))).otherwise("")

        tail = F.substring(text, F.element_at(reach, -1) + 1, F.length(text))
        return F.concat(F.array_join(F.transform(live, part), ""), tail)

    return let(running(F.transform(live, lambda s: s["end"]), lambda a, b: F.greatest(a, b)), rebuilt)


def documents_secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Secrets of every document; a document is a repository and its source the owner."""
    return scan_secrets(spark.read.parquet(f"{sf_dir}/documents.parquet"))
