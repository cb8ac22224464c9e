"""The known spelling nearest to an unknown one.

Two texts a few edits apart become equal by deleting as many characters from each, and
so do their beginnings. Both sides are therefore indexed by what is left of their
first characters after every choice of deletions; only texts with an entry in common are compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Characters from which deletions are made. Fewer make less selective entries, more make more of them.
INDEXED_CHARACTERS = 14


def _without_one(text: Column) -> Column:
    """The text without each of its characters in turn."""
    shorter = F.transform(
        F.sequence(F.lit(1), F.length(text)), lambda i: F.concat(F.substr(text, F.lit(1), i - 1), F.substr(text, i + 1))
    )
    return F.when(F.length(text) > 0, shorter).otherwise(F.array().cast("array<string>"))


def deletions(text: Column, edits: int) -> Column:
    """All texts left of the first characters of ``text`` after up to ``edits`` deletions."""
    levels = [F.array(F.substr(text, F.lit(1), F.lit(INDEXED_CHARACTERS)))]
    for _ in range(edits):
        levels.append(F.array_distinct(F.flatten(F.transform(levels[-1], _without_one))))
    return F.array_distinct(F.flatten(F.array(*levels)))


def nearest_spellings(texts: DataFrame, known: DataFrame, edits: int = 2) -> DataFrame:
    """``text``, ``suggestion`` and ``distance`` for every distinct text of ``texts``.

    Both frames have one column of texts. The distance is the number of characters to insert,
    delete or replace; case is ignored. The suggestion is the nearest text of ``known``
    within ``edits``: several equally near ones give a row each, none gives NULLs. NULL
    texts are left out.
    """
    folded = F.lower("text")
    texts = texts.toDF("text").where("text is not null").distinct()

    def indexed(df: DataFrame, name: str) -> DataFrame:
        return df.select(F.col("text").alias(name), folded.alias(f"{name}_folded"), F.explode(deletions(folded, edits)).alias("left"))

    known = known.toDF("text").where("text is not null").distinct()
    distance = F.levenshtein("unknown_folded", "suggestion_folded", edits)
    near = (
        indexed(texts, "unknown")
        .join(indexed(known, "suggestion"), "left")
        .drop("left")
        .distinct()
        .select("unknown", "suggestion", distance.alias("distance"))
        .where("distance >= 0")
    )
    least = near.groupBy("unknown").agg(F.min("distance").alias("least"))
    nearest = near.join(least, "unknown").where("distance = least").drop("least")
    return texts.join(nearest, texts["text"] == nearest["unknown"], "left").select("text", "suggestion", "distance")
