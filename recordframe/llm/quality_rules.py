"""Rule-based quality filter: a table of thresholds compiled into one projection.

Every measure is a Spark expression, so the filter runs inside the scan's
stage: no shuffle, no Python, one row in and one row out.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from recordframe.llm.columns import column, let

OTHER_SPACE = "\t\n\x0b\x0c\r"
SYMBOL = "[#*$%&|<>]"

# Frequent function words of English, German, French and Spanish; a text counts how many different ones it has.
STOP_WORDS = (
    "the of and to in is that for with was on as by it are this from be at or an a "
    "der die das und ist nicht mit von den ein eine zu im auf dem für sich des "
    "le la les de des et est un une du que qui pour dans sur par au pas il elle "
    "el los las y en es una del se por con para no su lo"
).split()

# Labels of those languages, without a region.
STOP_WORD_LANGUAGES = ("en", "eng", "de", "deu", "ger", "fr", "fra", "fre", "es", "spa")
OTHER_LETTER = r"[\p{L}\p{M}&&\P{IsLatin}]"


@dataclass(frozen=True)
class Rule:
    """Keep a text when ``measure / per`` lies in [``low``, ``high``]; ``per=None`` compares the measure itself."""

    measure: str
    per: str | None
    low: float | None
    high: float | None


# Bounds follow common web-corpus practice, set wide so that ordinary prose passes.
DEFAULT_RULES = (
    Rule("n_words", None, 50, None),
    Rule("word_chars", "n_words", 2, 15),
    Rule("n_symbols", "n_words", None, 0.3),
    Rule("n_stop_words", "has_stop_words", 2, None),
    Rule("n_dup_lines", "n_lines", None, 0.5),
    Rule("n_bullet_lines", "n_lines", None, 0.9),
    Rule("n_ellipsis_lines", "n_lines", None, 0.3),
    Rule("n_exclamations", "n_words", None, 0.3),
)


def repeated_words(words: Column, window: int = 3) -> Column:
    """How many words lie in a window of ``window`` words that occurs twice or more in the text.

    Most texts repeat no window, which a set of window hashes tells quickly.
    For the others, windows are sorted with their positions; equal neighbours
    are repeats, and the gaps between repeated positions give the words covered.
    """
    starts = F.sequence(F.lit(0), F.size(words) - F.lit(window))

    def parts(i: Column) -> list[Column]:
        return [F.get(words, i + F.lit(k)) for k in range(window)]

    def repeats(ordered: Column) -> Column:
        def kept(pair: Column, k: Column) -> Column:
            same_before = F.get(ordered, k - 1)["w"] == pair["w"]
            same_after = F.get(ordered, k + 1)["w"] == pair["w"]
            return F.coalesce(same_before, F.lit(False)) | F.coalesce(same_after, F.lit(False))

        return F.sort_array(F.transform(F.filter(ordered, kept), lambda pair: pair["i"]))

    def covered(at: Column) -> Column:
        gaps = F.transform(at, lambda i, k: F.least(F.lit(window), F.coalesce(F.get(at, k + 1) - i, F.lit(window))))
        return F.aggregate(gaps, F.lit(0), lambda total, gap: total + gap)

    hashes = F.transform(starts, lambda i: F.xxhash64(*parts(i)))
    some = let(hashes, lambda h: F.size(F.array_distinct(h)) < F.size(h))
    windows = F.transform(starts, lambda i: F.struct(F.concat_ws(" ", *parts(i)).alias("w"), i.alias("i")))
    found = let(F.sort_array(windows), lambda ordered: let(repeats(ordered), covered))
    return F.when((F.size(words) > window) & some, found).otherwise(0)


def _count(text: Column, pattern: str) -> Column:
    return F.regexp_count(text, F.lit(pattern))


def _has_stop_words(text: Column, lang: Column) -> Column:
    """Whether prose in the text's language has words of ``STOP_WORDS``.

    That takes a label of one of their languages, and a text that is not mostly
    in another script whatever its label says. Most texts show by their number
    of bytes that they are not.
    """
    listed = F.lower(F.regexp_extract(lang.cast("string"), "^[A-Za-z]+", 0)).isin(*STOP_WORD_LANGUAGES)
    latin = (2 * F.octet_length(text) < 3 * F.length(text)) | (2 * _count(text, OTHER_LETTER) < F.length(text))
    return F.coalesce(listed & latin, F.lit(False))


def measures(text: Column, lang: Column) -> Column:
    """A struct of all measures a rule may use; words and lines are split once per text.

    The parts are bound inside one expression, so that the optimizer cannot
    copy the splitting into every place that uses a measure.
    """
    text = F.coalesce(text.cast("string"), F.lit(""))
    words = F.array_remove(F.split(F.translate(text, OTHER_SPACE, " " * 5), " "), "")
    lines = F.filter(F.split(text, "\n"), lambda s: s.rlike(r"[^\x20\x09-\x0D]"))
    stop = F.array(*[F.lit(word) for word in sorted(set(STOP_WORDS))])

    def ellipsis(line: Column) -> Column:
        return F.endswith(F.rtrim(line), F.lit("...")) | F.endswith(F.rtrim(line), F.lit("…"))

    def measured(parts: Column) -> Column:
        text, words, lines = parts["text"], parts["words"], parts["lines"]
        found = {
            "n_words": F.size(words),
            "word_chars": F.length(F.array_join(words, "")),
            "n_symbols": _count(text, SYMBOL),
            "n_lines": F.size(lines),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": repeated_words(words),
            "n_stop_words": F.size(F.array_intersect(words, stop)),
            "has_stop_words": _has_stop_words(text, lang),
            "n_bullet_lines": F.size(F.filter(lines, lambda s: F.substring(F.ltrim(s), 1, 1).isin("-", "*", "•"))),
            "n_ellipsis_lines": F.size(F.filter(lines, ellipsis)),
            "n_exclamations": F.length(text) - F.length(F.replace(text, F.lit("!"), F.lit(""))),
        }
        return F.struct(*[value.cast("long").alias(name) for name, value in found.items()])

    return let(F.struct(text.alias("text"), words.alias("words"), lines.alias("lines")), measured)


def passes(rule: Rule, measured: Column) -> Column:
    """The rule as an expression over the measures; ratios are compared as products, so nothing divides by zero."""
    value = measured[rule.measure]
    scale = F.lit(1) if rule.per is None else measured[rule.per]
    tests = [value >= F.lit(rule.low) * scale] if rule.low is not None else []
    tests += [value <= F.lit(rule.high) * scale] if rule.high is not None else []
    return reduce(lambda a, b: a & b, tests, F.lit(True))


def _base_failed(measured: Column) -> Column:
    return (measured["n_words"] < 50) | (100 * measured["n_repeat_words"] > 50 * measured["n_words"])


def _verdict(rules: tuple[Rule, ...], measured: Column) -> Column:
    return reduce(lambda a, b: a & b, [passes(rule, measured) for rule in rules], ~_base_failed(measured))


def _measured(df: DataFrame, text_col: str, lang_col: str) -> Column:
    lang = column(df, lang_col) if lang_col in df.columns else F.lit(None)
    return measures(column(df, text_col), lang)


def score_quality(
    df: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    rules: tuple[Rule, ...] = DEFAULT_RULES,
    lang_col: str = "lang",
) -> DataFrame:
    """One row per input row: its id, all measures, ``base_failed`` and ``kept``.

    ``base_failed`` marks texts of fewer than 50 words and texts more than half
    of whose words lie in repeated three-word windows. ``kept`` needs that
    test and every rule to pass. The rule on stop words holds for texts that
    ``lang_col`` labels as one of the languages with a list; texts in others, and
    those without a label, pass it. A null text has no words: all measures are 0
    and it is not kept. Repeated rows and null ids each give a row; other
    columns of ``df`` are ignored; an empty frame gives no rows.
    """
    measured = F.col("measured")
    return df.select(column(df, id_col).alias("doc_id"), _measured(df, text_col, lang_col).alias("measured")).select(
        "doc_id", "measured.*", _base_failed(measured).alias("base_failed"), _verdict(rules, measured).alias("kept")
    )


def keep_good_texts(
    df: DataFrame, text_col: str = "text", rules: tuple[Rule, ...] = DEFAULT_RULES, lang_col: str = "lang"
) -> DataFrame:
    """The rows of ``df`` whose text passes, with all their columns unchanged."""
    return df.where(let(_measured(df, text_col, lang_col), lambda measured: _verdict(rules, measured)))


def documents_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality measures and verdict for every document."""
    return score_quality(spark.read.parquet(f"{sf_dir}/documents.parquet"))
