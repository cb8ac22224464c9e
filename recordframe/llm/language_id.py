"""Language identification with averaged subword embeddings and a linear softmax.

Character n-grams of a text's words are hashed to rows of an embedding table;
their average goes through one linear layer. Table and layer are learned by
stochastic gradient descent on a bounded sample of labelled texts. Because the
model is linear after averaging, the learned table is folded into one score per
n-gram and language, and a word's total is computed once per distinct word.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordframe.llm.columns import picked
from recordframe.llm.units import UnitTable, pieces, sums_by_text, text_bytes, text_slices, unit_starts

UNDETERMINED = "und"
BUCKETS = 1 << 15
DIMENSIONS = 16
SAMPLE_ROWS = 2_000


def bracketed(text: str) -> str:
    """The lower-case letters of every word of a text, each word in angle brackets.

    Words are separated by white space of any kind; those without a letter are left out.
    """
    words = ("".join(filter(str.isalpha, word.lower())) for word in text.split())
    return "".join(f"<{word}>" for word in words if word)


def subwords(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hash buckets of the subwords of all bracketed texts, text after text, and where each text's end.

    Subwords are the words and their n-grams of two to four characters, brackets
    included. Equal n-grams are hashed once, however many words have them.
    """
    joined = "".join(texts)
    words = joined.replace("><", "> <").split()
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    # One row per character: the buckets of the word and of the n-grams that start there, or -1.
    starting = np.full((len(joined), 4), -1)
    starting[np.cumsum(sizes) - sizes, 0] = [_bucket(word) for word in words]
    grams = letters = pa.array(list(joined), pa.large_string())
    for n in (2, 3, 4):
        grams = pc.binary_join_element_wise(grams[:-1], letters[n - 1 :], pa.scalar("", pa.large_string()))
        encoded = grams.dictionary_encode()
        distinct = encoded.dictionary.to_pylist()
        buckets = np.array([-1 if "><" in gram else _bucket(gram) for gram in distinct], np.int64)
        starting[: len(grams), n - 1] = buckets[encoded.indices]
    found = starting >= 0
    counts = np.concatenate([[0], np.cumsum(found.sum(axis=1))])
    return starting[found], counts[np.cumsum([len(text) for text in texts], dtype=np.int64)]


def _bucket(subword: str) -> int:
    return zlib.crc32(subword.encode()) % BUCKETS


@dataclass(frozen=True)
class LanguageModel:
    """Scores per subword bucket and language, with a temperature and the least score to accept."""

    languages: tuple[str, ...]
    scores: np.ndarray
    bias: np.ndarray
    temperature: float = 1.0
    least_score: float = 0.0

    def probabilities(self, totals: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Language probabilities of texts from their summed subword scores and subword counts."""
        logits = (totals / np.maximum(counts, 1)[:, None] + self.bias) / self.temperature
        logits -= logits.max(axis=1, keepdims=True)
        powers = np.exp(logits)
        return powers / powers.sum(axis=1, keepdims=True)


def _bags(texts: list[str]) -> list[tuple[np.ndarray, np.ndarray]]:
    """Per text, its distinct subword buckets and how often each occurs."""
    words = list({word for text in texts for word in text.split()})
    buckets, ends = subwords([bracketed(word) for word in words])
    known = dict(zip(words, np.split(buckets, ends), strict=False))
    found = (np.concatenate([buckets[:0], *(known[word] for word in text.split())]) for text in texts)
    return [np.unique(row, return_counts=True) for row in found]


def train(texts: list[str], labels: list[str], epochs: int = 4, rate: float = 0.5, seed: int = 0) -> LanguageModel:
    """Learn a model from labelled texts; a fifth of them is held back to calibrate it.

    The temperature minimises the log loss of the held-back texts. The least
    score to accept is the one below which errors outnumber right answers most.
    """
    languages = tuple(sorted(set(labels)))
    target = np.array([languages.index(label) for label in labels])
    bags, random = _bags(texts), np.random.default_rng(seed)
    order = random.permutation([i for i, (rows, _) in enumerate(bags) if len(rows)])
    held, used = order[: len(order) // 5], order[len(order) // 5 :]
    table = random.normal(0, 0.1, (BUCKETS, DIMENSIONS))
    layer, bias = np.zeros((DIMENSIONS, len(languages))), np.zeros(len(languages))
    for epoch in range(epochs):
        step = rate * (1 - epoch / epochs)
        for i in random.permutation(used):
            rows, counts = bags[i]
            weights = counts / counts.sum()
            hidden = weights @ table[rows]
            logits = hidden @ layer + bias
            error = np.exp(logits - logits.max())
            error /= error.sum()
            error[target[i]] -= 1
            back = layer @ error
            layer -= step * np.outer(hidden, error)
            bias -= step * 0.1 * error
            # The averaged gradient is tiny per row; scaling by the number of rows keeps words learning.
            table[rows] -= step * min(len(rows), 50) * weights[:, None] * back
    model = LanguageModel(languages, table @ layer, bias)
    if not len(held):
        return model
    totals = np.array([bags[i][1] @ model.scores[bags[i][0]] for i in held])
    counts = np.array([bags[i][1].sum() for i in held])

    def loss(temperature: float) -> float:
        shown = LanguageModel(languages, model.scores, bias, temperature).probabilities(totals, counts)
        return -np.log(np.maximum(shown[np.arange(len(held)), target[held]], 1e-12)).mean()

    temperature = min(np.geomspace(0.1, 10, 41), key=loss)
    shown = LanguageModel(languages, model.scores, bias, temperature).probabilities(totals, counts)
    top = shown.max(axis=1)
    gain = np.where(shown.argmax(axis=1) == target[held], 1, -1)[np.argsort(top)]
    below = np.concatenate([[0], np.cumsum(gain)])
    least = np.concatenate([[0.0], np.sort(top)])[int(below.argmin())]
    return LanguageModel(languages, model.scores, bias, float(temperature), float(least))


def fit(df: DataFrame, text_col: str = "text", label_col: str = "lang", sample_rows: int = SAMPLE_ROWS) -> LanguageModel:
    """Train on about ``sample_rows`` labelled rows, drawn evenly by a hash of their text.

    Without a labelled text that has a letter, the model knows no language.
    """
    rows = picked(df, text=text_col, label=label_col).dropna()
    share = min(1.0, sample_rows / max(1, rows.count()))
    drawn = F.pmod(F.xxhash64("text"), F.lit(1 << 30)) < int(share * (1 << 30))
    sample = rows.where(drawn).limit(2 * sample_rows).toPandas()
    sample = sample[[any(map(str.isalpha, text)) for text in sample["text"]]]
    if sample.empty:
        return LanguageModel((), np.zeros((BUCKETS, 0)), np.zeros(0))
    return train(sample["text"].tolist(), sample["label"].tolist())


def identify(
    df: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per input row: ``lang_pred``, its probability ``score``, and ``accepted``.

    ``accepted`` is false where the score is below the model's calibrated bound.
    A null text, or one without a letter, gives ``und`` with score 0, and so does every
    text if the model knows no language. Repeated rows and null ids each give a row;
    other columns are ignored.
    """
    texts = picked(df, doc_id=id_col, text=text_col).select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    if not model.languages:
        return texts.select(
            "doc_id", F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score"), F.lit(False).alias("accepted")
        )
    shared = df.sparkSession.sparkContext.broadcast(tuple(vars(model).values()))

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = LanguageModel(*shared.value)
        names = np.array([*own.languages, UNDETERMINED], dtype=object)
        width = len(own.languages)
        kept = np.zeros((0, width + 1))

        def compute(units: list[bytes]) -> None:
            nonlocal kept
            # Units that differ in case, digits or punctuation only have the same subwords.
            texts = pa.array([bracketed(unit.decode("utf-8")) for unit in units], pa.large_string()).dictionary_encode()
            buckets, ends = subwords(texts.dictionary.to_pylist())
            summed = np.zeros((len(buckets) + 1, width))
            np.cumsum(own.scores[buckets], axis=0, out=summed[1:])
            totals = np.column_stack([np.diff(summed[ends], axis=0, prepend=0), np.diff(ends, prepend=0)])
            kept = np.concatenate([kept, totals[texts.indices]])

        def forget() -> None:
            nonlocal kept
            kept = kept[:0]

        table = UnitTable(compute, forget)
        for batch in batches:
            for part in text_slices(batch, "text"):
                raw, offsets = text_bytes(part.column("text"))
                starts = unit_starts(raw, offsets)
                numbers = table.numbers(pieces(raw, starts))
                totals = sums_by_text(kept[numbers], starts, offsets)
                shown = own.probabilities(totals[:, :-1], totals[:, -1])
                empty = totals[:, -1] == 0
                score = np.where(empty, 0.0, shown.max(axis=1))
                best = names[np.where(empty, width, shown.argmax(axis=1))]
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column("doc_id"),
                        pa.array(best, pa.string()),
                        pa.array(score),
                        pa.array(~empty & (score >= own.least_score)),
                    ],
                    names=["doc_id", "lang_pred", "score", "accepted"],
                )

    return texts.mapInArrow(predict, "doc_id bigint, lang_pred string, score double, accepted boolean")


def documents_language(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predicted language of every document; a fifth of the documents, held out by id, is never learned from."""
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = fit(documents.where(~held_out))
    return identify(documents, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "accepted")
