"""Token counts of a unigram tokenizer without producing the tokens.

An Aho-Corasick automaton finds every vocabulary piece in a word in one pass.
Going through the positions of the word, the best score up to each position is
kept together with the number of pieces that reach it, so no path is traced
back. Ties are decided as the tokenizer decides them: of equally good paths to
a position, the one whose last piece starts first.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from dataclasses import dataclass
from math import log

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordframe.llm.columns import picked
from recordframe.llm.units import UnitTable, pieces, sums_by_text, text_bytes, text_slices, unit_starts

WORD_START = "▁"
# A character that no piece covers scores this much less than the worst piece.
UNKNOWN_PENALTY = 10.0
_WORD = re.compile(r"[^\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]+")


@dataclass(frozen=True)
class Vocabulary:
    """Pieces with their scores; ``unknown`` is the index of the piece for uncovered characters."""

    pieces: tuple[tuple[str, float], ...]
    unknown: int = 0

    @classmethod
    def from_sentencepiece(cls, path: str, ranked: bool = False) -> Vocabulary:
        """The ordinary pieces of a SentencePiece model file, and its unknown piece first.

        A unigram file holds log probabilities. A BPE file holds the order in which
        pieces were merged instead, the most frequent first; with ``ranked``, Zipf's
        law turns that order into log probabilities: the piece at place r is taken
        to be 1/r times as frequent as the first.
        """
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        unknown = model.unk_id()
        ordinary = [
            (model.id_to_piece(i), model.get_score(i))
            for i in range(model.get_piece_size())
            if not (model.is_control(i) or model.is_byte(i) or model.is_unknown(i) or model.is_unused(i))
        ]
        if ranked:
            ordinary.sort(key=lambda piece: -piece[1])
            total = log(sum(1 / place for place in range(1, len(ordinary) + 1)))
            ordinary = [(piece, -log(place) - total) for place, (piece, _) in enumerate(ordinary, 1)]
        return cls(((model.id_to_piece(unknown), min(score for _, score in ordinary)), *ordinary), 0)


class PieceCounter:
    """Counts the pieces of single words."""

    def __init__(self, vocabulary: Vocabulary):
        self._automaton = ahocorasick.Automaton()
        for number, (piece, score) in enumerate(vocabulary.pieces):
            self._automaton.add_word(piece, (len(piece), score, number == vocabulary.unknown))
        self._automaton.make_automaton()
        self._unknown_score = min(score for _, score in vocabulary.pieces) - UNKNOWN_PENALTY
        self._longest = max(len(piece) for piece, _ in vocabulary.pieces)

    def count(self, word: str) -> int:
        """The number of pieces of a word, which gets a word-start mark unless it has one.

        A mark inside the word starts a word of its own.
        """
        first, *rest = word.removeprefix(WORD_START).split(WORD_START)
        return sum(self._count(WORD_START + part) for part in (first, *rest))

    def _count(self, word: str) -> int:
        """The pieces of a marked word; neighbouring unknown characters are one piece.

        Only as many positions are kept as the longest piece reaches back.
        """
        room = self._longest + 1
        # Per position: best score, pieces so far, and whether the last piece is unknown.
        best, count, unknown = [0.0] * room, [0] * room, [False] * room
        done, matches = 0, []

        def settle(end: int) -> None:
            matches.sort(key=lambda match: -match[0])
            if not matches or matches[-1][0] != 1:
                matches.append((1, self._unknown_score, True))
            top = None
            for length, score, is_unknown in matches:
                total = score + best[(end - length) % room]
                if top is None or total > top:
                    top, start, own = total, (end - length) % room, is_unknown
            pieces_there = count[start] + (not (own and unknown[start]))
            best[end % room], count[end % room], unknown[end % room] = top, pieces_there, own
            matches.clear()

        for last, match in self._automaton.iter(word):
            while done < last:
                done += 1
                settle(done)
            matches.append(match)
        while done < len(word):
            done += 1
            settle(done)
        return count[len(word) % room]


def count_tokens(
    df: DataFrame, vocabulary: Vocabulary, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per input row: its id, ``n_words`` and ``n_tokens``.

    Words are split at white space and begin with the vocabulary's word-start
    mark. Null and empty texts have no tokens. Repeated rows and null ids each
    give a row; other columns are ignored.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = PieceCounter(vocabulary)
        counts = np.zeros((0, 2), np.int64)

        def compute(units: list[bytes]) -> None:
            nonlocal counts
            new = np.zeros((len(units), 2), np.int64)
            for row, unit in enumerate(units):
                words = _WORD.findall(unit.decode("utf-8"))
                new[row] = len(words), sum(map(counter.count, words))
            counts = np.concatenate([counts, new])

        def forget() -> None:
            nonlocal counts
            counts = counts[:0]

        table = UnitTable(compute, forget)
        for batch in batches:
            for part in text_slices(batch, "text"):
                raw, offsets = text_bytes(part.column("text"))
                starts = unit_starts(raw, offsets)
                numbers = table.numbers(pieces(raw, starts))
                totals = sums_by_text(counts[numbers], starts, offsets)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(totals[:, 0]), pa.array(totals[:, 1])],
                    names=["doc_id", "n_words", "n_tokens"],
                )

    texts = picked(df, doc_id=id_col, text=text_col).select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return texts.mapInArrow(count, "doc_id bigint, n_words bigint, n_tokens bigint")


def documents_token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token counts of every document under a public 32,000-piece vocabulary."""
    vocabulary = Vocabulary.from_sentencepiece(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), ranked=True)
    return count_tokens(spark.read.parquet(f"{sf_dir}/documents.parquet"), vocabulary)
