"""BPE encoding and decoding that reuses chunks of text shared between documents.

Texts are cut into chunks where a rolling hash of the last bytes hits a fixed
pattern, so that a passage is cut alike wherever it stands, and each distinct
chunk is encoded once. A cut inside a word splits that word's tokens wrongly.
Such a join is repaired: the text around it is encoded again, from the last
place before the cut to the first one after it where the tokens of the chunks
agree with those of the whole text, be that several chunks away. These places
are the starts of units (see units.py), where every tokenizer in question ends a piece.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordframe.llm.columns import picked
from recordframe.llm.units import UnitTable, pieces, text_bytes, text_slices, unit_starts, value_bytes

CHUNK_BYTES = 512
_WINDOW = 16
_GEAR = np.random.default_rng(7).integers(0, 1 << 32, 256, dtype=np.uint32)

_OUT = pa.schema(
    [
        ("doc_id", pa.int64()),
        ("n_tokens", pa.int64()),
        ("ids_sha256", pa.string()),
        ("decoded_sha256", pa.string()),
        ("ids", pa.string()),
        ("decoded", pa.string()),
    ]
)


def chunk_starts(raw: np.ndarray, offsets: np.ndarray, mean_bytes: int) -> np.ndarray:
    """Positions at which a chunk starts: text starts, and characters that follow a hit of the rolling hash.

    A hit close behind another one does not count, so that monotonous text makes no tiny chunks.
    """
    texts = offsets[:-1][np.diff(offsets) > 0]
    if not len(raw):
        return texts
    rolling, gear = np.zeros(len(raw), np.uint32), _GEAR[raw]
    for back in range(min(_WINDOW, len(raw))):
        rolling[back:] += gear[: len(raw) - back] << np.uint32(2 * back)
    hits = np.flatnonzero(rolling < np.uint32((1 << 32) // mean_bytes)) + 1
    hits = hits[np.diff(hits, prepend=-mean_bytes) > mean_bytes // 8]
    for _ in range(3):  # a character has at most three bytes after its first
        hits = hits[hits < len(raw)]
        hits = hits + ((raw[hits] & 0xC0) == 0x80)
    return np.union1d(hits[hits < len(raw)], texts)


def repaired_joins(starts: np.ndarray, units: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Begin and end of each stretch to encode again: the units that chunk starts cut in two."""
    at = np.searchsorted(units, starts, side="right")
    cut = np.unique(at[units[at - 1] != starts])
    return units[cut - 1], np.append(units, size)[cut]


class _Strings:
    """A growing list of byte strings, joined many at a time."""

    def __init__(self):
        self.clear()

    def clear(self) -> None:
        """Forget everything."""
        self._rows: list[pa.Array] = []

    def extend(self, rows: list[bytes]) -> None:
        """Add one string per row."""
        self._rows.append(pa.array(rows, pa.large_binary()))

    def joined(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The given strings end to end, and the end position of each."""
        if len(self._rows) != 1:
            self._rows = [pa.concat_arrays(self._rows or [pa.array([], pa.large_binary())])]
        taken = self._rows[0].take(pa.array(rows))
        raw, edges = value_bytes(taken)
        return raw, edges[1:]


def _spans(joined: np.ndarray, ends: np.ndarray, edges: np.ndarray) -> Iterator[bytes]:
    """The bytes of items ``edges[i]`` to ``edges[i + 1]``, for each i."""
    at = np.concatenate([[0], ends])[edges]
    for begin, end in zip(at[:-1], at[1:], strict=True):
        yield joined[begin:end].tobytes()


class ChunkEncoder:
    """Ids and tokens of texts as space-separated strings, computed once per distinct chunk."""

    def __init__(self, tokenizer_path: str, mean_bytes: int = CHUNK_BYTES):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_file(tokenizer_path)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._mean_bytes = mean_bytes
        self._word_ids, self._word_tokens = _Strings(), _Strings()
        self._chunk_ids, self._chunk_tokens = _Strings(), _Strings()

        def encode_words(words: list[bytes]) -> None:
            texts = [word.decode("utf-8") for word in words]
            found = tokenizer.encode_batch_fast(texts, add_special_tokens=False)
            ids = [encoding.ids for encoding in found]
            self._word_ids.extend(["".join(f"{i} " for i in row).encode() for row in ids])
            decoded = tokenizer.decode_batch(ids, skip_special_tokens=False)
            self._word_tokens.extend([f"{text} ".encode() if row else b"" for text, row in zip(decoded, ids, strict=True)])

        def encode_chunks(chunks: list[bytes]) -> None:
            # Three strings per chunk: its first unit, those between, and its last if it has several.
            raw, offsets = text_bytes(pa.array(chunks, pa.large_binary()).cast(pa.large_string()))
            starts = unit_starts(raw, offsets)
            numbers = self._words.numbers(pieces(raw, starts))
            first, end = np.searchsorted(starts, offsets)[:-1], np.searchsorted(starts, offsets)[1:]
            edges = np.append(np.stack([first, first + 1, np.maximum(first + 1, end - 1)], axis=1).ravel(), len(starts))
            for words, kept in ((self._word_ids, self._chunk_ids), (self._word_tokens, self._chunk_tokens)):
                kept.extend(list(_spans(*words.joined(numbers), edges)))

        def forget_words() -> None:
            self._word_ids.clear()
            self._word_tokens.clear()

        def forget_chunks() -> None:
            self._chunk_ids.clear()
            self._chunk_tokens.clear()

        self._words = UnitTable(encode_words, forget_words)
        self._chunks = UnitTable(encode_chunks, forget_chunks, limit=40_000)

    def encode(self, texts: pa.Array) -> Iterator[tuple[bytes, bytes]]:
        """For each text its ids, and its decoded form, which joins the tokens by one space."""
        raw, offsets = text_bytes(texts)
        units, starts = unit_starts(raw, offsets), chunk_starts(raw, offsets, self._mean_bytes)
        begin, end = repaired_joins(starts, units, len(raw))
        again = pieces(raw, np.stack([begin, end], axis=1).ravel()).take(pa.array(np.arange(0, 2 * len(begin), 2)))
        numbers = self._chunks.numbers(pa.concat_arrays([pieces(raw, starts), again]))

        # Where the parts of each chunk lie, and which of them hold whole units.
        ends = np.append(starts, len(raw))[1:]
        second = np.minimum(np.append(units, len(raw))[np.searchsorted(units, starts, side="right")], ends)
        last = units[np.searchsorted(units, ends) - 1]
        whole_start = np.isin(starts, units, assume_unique=True)
        whole_end = np.append(whole_start, True)[1:]
        several = second < ends
        parts = np.stack([starts, second, last], axis=1)
        kept = np.stack([whole_start & (several | whole_end), last > second, several & whole_end], axis=1)
        # A stretch encoded again is a single unit, so its first part is all of it.
        items = np.concatenate([(3 * numbers[: len(starts), None] + np.arange(3))[kept], 3 * numbers[len(starts) :]])
        places = np.concatenate([parts[kept], begin])
        order = np.argsort(places, kind="stable")
        numbers, edges = items[order], np.searchsorted(places[order], offsets)
        ids, tokens = self._chunk_ids.joined(numbers), self._chunk_tokens.joined(numbers)
        for one, other in zip(_spans(*ids, edges), _spans(*tokens, edges), strict=True):
            yield one[:-1], other[:-1]


def encode_texts(
    df: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text", with_text: bool = True
) -> DataFrame:
    """One row per input row: token count, the ids, and the text decoded from them.

    ``ids`` are decimal numbers joined by one space and ``decoded`` is what the
    tokenizer's decoder returns for them; both are null unless ``with_text``.
    ``ids_sha256`` and ``decoded_sha256`` are their digests. A null text is
    empty and has no tokens. The tokenizer must split words at white space and
    have no decoder of its own, so that decoding joins tokens by one space.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = ChunkEncoder(tokenizer_path)
        for batch in batches:
            for part in text_slices(batch, "text"):
                counts, digests, decoded_digests, ids, decoded = [], [], [], [], []
                for numbers, text in encoder.encode(part.column("text")):
                    counts.append(numbers.count(b" ") + 1 if numbers else 0)
                    digests.append(hashlib.sha256(numbers).hexdigest())
                    decoded_digests.append(hashlib.sha256(text).hexdigest())
                    ids.append(numbers.decode() if with_text else None)
                    decoded.append(text.decode() if with_text else None)
                columns = [part.column("doc_id"), counts, digests, decoded_digests, ids, decoded]
                yield pa.RecordBatch.from_arrays(
                    [c if isinstance(c, pa.Array) else pa.array(c, f.type) for c, f in zip(columns, _OUT, strict=True)],
                    schema=_OUT,
                )

    texts = picked(df, doc_id=id_col, text=text_col).select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return texts.mapInArrow(
        encode,
        "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string, ids string, decoded string",
    )


def documents_encoded(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token count and digests of the ids and the decoded text of every document."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return encode_texts(documents, tokenizer, with_text=False).drop("ids", "decoded")
