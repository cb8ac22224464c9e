"""Pack tokenized documents into sequences of fixed length with a bounded number of open windows.

Each task keeps a fixed number of partly filled windows. The end of a document
goes to the window it fits best; when it fits none, the fullest window is
filled up to the brim with the document's next tokens and emitted, so closed
windows have no padding. What a task leaves open is packed again, a bounded
number of tasks' leftovers at a time.
"""

from __future__ import annotations

import json
import os
import zlib
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordframe.llm.columns import picked
from recordframe.llm.units import text_slices
from recordframe.session import ensure_checkpoint_dir

SEPARATOR = 0
LEFTOVERS_PER_TASK = 64

_PIECE = pa.schema(
    [
        ("doc_id", pa.int64()),
        ("start", pa.int64()),
        ("length", pa.int64()),
        ("ids_crc32", pa.int64()),
        ("doc_tokens", pa.int64()),
        ("sequence_id", pa.int64()),
        ("offset", pa.int64()),
        ("ids", pa.binary()),
    ]
)
_PIECE_SQL = (
    "doc_id bigint, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint, "
    "sequence_id bigint, offset bigint, ids binary"
)


# How byte-level BPE splits a text before merging bytes.
BYTE_LEVEL_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def byte_ranks(tokenizer: dict) -> dict[bytes, int] | None:
    """The vocabulary as bytes, if it is plain byte-level BPE whose ids follow the order of its merges."""
    model, splitter = tokenizer["model"], tokenizer.get("pre_tokenizer") or {}
    merged = [model["vocab"]["".join(m.split(" ") if isinstance(m, str) else m)] for m in model.get("merges", [])]
    plain = (
        splitter.get("type") == "ByteLevel"
        and splitter.get("use_regex", True)
        and not splitter.get("add_prefix_space")
        and not tokenizer.get("normalizer")
        and not any(model.get(option) for option in ("dropout", "ignore_merges", "continuing_subword_prefix", "end_of_word_suffix"))
    )
    if not plain or merged != sorted(merged):
        return None
    # Visible Latin-1 characters stand for their own bytes, the next code points for the other bytes.
    own = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [byte for byte in range(256) if byte not in own]
    bytes_of = {chr(byte): byte for byte in own} | {chr(256 + i): byte for i, byte in enumerate(others)}
    return {bytes(map(bytes_of.get, piece)): number for piece, number in model["vocab"].items()}


class TextEncoder:
    """Token ids of texts, as the ``tokenizers`` library gives them.

    Where the vocabulary allows, ``tiktoken`` does the work, which gives the same ids several
    times as fast; texts that hold an added token always go through ``tokenizers``.
    """

    def __init__(self, tokenizer_path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        import tiktoken
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(tokenizer_path)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        with open(tokenizer_path, encoding="utf-8") as file:
            described = json.load(file)
        ranks = byte_ranks(described)
        self._merger = ranks and tiktoken.Encoding("own", pat_str=BYTE_LEVEL_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self._added = [token["content"] for token in described.get("added_tokens", [])]

    def encode(self, text: str) -> np.ndarray:
        """The ids of one text."""
        if self._merger and not any(token in text for token in self._added):
            return np.array(self._merger.encode_ordinary(text), np.uint32)
        return np.array(self._tokenizer.encode(text, add_special_tokens=False).ids, np.uint32)


class Packer:
    """Places pieces of documents into windows of ``size`` tokens, ``open_windows`` of them at a time."""

    def __init__(self, size: int, open_windows: int, first_sequence: int):
        self._size, self._most = size, open_windows
        self._numbers = count(first_sequence)
        self._open: list[list] = []
        self.rows: list[tuple] = []

    def add(self, doc_id: int | None, ids: np.ndarray, start: int, doc_tokens: int) -> None:
        """Place ``ids``, which begin at token ``start`` of their document."""
        at, size = 0, self._size
        while len(ids) - at >= size:
            self._emit([[doc_id, start + at, ids[at : at + size], doc_tokens]])
            at += size
        while at < len(ids):
            rest = len(ids) - at
            fitting = [w for w in self._open if w[0] >= rest]
            if fitting:
                window, taken = min(fitting, key=lambda w: w[0]), rest
            elif len(self._open) < self._most:
                window, taken = [size, []], rest
                self._open.append(window)
            else:
                window = min(self._open, key=lambda w: w[0])
                taken = window[0]
            window[0] -= taken
            window[1].append([doc_id, start + at, ids[at : at + taken], doc_tokens])
            at += taken
            if window[0] == 0:
                self._open.remove(window)
                self._emit(window[1])

    def _emit(self, parts: list, keep_ids: bool = False) -> None:
        sequence, offset = next(self._numbers), 0
        for doc_id, start, ids, doc_tokens in parts:
            raw = np.ascontiguousarray(ids, "<u4").tobytes()
            row = (doc_id, start, len(ids), zlib.crc32(raw), doc_tokens, sequence, offset)
            self.rows.append((*row, raw if keep_ids else None))
            offset += len(ids)

    def close(self, keep_ids: bool) -> None:
        """Emit the open windows; with ``keep_ids`` their rows carry the ids, to be packed again."""
        for window in self._open:
            self._emit(window[1], keep_ids)
        self._open = []

    def batch(self) -> pa.RecordBatch:
        """The rows so far, which are then forgotten."""
        columns = list(zip(*self.rows, strict=True)) or [()] * len(_PIECE)
        self.rows = []
        return pa.RecordBatch.from_arrays(
            [pa.array(c, f.type) for c, f in zip(columns, _PIECE, strict=True)], schema=_PIECE
        )


def _task_sequences() -> int:
    """The first sequence number of this task; numbers of different tasks never meet."""
    from pyspark import TaskContext

    return TaskContext.get().partitionId() << 40


def _pack_documents(tokenizer_path: str, size: int, open_windows: int):
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, packer = TextEncoder(tokenizer_path), Packer(size, open_windows, _task_sequences())
        for batch in batches:
            for part in text_slices(batch, "text", limit=1 << 20):
                for doc_id, text in zip(part.column("doc_id").to_pylist(), part.column("text").to_pylist(), strict=True):
                    tokens = np.append(encoder.encode(text or ""), np.uint32(SEPARATOR))
                    packer.add(doc_id, tokens, 0, len(tokens))
                yield packer.batch()
        packer.close(keep_ids=True)
        yield packer.batch()

    return pack


def _pack_leftovers(size: int, open_windows: int):
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = Packer(size, open_windows, -_task_sequences() - (1 << 40))
        for batch in batches:
            for row in batch.to_pylist():
                ids = np.frombuffer(row["ids"], "<u4")
                packer.add(row["doc_id"], ids, row["start"], row["doc_tokens"])
            yield packer.batch()
        packer.close(keep_ids=False)
        yield packer.batch()

    return pack


def pack_sequences(
    df: DataFrame,
    tokenizer_path: str,
    size: int = 1024,
    open_windows: int = 32,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """One row per piece of a document, saying where in which sequence it lies.

    A document is its token ids followed by id 0; a null text is empty. Each id
    lies in exactly one piece: tokens ``start`` to ``start + length`` of its
    document are at ``offset`` of sequence ``sequence_id``. ``ids_crc32`` is
    the CRC-32 of the piece's ids as little-endian 32-bit numbers. Ids of
    documents are whole numbers or null; repeated rows are packed once each.
    The tokenizer file must be readable at the same path on every executor.
    """
    ensure_checkpoint_dir(df.sparkSession)
    texts = picked(df, doc_id=id_col, text=text_col).select(
        F.col("doc_id").cast("long"), F.col("text").cast("string")
    )
    packed = texts.mapInArrow(_pack_documents(tokenizer_path, size, open_windows), _PIECE_SQL).checkpoint()
    left = packed.where(F.col("ids").isNotNull())
    tasks = max(1, -(-texts.rdd.getNumPartitions() // LEFTOVERS_PER_TASK))
    merged = (
        left.repartition(tasks, F.shiftright("sequence_id", 40))
        .sortWithinPartitions("sequence_id", "offset")
        .mapInArrow(_pack_leftovers(size, open_windows), _PIECE_SQL)
    )
    return packed.where(F.col("ids").isNull()).unionByName(merged).drop("ids")


def documents_packed(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents packed into sequences of 1024 tokens."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return pack_sequences(spark.read.parquet(f"{sf_dir}/documents.parquet"), tokenizer)
