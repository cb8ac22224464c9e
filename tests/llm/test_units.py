"""Texts cut into units, in every script, with tables that forget and texts larger than a slice."""

import numpy as np
import pyarrow as pa
import pytest

from recordframe.llm.units import UnitTable, pieces, text_bytes, text_slices, unit_starts


def units(*texts: str) -> list[str]:
    raw, offsets = text_bytes(pa.array(texts))
    return [unit.decode() for unit in pieces(raw, unit_starts(raw, offsets)).to_pylist()]


@pytest.mark.parametrize(
    "text",
    ["one two  three", "यह एक छोटा वाक्य है", "이것은 짧은 문장 입니다", "这是 一个 短 句子", "これは 短い 文 です", "ประโยค สั้น ๆ", "Это короткое", "😀 smile 😀 x"],
)
def test_words_of_every_script_are_units(text):
    found = units(text, text)
    assert "".join(found) == text + text
    assert len(found) == 2 * len(text.split())


@pytest.mark.parametrize("space", ["\u3000", "\u2003", "\u00a0", "\u0085", "\u1680"])
def test_no_cut_behind_other_white_space(space):
    text = f"a{space} b"
    assert units(text) == [text]


def test_slices_keep_long_texts_whole():
    texts = ["a" * 10, None, "b" * 5_000, "", "c" * 10]
    batch = pa.record_batch([pa.array(texts)], names=["text"])
    parts = [part.column("text").to_pylist() for part in text_slices(batch, "text", limit=100)]
    assert [text for part in parts for text in part] == texts and len(parts) > 1


@pytest.mark.parametrize("bounds", [{"limit": 5}, {"most_bytes": 20}])
def test_a_table_that_forgets_gives_the_same_results(bounds):
    sizes: list[int] = []
    forgotten = []

    def forget() -> None:
        forgotten.append(len(sizes))
        sizes.clear()

    table = UnitTable(lambda new: sizes.extend(map(len, new)), forget, **bounds)
    random = np.random.default_rng(1)
    for _ in range(30):
        some = [b"x" * int(n) for n in random.integers(0, 20, 4)]
        assert [sizes[i] for i in table.numbers(pa.array(some, pa.large_binary()))] == [len(unit) for unit in some]
    assert forgotten and max(forgotten) <= 12
