"""Words of many texts hashed at once with numpy, straight from Arrow's buffers.

A word's hash depends on its bytes alone, so it is the same in every task and on every machine.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa

_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]

#: Bytes that part words: space and the five controls from tab to carriage return.
BLANKS = (0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D)
CHUNK_BYTES = 1 << 21

_is_text = np.ones(256, bool)
_is_text[list(BLANKS)] = False
_is_letter = np.zeros(256, bool)
_is_letter[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True
_lower = np.arange(256, dtype=np.uint8)
_lower[0x41:0x5B] += 0x20


#: First and last code points of letters in scripts that put no blanks between words.
UNSPACED = (
    (0x0E00, 0x0EFF), (0x1000, 0x109F), (0x1780, 0x17FF), (0x1950, 0x19DF), (0x1A20, 0x1AAF), (0x3005, 0x3007), (0x3040, 0x312F),
    (0x31A0, 0x31BF), (0x31F0, 0x31FF), (0x3400, 0x4DBF), (0x4E00, 0x9FFF), (0xA9E0, 0xA9FF), (0xAA60, 0xAA7F), (0xF900, 0xFAFF), (0xFF66, 0xFF9F),
)
_LETTER, _MARK, _WORD = range(3)


@cache
def _character_kinds() -> np.ndarray:
    """By code point up to 0x20000, which stands for all from there on: part of a word, between words, or a word."""
    kinds = np.full(0x20001, _LETTER, np.uint8)
    kinds[-1] = _WORD  # the planes of rare Chinese characters
    for first, last in UNSPACED:
        kinds[first : last + 1] = _WORD
    kinds[[c for c in range(0x80, 0x20000) if unicodedata.category(chr(c))[0] in "PSZ"]] = _MARK
    return kinds


def _wide_characters(data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(first byte, byte after the last, kind) of every character of several bytes in UTF-8."""
    start = np.flatnonzero(data >= 0xC0)
    lead = data[start].astype(np.int64)
    size = 2 + (lead >= 0xE0) + (lead >= 0xF0)
    code = lead & (0x7F >> size)
    for k in range(1, 4):
        more = size > k
        code[more] = code[more] << 6 | data[start[more] + k] & 0x3F
    return start, start + size, _character_kinds()[np.minimum(code, 0x20000)]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value (a finalizer of multiply and xor-shift steps)."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_powers[0]) <= n:
        size = max(n + 1, CHUNK_BYTES + 1)
        for k, factor in enumerate((_FACTOR, _INVERSE)):
            table = np.full(size, factor, np.uint64)
            table[0] = 1
            _powers[k] = np.multiply.accumulate(table)
    return _powers[0], _powers[1]


def text_chunks(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, bytes, offsets) for runs of texts of about 2 MB, or of one longer text. Null is empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return
    _, ends, data = texts.buffers()
    offsets = np.frombuffer(ends, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    row = 0
    while row < len(texts):
        last = max(row + 1, int(np.searchsorted(offsets, offsets[row] + CHUNK_BYTES, "right")) - 1)
        last = min(last, len(texts))
        yield row, data[offsets[row] : offsets[last]], offsets[row : last + 1] - offsets[row]
        row = last


class Words:
    """The words of a run of texts: ``hashes`` of each, ``offsets`` of each text's first word."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, letters_only: bool = False, all_scripts: bool = False):
        """Lower-cases A-Z. With ``letters_only`` a word is a run of letters and digits, else of non-blanks.

        With ``all_scripts`` too, marks and blanks outside ASCII part words as well, and each letter of a script
        without blanks between words is a word. Otherwise all characters outside ASCII are letters.
        """
        data = _lower[data]
        if letters_only and len(data):
            # capital letters of the Latin-1 range, as UTF-8 writes them
            capital = (data[1:] >= 0x80) & (data[1:] <= 0x9E) & (data[1:] != 0x97) & (data[:-1] == 0xC3)
            data[1:][capital] += 0x20
        inside = (_is_letter if letters_only else _is_text)[data]
        before = np.zeros(len(data), bool)
        after = np.zeros(len(data), bool)
        if all_scripts:
            start, end, kind = _wide_characters(data)
            for k in range(4):
                inside[(start + k)[(kind == _MARK) & (start + k < end)]] = False
        before[1:] = inside[:-1]
        after[:-1] = inside[1:]
        if all_scripts:
            edges = np.concatenate([start[kind == _WORD], end[kind == _WORD]])
            before[edges[edges < len(data)]] = False
            after[edges[edges > 0] - 1] = False
        before[offsets[:-1][offsets[:-1] < len(data)]] = False
        after[offsets[1:][offsets[1:] > 0] - 1] = False
        self.starts = np.flatnonzero(inside & ~before)
        self.ends = np.flatnonzero(inside & ~after) + 1
        self.offsets = np.searchsorted(self.starts, offsets)
        up, self._down = _power_tables(len(data))
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum((data.astype(np.uint64) + np.uint64(1)) * up[: len(data)], out=self._sums[1:])
        self.hashes = self.prefix_hashes(None)

    def prefix_hashes(self, length: int | None) -> np.ndarray:
        """Hash of each word's first ``length`` bytes; None: of the whole word."""
        ends = self.ends if length is None else np.minimum(self.ends, self.starts + length)
        return mix((self._sums[ends] - self._sums[self.starts]) * self._down[self.starts])


def shingle_sets(words: Words, size: int) -> Iterator[np.ndarray]:
    """For each text the sorted distinct hashes of its runs of ``size`` words.

    A text of fewer words has one shingle, its whole sequence; a text without words has none.
    """
    n = len(words.hashes)
    runs = np.zeros(max(0, n - size + 1), np.uint64)
    for k in range(size):
        runs = runs * _FACTOR + words.hashes[k : k + len(runs)]
    runs = mix(runs)
    for first, last in zip(words.offsets[:-1].tolist(), words.offsets[1:].tolist()):
        if last - first >= size:
            yield np.unique(runs[first : last - size + 1])
        elif last > first:
            whole = np.uint64(last - first)
            for h in words.hashes[first:last]:
                whole = (np.array([whole]) * _FACTOR + h)[0]
            yield mix(np.array([whole], np.uint64))
        else:
            yield np.zeros(0, np.uint64)
