"""Fill-in-the-middle training texts: a document is cut in three, and its middle moves to the end.

Documents are handled as one array of bytes for each block. A scan finds where words end, and so where the
cuts fall. The start of each part is entered in a difference array with the change in how far the bytes move
from there on; its running sum is every byte's shift, and one scatter writes all outputs of the block. The
way back finds the marks in the outputs, builds the same kind of shifts, and gathers the bytes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Marks before prefix, suffix and middle.
MARKS = ("<P>", "<S>", "<M>")
#: The parts (prefix 0, middle 1, suffix 2) of an output in their order; each follows its mark.
ORDERS = {"psm": (0, 2, 1), "spm": (2, 0, 1)}
#: Texts are worked on together up to so many bytes; a longer text is a block of its own.
BLOCK_BYTES = 1 << 20

_BLANK = np.zeros(256, bool)
_BLANK[[0x20, *range(0x09, 0x0E)]] = True


def _mark_of_part(marks: tuple[str, ...]) -> list[bytes]:
    prefix, suffix, middle = (m.encode() for m in marks)
    return [prefix, middle, suffix]


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a column of texts without nulls, and the place where each text starts, with the end of the last."""
    column = column.cast(pa.string())
    _, offsets, data = column.buffers()
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    places = np.frombuffer(offsets, np.int32, len(column) + 1, 4 * column.offset).astype(np.int64)
    size = places[-1] - places[0]
    return np.frombuffer(data, np.uint8, size, places[0]) if size else np.zeros(0, np.uint8), places - places[0]


def as_texts(data: np.ndarray, starts: np.ndarray) -> pa.Array:
    return pa.Array.from_buffers(pa.string(), len(starts) - 1, [None, pa.py_buffer(starts.astype(np.int32)), pa.py_buffer(data)])


def _blocks(column: pa.Array) -> Iterator[slice]:
    """Runs of rows of at most ``BLOCK_BYTES``, or of one row."""
    ends = text_bytes(column)[1]
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(ends, ends[first] + BLOCK_BYTES, "right")) - 1)
        yield slice(first, last)
        first = last


def shifts(size: int, starts: np.ndarray, moves: np.ndarray) -> np.ndarray:
    """How far each of ``size`` bytes moves, when those from ``starts[k]`` up to the next start move by ``moves[k]``."""
    change = np.zeros(size + 1, np.int64)
    np.add.at(change, starts, np.diff(moves, prepend=0))
    return np.cumsum(change[:size])


def word_ends(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where words end (each takes the blanks before it; blanks at a text's end are a word), and how many end before each start."""
    blank = _BLANK[data]
    ends = ~blank & np.append(blank[1:], True)
    ends[starts[1:][np.diff(starts) > 0] - 1] = True
    places = np.flatnonzero(ends) + 1
    return places, np.searchsorted(places, starts, "right")


def rearrange(data: np.ndarray, starts: np.ndarray, cuts: np.ndarray, forms: np.ndarray, marks: tuple[str, ...] = MARKS) -> tuple[np.ndarray, np.ndarray]:
    """Outputs of a block of texts, given the two cuts of each and its form; returns bytes and starts."""
    edges = np.column_stack([starts[:-1], cuts, starts[1:]])
    lengths, names = np.diff(edges, axis=1), _mark_of_part(marks)
    moved = forms != "plain"
    out_starts = np.concatenate([[0], np.cumsum(np.diff(starts) + moved * sum(map(len, names)))])
    target = np.cumsum(np.column_stack([out_starts[:-1], lengths[:, :2]]), axis=1)  # parts in place
    written = []
    for form, order in ORDERS.items():
        rows = np.flatnonzero(forms == form)
        at = out_starts[rows]
        for part in order:
            written.append((at, names[part]))
            target[rows, part] = at + len(names[part])
            at = target[rows, part] + lengths[rows, part]
    out = np.empty(out_starts[-1], np.uint8)
    for at, mark in written:
        out[at[:, None] + np.arange(len(mark))] = np.frombuffer(mark, np.uint8)
    out[np.arange(len(data)) + shifts(len(data), edges[:, :3].ravel(), (target - edges[:, :3]).ravel())] = data
    return out, out_starts


def restore(data: np.ndarray, starts: np.ndarray, forms: np.ndarray, marks: tuple[str, ...] = MARKS) -> tuple[np.ndarray, np.ndarray]:
    """The texts that ``rearrange`` was given, from its outputs and their forms alone."""
    names, whole = _mark_of_part(marks), data.tobytes()
    source = np.repeat(starts[:-1, None], 3, axis=1)  # where each part stands in the output
    lengths = np.column_stack([np.diff(starts), np.zeros((len(forms), 2), np.int64)])
    for row in np.flatnonzero(forms != "plain"):
        order = ORDERS[forms[row]]
        found = [whole.index(names[part], starts[row], starts[row + 1]) for part in order]
        for part, at, end in zip(order, found, [*found[1:], starts[row + 1]]):
            source[row, part] = at + len(names[part])
            lengths[row, part] = end - source[row, part]
    out_starts = np.concatenate([[0], np.cumsum(lengths.sum(axis=1))])
    target = np.cumsum(np.column_stack([out_starts[:-1], lengths[:, :2]]), axis=1)
    size = int(out_starts[-1])
    return data[np.arange(size) + shifts(size, target.ravel(), (source - target).ravel())], out_starts


def _draw(seed: int, k: int) -> Column:
    """The k-th group of eight hexadecimal digits of a hash of the document's id, as a number."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    return F.conv(F.substring(digest, 8 * k + 1, 8), 16, 10).cast("bigint")


def fill_in_middle(docs: DataFrame, percent: int = 50, suffix_first: int = 80, seed: int = 42, marks: tuple[str, ...] = MARKS) -> DataFrame:
    """Turn ``percent`` of the documents into fill-in-the-middle texts.

    Reads ``doc_id`` and ``text``; other columns are ignored. Cuts fall between words, at places drawn from
    a hash of ``seed`` and doc_id. Of the texts that are changed, ``suffix_first`` percent start with the suffix
    (form spm), the others with the prefix (psm). A text that is empty or null, or holds a mark, stays
    as it is (plain).

    Returns one row per input row: doc_id, n (words, each with the blanks before it), form, output,
    prefix_chars and middle_chars (null if plain). Rows without doc_id are all drawn alike, and so are rows that
    repeat one. An empty table gives an empty result.
    """
    text = F.coalesce("text", F.lit(""))
    plain = (text == "") | (_draw(seed, 2) % 100 >= percent)
    for mark in marks:
        plain |= F.contains(text, F.lit(mark))
    form = F.when(plain, "plain").when(_draw(seed, 3) % 100 < suffix_first, "spm").otherwise("psm")
    chosen = docs.select("doc_id", text.alias("text"), form.alias("form"), _draw(seed, 0).alias("first"), _draw(seed, 1).alias("second"))

    def change(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in _blocks(batch.column("text")):
                part = batch.slice(rows.start, rows.stop - rows.start)
                data, starts = text_bytes(part.column("text"))
                forms = np.array(part.column("form").to_pylist())
                places, before = word_ends(data, starts)
                n = np.diff(before)
                drawn = np.column_stack([part.column(c).to_numpy() % (n + 1) for c in ("first", "second")])
                drawn.sort(axis=1)
                ends = np.append(places, 0)
                cuts = np.where(drawn > 0, ends[before[:-1, None] + drawn - 1], starts[:-1, None])
                chars = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
                plain = forms == "plain"
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column("doc_id"),
                        pa.array(n, pa.int64()),
                        part.column("form"),
                        as_texts(*rearrange(data, starts, cuts, forms, marks)),
                        pa.array(chars[cuts[:, 0]] - chars[starts[:-1]], pa.int64(), mask=plain),
                        pa.array(chars[cuts[:, 1]] - chars[cuts[:, 0]], pa.int64(), mask=plain),
                    ],
                    ["doc_id", "n", "form", "output", "prefix_chars", "middle_chars"],
                )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return chosen.mapInArrow(change, f"doc_id {kind}, n bigint, form string, output string, prefix_chars bigint, middle_chars bigint")


def restored(form: str, output: str, marks: tuple[str, ...] = MARKS) -> Column:
    """The original text of an output of ``fill_in_middle``, given the names of the columns of form and output."""

    @F.arrow_udf("string")
    def back(forms: pa.Array, outputs: pa.Array) -> pa.Array:
        parts = [as_texts(*restore(*text_bytes(outputs[rows]), np.array(forms[rows].to_pylist()), marks)) for rows in _blocks(outputs)]
        return pa.concat_arrays(parts) if parts else pa.array([], pa.string())

    return back(F.col(form), F.col(output))
