"""Benchmark decontamination: word pairs find all possible copies of test items, local alignment scores them.

The test items are taken in blocks of bounded size, and every block is held against all documents. What a block
finds is written to shared storage before the next one is read, so a benchmark may be of any size.
Within a block an item is cut into passages. Where a document holds enough of a passage's word pairs close
together, the passage is aligned with the words around them (Smith-Waterman), so changed, added and
missing words only lower the score.

No copy is lost before alignment. Edits cut a copy into stretches of unchanged words, one more than there
are edits at most. With a score of s, the unchanged words less the edits, at least s - 1 pairs of
neighbouring words are thus intact. That leaves out a known number of a passage's pairs, so its most
frequent ones need no lookup: a few more than that number always include some intact ones.
Nothing is shuffled but counts, and a passage that very many documents hold costs each of them alike.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rankforge.llm.scratch import stored
from rankforge.llm.wordhash import Words, mix, text_chunks

SEED_WORDS = 2
#: So many intact seeds are asked for where a copy must have them; more of them need more frequent pairs.
AGREEING = 3
LEAST_ITEM_WORDS = 3
PASSAGE_WORDS = 128
#: Places kept free between texts that are numbered through, more than a passage and its edits take.
_GAP = 4 * PASSAGE_WORDS
#: Seeds of so many places are compared at once.
_SLICE = 1 << 21
BLOCK_BYTES = 4 << 20
#: A copy reaches this share of the score of the passage with itself, and at least so many words' worth.
LEAST_SHARE, LEAST_WORDS = 0.5, 8
#: What stands for no word, in a passage and in a document.
_NO_ITEM_WORD, _NO_TEXT_WORD = np.uint64(1), np.uint64(0)
_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def _runs(hashes: np.ndarray) -> np.ndarray:
    """Hash of the ``SEED_WORDS`` words from each place on."""
    runs = np.zeros(max(0, len(hashes) - SEED_WORDS + 1), np.uint64)
    for k in range(SEED_WORDS):
        runs = runs * _FACTOR + hashes[k : k + len(runs)]
    return mix(runs)


def align(passages: np.ndarray, regions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Best local alignment of each row of ``passages`` with the same row of ``regions``: score, last place.

    An equal word counts 1; another, a missing and an added word count -1. Within a row the best way to
    reach a place by skipping words is a running maximum, so whole batches advance word by word.
    """
    n, width = regions.shape
    ramp, rows = np.arange(width, dtype=np.int32), np.arange(n)
    before = np.zeros((n, width + 1), np.int32)
    best, last = np.zeros(n, np.int32), np.zeros(n, np.int64)
    for k in range(passages.shape[1]):
        now = before[:, :-1] + np.where(regions == passages[:, k : k + 1], np.int32(1), np.int32(-1))
        np.maximum(now, before[:, 1:] - 1, out=now)
        np.maximum(now, 0, out=now)
        now += ramp
        np.maximum.accumulate(now, axis=1, out=now)
        now -= ramp
        before[:, 1:] = now
        top = now.argmax(axis=1)
        better = now[rows, top] > best
        best[better], last[better] = now[rows, top][better], top[better]
    return best, last


@dataclass
class Items:
    """A block of test items as passages of word hashes, and its seeds once they are chosen."""

    ids: pa.Array
    words: np.ndarray = field(init=False)  # (passage, place), filled up with _NO_ITEM_WORD
    lengths: np.ndarray = field(init=False)
    item: np.ndarray = field(init=False)  # row in ``ids`` of each passage
    needed: np.ndarray = field(init=False)  # least score of a copy of each passage
    slack: np.ndarray = field(init=False)  # most edits of such a copy, at least 1
    agreeing: np.ndarray = field(init=False)  # seeds that such a copy holds at least

    def __init__(self, ids: pa.Array, texts: pa.Array, least: float):
        self.ids = ids
        rows, item = [], []
        for row, data, offsets in text_chunks(texts):
            words = Words(data, offsets, letters_only=True, all_scripts=True)
            for k, (a, b) in enumerate(zip(words.offsets[:-1], words.offsets[1:])):
                if b - a >= LEAST_ITEM_WORDS:
                    parts = np.array_split(words.hashes[a:b], -(-(b - a) // PASSAGE_WORDS))
                    rows += parts
                    item += [row + k] * len(parts)
        self.item, self.lengths = np.array(item, np.int64), np.array([len(r) for r in rows], np.int64)
        self.needed = np.maximum(np.ceil(least * self.lengths).astype(np.int64), np.minimum(self.lengths, LEAST_WORDS))
        self.slack = np.maximum(self.lengths - self.needed, 1)
        self.agreeing = np.minimum(self.needed - 1, AGREEING)
        self.words = np.full((len(rows), max(self.lengths, default=0)), _NO_ITEM_WORD, np.uint64)
        for k, r in enumerate(rows):
            self.words[k, : len(r)] = r
        runs = [_runs(r) for r in rows]
        self.runs = np.concatenate([np.zeros(0, np.uint64), *runs])
        self.passage = np.repeat(np.arange(len(rows)), [len(r) for r in runs])
        self.place = np.concatenate([np.zeros(0, np.int64), *(np.arange(len(r)) for r in runs)])
        self._index(np.ones(len(self.runs), bool))

    def _index(self, chosen: np.ndarray) -> None:
        """Keep the chosen runs, sorted by hash, with a bit table that dismisses most other runs at once."""
        order = np.flatnonzero(chosen)[np.argsort(self.runs[chosen], kind="stable")]
        self.runs, self.passage, self.place = self.runs[order], self.passage[order], self.place[order]
        self.mask = np.uint64((1 << max(16, int(len(self.runs)).bit_length() + 5)) - 1)
        self.known = np.zeros(int(self.mask) + 1, bool)
        self.known[(self.runs & self.mask).astype(np.int64)] = True

    def choose_seeds(self, counts: dict[int, int]) -> None:
        """Keep the rarest runs of every passage, as many as make sure that a copy holds ``agreeing`` of them.

        ``counts``: documents by run, as signed numbers; others have none.
        """
        rarity = np.array([counts.get(int(r), 0) for r in self.runs.view(np.int64)], np.int64)
        order = np.lexsort((self.place, rarity, self.passage))
        passage = self.passage[order]
        rank = np.arange(len(order)) - np.searchsorted(passage, passage)
        chosen = np.zeros(len(order), bool)
        # a copy lacks at most ``lengths - needed`` of the ``lengths - 1`` runs
        chosen[order] = rank < (self.lengths - self.needed + self.agreeing)[passage]
        self._index(chosen)

    def hits(self, words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(place, text, first index in ``runs``) of every known run that lies within one text."""
        runs = _runs(words.hashes)
        at = np.flatnonzero(self.known[(runs & self.mask).astype(np.int64)])
        first = np.searchsorted(self.runs, runs[at])
        equal = self.runs[np.minimum(first, len(self.runs) - 1)] == runs[at] if len(self.runs) else np.zeros(len(at), bool)
        at, first = at[equal], first[equal]
        text = np.searchsorted(words.offsets, at, "right") - 1
        whole = at + SEED_WORDS <= words.offsets[text + 1]
        return at[whole], text[whole], first[whole]

    def candidates(self, words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(passage, text, start) of every stretch of words that holds enough seeds of a passage for a copy.

        Seeds of one copy agree on where the passage would begin, up to ``slack`` added and missing words,
        so they lie in one band of that width or in two neighbouring ones.
        """
        at, text, first = self.hits(words)
        many = np.searchsorted(self.runs, self.runs[first], "right") - first if len(at) else first
        at = at + (text + 1) * _GAP
        bands = len(words.hashes) + (len(words.offsets) + 1) * _GAP
        found, total = [np.zeros(0, np.int64)], np.cumsum(many)
        for part in np.split(np.arange(len(at)), np.flatnonzero(np.diff(total // _SLICE)) + 1):
            n = many[part]
            seed = np.repeat(first[part] - np.cumsum(n) + n, n) + np.arange(n.sum())
            passage, place = self.passage[seed], self.place[seed]
            band = (np.repeat(at[part], n) - place) // self.slack[passage]
            found.append(np.unique((passage * bands + band) * PASSAGE_WORDS + place))
        seeds = np.unique(np.concatenate(found))
        own = np.unique(seeds // PASSAGE_WORDS)
        with_next = np.unique(np.concatenate([seeds, seeds - PASSAGE_WORDS]))
        places, count = np.unique(with_next // PASSAGE_WORDS, return_counts=True)
        places = places[(count >= self.agreeing[places // bands]) & np.isin(places, own, assume_unique=True)]
        passage, band = places // bands, places % bands
        begin = band * self.slack[passage]
        firsts = words.offsets[:-1] + np.arange(1, len(words.offsets)) * _GAP
        text = np.searchsorted(firsts - _GAP // 2, begin, "right") - 1
        return passage, text, begin - self.slack[passage] - (text + 1) * _GAP

    def copies(self, texts: pa.Array) -> Iterator[tuple[int, int, float, int, int]]:
        """(text, item, similarity, start, end) of the best copy of every item in every text, in characters."""
        for row, data, offsets in text_chunks(texts):
            words = Words(data, offsets, letters_only=True, all_scripts=True)
            places = np.stack(self.candidates(words), axis=1)
            places = places[np.argsort(self.lengths[places[:, 0]], kind="stable")]
            best: dict[tuple[int, int], tuple[float, int, int]] = {}
            for k in range(0, len(places), 512):
                for t, p, share, a, b in self._scored(words, *places[k : k + 512].T):
                    key = (t, int(self.item[p]))
                    best[key] = max(best.get(key, (0.0, 0, 0)), (share, -a, b))
            for (t, item), (share, a, b) in sorted(best.items()):
                own = data[offsets[t] : offsets[t + 1]]
                start, end = words.starts[-a] - offsets[t], words.ends[b] - offsets[t]
                yield row + t, item, share, *(int(np.count_nonzero((own[:x] & 0xC0) != 0x80)) for x in (start, end))

    def _scored(self, words: Words, passage, text, start) -> Iterator[tuple[int, int, float, int, int]]:
        length, slack = self.lengths[passage], self.slack[passage]
        width = int((length + 3 * slack).max())

        def region(start: np.ndarray, stop: np.ndarray) -> np.ndarray:
            place = start[:, None] + np.arange(width)
            inside = (place >= words.offsets[text][:, None]) & (place < stop[:, None])
            return np.where(inside, words.hashes[np.clip(place, 0, len(words.hashes) - 1)], _NO_TEXT_WORD)

        items = self.words[passage][:, : int(length.max())]
        score, last = align(items, region(start, np.minimum(start + length + 3 * slack, words.offsets[text + 1])))
        copied = np.flatnonzero(score >= self.needed[passage])
        if not len(copied):
            return
        passage, text, length, score, end = passage[copied], text[copied], length[copied], score[copied], (start + last)[copied]
        # the same alignment read backwards from its end gives its start
        _, back = align(items[copied][:, ::-1], region(end - width + 1, end + 1)[:, ::-1])
        yield from zip(text.tolist(), passage.tolist(), (score / length).tolist(), (end - back).tolist(), end.tolist())


def _blocks(benchmark: DataFrame, least: float) -> Iterator[Items]:
    """The test items in blocks of about ``BLOCK_BYTES``, read one after the other."""
    kind = pa.int64() if isinstance(benchmark.schema["item_id"].dataType, T.IntegralType) else pa.string()
    ids, texts, size = [], [], 0
    for item in benchmark.where("text is not null").select("item_id", "text").toLocalIterator():
        ids.append(item.item_id)
        texts.append(item.text)
        size += len(item.text.encode())
        if size >= BLOCK_BYTES:
            yield Items(pa.array(ids, kind), pa.array(texts, pa.string()), least)
            ids, texts, size = [], [], 0
    if texts:
        yield Items(pa.array(ids, kind), pa.array(texts, pa.string()), least)


def _seeded_blocks(docs: DataFrame, benchmark: DataFrame, least: float) -> Iterator[Items]:
    """Blocks with their seeds, for which each block's runs are counted over all documents."""
    for items in _blocks(benchmark, least):

        def count(batches: Iterator[pa.RecordBatch], items: Items = items) -> Iterator[pa.RecordBatch]:
            seen = np.zeros(len(items.runs), np.int64)
            for batch in batches:
                for _, data, offsets in text_chunks(batch.column("text")):
                    _, text, first = items.hits(Words(data, offsets, letters_only=True, all_scripts=True))
                    first = np.unique(text * len(seen) + first) % max(1, len(seen))
                    seen += np.bincount(first, minlength=len(seen))
            some = np.flatnonzero(seen)
            yield pa.RecordBatch.from_arrays([pa.array(items.runs[some].view(np.int64)), pa.array(seen[some])], ["run", "n"])

        counts = docs.select("text").mapInArrow(count, "run bigint, n bigint").groupBy("run").agg(F.sum("n").alias("n"))
        items.choose_seeds({r.run: r.n for r in counts.collect()})  # one row at most for each run of the block
        yield items


def find_leaks(docs: DataFrame, benchmark: DataFrame, least: float = LEAST_SHARE) -> DataFrame:
    """Find test items that documents hold, whole or edited.

    Reads ``doc_id`` and ``text`` of ``docs`` and ``item_id`` and ``text`` of ``benchmark``; other columns
    are ignored. Words are runs of letters and digits in any case; in scripts without blanks between words,
    such as Chinese, Japanese and Thai, each letter counts as a word.

    Returns one row for each document and item with a copy: doc_id, item_id, similarity (``least`` to 1:
    the alignment's score against that of a whole copy) and start and end of the best copy in
    characters. An item of over 128 words is found by any passage of it. An item of under 8 words is
    found only whole, one of under 3 never. Null and empty texts hold nothing and are no items. Repeated
    rows of ``docs`` are reported each. An empty table gives an empty result.
    """
    schema = T.StructType(
        [docs.schema["doc_id"], benchmark.schema["item_id"]]
        + [T.StructField("similarity", T.DoubleType()), T.StructField("start", T.LongType()), T.StructField("end", T.LongType())]
    )

    def search(items: Items) -> DataFrame:
        def copies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                found = list(items.copies(batch.column("text")))
                text, item, *values = map(list, zip(*found)) if found else [[]] * 5
                columns = [batch.column("doc_id").take(pa.array(text, pa.int64())), items.ids.take(pa.array(item, pa.int64()))]
                columns += [pa.array(v, kind) for v, kind in zip(values, (pa.float64(), pa.int64(), pa.int64()))]
                yield pa.RecordBatch.from_arrays(columns, schema.names)

        return docs.select("doc_id", "text").mapInArrow(copies, schema)

    found = [stored(search(items), "leaks") for items in _seeded_blocks(docs, benchmark, least)]
    return reduce(DataFrame.union, found) if found else docs.sparkSession.createDataFrame([], schema)


def without_leaks(docs: DataFrame, benchmark: DataFrame, least: float = LEAST_SHARE) -> DataFrame:
    """The rows of ``docs``, with all their columns, in which ``find_leaks`` finds nothing."""

    def clean(rows: DataFrame, items: Items) -> DataFrame:
        def without_copies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                keep = np.ones(batch.num_rows, bool)
                keep[[c[0] for c in items.copies(batch.column("text"))]] = False
                yield batch.filter(pa.array(keep))

        return rows.mapInArrow(without_copies, docs.schema)

    kept = docs
    for items in _seeded_blocks(docs, benchmark, least):
        # what earlier blocks left is written first, so that no task holds more than one block
        kept = clean(docs if kept is docs else stored(kept, "without-leaks"), items)
    return kept
