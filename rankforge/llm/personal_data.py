"""Personal data in text: exact patterns, and a character tagger that adds what they miss.

The patterns know the usual ways of writing. The tagger also learns from invented lines in which numbers and
addresses are written otherwise: phone numbers without a country code, cards in other groups, addresses
with brackets or blanks. Every text is read whole, in overlapping windows. The tag scores that windows
give a character are averaged, by how far it stands from their edges, and the likeliest tags are
then found once for the whole text. All kinds of personal data here hold a digit or an at sign, so windows
without either are not run.
"""

from __future__ import annotations

import random
import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankforge.llm.scratch import stored
from rankforge.llm.tagger import Tagger

KINDS = ("email", "ip", "card", "phone")
CORE, MARGIN = 48, 24
WINDOW = CORE + 2 * MARGIN
SAMPLE_WINDOWS = 1500
SPANS = "array<struct<kind:string,start:bigint,end:bigint>>"

_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_NOT_LOCAL = re.compile(r"[^A-Za-z0-9._%+-]")
_IP = re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_ANY = re.compile(r"[0-9@]")

# Symbols the tagger tells apart: digits, small and capital letters, other characters, and these.
_MARKS = " @.+-()_%\n"
_SYMBOL = np.full(129, 4, np.uint8)
_SYMBOL[ord("0") : ord("9") + 1] = 1
_SYMBOL[ord("a") : ord("z") + 1] = 2
_SYMBOL[ord("A") : ord("Z") + 1] = 3
_SYMBOL[128] = 2
for _k, _mark in enumerate(_MARKS):
    _SYMBOL[ord(_mark)] = 5 + _k
SYMBOLS = 5 + len(_MARKS)  # 0 stands outside the text


def luhn(digits: str) -> bool:
    """Whether the last digit is the check digit of the others."""
    twice = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 * (d > 9) for d in twice)) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    # From each at sign backwards, so a long run of letters without one costs a single pass.
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and not _NOT_LOCAL.match(text, start - 1):
            start -= 1
        found = _DOMAIN.match(text, at) if start < at else None
        if found:
            yield start, found.end()
        done = found.end() if found else at + 1
        at = text.find("@", done)


def shapes(text: str) -> Iterator[tuple[str, int, int, bool]]:
    """(kind, start, end, valid) of every leftmost match of the kinds' patterns, by kind, then start.

    An address part above 255, a card number that is not 16 to 19 digits with a right check digit, and
    a phone number outside 8 to 15 digits are not valid.
    """
    for start, end in _emails(text):
        yield "email", start, end, True
    for m in _IP.finditer(text):
        yield "ip", *m.span(), all(len(p.lstrip("0")) < 4 and int(p[-4:]) < 256 for p in m[0].split("."))
    for m in _CARD.finditer(text):
        digits = re.sub(r"[ -]", "", m[0])
        yield "card", *m.span(), 16 <= len(digits) <= 19 and luhn(digits)
    for m in _PHONE.finditer(text):
        yield "phone", *m.span(), 8 <= sum(c.isdigit() for c in m[0]) <= 15


def _symbols(text: str) -> np.ndarray:
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    return _SYMBOL[np.minimum(points, 128)]


def _windows(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts of the cores whose window holds a digit or an at sign, and those windows."""
    cores = -(-len(symbols) // CORE)
    padded = np.zeros(cores * CORE + 2 * MARGIN, np.uint8)
    padded[MARGIN : MARGIN + len(symbols)] = symbols
    marked = np.concatenate([[0], np.cumsum((padded == 1) | (padded == 5 + _MARKS.index("@")))])
    starts = np.arange(cores) * CORE
    starts = starts[marked[starts + WINDOW] > marked[starts]]
    return starts, padded[starts[:, None] + np.arange(WINDOW)]


def _labelled(text: str) -> Iterator[tuple[str, int, int]]:
    """What the patterns' shapes say about a text; a card number needs no right check digit."""
    for kind, start, end, valid in shapes(text):
        if valid or kind != "card" or 13 <= sum(c.isdigit() for c in text[start:end]) <= 19:
            yield kind, start, end


def _tags(spans: Iterable[tuple[str, int, int]], length: int) -> np.ndarray:
    """Tag by character: 0 outside, 1 + 2 k at the start of kind k, 2 + 2 k within it."""
    tags = np.zeros(length, np.uint8)
    for kind, start, end in spans:
        if not tags[start:end].any():
            tags[start:end] = 2 + 2 * KINDS.index(kind)
            tags[start] -= 1
    return tags


def made_texts(count: int) -> list[str]:
    """Invented lines with one item of personal data each, so that every kind is always learnt."""
    rng = random.Random(17)

    def word() -> str:
        return "".join(rng.choices("abcdefghilmnoprstuv", k=rng.randint(2, 9)))

    def digits(n: int) -> str:
        return "".join(rng.choices("0123456789", k=n))

    lines = []
    for k in range(count):
        gap = rng.choice(" -")
        item = (
            f"{word()}{rng.choice(['.', '_', ''])}{digits(rng.randint(0, 2))}{word()}@{word()}.{rng.choice(['com', 'org', 'net', 'example.com'])}",
            ".".join(str(rng.randint(0, 255)) for _ in range(4)),
            rng.choice(["", gap]).join(digits(4) for _ in range(4)),
            f"+{rng.randint(1, 99)} {rng.choice(['({})', '{}'] ).format(digits(3))}{gap}{digits(3)}{gap}{digits(4)}",
            f"{digits(rng.randint(1, 5))}{rng.choice(['', '.' + digits(2), ' ' + word()])}",
        )[k % 5]
        before, after = (" ".join(word() for _ in range(rng.randint(0, 14))) for _ in range(2))
        lines.append(f"{before} {item}{rng.choice([' ', '. ', ', ', '!! '])}{after}")
    return lines


def made_unusual(count: int, seed: int = 23) -> list[tuple[str, str | None, int, int]]:
    """Invented lines (text, kind, start, end) with an item that the patterns miss, or with a mere number (kind None)."""
    rng = random.Random(seed)

    def word(least: int = 2) -> str:
        return "".join(rng.choices("abcdefghilmnoprstuv", k=rng.randint(least, 9)))

    def digits(n: int) -> str:
        return rng.choice("123456789") + "".join(rng.choices("0123456789", k=n - 1))

    lines = []
    for k in range(count):
        at, dot, gap = rng.choice(["[@]", " @ ", "(@)"]), rng.choice(["[.]", "(.)"]), rng.choice("-/.")
        kind, item = (
            ("email", f"{word(3)}{rng.choice(['.', '_', ''])}{word(3)}{at}{word(3)}.{rng.choice(['com', 'org', 'net'])}"),
            ("ip", dot.join(str(rng.randint(1, 255)) for _ in range(4))),
            ("card", rng.choice("./_").join(digits(4) for _ in range(4))),
            ("phone", rng.choice([f"({digits(3)}) {digits(3)}-{digits(4)}", f"{digits(3)}-{digits(3)}-{digits(4)}", f"00{digits(2)} {digits(3)} {digits(7)}"])),
            (None, rng.choice([f"{rng.randint(1900, 2099)}-{rng.randint(10, 12)}-{rng.randint(10, 28)}", f"{rng.randint(10, 28)}{gap}{rng.randint(10, 12)}{gap}{rng.randint(1900, 2099)}",
                               f"{digits(2)}:{digits(2)}:{digits(2)}", f"v{digits(1)}.{digits(2)}.{digits(1)}", f"{digits(3)},{digits(3)},{digits(3)}", f"{digits(4)}-{digits(4)}"])),
        )[k % 5]
        before, after = (" ".join(word() for _ in range(rng.randint(0, 14))) for _ in range(2))
        start = len(before) + 1
        lines.append((f"{before} {item}{rng.choice([' ', '. ', ', '])}{after}", kind, start, start + len(item)))
    return lines


def train_tagger(docs: DataFrame, windows: int = SAMPLE_WINDOWS, made: int = 600) -> Tagger:
    """Train on spans labelled by the patterns' shapes, check digits aside, and on ways of writing that they lack.

    At most ``windows`` windows of the documents' own text are used, chosen by a hash, besides ``made``
    invented lines of the usual kind and as many of the other.
    """

    def labelled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text in batch.column("text").to_pylist():
                if text and _ANY.search(text):
                    x, y = _training_rows(text)
                    yield pa.RecordBatch.from_arrays([pa.array([r.tobytes() for r in x], pa.binary()), pa.array([r.tobytes() for r in y], pa.binary())], ["x", "y"])

    found = docs.select("text").mapInArrow(labelled, "x binary, y binary")
    # collecting the limit itself would send the first rows of every partition to the driver
    rows = stored(found.orderBy(F.xxhash64("x", "y"), "x", "y").limit(windows), "windows-sample").collect()
    parts = [_training_rows(t) for t in made_texts(made)]
    parts += [_training_rows(text, [(kind, start, end)] if kind else []) for text, kind, start, end in made_unusual(made)]
    x = np.concatenate([np.frombuffer(b"".join(bytes(r.x) for r in rows), np.uint8).reshape(-1, WINDOW), *(p[0] for p in parts)])
    y = np.concatenate([np.frombuffer(b"".join(bytes(r.y) for r in rows), np.uint8).reshape(-1, WINDOW), *(p[1] for p in parts)])
    tagger = Tagger(SYMBOLS, 1 + 2 * len(KINDS))
    tagger.fit(x, y.astype(np.int64))
    return tagger


def _training_rows(text: str, spans: list[tuple[str, int, int]] | None = None) -> tuple[np.ndarray, np.ndarray]:
    """The text's windows and their tags, by ``spans`` or else by the patterns' shapes."""
    symbols = _symbols(text)
    starts, x = _windows(symbols)
    tags = np.zeros(len(symbols) + WINDOW + CORE, np.uint8)
    tags[MARGIN : MARGIN + len(symbols)] = _tags(_labelled(text) if spans is None else spans, len(symbols))
    return x, tags[starts[:, None] + np.arange(WINDOW)]


#: How much a window's scores count, by place: most in its middle. Those of neighbours add up to 1.
_WEIGHT = (1 - np.abs(np.arange(WINDOW) + 0.5 - CORE) / CORE).astype(np.float32)


def _joined_scores(tagger: Tagger, cut: list[tuple[np.ndarray, np.ndarray]], lengths: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """Averaged tag scores of all characters of the texts, laid end to end, and the place where each text starts.

    A window covers two blocks of ``CORE`` characters, and each block lies in two windows. A character that
    no window covers is scored as surely outside.
    """
    blocks = np.concatenate([[0], np.cumsum([-(-n // CORE) + 1 for n in lengths])])
    first = np.concatenate([np.zeros(0, np.int64), *(blocks[k] + starts // CORE for k, (starts, _) in enumerate(cut))])
    windows = np.concatenate([np.zeros((0, WINDOW), np.uint8), *(w for _, w in cut)])
    total = np.zeros((blocks[-1], CORE, tagger.tags), np.float32)
    weight = np.zeros((blocks[-1], CORE), np.float32)
    for k in range(0, len(windows), 1024):
        scores = tagger.emissions(windows[k : k + 1024])[0].transpose(1, 0, 2) * _WEIGHT[:, None]
        for half in (0, 1):
            own = first[k : k + 1024] + half
            total[own] += scores[:, half * CORE : (half + 1) * CORE]
            weight[own] += _WEIGHT[half * CORE : (half + 1) * CORE]
    covered = weight > 0
    total[covered] /= weight[covered][:, None]
    total[~covered, 0] = np.inf
    return total.reshape(-1, tagger.tags), blocks[:-1] * CORE + MARGIN


def tagged_spans(tagger: Tagger, texts: list[str]) -> list[list[tuple[str, int, int]]]:
    """Spans the tagger finds in each text, from the likeliest tags of the whole text."""
    scores, places = _joined_scores(tagger, [_windows(_symbols(t)) for t in texts], [len(t) for t in texts])
    tags, found = tagger.decode_sequence(scores), []
    for text, place in zip(texts, places):
        joined = tags[place : place + len(text)]
        kind = (joined + 1) // 2
        changes = np.flatnonzero((np.diff(kind, prepend=0) != 0) | (joined % 2 == 1))
        ends = np.append(changes[1:], len(text))
        found.append([(KINDS[kind[a] - 1], int(a), int(b)) for a, b in zip(changes, ends) if kind[a]])
    return found


def _possible(kind: str, found: str) -> bool:
    """Whether a tagged span can be what it is taken for: a card number needs its check digit however it is written."""
    digits = "".join(c for c in found if "0" <= c <= "9")
    return 13 <= len(digits) <= 19 and luhn(digits) if kind == "card" else bool(_ANY.search(found))


def find_personal_data(docs: DataFrame, tagger: Tagger) -> DataFrame:
    """Find e-mail and IP addresses, card and phone numbers in every whole text.

    Reads ``doc_id`` and ``text``; other columns are ignored. Returns one row per input row: doc_id,
    ``base`` (spans of the exact patterns) and ``added`` (the tagger's further spans, none of which meets a base
    span; each holds a digit or an at sign, and a card number 13 to 19 digits with the right check digit). Spans have kind, start and end in characters, end exclusive, and are sorted by
    kind, then start. A null or empty text has none. Repeated rows get equal spans, and an empty table
    gives an empty result.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        span = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
        for batch in batches:
            for first in range(0, batch.num_rows, 512):
                part = batch.slice(first, 512)
                texts = [t or "" for t in part.column("text").to_pylist()]
                some = [k for k, t in enumerate(texts) if _ANY.search(t)]
                base: list[list[tuple]] = [[] for _ in texts]
                added: list[list[tuple]] = [[] for _ in texts]
                for k, spans in zip(some, tagged_spans(tagger, [texts[k] for k in some])):
                    base[k] = [s[:3] for s in shapes(texts[k]) if s[3]]
                    taken = np.zeros(len(texts[k]) + 1, bool)
                    for _, start, end in base[k]:
                        taken[start:end] = True
                    spans = [s for s in spans if _possible(s[0], texts[k][s[1] : s[2]]) and not taken[s[1] : s[2]].any()]
                    added[k] = sorted(spans, key=lambda s: (KINDS.index(s[0]), s[1]))
                rows = [pa.array([[dict(zip(("kind", "start", "end"), s)) for s in r] for r in spans], span) for spans in (base, added)]
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), *rows], ["doc_id", "base", "added"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(find, f"doc_id {kind}, base {SPANS}, added {SPANS}")
