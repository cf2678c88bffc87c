"""Secrets in text: exact patterns, and strings that pass a battery of randomness tests.

Candidates are runs of characters in which machines write keys. Each gets an encoding by the characters
it uses, and three tests of the hypothesis that its characters are drawn evenly and independently from
that encoding's alphabet: chi-squared uniformity, runs above and below the middle of the alphabet, and
serial correlation. The three p-values are combined by Fisher's method. Words, names and paths fail the
battery. Whom to dismiss is decided for all candidates of like encoding and length together by the
Benjamini-Hochberg procedure, so at most the share ``FALSE_DISMISSALS`` of those dismissed is truly
random, at every length. The others are reported.

Everything is built from SQL functions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rankforge.llm.arrays import running_totals
from rankforge.llm.scratch import stored

#: Kinds in the order in which spans at one place are listed.
KINDS = ("assign", "access", "hex", "random")
ASSIGNMENT = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
#: A run starts only after another kind of character, so a long run is read once.
PATTERNS = {
    "access": r"AKIA[A-Z0-9]{16,}",
    "hex": r"(?<![0-9a-f])[0-9a-f]{24,}",
    "random": r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}",
}
FALSE_DISMISSALS = 0.05
#: A part between separators is tested by itself from so many characters on.
LEAST_PART = 12
#: Steps per factor of ten in which p-values are counted; a step's upper end stands for all in it.
STEPS = 20

#: (encoding, pattern, alphabet): the first whose pattern fits a whole candidate is its encoding.
ENCODINGS = (
    ("base16", r"^(?=.*[0-9])(?=.*[a-fA-F])([0-9a-f]+|[0-9A-F]+)$", "0123456789abcdef"),
    ("base32", r"^(?=.*[2-7])(?=.*[A-Z])[A-Z2-7]+$", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"),
    ("base36", r"^(?=.*[0-9])(?=.*[A-Za-z])([0-9a-z]+|[0-9A-Z]+)$", "0123456789abcdefghijklmnopqrstuvwxyz"),
    ("base64", r"^(?=.*[0-9].*[0-9]|.*[A-Z].*[a-z].*[A-Z].*[a-z].*[A-Z])(?=.*[a-z])(?=.*[A-Z]).+$", "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"),
)


def _normal_tail(z: Column) -> Column:
    """P(Z > z) of a standard normal by a logistic form, within 0.0002."""
    return 1 / (1 + F.exp(F.least(F.lit(700.0), 1.5976 * z + 0.07056 * z * z * z)))


def randomness(token: Column, alphabet: str) -> Column:
    """Combined p-value of the three tests for a token over ``alphabet``."""
    k = len(alphabet)
    text = F.lower(token) if alphabet == alphabet.lower() else F.translate(token, "-_", "+/")
    if "a" not in alphabet:
        text = F.upper(token)
    codes = F.transform(F.split(text, ""), lambda c: F.instr(F.lit(alphabet), c).cast("double") - 1)

    def tests(codes: Column) -> Column:
        n = F.size(codes).cast("double")
        counts = F.transform(F.array_distinct(codes), lambda v: F.size(F.filter(codes, lambda c: c == v)).cast("double"))
        squares = F.aggregate(counts, F.lit(0.0), lambda s, c: s + c * c)
        # exact mean and variance of the statistic when every place is drawn evenly
        uneven = (squares * k / n - n - (k - 1)) / F.sqrt(2 * (k - 1) * (1 - 1 / n))
        high = F.transform(codes, lambda c: (c >= k / 2).cast("double"))
        above = F.aggregate(high, F.lit(0.0), lambda s, c: s + c)
        pairs = F.zip_with(F.slice(high, 1, F.size(high) - 1), F.slice(high, 2, F.size(high) - 1), lambda a, b: (a != b).cast("double"))
        runs = 1 + F.aggregate(pairs, F.lit(0.0), lambda s, c: s + c)
        share = 2 * above * (n - above) / n
        spread = share * (share - 1) / (n - 1)
        uneven_runs = F.when(spread > 0, F.abs(runs - share - 1) / F.sqrt(spread)).otherwise(F.sqrt(n))
        mean = F.aggregate(codes, F.lit(0.0), lambda s, c: s + c) / n
        around = F.transform(codes, lambda c: c - mean)
        power = F.aggregate(around, F.lit(0.0), lambda s, c: s + c * c)
        along = F.aggregate(F.zip_with(F.slice(around, 1, F.size(around) - 1), F.slice(around, 2, F.size(around) - 1), lambda a, b: a * b), F.lit(0.0), lambda s, c: s + c)
        serial = F.when(power > 0, F.abs(along / power + 1 / n) * F.sqrt(n)).otherwise(F.sqrt(n))
        half = -(F.log(_normal_tail(uneven)) + F.log(2 * _normal_tail(uneven_runs)) + F.log(2 * _normal_tail(serial)))
        half = F.greatest(half, F.lit(0.0))
        return F.exp(-half) * (1 + half + half * half / 2)  # chi-squared with six degrees of freedom

    # an array of one element binds the codes once for all tests
    return F.element_at(F.transform(F.array(codes), tests), 1)


def _matches(text: str, pattern: str, kind: str, group: int = 0) -> Column:
    """Leftmost non-overlapping matches as structs (kind, start, end, token), in characters.

    Gaps and matches are taken in turns, so the whole text is read once and positions are sums of lengths.
    """
    split = rf"(?s)(.*?)(?:({pattern})|\z)"
    gaps, found = (F.regexp_extract_all(text, F.lit(split), F.lit(g)) for g in (1, 2))
    tokens = F.regexp_extract_all(text, F.lit(split), F.lit(2 + group))
    empty = F.array().cast("array<struct<kind:string,start:bigint,end:bigint,token:string>>")
    parts = F.transform(
        F.arrays_zip(gaps.alias("gap"), found.alias("match"), tokens.alias("token")),
        lambda p: F.struct(F.length(p["gap"]).alias("gap"), F.length(p["match"]).alias("length"), p["token"].alias("token")),
    )

    def spans(parts: Column) -> Column:
        ends = running_totals(F.transform(parts, lambda p: (p["gap"] + p["length"]).cast("bigint")))
        placed = F.zip_with(
            parts, ends, lambda p, end: F.struct(F.lit(kind).alias("kind"), (end - p["length"]).alias("start"), end.alias("end"), p["token"].alias("token"))
        )
        return F.filter(placed, lambda s: s["end"] > s["start"])

    # an array of one element binds the parts once
    return F.when(F.col(text).rlike(pattern), F.element_at(F.transform(F.array(parts), spans), 1)).otherwise(empty)


def in_order(spans: Column) -> Column:
    """Spans by start, then kind as listed, without their text."""
    kinds = F.array(*map(F.lit, KINDS))
    keyed = F.transform(
        spans,
        lambda s: F.struct(s["start"].alias("start"), F.array_position(kinds, s["kind"]).alias("rank"), s["end"].alias("end"), s["kind"].alias("kind")),
    )
    keyed = F.array_sort(keyed)
    return F.transform(keyed, lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end")))


def _key_part(token: Column) -> Column:
    """What of a candidate is tested: all of it if it fits an encoding, else without its separators, else its longest part.

    Keys are written in groups or behind a name. Joined groups must be hexadecimal, as words joined so are not;
    a part alone must have ``LEAST_PART`` characters.
    """
    parts = F.split(token, "[-_/+]")
    joined = F.array_join(parts, "")
    longest = F.array_max(F.transform(parts, lambda p: F.struct(F.length(p).alias("length"), p.alias("part"))))["part"]
    fits = reduce(Column.__or__, [token.rlike(pattern) for _, pattern, _ in ENCODINGS])
    return F.when(fits, token).when(joined.rlike(ENCODINGS[0][1]), joined).when(F.length(longest) >= LEAST_PART, longest).otherwise("")


def _tested(candidate: Column) -> Column:
    """A candidate with its stratum (encoding and length band) and the step of its p-value."""

    def test(token: Column) -> Column:
        encoding, p = F.lit(None).cast("string"), F.lit(None).cast("double")
        for name, fits, alphabet in reversed(ENCODINGS):
            encoding = F.when(token.rlike(fits), F.lit(name)).otherwise(encoding)
            p = F.when(token.rlike(fits), randomness(token, alphabet)).otherwise(p)
        band = F.floor(F.log2(F.length(token).cast("double"))).cast("string")
        return F.struct(
            candidate["kind"].alias("kind"),
            candidate["start"].alias("start"),
            candidate["end"].alias("end"),
            F.concat(encoding, F.lit("/"), band).alias("stratum"),
            F.floor(-F.log10(F.greatest(p, F.lit(1e-16))) * STEPS).cast("int").alias("step"),
        )

    # an array of one element binds the tested part once
    return F.element_at(F.transform(F.array(_key_part(candidate["token"])), test), 1)


def dismissal_steps(tested: DataFrame, share: float = FALSE_DISMISSALS) -> dict[str, int]:
    """By stratum the lowest step at which the Benjamini-Hochberg procedure still dismisses.

    ``tested`` has stratum and step, one row per candidate. The rows are counted by stratum and step
    first, which leaves some hundred rows for each of a few dozen strata, whatever the input's size.
    """
    counts = tested.groupBy("stratum", "step").agg(F.count("*").alias("n"))
    own = Window.partitionBy("stratum")
    ranked = counts.select(
        "stratum", "step", F.sum("n").over(own.orderBy(F.desc("step"))).alias("rank"), F.sum("n").over(own).alias("all")
    )
    passed = ranked.where(F.pow(F.lit(10.0), -F.col("step") / STEPS) <= share * F.col("rank") / F.col("all"))
    return {r.stratum: r.step for r in passed.groupBy("stratum").agg(F.min("step").alias("step")).collect()}


def find_secrets(docs: DataFrame) -> DataFrame:
    """Find secrets in every whole text.

    Reads ``doc_id`` and ``text``; other columns are ignored. Returns one row per input row: doc_id,
    ``base`` (assignments of 6 or more characters, access keys of 20 or more, hex runs of 24 or more)
    and ``added`` (random strings of 20 or more characters that meet no base span; a run of letters in one
    case, or of digits alone, can't be told from words and numbers and is not tested). Spans have kind,
    start and end in characters, end exclusive, and are sorted by start, then kind. A null or empty text
    has none. Repeated rows get equal spans, and an empty table gives an empty result.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    assigned = F.filter(_matches("text", ASSIGNMENT, "assign", group=1), lambda s: F.length(s["token"]) >= 6)
    base = F.concat(assigned, *(_matches("text", PATTERNS[k], k) for k in ("access", "hex")))
    found = texts.select("doc_id", base.alias("base"), assigned.alias("assigned"), _matches("text", PATTERNS["random"], "random").alias("candidates"))
    # access keys and hex runs lie whole within a candidate, so its text tells of them
    other = F.filter("candidates", lambda c: ~(c["token"].rlike(PATTERNS["access"]) | c["token"].rlike(PATTERNS["hex"])))
    free = F.filter(other, lambda c: ~F.exists("assigned", lambda a: (a["start"] < c["end"]) & (a["end"] > c["start"])))
    tested = F.filter(F.transform(free, _tested), lambda c: c["stratum"].isNotNull())
    found = stored(found.select("doc_id", in_order(F.col("base")).alias("base"), tested.alias("tested")), "secrets")
    dismissed = dismissal_steps(found.select(F.explode("tested").alias("c")).select("c.stratum", "c.step"))
    cut = F.map_from_arrays(F.lit([k for k in dismissed] or [""]), F.lit([*dismissed.values()] or [0]))
    kept = F.filter("tested", lambda c: c["step"] < F.coalesce(cut[c["stratum"]], F.lit(1 << 30)))
    return found.select("doc_id", "base", in_order(kept).alias("added"))
