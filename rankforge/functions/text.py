"""Column expressions for text: full text, tokens, bigrams and word counts.

All of them are built-in Spark expressions, so they run inside the JVM and
need no Python worker.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Tokens are maximal runs of ASCII letters and digits after lowercasing;
# accented and non-Latin letters therefore split tokens.
TOKEN_PATTERN = "[a-z0-9]+"

# The 29 characters that separate words when counting words in a body
# (Python's str.split() whitespace): U+0009-U+000D, U+001C-U+001F, space,
# U+0085, U+00A0, U+1680, U+2000-U+200A, U+2028, U+2029, U+202F, U+205F, U+3000.
# Printable ASCII stands first, as it needs no further look at the list.
WORD_PATTERN = (
    "[!-~[^\\x{9}-\\x{D}\\x{1C}-\\x{1F}\\x{20}\\x{85}\\x{A0}\\x{1680}"
    "\\x{2000}-\\x{200A}\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}]]++"
)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def full_text(title: Column | str = "doc_title", body: Column | str = "doc_body") -> Column:
    """Title, one space, body; a null field reads as the empty string."""
    return F.concat(F.coalesce(_col(title), F.lit("")), F.lit(" "), F.coalesce(_col(body), F.lit("")))


def tokens(text: Column | str) -> Column:
    """Lowercased runs of ASCII letters and digits, in order, repeats kept; null gives []."""
    return F.regexp_extract_all(F.lower(F.coalesce(_col(text), F.lit(""))), F.lit(TOKEN_PATTERN), 0)


def bigrams(toks: Column | str) -> Column:
    """Adjacent token pairs joined by one space; fewer than two tokens give []."""
    t = _col(toks)
    n = F.size(t)
    pairs = F.zip_with(
        F.slice(t, 1, n - 1), F.slice(t, 2, n - 1), lambda a, b: F.concat(a, F.lit(" "), b)
    )
    return F.when(n >= 2, pairs).otherwise(F.array().cast("array<string>"))


def word_count(body: Column | str = "doc_body") -> Column:
    """Number of whitespace-separated words; punctuation stays inside words."""
    return F.regexp_count(F.coalesce(_col(body), F.lit("")), F.lit(WORD_PATTERN))


def term_frequency(toks: Column, term: Column) -> Column:
    """How often ``term`` occurs in the token array."""
    return F.size(toks) - F.size(F.array_remove(toks, term))


def exact_match_fraction(query_tokens: Column, doc_tokens: Column) -> Column:
    """Share of distinct query terms present in the document tokens; 0 for an empty query."""
    q = F.array_distinct(query_tokens)
    return F.when(
        F.size(q) > 0,
        F.size(F.array_intersect(q, doc_tokens)) / F.size(q),
    ).otherwise(F.lit(0.0))


def bigram_coverage(query_tokens: Column, doc_tokens: Column) -> Column:
    """Share of query bigrams found as substrings of the space-joined document tokens.

    Word edges are ignored on purpose ('ml engineer' is found in 'html
    engineering'). Queries with fewer than two tokens fall back to the exact
    match fraction.
    """
    grams = bigrams(query_tokens)
    joined = F.array_join(doc_tokens, " ")
    found = F.size(F.filter(grams, lambda g: F.instr(joined, g) > 0))
    return F.when(F.size(grams) > 0, found / F.size(grams)).otherwise(
        exact_match_fraction(query_tokens, doc_tokens)
    )
