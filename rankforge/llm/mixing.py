"""Mixing sources to target weights: how often each document is read, so that every source gives its share.

Every row gets a random key, a hash of its id and text. The keys cut each source into even ranges. Word
counts are summed by range and then along the ranges, which gives each key its place in its source without
bringing a source together. The budget of a source then ends at one key: rows before it are read once more
than those after it, and the row at the key gives the words that are still missing. One row per source
holds all that is needed to draw the mix, so no text is ever moved.

Everything is built from SQL functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rankforge.llm.scratch import stored

WORD = r"[^\x20\x09-\x0D]+"
#: A source's keys are cut into 2 ** RANGE_BITS ranges.
RANGE_BITS = 10
KEY = ["absent", "name"]


def word_count(text: str) -> Column:
    """The number of runs between blanks; 0 for a null."""
    return F.regexp_count(F.coalesce(F.col(text), F.lit("")), F.lit(WORD)).cast("bigint")


def _source() -> list[Column]:
    """The source in two columns that are never null, so that joins and windows deal rows out alike."""
    return [F.col("source").isNull().alias("absent"), F.coalesce("source", F.lit("")).alias("name")]


def _random_key(seed: int) -> Column:
    return F.xxhash64(F.lit(seed), "doc_id", "text")


def document_sizes(docs: DataFrame, seed: int = 0) -> DataFrame:
    """doc_id, source, size in words and random key of every row, stored, as both steps of a mix read them."""
    return stored(docs.select("doc_id", "source", word_count("text").alias("size"), _random_key(seed).alias("key")), "mix-sizes")


def source_targets(sizes: DataFrame, most_repeats: float) -> DataFrame:
    """Add ``target`` to rows of absent, name, source_size and weight: each source's part of the sum of all sizes.

    Parts go by weight, but none exceeds ``most_repeats`` times its source. What is over goes to the others
    by weight, until all fit. So all sources below their limit get the same words per weight, the level.
    With the sources in the order in which a rising level fills them, the level is the highest of those
    that do not fill the source where they are taken. One row per source is sorted.
    """
    limit = F.col("source_size") * F.lit(float(most_repeats))
    filled_at = limit / F.col("weight")
    order = Window.orderBy(filled_at, *KEY)
    before, rest, everything = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing), Window.partitionBy()
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum(limit).over(before), F.lit(0.0))
    levels = sizes.withColumn("level", left / F.sum("weight").over(rest))
    level = F.max(F.when(F.col("level") <= filled_at, F.col("level"))).over(everything)
    return levels.withColumn("target", F.least(limit, F.coalesce(level * F.col("weight"), limit))).drop("level")


def source_cuts(sizes: DataFrame, weights: DataFrame, most_repeats: float = 3) -> DataFrame:
    """One row per source: what ``take`` needs to draw its target from it.

    ``sizes`` comes from ``document_sizes``. ``weights`` has source and a weight above 0; sources that it
    lacks get nothing. Returns source, source_size, target, repeats (of every row), cut_key (rows with a
    smaller key are read once more) and cut_words (further words of a row at the key). Rows of equal
    key, which repeat both doc_id and text, give equal parts.
    """
    keyed = sizes.select(*_source(), F.shiftright("key", 64 - RANGE_BITS).alias("range"), "key", "size")
    ranges = keyed.groupBy(*KEY, "range").agg(F.sum("size").alias("range_size"))
    along = Window.partitionBy(*KEY).orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = ranges.withColumn("before", F.coalesce(F.sum("range_size").over(along), F.lit(0)))
    totals = ranges.groupBy(*KEY).agg(F.sum("range_size").alias("source_size"))
    targets = source_targets(totals.join(weights.select(*_source(), F.col("weight").cast("double")), KEY), most_repeats)
    words = F.round("target").cast("bigint")
    size = F.greatest("source_size", F.lit(1))
    plans = targets.withColumns({"repeats": F.floor(words / size), "rest": words % size})
    # only the range in which a source's budget ends is searched for the key
    last = ranges.join(plans.select(*KEY, "rest"), KEY).where("before <= rest and rest < before + range_size")
    within = Window.partitionBy(*KEY, "range").orderBy("key").rowsBetween(Window.unboundedPreceding, -1)
    rows = keyed.join(last.select(*KEY, "range", "before", "rest"), [*KEY, "range"])
    rows = rows.groupBy(*KEY, "range", "key", "before", "rest").agg(F.sum("size").alias("size"), F.count("*").alias("rows"))
    rows = rows.withColumn("left", F.col("rest") - F.col("before") - F.coalesce(F.sum("size").over(within), F.lit(0)))
    cuts = rows.where("0 <= left and left < size").select(*KEY, F.col("key").alias("cut_key"), F.floor(F.col("left") / F.col("rows")).alias("cut_words"))
    found = plans.join(cuts, KEY, "left")
    return stored(found.select(F.when(~F.col("absent"), F.col("name")).alias("source"), "source_size", "target", "repeats", "cut_key", "cut_words"), "mix-cuts")


def take(sizes: DataFrame, cuts: DataFrame) -> DataFrame:
    """How much of every row the mix takes.

    Returns one row per row of ``sizes``: doc_id, size, source_size, target (its source's, in words),
    repeats (whole readings), cut_words (words of one more reading) and taken (all words). A null text has
    no words and is not taken; a null source is a source of its own. No row is taken more often than the
    limit in ``cuts`` allows. An empty table gives an empty result.
    """
    plans = cuts.select(*_source(), "source_size", "target", F.col("repeats").alias("all"), "cut_key", F.col("cut_words").alias("at_cut"))
    joined = sizes.select("doc_id", "size", "key", *_source()).join(plans, KEY, "left")
    once_more = (F.col("key") < F.col("cut_key")).cast("bigint")
    at_cut = F.when(F.col("key") == F.col("cut_key"), F.least("at_cut", "size"))
    joined = joined.withColumns({"repeats": F.coalesce(F.col("all") + F.coalesce(once_more, F.lit(0)), F.lit(0)), "cut_words": F.coalesce(at_cut, F.lit(0))})
    return joined.select("doc_id", "size", "source_size", "target", "repeats", "cut_words", (F.col("size") * F.col("repeats") + F.col("cut_words")).alias("taken"))


def mixed_documents(docs: DataFrame, cuts: DataFrame, seed: int = 0) -> DataFrame:
    """The mix itself: the rows of ``docs``, with all their columns, as often as they are read.

    A source's last row ends after the words still missing. ``seed`` is that of ``document_sizes``. Texts
    without words are left out.
    """
    row = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"), "doc_id", "source", F.col("text").alias("text"), word_count("text").alias("size"), _random_key(seed).alias("key"))
    plans = cuts.select(*_source(), "repeats", "cut_key", "cut_words")
    joined = row.select("row", "text", "size", "key", *_source()).join(plans, KEY).where("size > 0")
    whole = F.col("repeats") + F.coalesce((F.col("key") < F.col("cut_key")).cast("bigint"), F.lit(0))
    start = F.array_join(F.slice(F.regexp_extract_all("text", F.lit(r"[\x20\x09-\x0D]*" + WORD), F.lit(0)), F.lit(1), F.col("cut_words").cast("int")), "")
    texts = F.array_repeat("text", whole.cast("int"))
    texts = F.when((F.col("key") == F.col("cut_key")) & (F.col("cut_words") > 0), F.concat(texts, F.array(start))).otherwise(texts)
    return joined.select("row", F.explode(texts).alias("text")).select(*(F.col("text") if c == "text" else F.col(f"row.`{c}`") for c in docs.columns))
