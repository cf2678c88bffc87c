"""Near-duplicate documents by MinHash with sequential Bayesian verification.

Texts with equal shingle sets become one class first, so copies never multiply the work. Banded
signatures then give candidate pairs. For each pair the signatures are compared batch by batch, and
the pair is dropped as soon as the posterior probability that its similarity reaches the threshold
falls under the chosen miss probability. Survivors are confirmed on their full shingle sets.

Pairs inside a bucket are not listed whole. Each bucket's members are first compared with one of them,
which makes most groups of copies one component. What is left are buckets with texts that share much but
are not linked, of which a frequently copied and changed text can have thousands. Their members are
compared by rare shingles: a document's partners share one of its rarest shingles or lack all its rare
ones, and so many lacking shingles leave room for small partners only. Both kinds are few. Only members
that this does not settle are compared with every member of another component.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rankforge.llm.scratch import stored
from rankforge.llm.skew import join_groups
from rankforge.llm.wordhash import Words, shingle_sets, text_chunks

BANDS, BAND_ROWS = 32, 5
BATCH = 32
#: A shingle is rare if at most so many documents in question have it; so many small partners may be left over.
RARE, SMALLEST = 16, 16


def _seeds(n: int) -> tuple[np.ndarray, np.ndarray]:
    values = np.random.default_rng(20240607).integers(1, 1 << 63, (2, n), dtype=np.uint64)
    return values[0] * np.uint64(2) + np.uint64(1), values[1]


def signature(shingles: np.ndarray, factors: np.ndarray, shifts: np.ndarray) -> np.ndarray:
    """MinHash values (32 bits each) of a set of 64-bit hashes; long sets are taken in pieces."""
    least = np.full(len(factors), np.iinfo(np.uint64).max, np.uint64)
    for k in range(0, len(shingles), 4096):
        part = factors[:, None] * shingles[None, k : k + 4096]
        part += shifts[:, None]
        np.minimum(least, part.min(axis=1), out=least)
    return (least >> np.uint64(32)).astype(np.uint32)


def least_matches(hashes: int, batch: int, threshold: float, miss: float) -> list[tuple[int, int]]:
    """(hashes compared, fewest equal ones to go on) for each batch.

    With a uniform prior on the similarity s, the posterior after m equal values of n is
    Beta(m + 1, n - m + 1), and P(s >= threshold) is the chance of at most m successes in n + 1
    trials at the threshold. Each batch may spend its share of the miss probability.
    """
    steps = list(range(batch, hashes + 1, batch))
    bounds = []
    for n in steps:
        below, m = 0.0, -1
        while m < n:
            below += math.comb(n + 1, m + 1) * threshold ** (m + 1) * (1 - threshold) ** (n - m)
            if below >= miss / len(steps):
                break
            m += 1
        bounds.append((n, m + 1))
    return bounds


def _sketch(size: int):
    factors, shifts = _seeds(BANDS * BAND_ROWS)

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in text_chunks(batch.column("text")):
                counts, keys, signatures = [], [], []
                for shingles in shingle_sets(Words(data, offsets), size):
                    counts.append(len(shingles))
                    keys.append(hashlib.blake2b(shingles.tobytes(), digest_size=16).digest())
                    signatures.append(signature(shingles, factors, shifts).tobytes() if len(shingles) else None)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id").slice(row, len(counts)),
                        pa.array(counts, pa.int64()),
                        pa.array(keys, pa.binary()),
                        pa.array(signatures, pa.binary()),
                    ],
                    ["doc_id", "n_shingles", "set_key", "signature"],
                )

    return sketch


def _similar_signatures(threshold: float, miss: float):
    bounds = least_matches(BANDS * BAND_ROWS, BATCH, threshold, miss)

    def prune(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pairs in frames:
            left, right = (
                np.frombuffer(b"".join(pairs[c]), np.uint32).reshape(len(pairs), -1) for c in ("sign_a", "sign_b")
            )
            rows, equal, done = np.arange(len(pairs)), np.zeros(len(pairs), np.int64), 0
            for n, least in bounds:
                equal[rows] += (left[rows, done:n] == right[rows, done:n]).sum(axis=1)
                rows, done = rows[equal[rows] >= least], n
            yield pairs.iloc[rows][["a", "b"]]

    return prune


def _equal_enough(size: int, percent: int):
    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, 256):
                part = batch.slice(first, 256)
                sets = [
                    [s for _, data, offsets in text_chunks(part.column(c)) for s in shingle_sets(Words(data, offsets), size)]
                    for c in ("text_a", "text_b")
                ]
                keep = []
                for x, y in zip(*sets):
                    both = len(np.intersect1d(x, y, assume_unique=True))
                    keep.append(both > 0 and 100 * both >= percent * (len(x) + len(y) - both))
                yield part.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return confirm


def _shingle_rows(size: int):
    def explode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in text_chunks(batch.column("text")):
                sets = list(shingle_sets(Words(data, offsets), size))
                of = np.repeat(np.arange(row, row + len(sets)), [len(s) for s in sets])
                shingles = pa.array(np.concatenate(sets).view(np.int64))
                yield pa.RecordBatch.from_arrays([batch.column("id").take(pa.array(of)), shingles], ["id", "shingle"])

    return explode


def partners_by_rare_shingles(live: DataFrame, texts: DataFrame, sizes: DataFrame, size: int, percent: int) -> DataFrame:
    """All pairs (a, b) of members of one bucket that may be linked and are of different components.

    ``live`` has id, bucket and component, ``sizes`` id and n (shingles). With r rare shingles, a document
    of n shingles shares at most n - r with one that has none of the r, which bounds that one's size.
    """
    known = live.select("id", "component").distinct().join(sizes, "id")
    schema = T.StructType([live.schema["id"], T.StructField("shingle", T.LongType())])
    shingles = stored(texts.join(known, "id", "left_semi").select("id", "text").mapInArrow(_shingle_rows(size), schema), "shingles")
    counts = shingles.groupBy("shingle").agg(F.count("*").alias("documents")).where(F.col("documents") <= RARE)
    rare = stored(shingles.join(counts, "shingle"), "rare")

    # the rarest common shingle of two linked documents is among the first of both
    place = F.row_number().over(Window.partitionBy("id").orderBy("documents", "shingle"))
    first = rare.withColumn("place", place).join(known, "id").where(f"documents > 1 and place <= n - ceil({percent} * n / 100) + 1")
    first = stored(first.select("id", "component", "shingle"), "first")
    other = first.select(F.col("id").alias("other"), F.col("component").alias("of_other"), "shingle")
    sharing = first.join(other, "shingle").where("id < other and component != of_other").select(F.col("id").alias("a"), F.col("other").alias("b"))

    lacking = known.join(rare.groupBy("id").agg(F.count("*").alias("r")), "id", "left").fillna(0, ["r"])
    reach = F.expr(f"floor((n - r) * {100 + percent} / {percent}) - n").alias("reach")
    members = stored(live.select("id", "bucket").join(lacking.select("id", "component", "n", reach), "id"), "reach")
    rank = F.row_number().over(Window.partitionBy("bucket").orderBy("n", "id"))
    small = stored(members.withColumn("rank", rank).where(F.col("rank") <= SMALLEST + 1), "small")
    next_size = small.where(F.col("rank") == SMALLEST + 1).select("bucket", F.col("n").alias("next_size"))
    members = members.join(next_size, "bucket", "left").withColumn("settled", F.expr("next_size is null or reach < next_size"))
    members = stored(members.drop("next_size"), "settled")
    other = small.where(F.col("rank") <= SMALLEST).select("bucket", F.col("id").alias("other"), F.col("component").alias("of_other"), F.col("n").alias("of_size"))
    lesser = members.where("settled").join(other, "bucket").where("component != of_other and of_size <= reach")

    # a pair is taken from the least of the buckets that it shares
    rest = members.where("not settled")
    rest = rest.join(rest.groupBy("id").agg(F.collect_set("bucket").alias("buckets")), "id")
    other = rest.select("bucket", *(F.col(c).alias(f"other_{c}") for c in ("id", "component", "n", "reach", "buckets")))
    rest = rest.join(other, "bucket").where(
        "id < other_id and component != other_component and n <= other_reach and other_n <= reach"
        " and bucket = array_min(array_intersect(buckets, other_buckets))"
    )
    lesser = lesser.select(F.least("id", "other").alias("a"), F.greatest("id", "other").alias("b"))
    return sharing.union(lesser).union(rest.select(F.col("id").alias("a"), F.col("other_id").alias("b"))).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """(id, component) for every id in ``links`` (a, b); a component is named by its smallest id.

    Each step takes the smallest label among a node and its neighbours, then the label of that
    label, so long chains shrink fast. Labels and links stay distributed.
    """
    edges = stored(
        links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct(), "edges"
    )
    labels = stored(edges.groupBy(F.col("a").alias("id")).agg(F.least(F.col("a"), F.min("b")).alias("component")), "labels")
    while True:
        near = edges.join(labels, edges.b == labels.id).groupBy("a").agg(F.min("component").alias("near"))
        hooked = labels.join(near, labels.id == near.a).select("id", F.col("component").alias("old"), F.least("component", "near").alias("label"))
        jump = hooked.select(F.col("id").alias("label"), F.col("label").alias("component"))
        labels = stored(hooked.join(jump, "label").select("id", "old", F.least("label", "component").alias("component")), "labels")
        if labels.where("old != component").isEmpty():
            return labels.select("id", "component")


def near_duplicates(
    docs: DataFrame, shingle_words: int = 5, threshold_percent: int = 80, miss: float = 1e-6
) -> DataFrame:
    """Group documents whose sets of word shingles are alike.

    Reads ``doc_id`` and ``text`` of ``docs``; other columns are ignored. Words are runs of
    non-blanks with A-Z in lower case. Two documents are linked when their shingle sets share at
    least ``threshold_percent`` of their union, and linked documents form components.

    Returns one row per input row: doc_id, n_shingles, component_id (the smallest doc_id of the
    component), kept (doc_id is component_id). A null or blank text has no shingles, is linked with
    nothing and kept. Rows that repeat a doc_id count as one document with any of their texts. A row
    without doc_id is kept with a null component. An empty table gives an empty result.
    """
    docs = docs.select("doc_id", "text")
    kind = docs.schema["doc_id"].dataType
    pair = T.StructType([T.StructField("a", kind), T.StructField("b", kind)])
    sketches = stored(
        docs.mapInArrow(
            _sketch(shingle_words),
            T.StructType([docs.schema["doc_id"], T.StructField("n_shingles", T.LongType()), T.StructField("set_key", T.BinaryType()), T.StructField("signature", T.BinaryType())]),
        ),
        "sketches",
    )
    classes = stored(
        sketches.where("n_shingles > 0 and doc_id is not null")
        .groupBy("set_key")
        .agg(F.min(F.struct("doc_id", "n_shingles", "signature")).alias("first"), F.count("*").alias("rows"))
        .select("set_key", "rows", F.col("first.doc_id").alias("id"), F.col("first.n_shingles").alias("n"), F.col("first.signature").alias("signature")),
        "classes",
    )
    width = 4 * BAND_ROWS
    bands = [F.xxhash64(F.lit(k), F.substring("signature", 1 + k * width, width)) for k in range(BANDS)]
    members = classes.select("id", F.explode(F.array(*bands)).alias("bucket"))
    shared = members.groupBy("bucket").agg(F.min("id").alias("first"), F.max("id").alias("last"), F.count("*").alias("rows")).where("first != last")
    members = stored(join_groups(members, stored(shared.drop("last"), "buckets"), "bucket", "rows"), "members")
    alike = members.select("id").distinct()
    texts = stored(docs.join(alike, docs.doc_id == alike.id, "left_semi").withColumnRenamed("doc_id", "id"), "texts")
    signatures = classes.select("id", "signature")

    def both(pairs: DataFrame, table: DataFrame, column: str, name: str) -> DataFrame:
        for side in ("a", "b"):
            pairs = pairs.join(table.select(F.col("id").alias(side), F.col(column).alias(f"{name}_{side}")), side)
        return pairs

    def linked(pairs: DataFrame) -> DataFrame:
        pairs = both(pairs, signatures, "signature", "sign").mapInPandas(_similar_signatures(threshold_percent / 100, miss), pair)
        pairs = both(pairs, texts, "text", "text")
        return stored(pairs.mapInArrow(_equal_enough(shingle_words, threshold_percent), pair), "links")

    def label(table: DataFrame, column: str, name: str) -> DataFrame:
        """Add the component of ``column`` as ``name``; an id without links is its own component."""
        if labels is None:
            return table.withColumn(name, F.col(column))
        found = labels.select(F.col("id").alias(column), F.col("component").alias(name))
        return table.join(found, column, "left").withColumn(name, F.coalesce(name, column))

    links: list[DataFrame] = []
    labels: DataFrame | None = None

    def compare(pairs: DataFrame) -> None:
        """Add the links among ``pairs`` and update the components."""
        nonlocal labels
        found = linked(pairs)
        if not found.isEmpty():
            links.append(found)
            labels = connected_components(reduce(DataFrame.union, links))

    compare(stored(members.where("first != id").select(F.col("first").alias("a"), F.col("id").alias("b")).distinct(), "pairs"))
    live = stored(label(members.select("id", "bucket"), "id", "component"), "labelled")
    several = live.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high"), F.count("*").alias("rows")).where("low != high")
    live = stored(join_groups(live, stored(several.select("bucket", "rows"), "unsettled"), "bucket", "rows"), "open")
    if not live.isEmpty():
        compare(stored(partners_by_rare_shingles(live, texts, classes.select("id", "n"), shingle_words, threshold_percent), "pairs"))

    groups = stored(label(classes.select("set_key", "id", "rows"), "id", "component_id").select("set_key", "component_id", "rows"), "groups")
    grouped = F.expr("n_shingles > 0 and doc_id is not null")
    found = join_groups(sketches.where(grouped).select("doc_id", "n_shingles", "set_key"), groups, "set_key", "rows")
    alone = sketches.where(~grouped).select("doc_id", "n_shingles", "set_key", F.lit(None).cast(kind).alias("component_id"))
    found = found.unionByName(alone)
    own = F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id"))
    return found.select("doc_id", "n_shingles", own.alias("component_id")).withColumn(
        "kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))
    )
