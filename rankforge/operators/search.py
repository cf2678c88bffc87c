"""Search over a whole collection: each query's best documents by BM25, from an inverted index.

A posting holds what a term adds to a document's score. Queries meet the documents slice by slice:

1. The best k postings of each term give every query k documents early on. The lowest of their
   scores is the query's floor: nothing below it can be a result.
2. Postings are dealt out by slices of a few ten thousand documents, and so a term that most documents hold is
   spread over many tasks. A task adds up the scores of one slice in an array, query by query, and returns the
   documents that reach the query's floor, or its best k there. No row is made for a query and a document that merely share a term.
3. The best k of all slices stay.

The result is that of scoring every document.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rankforge.functions.text import tokens
from rankforge.operators.corpus import CorpusStats
from rankforge.session import materialize, release_at_exit

#: Documents are scored in slices, and queries in blocks, of about so many.
DOCS_IN_SLICE, QUERIES_IN_BLOCK = 40_000, 20_000
SCORE_DIGITS = 9
#: Sums may differ in their last digits with the order of adding, so bounds give way by this much.
SLACK = 1e-6


def query_text(query: Column | str) -> Column:
    """A query's tokens joined by spaces: queries that differ in case or punctuation share a result."""
    return F.array_join(tokens(query), " ")


def distinct_documents(pairs: DataFrame) -> DataFrame:
    """One row per doc_id of the clean pairs: that of the smallest query_id."""
    first = pairs.groupBy("doc_id").agg(F.min("query_id").alias("query_id"))
    return pairs.join(first, ["doc_id", "query_id"], "left_semi")


def _dealt(key: str, rows: int, size: int) -> tuple[Column, int]:
    """The number of the part that ``key`` belongs to, and how many parts of about ``size`` keys there are."""
    parts = max(1, math.ceil(rows / size))
    return F.pmod(F.xxhash64(key), F.lit(parts)).cast("int"), parts


def postings(docs: DataFrame, terms: DataFrame, stats: CorpusStats) -> DataFrame:
    """(term, doc_id, part) of every document that holds one of ``terms``: its part in the BM25 score."""
    idf = stats.idf_table().where("idf_full > 0").join(terms, "term", "left_semi").select("term", "idf_full")
    words = docs.select("doc_id", F.concat(tokens("doc_title"), tokens("doc_body")).alias("words"))
    found = words.select("doc_id", F.size("words").alias("length"), F.explode("words").alias("term")).join(idf, "term")
    counts = found.groupBy("term", "doc_id", "length", "idf_full").agg(F.count(F.lit(1)).cast("double").alias("n"))
    k1, b = stats.k1, stats.b
    usual = F.lit(k1) * (F.lit(1.0 - b) + F.lit(b) * F.col("length") / F.lit(stats.avgdl_full or 1.0))
    part = F.col("idf_full") * (F.col("n") * (k1 + 1.0)) / (F.col("n") + usual + F.lit(1e-9))
    return counts.select("term", "doc_id", part.alias("part"))


def _floors(wanted: DataFrame, index: DataFrame, k: int) -> DataFrame:
    """(query, floor): the k-th best score among the best postings of the query's terms; absent with fewer than k."""
    by_part = Window.partitionBy("term").orderBy(F.col("part").desc(), "doc_id")
    best = index.withColumn("place", F.row_number().over(by_part)).where(F.col("place") <= k)
    scores = wanted.join(best, "term").groupBy("query", "doc_id").agg(F.sum("part").alias("score"))
    by_score = Window.partitionBy("query").orderBy(F.col("score").desc())
    return scores.withColumn("place", F.row_number().over(by_score)).where(F.col("place") == k) \
        .select("query", F.col("score").alias("floor"))


def _best_in_slice(k: int):
    """An Arrow function of a slice's postings and a block of queries: (query, doc_id, score) of all that may be among a query's best ``k``."""

    def best(postings: pa.Table, queries: pa.Table) -> pa.Table:
        found = {"query": [], "doc": [], "score": []}
        coded = [postings[name].combine_chunks().dictionary_encode() for name in ("term", "doc_id")]
        coded = [c.combine_chunks() if isinstance(c, pa.ChunkedArray) else c for c in coded]
        term, doc = (c.indices.to_numpy() for c in coded)
        by_term = np.argsort(term, kind="stable")
        doc, part = doc[by_term], postings["part"].to_numpy()[by_term]
        ends = np.cumsum(np.bincount(term, minlength=len(coded[0].dictionary)))
        place = {t: slice(end - n, end) for t, end, n in zip(coded[0].dictionary.to_pylist(), ends, np.diff(ends, prepend=0))}
        scores = np.zeros(len(coded[1].dictionary))
        for number, (terms, floor) in enumerate(zip(queries["terms"].to_pylist(), queries["floor"].to_pylist())):
            at = [place[t] for t in terms if t in place]
            for a in at:
                scores[doc[a]] += part[a]
            high = np.flatnonzero(scores >= max(floor - SLACK, np.finfo(float).tiny)) if at else np.zeros(0, np.int64)
            if len(high) > k:
                high = high[scores[high] >= np.partition(scores[high], -k)[-k] - SLACK]
            found["query"].append(np.full(len(high), number))
            found["doc"].append(high)
            found["score"].append(scores[high])
            for a in at:
                scores[doc[a]] = 0.0
        number, high, score = (np.concatenate([np.zeros(0, kind), *found[name]]) for name, kind in (("query", np.int64), ("doc", np.int64), ("score", float)))
        return pa.table({"query": queries["query"].take(pa.array(number)), "doc_id": coded[1].dictionary.take(pa.array(high)), "score": pa.array(score)})

    return best


def search(queries: DataFrame, docs: DataFrame, stats: CorpusStats, k: int = 100) -> DataFrame:
    """The ``k`` best documents of every query: query, doc_id, bm25_score and bm25_rank (from 1).

    ``queries`` has ``query``, texts as ``query_text`` gives them; ``docs`` has doc_id, doc_title and doc_body,
    one row per document. Scores are rounded and above 0; ties go by doc_id. A query without known terms
    finds nothing.
    """
    wanted = queries.select("query").distinct().select("query", F.explode(F.array_distinct(tokens("query"))).alias("term"))
    index, path = materialize(postings(docs, wanted.select("term").distinct(), stats), "postings")
    release_at_exit(index.sparkSession, path)
    asked = wanted.groupBy("query").agg(F.collect_list("term").alias("terms")).join(_floors(wanted, index, k), "query", "left")
    asked, path = materialize(asked.select("query", "terms", F.coalesce("floor", F.lit(0.0)).alias("floor")), "searched-queries")
    release_at_exit(index.sparkSession, path)

    of_doc, slices = _dealt("doc_id", index.agg(F.approx_count_distinct("doc_id")).first()[0], DOCS_IN_SLICE)
    of_query, blocks = _dealt("query", asked.count(), QUERIES_IN_BLOCK)
    every_block, every_slice = (F.explode(F.sequence(F.lit(0), F.lit(n - 1))).alias(name) for n, name in ((blocks, "block"), (slices, "slice")))
    parts = index.select(of_doc.alias("slice"), every_block, "term", "doc_id", "part").groupBy("slice", "block")
    met = asked.select(every_slice, of_query.alias("block"), "query", "terms", "floor").groupBy("slice", "block")
    scores = parts.cogroup(met).applyInArrow(_best_in_slice(k), "query string, doc_id string, score double")
    scores = scores.select("query", "doc_id", F.round("score", SCORE_DIGITS).alias("bm25_score"))
    best_first = Window.partitionBy("query").orderBy(F.col("bm25_score").desc(), "doc_id")
    return scores.where("bm25_score > 0").withColumn("bm25_rank", F.row_number().over(best_first)).where(F.col("bm25_rank") <= k)
