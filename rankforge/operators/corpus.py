"""Corpus statistics for BM25 and TF-IDF, fitted in one pass over the pairs.

``N`` counts pair rows, so a résumé judged for three queries counts three
times in ``N``, in document frequencies and in mean lengths. One explode of
each row's distinct terms, tagged with the fields they occur in, feeds a
single ``groupBy(term)`` whose map-side partial aggregation absorbs the
skew of very common terms. The vocabulary is written to shared storage at
fit time, so later joins read it instead of re-tokenizing the corpus; only
four scalars reach the driver.
"""

from __future__ import annotations

import json
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rankforge.functions.text import tokens
from rankforge.session import scratch_path

K1 = 1.5
B = 0.75

#: So many terms, of a few dozen bytes each, go to every task; they make up nearly all words of a collection.
COMMON_TERMS = 200_000

VOCAB_SCHEMA = T.StructType([
    T.StructField("term", T.StringType(), True),
    T.StructField("df_title", T.LongType(), True),
    T.StructField("df_body", T.LongType(), True),
    T.StructField("df_full", T.LongType(), True),
])


def bm25_idf(df: Column, n_rows: int) -> Column:
    """ln((N - df + 0.5)/(df + 0.5) + 1), exactly 0 where the term never occurs."""
    value = F.log((F.lit(n_rows) - df + F.lit(0.5)) / (df + F.lit(0.5)) + F.lit(1.0))
    return F.when(df > 0, value).otherwise(F.lit(0.0))


def smoothed_idf(df: Column, n_rows: int) -> Column:
    """ln((N + 1)/(df + 1)) + 1, the TF-IDF weight of a term."""
    return F.log(F.lit(float(n_rows + 1)) / (df + F.lit(1)).cast("double")) + F.lit(1.0)


def field_term_rows(pairs: DataFrame) -> DataFrame:
    """One row per (pair row, distinct term) with flags for title and body."""
    t = F.array_distinct(tokens("doc_title"))
    b = F.array_distinct(tokens("doc_body"))
    step = pairs.select(t.alias("_t"), b.alias("_b"))

    def tagged(arr: Column, in_title: int, in_body: int) -> Column:
        return F.transform(arr, lambda x: F.struct(
            x.alias("term"), F.lit(in_title).alias("in_title"), F.lit(in_body).alias("in_body")))

    entries = F.concat(
        tagged(F.array_intersect("_t", "_b"), 1, 1),
        tagged(F.array_except("_t", "_b"), 1, 0),
        tagged(F.array_except("_b", "_t"), 0, 1),
    )
    return step.select(F.explode(entries).alias("e")).select("e.*")


def vocabulary(pairs: DataFrame) -> DataFrame:
    """term, df_title, df_body, df_full over the given pairs."""
    return (
        field_term_rows(pairs)
        .groupBy("term")
        .agg(
            F.sum("in_title").cast("long").alias("df_title"),
            F.sum("in_body").cast("long").alias("df_body"),
            F.count(F.lit(1)).alias("df_full"),
        )
    )


def length_stats(pairs: DataFrame) -> dict:
    """Row count and mean token counts of title, body and full text (1.0 without rows)."""
    lt = F.size(tokens("doc_title"))
    lb = F.size(tokens("doc_body"))
    row = pairs.select(lt.alias("lt"), lb.alias("lb")).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("lt").alias("t"), F.avg("lb").alias("b"), F.avg(F.col("lt") + F.col("lb")).alias("f"),
    ).first()
    n = int(row["n"])
    if n == 0:
        return {"n_rows": 0, "avgdl_title": 1.0, "avgdl_body": 1.0, "avgdl_full": 1.0}
    return {"n_rows": n, "avgdl_title": float(row["t"]), "avgdl_body": float(row["b"]),
            "avgdl_full": float(row["f"])}


@dataclass
class CommonTerms:
    """Terms and their TF-IDF idf. If they are ``complete``, all other terms are unknown and weigh 1."""

    terms: pa.Array
    idf: np.ndarray
    complete: bool

    def look_up(self, tokens: pa.Array) -> tuple[np.ndarray, pa.Array, np.ndarray, np.ndarray]:
        """Row, term, share of the row's tokens and idf of each distinct term in each row; the idf of a term to look up elsewhere is NaN."""
        flat = tokens.flatten().dictionary_encode()
        sizes = pc.fill_null(pc.list_value_length(tokens), 0).to_numpy(zero_copy_only=False).astype(np.int64)
        width = max(1, len(flat.dictionary))
        found, count = np.unique(np.repeat(np.arange(len(tokens)), sizes) * width + flat.indices.to_numpy(), return_counts=True)
        row, code = np.divmod(found, width)
        place = pc.fill_null(pc.index_in(flat.dictionary, value_set=self.terms.cast(flat.dictionary.type)), len(self.terms)).to_numpy()
        idf = np.append(self.idf, 1.0 if self.complete else np.nan)[place]
        return row, flat.dictionary.take(pa.array(code)), count / sizes[row], idf[code]


@dataclass
class CorpusStats:
    """Fitted statistics: the vocabulary table plus N and the three mean lengths."""

    vocabulary: DataFrame
    n_rows: int
    avgdl_title: float
    avgdl_body: float
    avgdl_full: float
    n_terms: int
    k1: float = K1
    b: float = B

    def idf_table(self) -> DataFrame:
        """Vocabulary with the BM25 idf of each field and the smoothed TF-IDF idf."""
        n = self.n_rows
        return self.vocabulary.select(
            "term", "df_title", "df_body", "df_full",
            bm25_idf(F.col("df_title"), n).alias("idf_title"),
            bm25_idf(F.col("df_body"), n).alias("idf_body"),
            bm25_idf(F.col("df_full"), n).alias("idf_full"),
            smoothed_idf(F.col("df_full"), n).alias("tfidf_idf"),
        )

    @cached_property
    def common_terms(self) -> CommonTerms:
        """The most frequent terms with their TF-IDF idf, for use within tasks."""
        best = self.idf_table().orderBy(F.col("df_full").desc(), "term").limit(COMMON_TERMS)
        found = best.select("term", "tfidf_idf").toArrow().combine_chunks()
        term, idf = (c.combine_chunks() if isinstance(c, pa.ChunkedArray) else c for c in found.columns)
        return CommonTerms(term, idf.to_numpy(), self.n_terms <= COMMON_TERMS)

    def scalars(self) -> dict:
        return {"n_rows": self.n_rows, "avgdl_title": self.avgdl_title,
                "avgdl_body": self.avgdl_body, "avgdl_full": self.avgdl_full,
                "k1": self.k1, "b": self.b}

    def with_scalars(self) -> DataFrame:
        """The vocabulary with the fitted scalars repeated on each row."""
        s = self.scalars()
        return self.vocabulary.select(
            "term", "df_title", "df_body", "df_full",
            F.lit(s["n_rows"]).cast("long").alias("n_rows"),
            F.lit(s["avgdl_title"]).alias("avgdl_title"),
            F.lit(s["avgdl_body"]).alias("avgdl_body"),
            F.lit(s["avgdl_full"]).alias("avgdl_full"),
        )

    def save(self, path: str) -> None:
        """Write the vocabulary and a one-row scalar table (with k1 and b), replacing earlier output."""
        spark = self.vocabulary.sparkSession
        root = path.rstrip("/")
        self.vocabulary.write.mode("overwrite").parquet(f"{root}/vocabulary")
        s = self.scalars()
        s["n_terms"] = self.n_terms
        spark.createDataFrame([s]).select(
            F.col("n_rows").cast("long"), F.col("avgdl_title").cast("double"),
            F.col("avgdl_body").cast("double"), F.col("avgdl_full").cast("double"),
            F.col("k1").cast("double"), F.col("b").cast("double"), F.col("n_terms").cast("long"),
        ).coalesce(1).write.mode("overwrite").parquet(f"{root}/scalars")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "CorpusStats":
        root = path.rstrip("/")
        s = spark.read.parquet(f"{root}/scalars").first()
        vocab = spark.read.schema(VOCAB_SCHEMA).parquet(f"{root}/vocabulary")
        return cls(vocab, int(s["n_rows"]), float(s["avgdl_title"]), float(s["avgdl_body"]),
                   float(s["avgdl_full"]), int(s["n_terms"]), float(s["k1"]), float(s["b"]))

    def describe(self) -> str:
        return json.dumps({**self.scalars(), "n_terms": self.n_terms})


def _lists(row: np.ndarray, size: int, columns: dict[str, pa.Array]) -> pa.Array:
    """Structs of ``columns`` as one list for each of ``size`` rows; ``row`` ascends."""
    offsets = np.searchsorted(row, np.arange(size + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.StructArray.from_arrays(list(columns.values()), list(columns)))


def weighted_terms(common: CommonTerms):
    """An Arrow function of a token array: its distinct terms, their share of the tokens, and their idf (null: to look up)."""

    @F.arrow_udf("array<struct<term: string, share: double, idf: double>>")
    def terms(tokens: pa.Array) -> pa.Array:
        row, term, share, idf = common.look_up(tokens)
        return _lists(row, len(tokens), {"term": term, "share": pa.array(share), "idf": pa.array(idf, from_pandas=True)})

    return terms


def norm_parts(common: CommonTerms):
    """An Arrow function of a token array: the sum of its squared weights, and its terms to look up with their share."""

    @F.arrow_udf("struct<known: double, rare: array<struct<term: string, share: double>>>")
    def parts(tokens: pa.Array) -> pa.Array:
        row, term, share, idf = common.look_up(tokens)
        rare = np.isnan(idf)
        known = np.bincount(row, np.where(rare, 0.0, share * idf) ** 2, len(tokens))
        at = np.flatnonzero(rare)
        lists = _lists(row[at], len(tokens), {"term": term.take(pa.array(at)), "share": pa.array(share[at])})
        return pa.StructArray.from_arrays([pa.array(known), lists], ["known", "rare"])

    return parts


def fit_corpus(pairs: DataFrame, materialize: bool = True) -> CorpusStats:
    """Fit the statistics on ``pairs``.

    With ``materialize`` the vocabulary is written under the shared
    checkpoint folder and read back, which cuts its lineage; otherwise it
    stays a lazy plan and its size is counted once.
    """
    spark = pairs.sparkSession
    scal = length_stats(pairs)
    vocab = vocabulary(pairs)
    if materialize:
        path = scratch_path(spark, "vocabulary")
        vocab.write.mode("overwrite").parquet(path)
        vocab = spark.read.schema(VOCAB_SCHEMA).parquet(path)
    n_terms = vocab.count()
    return CorpusStats(vocab, scal["n_rows"], scal["avgdl_title"], scal["avgdl_body"],
                       scal["avgdl_full"], int(n_terms))
