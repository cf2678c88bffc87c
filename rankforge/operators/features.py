"""The 25 ranking features of a pair table.

Plan shape (all lazy, left joins only, one output row per input row):

1. Per pair row: query, title and body are tokenized once; for each distinct
   query term its frequency in title and body is counted inside the row. Then
   the texts are dropped, so whatever moves later carries numbers, not résumés.
2. The four idf values of each query term are looked up within the row, as the terms of all queries are few enough
   to go to every task. Only where they are too many, a table of the distinct query texts is joined instead. This yields the
   three BM25 scores, exact-match fractions, IDF overlap and the cosine's dot product.
3. Only the cosine's document norm needs the idf of every document term. It
   is computed once per distinct full text (keyed by two 64-bit content
   hashes), then joined back after the text columns have been dropped, so
   that shuffle carries numbers, not résumés.
4. ``dwell_norm`` divides by the query's largest dwell time: a partial
   aggregate per query, joined back by query id.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rankforge.functions import quality as Q
from rankforge.functions import signals as S
from rankforge.functions.text import bigrams, full_text, term_frequency, tokens
from rankforge.operators.corpus import CorpusStats, norm_parts
from rankforge.schema import ALL_FEATURES, BM25_FEATURES, SIGNAL_FEATURES
from rankforge.session import LOOKUP_ROWS, materialize, narrow_lookup, release_at_exit

KEY = ["query_id", "doc_id"]
TEXT_KEY = ["_h1", "_h2"]
#: The idf values of a query term, and what a term outside the vocabulary has.
WEIGHTS = {"idf_title": 0.0, "idf_body": 0.0, "idf_full": 0.0, "tfidf_idf": 1.0}


def text_key(title: Column | str = "doc_title", body: Column | str = "doc_body") -> list[Column]:
    """Two independent 64-bit hashes of the full text, a 128-bit content key."""
    ft = full_text(title, body)
    return [F.xxhash64(ft).alias("_h1"), F.xxhash64(F.concat(F.lit("\u0001"), ft)).alias("_h2")]


def query_table(queries: DataFrame, stats: CorpusStats) -> DataFrame:
    """One row per distinct query text: terms with idf, token count and TF-IDF norm."""
    qt = queries.select("query").distinct().select("query", tokens("query").alias("_qt"))
    terms = (
        qt.select("query", F.explode("_qt").alias("term"))
        .groupBy("query", "term").agg(F.count(F.lit(1)).alias("qc"))
    )
    idf = stats.idf_table().select("term", "idf_title", "idf_body", "idf_full", "tfidf_idf")
    terms = terms.join(idf, "term", "left")
    per_query = terms.groupBy("query").agg(
        F.array_sort(F.collect_list(F.struct(
            F.col("term"), F.col("qc"),
            F.coalesce("idf_title", F.lit(0.0)).alias("idf_title"),
            F.coalesce("idf_body", F.lit(0.0)).alias("idf_body"),
            F.coalesce("idf_full", F.lit(0.0)).alias("idf_full"),
            F.coalesce("tfidf_idf", F.lit(1.0)).alias("tfidf_idf"),
        ))).alias("_qterms"),
    )
    out = qt.join(per_query, "query", "left").select(
        "query",
        F.coalesce("_qterms", F.array().cast(per_query.schema["_qterms"].dataType)).alias("_qterms"),
        F.size("_qt").alias("_qlen"),
    )
    return out.withColumn("_qnorm", _query_norm())


def _query_norm() -> Column:
    """The TF-IDF norm of a query with ``_qterms`` and ``_qlen``."""
    qlen = F.when(F.col("_qlen") > 1, F.col("_qlen")).otherwise(F.lit(1)).cast("double")
    return F.sqrt(F.aggregate(
        "_qterms", F.lit(0.0),
        lambda acc, x: acc + F.pow(x["qc"].cast("double") / qlen * x["tfidf_idf"], 2.0),
    ))


def query_term_weights(queries: DataFrame, stats: CorpusStats):
    """An Arrow function from lists of query terms to their idf values; None if the queries have too many terms to send."""
    terms = queries.select(F.explode(tokens("query")).alias("term")).distinct()
    found = stats.idf_table().join(terms, "term", "left_semi").select("term", *WEIGHTS).limit(LOOKUP_ROWS + 1).toArrow().combine_chunks()
    if len(found) > LOOKUP_ROWS:
        return None
    known = pa.array(found["term"].to_pylist(), pa.string())
    values = {name: np.append(found[name].to_numpy(), other) for name, other in WEIGHTS.items()}

    @F.arrow_udf(f"array<struct<{', '.join(f'{name}: double' for name in WEIGHTS)}>>")
    def weights(terms: pa.Array) -> pa.Array:
        place = pc.fill_null(pc.index_in(terms.flatten().cast(pa.string()), value_set=known), len(known)).to_numpy()
        offsets = np.append(0, np.cumsum(pc.list_value_length(terms).to_numpy())).astype(np.int32)
        return pa.ListArray.from_arrays(pa.array(offsets), pa.StructArray.from_arrays([pa.array(v[place]) for v in values.values()], list(values)))

    return weights


def term_counts(toks: Column) -> Column:
    """Each distinct token of an array once, with how often it occurs: structs (term, n) in order of the terms."""
    def starts(t: Column) -> Column:
        first = F.filter(F.sequence(F.lit(0), F.size(t) - 1), lambda i: (i == 0) | (F.get(t, i) != F.get(t, i - 1)))
        return F.struct(t.alias("t"), first.alias("at"))

    def runs(x: Column) -> Column:
        return F.transform(x["at"], lambda at, k: F.struct(
            F.get(x["t"], at).alias("term"), (F.coalesce(F.get(x["at"], k + 1), F.size(x["t"])) - at).alias("n")))

    # what a lambda is given is computed once, however often the lambda uses it
    filled = F.filter(F.array(F.sort_array(toks)), lambda t: F.size(t) > 0)
    return F.flatten(F.transform(F.transform(filled, starts), runs))


def document_norms(pairs: DataFrame, stats: CorpusStats) -> DataFrame:
    """TF-IDF norm of each distinct full text, keyed by its content hash.

    Each row sums up the weights of its common terms by itself. Only its rare terms are moved to the
    vocabulary, along with the row's own sum, so the rows that move are few for each text. Copies of a text add the same
    sum each, and are counted to divide by.
    """
    common = stats.common_terms
    docs = pairs.select(*text_key(), norm_parts(common)(F.concat(tokens("doc_title"), tokens("doc_body"))).alias("_p"))
    if common.complete:
        return docs.select(*TEXT_KEY, F.col("_p.known").alias("_w")).groupBy(*TEXT_KEY).agg(F.sqrt(F.max("_w")).alias("_dnorm"))
    # a key that is no term keeps the rows' own sums apart from each other in the join
    own = F.struct(F.concat(F.lit("#"), F.col("_h1").cast("string")).alias("term"), F.sqrt("_p.known").alias("share"), F.lit(1).alias("text"))
    rare = F.transform("_p.rare", lambda x: F.struct(x["term"].alias("term"), x["share"].alias("share"), F.lit(0).alias("text")))
    parts = docs.select(*TEXT_KEY, F.explode(F.concat(F.array(own), rare)).alias("_c")).select(*TEXT_KEY, "_c.*")
    w = F.col("share") * F.coalesce("tfidf_idf", F.lit(1.0))
    parts = parts.join(stats.idf_table().select("term", "tfidf_idf"), "term", "left")
    return parts.groupBy(*TEXT_KEY).agg(F.sqrt(F.sum(w * w) / F.sum("text")).alias("_dnorm"))


def _bm25(tf_arr: Column, idf_field: str, tf_expr, dl: Column, avgdl: float, k1: float, b: float) -> Column:
    if avgdl == 0:
        return F.lit(0.0)
    length_norm = F.lit(k1) * (F.lit(1.0 - b) + F.lit(b) * dl.cast("double") / F.lit(avgdl))
    return F.aggregate(
        tf_arr, F.lit(0.0),
        lambda acc, x: acc + x[idf_field] * (tf_expr(x).cast("double") * F.lit(k1 + 1.0))
        / (tf_expr(x).cast("double") + length_norm + F.lit(1e-9)),
    )


def text_counts(pairs: DataFrame) -> DataFrame:
    """Add what the features need of each row's texts: how often each query term occurs, lengths, and bigram coverage."""
    df = pairs.withColumns({"_tt": tokens("doc_title"), "_bt": tokens("doc_body"), "_qt": tokens("query")})
    df = df.withColumn("_qbigrams", bigrams("_qt"))
    tt, bt, grams = F.col("_tt"), F.col("_bt"), F.col("_qbigrams")
    joined = F.array_join(F.concat(tt, bt), " ")
    return df.withColumns({
        "_found": F.transform(F.array_sort(F.array_distinct("_qt")), lambda t: F.struct(
            term_frequency(tt, t).alias("tf_t"), term_frequency(bt, t).alias("tf_b"))),
        "_dl_t": F.size(tt),
        "_dl_b": F.size(bt),
        "_coverage": F.when(F.size(grams) > 0, F.size(F.filter(grams, lambda g: F.instr(joined, g) > 0)) / F.size(grams)),
    })


def row_text_features(df: DataFrame, stats: CorpusStats) -> DataFrame:
    """Add BM25 x3, the five text features' per-row parts and the cosine dot product.

    ``df`` must already carry the columns of ``text_counts`` and the query table; both list the terms in order.
    """
    df = df.withColumn("_tf", F.zip_with("_qterms", "_found", lambda q, found: F.struct(
        q["qc"].alias("qc"),
        q["idf_title"].alias("idf_title"), q["idf_body"].alias("idf_body"),
        q["idf_full"].alias("idf_full"), q["tfidf_idf"].alias("tfidf_idf"),
        found["tf_t"].alias("tf_t"), found["tf_b"].alias("tf_b"),
    )))
    tf = F.col("_tf")
    dl_t, dl_b = F.col("_dl_t"), F.col("_dl_b")
    k1, b = stats.k1, stats.b
    n_q = F.size(tf)
    common_full = F.size(F.filter(tf, lambda x: (x["tf_t"] + x["tf_b"]) > 0))
    common_title = F.size(F.filter(tf, lambda x: x["tf_t"] > 0))
    qlen = F.when(F.col("_qlen") > 1, F.col("_qlen")).otherwise(F.lit(1)).cast("double")
    dlen = F.when(dl_t + dl_b > 1, dl_t + dl_b).otherwise(F.lit(1)).cast("double")
    dot = F.aggregate(
        tf, F.lit(0.0),
        lambda acc, x: acc + (x["qc"].cast("double") / qlen * x["tfidf_idf"])
        * ((x["tf_t"] + x["tf_b"]).cast("double") / dlen * x["tfidf_idf"]),
    )
    overlap = F.aggregate(
        tf, F.lit(0.0),
        lambda acc, x: acc + F.when((x["tf_t"] + x["tf_b"]) > 0, x["tfidf_idf"]).otherwise(F.lit(0.0)),
    )
    exact = F.when(n_q > 0, common_full / n_q).otherwise(F.lit(0.0))
    return df.withColumns({
        "bm25_title": _bm25(tf, "idf_title", lambda x: x["tf_t"], dl_t, stats.avgdl_title, k1, b),
        "bm25_body": _bm25(tf, "idf_body", lambda x: x["tf_b"], dl_b, stats.avgdl_body, k1, b),
        "bm25_full": _bm25(tf, "idf_full", lambda x: x["tf_t"] + x["tf_b"], dl_t + dl_b,
                           stats.avgdl_full, k1, b),
        "exact_match_frac": exact,
        "query_coverage": F.coalesce("_coverage", exact),
        "idf_weighted_overlap": overlap,
        "title_exact_match": F.when(n_q > 0, common_title / n_q).otherwise(F.lit(0.0)),
        "_common": common_full,
        "_dot": dot,
    })


def signal_columns(df: DataFrame, max_dwell_col: str = "_max_dwell") -> DataFrame:
    """Add the derived engagement features; nulls stay null."""
    dn = S.dwell_norm(F.col("dwell_time_sec"), F.col(max_dwell_col))
    adj = S.ctr_position_adj(F.col("ctr"), F.col("avg_position"))
    df = df.withColumns({
        "ctr_logodds": S.ctr_logodds(F.col("ctr")),
        "log_dwell": S.log1p(F.col("dwell_time_sec")),
        "dwell_norm": dn,
        "ctr_position_adj": adj,
        "log_clicks": S.log1p(F.col("clicks")),
        "log_impressions": S.log1p(F.col("impressions")),
    })
    return df.withColumn("engagement_score", S.engagement_score(
        F.col("ctr_position_adj"), F.col("dwell_norm"), F.col("skip_rate"),
        F.col("conversion_rate"), F.col("bookmark_rate")))


def quality_columns(df: DataFrame) -> DataFrame:
    """Add the four document-quality features."""
    return df.withColumns({
        "log_doc_len": Q.log_doc_len(F.col("doc_body")),
        "years_exp_norm": Q.years_exp_norm(F.col("years_exp")),
        "bullet_density": Q.bullet_density(F.col("num_bullets"), F.col("doc_body")),
        "skill_count": Q.skill_count(F.col("doc_skills")),
    })


def query_max_dwell(pairs: DataFrame, group_col: str = "query_id") -> DataFrame:
    """Largest non-null dwell time per group (partial aggregation absorbs a huge group)."""
    return pairs.groupBy(group_col).agg(F.max("dwell_time_sec").alias("_max_dwell"))


def stored_lookup(table: DataFrame, name: str) -> DataFrame:
    """``table`` written to the shared checkpoint folder until the session ends.

    Spark then knows its size before a join and leaves the other side, with its long texts, where it is if
    the table is small.
    """
    table, path = materialize(table, name)
    release_at_exit(table.sparkSession, path)
    return table


def _with_query_info(pairs: DataFrame, stats: CorpusStats, carry: list[str]) -> DataFrame:
    """The ``carry`` columns with each row's text counts and query information; the texts stay behind."""
    weights = query_term_weights(pairs, stats)
    if weights is not None:
        counts = text_counts(pairs).select(*carry, *text_key(), "_found", "_dl_t", "_dl_b", "_coverage", "_qt", F.array_sort(F.array_distinct("_qt")).alias("_words"))
        qterms = F.zip_with("_words", "_idf", lambda t, idf: F.struct(t.alias("term"), term_frequency(F.col("_qt"), t).alias("qc"), *(idf[name].alias(name) for name in WEIGHTS)))
        counts = counts.withColumn("_idf", weights("_words")).withColumns({"_qterms": qterms, "_qlen": F.size("_qt")})
        return counts.withColumn("_qnorm", _query_norm()).drop("_qt", "_words", "_idf")
    qtab = stored_lookup(query_table(pairs, stats), "queries")
    counts = text_counts(pairs).select(*carry, F.col("query").alias("_query"), *text_key(), "_found", "_dl_t", "_dl_b", "_coverage")
    return counts.join(qtab.withColumnRenamed("query", "_query"), "_query", "left").withColumns({
        "_qterms": F.coalesce("_qterms", F.array().cast(qtab.schema["_qterms"].dataType)),
        "_qlen": F.coalesce("_qlen", F.lit(0)),
        "_qnorm": F.coalesce("_qnorm", F.lit(0.0)),
    })


def _cosine() -> Column:
    return F.when(
        F.col("_common") > 0,
        F.col("_dot") / (F.col("_qnorm") * F.col("_dnorm") + F.lit(1e-9)),
    ).otherwise(F.lit(0.0))


TEXT_MATCH = BM25_FEATURES + ["exact_match_frac", "query_coverage", "idf_weighted_overlap",
                              "title_exact_match"]


def text_match_features(pairs: DataFrame, stats: CorpusStats, cosine: bool = True) -> DataFrame:
    """KEY, the three BM25 scores and the five text-match features (cosine optional)."""
    feats = row_text_features(_with_query_info(pairs, stats, KEY), stats)
    if not cosine:
        return feats.select(*KEY, *TEXT_MATCH)
    feats = feats.select(*KEY, *TEXT_KEY, "_qnorm", "_common", "_dot", *TEXT_MATCH)
    feats = feats.join(document_norms(pairs, stats), TEXT_KEY, "left")
    return feats.select(*KEY, *TEXT_MATCH, _cosine().alias("tfidf_cosine"))


def raw_features(pairs: DataFrame, stats: CorpusStats, group_col: str = "query_id",
                 keep: list[str] | None = None) -> DataFrame:
    """All 25 features before filling, with ``KEY`` and the columns in ``keep``.

    ``group_col`` is the list that ``dwell_norm`` normalizes over (the query
    for judged pairs, the request for live candidates).
    """
    keep = list(keep or [])
    carry = list(dict.fromkeys(KEY + [group_col] + keep))
    own = [
        "ctr", "dwell_time_sec", "skip_rate", "conversion_rate", "bookmark_rate",
        "avg_position", "clicks", "impressions",
        "log_doc_len", "years_exp_norm", "bullet_density", "skill_count",
    ]
    base = _with_query_info(quality_columns(pairs), stats, list(dict.fromkeys(carry + own)))
    feats = row_text_features(base, stats).select(*carry, *TEXT_KEY, "_qnorm", "_common", "_dot", *TEXT_MATCH, *(c for c in own if c not in carry))
    feats = feats.join(narrow_lookup(stored_lookup(query_max_dwell(pairs, group_col), "longest-dwell")), group_col, "left")
    feats = signal_columns(feats)
    feats = feats.join(document_norms(pairs, stats), TEXT_KEY, "left")
    feats = feats.withColumn("tfidf_cosine", _cosine())
    return feats.select(*carry, *ALL_FEATURES)


def assemble(features: DataFrame, passthrough: list[str]) -> DataFrame:
    """Fill missing feature values with 0 and round each to the nearest float32."""
    cols = [F.coalesce(F.col(c).cast("double"), F.lit(0.0)).cast("float").alias(c) for c in ALL_FEATURES]
    return features.select(*passthrough, *cols)


class FeatureModel:
    """Fitted corpus statistics that turn any pair table into the feature matrix."""

    def __init__(self, stats: CorpusStats):
        self.stats = stats

    @classmethod
    def fit(cls, train_pairs: DataFrame, materialize: bool = True) -> "FeatureModel":
        from rankforge.operators.corpus import fit_corpus
        return cls(fit_corpus(train_pairs, materialize=materialize))

    def raw(self, pairs: DataFrame, group_col: str = "query_id", keep: list[str] | None = None) -> DataFrame:
        return raw_features(pairs, self.stats, group_col, keep)

    def transform(self, pairs: DataFrame, group_col: str = "query_id",
                  keep: list[str] | None = None) -> DataFrame:
        """Keys, ``keep`` columns (``relevance`` by default) and 25 float features."""
        keep = ["relevance"] if keep is None else keep
        carry = list(dict.fromkeys(KEY + keep))
        return assemble(self.raw(pairs, group_col, keep), carry)

    def save(self, path: str) -> None:
        self.stats.save(path)

    @classmethod
    def load(cls, spark, path: str) -> "FeatureModel":
        return cls(CorpusStats.load(spark, path))


def user_signal_features(pairs: DataFrame) -> DataFrame:
    """The 13 engagement features of every pair, nulls kept."""
    df = pairs.join(query_max_dwell(pairs), "query_id", "left")
    return signal_columns(df).select(*KEY, *SIGNAL_FEATURES)
