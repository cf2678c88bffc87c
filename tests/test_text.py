"""Corpus statistics, BM25 and text-match jobs against their DuckDB reference SQL."""

import pytest
from pyspark.sql import functions as F

from conftest import assert_same_rows
from rankforge.operators import corpus, features
from rankforge.operators.features import document_norms, term_counts
from rankforge.plans import text_jobs
from rankforge.plans.common import all_pairs_model, clean

CASES = [
    ("corpus_stats", text_jobs.CORPUS_STATS_SQL),
    ("bm25_idf", text_jobs.BM25_IDF_SQL),
    ("bm25_field_stats", text_jobs.BM25_FIELD_STATS_SQL),
    ("tfidf_idf", text_jobs.TFIDF_IDF_SQL),
    ("feature_fit", text_jobs.FEATURE_FIT_SQL),
    ("feature_model_io", text_jobs.FEATURE_MODEL_IO_SQL),
    ("bm25_score", text_jobs.BM25_SCORE_SQL),
    ("bm25_features", text_jobs.BM25_FEATURES_SQL),
    ("bm25_rank", text_jobs.BM25_RANK_SQL),
    ("bm25_baseline", text_jobs.BM25_BASELINE_SQL),
    ("tfidf_vectors", text_jobs.TFIDF_VECTORS_SQL),
    ("tfidf_cosine", text_jobs.TFIDF_COSINE_SQL),
    ("exact_match_frac", text_jobs.EXACT_MATCH_FRAC_SQL),
    ("query_coverage", text_jobs.QUERY_COVERAGE_SQL),
    ("idf_weighted_overlap", text_jobs.IDF_WEIGHTED_OVERLAP_SQL),
    ("title_exact_match", text_jobs.TITLE_EXACT_MATCH_SQL),
    ("text_features", text_jobs.TEXT_FEATURES_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, duck, small_dir, name, sql):
    assert_same_rows(getattr(text_jobs, name)(spark, small_dir), duck.execute(sql).fetchall())


def test_terms_are_counted_within_a_row(spark):
    rows = spark.createDataFrame([(["b", "a", "b"],), ([],), (["x"],)], "t array<string>").select(term_counts(F.col("t")).alias("c"))
    assert [[tuple(c) for c in r.c] for r in rows.collect()] == [[("a", 1), ("b", 2)], [], [("x", 1)]]


def test_document_norms_move_no_texts(spark, small_dir):
    """One shuffle, of sums by text; copies of a text leave its norm as it is."""
    pairs, stats = clean(spark, small_dir), all_pairs_model(spark, small_dir).stats
    norms = document_norms(pairs, stats)
    assert norms._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1
    once, thrice = (dict(((r._h1, r._h2), r._dnorm) for r in document_norms(p, stats).collect()) for p in (pairs, pairs.union(pairs).union(pairs)))
    assert once.keys() == thrice.keys() and all(thrice[k] == pytest.approx(v, rel=1e-12) for k, v in once.items())


@pytest.fixture
def few_common_terms(monkeypatch, spark, small_dir):
    """Most of the vocabulary counts as rare, as in a very large collection."""
    monkeypatch.setattr(corpus, "COMMON_TERMS", 50)
    stats = all_pairs_model(spark, small_dir).stats
    vars(stats).pop("common_terms", None)
    yield stats
    vars(stats).pop("common_terms", None)


def moved_terms(df) -> int:
    """How many rows would meet the vocabulary in a shuffle: 0 if no term is looked up by a join."""
    return df._jdf.queryExecution().optimizedPlan().toString().count("Join LeftOuter, (term")


@pytest.mark.parametrize("name,sql", [("tfidf_cosine", text_jobs.TFIDF_COSINE_SQL), ("tfidf_vectors", text_jobs.TFIDF_VECTORS_SQL)])
def test_rare_terms_weigh_the_same(spark, duck, small_dir, few_common_terms, name, sql):
    result = getattr(text_jobs, name)(spark, small_dir)
    assert moved_terms(result) == 1
    assert_same_rows(result, duck.execute(sql).fetchall())


@pytest.mark.parametrize("name", ["tfidf_cosine", "tfidf_vectors"])
def test_common_terms_are_not_moved(spark, small_dir, name):
    assert moved_terms(getattr(text_jobs, name)(spark, small_dir)) == 0


def test_texts_are_dropped_before_queries_are_joined(spark, duck, small_dir, monkeypatch):
    """Where the terms of all queries, and the table of queries too, are too large to be sent to every task."""
    monkeypatch.setattr(features, "LOOKUP_ROWS", 1)
    assert_same_rows(text_jobs.text_features(spark, small_dir), duck.execute(text_jobs.TEXT_FEATURES_SQL).fetchall())
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        plan = text_jobs.idf_weighted_overlap(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    joined = plan[:plan.index("Scan parquet")]
    assert "SortMergeJoin" in joined and "Exchange hashpartitioning(_query" in joined
    moved = next(part for part in plan.split("Exchange hashpartitioning(_query")[1].splitlines()[1:] if "Project" in part)
    assert "_found" in moved and not any(f" {c}#" in moved.replace("[", " ") for c in ("doc_title", "doc_body"))
