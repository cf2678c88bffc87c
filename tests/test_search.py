"""Search: against reference SQL that scores every résumé, and against plain scores where bounds cut most documents off."""

import random

from conftest import assert_same_rows
from pyspark.sql import functions as F

from rankforge.operators.corpus import fit_corpus
from rankforge.operators.features import text_match_features
from rankforge.operators.search import distinct_documents, query_text, search
from rankforge.plans import search_jobs


def test_search_matches_reference_sql(spark, duck, small_dir):
    found = search_jobs.search_resumes(spark, small_dir)
    assert_same_rows(found, duck.execute(search_jobs.SEARCH_RESUMES_SQL).fetchall(), tol=1e-8)


def test_search_equals_scoring_every_document(spark):
    """Invented documents over few words, so that each query's words are common and most documents fall below its floor."""
    rng = random.Random(2)
    words = [f"w{k}" for k in range(12)]
    docs = [("q", f"d{k:04}", rng.choice(words), " ".join(rng.choices(words, [2**-i for i in range(12)], k=rng.randint(1, 30)))) for k in range(900)]
    docs = spark.createDataFrame(docs, "query_id string, doc_id string, doc_title string, doc_body string")
    stats = fit_corpus(docs)
    texts = ["w0 w1", "w0 w11", "W3, w0 w1 w2", "w5 w5 w9 unknown", "unknown", "", "w0"]
    queries = spark.createDataFrame([(t,) for t in texts], "query string").select(query_text("query").alias("query"))
    every = docs.select("doc_id", "doc_title", "doc_body").crossJoin(queries).withColumn("query_id", F.col("query"))
    scores = text_match_features(every, stats, cosine=False).select("query_id", "doc_id", F.round("bm25_full", 9).alias("score")).where("score > 0").collect()
    for k in (5, 100):
        want = []
        for query in {r.query_id for r in scores}:
            best = sorted((-r.score, r.doc_id) for r in scores if r.query_id == query)[:k]
            want += [(query, doc, -score, place) for place, (score, doc) in enumerate(best, 1)]
        assert_same_rows(search(queries, docs, stats, k).select("query", "doc_id", "bm25_score", "bm25_rank"), want)


def test_common_words_do_not_pair_queries_with_documents(spark):
    """Invented documents that all hold the word of every query: nothing is joined on words and slices of documents."""
    docs = spark.range(300).select(F.concat(F.lit("d"), "id").alias("doc_id"), F.lit("cook").alias("doc_title"), F.concat(F.lit("w"), "id").alias("doc_body"))
    queries = spark.range(200).select(F.concat(F.lit("cook w"), "id").alias("query"))
    found = search(queries, docs, fit_corpus(docs), 3)
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert "FlatMapCoGroupsInArrow" in plan and "Join" not in plan
    assert found.count() == 600 and found.where("bm25_rank = 1 and doc_id = replace(query, 'cook w', 'd')").count() == 200


def test_one_row_per_document(spark, small_dir):
    from rankforge.plans.common import clean

    pairs = clean(spark, small_dir)
    docs = distinct_documents(pairs)
    assert docs.count() == pairs.select("doc_id").distinct().count()
