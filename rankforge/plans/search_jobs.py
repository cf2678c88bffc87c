"""Search jobs: live queries against the whole judged collection."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rankforge.operators.ensemble import Ensemble, ensembles_from_nodes
from rankforge.operators.features import FeatureModel
from rankforge.operators.rerank import DEFAULT_TOP_K, conform
from rankforge.operators.search import SCORE_DIGITS, distinct_documents, query_text, search
from rankforge.plans.common import clean, train_model
from rankforge.plans.pair_jobs import CLEAN_PAIRS_CTE, lower_full_sql
from rankforge.plans.rerank_jobs import CONFORMED_FIELDS_SQL, SERVING_FILTER, SERVING_MODEL
from rankforge.plans.signal_jobs import signals_cte
from rankforge.plans.sql_blocks import MATRIX_SELECT, tree_walk_cte
from rankforge.plans.text_jobs import TRAIN_FILTER, fit_cte, score_cte
from rankforge.schema import DOC_COLUMNS, PAIR_NAMES
from rankforge.session import materialize, release_at_exit
from rankforge.sources.tables import read_table

RETRIEVED = 100
#: What a résumé brings along from the collection; engagement signals belong to the query that it was judged for.
RESUME_FIELDS = ["doc_title", "doc_body", "doc_skills", "years_exp", "num_bullets", "company", "degree"]


def search_and_rerank(requests: DataFrame, pairs: DataFrame, features: FeatureModel, ensemble: Ensemble,
                      retrieved: int = RETRIEVED, default_top_k: int = DEFAULT_TOP_K) -> DataFrame:
    """Each request's ``top_k`` documents of the collection: the best ``retrieved`` by BM25, re-ranked by ``ensemble``.

    Equal queries are searched and re-ranked once; each request then takes its ``top_k`` of the shared list.
    """
    docs = distinct_documents(pairs)
    asked = requests.select("request_id", "top_k", query_text("query").alias("query"))
    found = search(asked, docs, features.stats, retrieved)
    signals = [F.lit(None).cast(kind).alias(name) for name, kind in DOC_COLUMNS if name not in ("doc_id", *RESUME_FIELDS)]
    candidates = found.join(docs.select("doc_id", *RESUME_FIELDS), "doc_id").select(
        F.col("query").alias("request_id"), "query", F.col("bm25_rank").alias("position"), "doc_id", *RESUME_FIELDS, *signals, "bm25_score")
    # features take several passes over what was found
    candidates, path = materialize(candidates, "found")
    release_at_exit(pairs.sparkSession, path)
    scored = ensemble.score(features.transform(conform(candidates, [F.col("bm25_score")]), keep=["position", "bm25_score"]), "_ltr_score")
    best_first = Window.partitionBy("query_id").orderBy(F.round("_ltr_score", SCORE_DIGITS).desc(), "position")
    ranked = scored.withColumn("_rank", F.row_number().over(best_first)).select(
        F.col("query_id").alias("query"), "doc_id", "bm25_score", F.col("position").alias("bm25_rank"), F.col("_ltr_score").cast("double"), "_rank")
    return asked.join(ranked, "query").where(F.col("_rank") <= F.coalesce("top_k", F.lit(default_top_k))).select(
        "request_id", "doc_id", "bm25_score", "bm25_rank", "_ltr_score", "_rank")


def search_resumes(spark: SparkSession, folder: str) -> DataFrame:
    """The best résumés of all judged ones for every live request, re-ranked by the serving ensemble."""
    ensemble = ensembles_from_nodes(read_table(spark, folder, "ranker_nodes"))[SERVING_MODEL]
    return search_and_rerank(read_table(spark, folder, "rerank_requests"), clean(spark, folder), train_model(spark, folder), ensemble)


# Reference SQL (DuckDB): scores every résumé for every request, over tables registered as views.
_SIGNALS = [name for name, _ in DOC_COLUMNS if name not in ("doc_id", *RESUME_FIELDS)]
SEARCH_RESUMES_SQL = f"""WITH RECURSIVE {CLEAN_PAIRS_CTE}, {fit_cte(TRAIN_FILTER)},
resumes AS (SELECT * FROM clean QUALIFY row_number() OVER (PARTITION BY doc_id ORDER BY query_id) = 1),
asked AS (
  SELECT r.request_id AS query_id, d.doc_id, r.query, 0 AS relevance,
         regexp_extract_all({lower_full_sql("r.query")}, '[a-z0-9]+') AS qt,
         regexp_extract_all({lower_full_sql("d.doc_title")}, '[a-z0-9]+') AS tt,
         regexp_extract_all({lower_full_sql("d.doc_body")}, '[a-z0-9]+') AS bt
  FROM rerank_requests r CROSS JOIN resumes d),
{score_cte("true", source="asked")},
retrieved AS (
  SELECT query_id, doc_id, round(bm25_full, 9) AS bm25_score,
         row_number() OVER (PARTITION BY query_id ORDER BY round(bm25_full, 9) DESC, doc_id) AS bm25_rank
  FROM feats WHERE round(bm25_full, 9) > 0 QUALIFY bm25_rank <= {RETRIEVED}),
delivered AS (
  SELECT f.query_id, d.* EXCLUDE ({", ".join(n for n in PAIR_NAMES if n not in ("doc_id", *RESUME_FIELDS))}),
         {", ".join(f"NULL::DOUBLE AS {n}" for n in _SIGNALS)}
  FROM retrieved f JOIN resumes d USING (doc_id)),
conformed AS (SELECT query_id, doc_id, 0::INTEGER AS relevance, {CONFORMED_FIELDS_SQL} FROM delivered),
{signals_cte("conformed")},
cand_matrix AS ({MATRIX_SELECT}),{tree_walk_cte("cand_matrix", SERVING_FILTER)},
ranked AS (
  SELECT f.*, t.score AS _ltr_score,
         row_number() OVER (PARTITION BY f.query_id ORDER BY round(t.score, 9) DESC, f.bm25_rank) AS _rank
  FROM retrieved f JOIN tree_scores t USING (query_id, doc_id))
SELECT k.query_id AS request_id, k.doc_id, k.bm25_score, k.bm25_rank::INTEGER AS bm25_rank, k._ltr_score, k._rank::INTEGER AS _rank
FROM ranked k JOIN rerank_requests r ON r.request_id = k.query_id WHERE k._rank <= coalesce(r.top_k, {DEFAULT_TOP_K})"""
