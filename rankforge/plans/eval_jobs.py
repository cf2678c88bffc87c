"""Evaluation jobs: ranked lists from ranker runs, per-query metrics, summaries, lifts.

Metrics need only each list's best rows and counts by grade; ``ranked_labels`` alone ranks every row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankforge.operators.cleaning import nan_to_null
from rankforge.operators.ensemble import ensembles_from_nodes, score_models
from rankforge.operators.features import KEY
from rankforge.operators.metrics import (
    evaluate_scores, list_metrics, ndcg_at_cutoffs as ndcg_cutoffs, summarize, with_lift,
)
from rankforge.operators.ranking import rank_within_groups
from rankforge.plans.common import all_pairs_model, clean, split_pairs, train_model
from rankforge.plans.pair_jobs import CLEAN_PAIRS_CTE, SPLIT_SQL_EXPR
from rankforge.plans.sql_blocks import FEATURE_MATRIX_CTE, list_summary_cte, tree_walk_cte
from rankforge.plans.text_jobs import ALL_PAIRS_TEXT_FEATURES_CTE, BM25Baseline, graded_by_bm25
from rankforge.schema import ALL_FEATURES
from rankforge.sources.tables import read_table

K = 10
CUTOFFS = [1, 3, 5, 10]
LIST = ["run", "query_id"]
BASELINE_RUN = "bm25_prod"


def graded_runs(runs: DataFrame, pairs: DataFrame) -> DataFrame:
    """Runs' scores joined to graded clean pairs: run, query_id, doc_id, score, relevance.

    NaN and null scores are dropped; a pair scored twice in a run keeps its
    highest score; pairs that are not clean pairs are dropped.
    """
    scores = (
        nan_to_null(runs, ["score"]).where(F.col("score").isNotNull())
        .groupBy("run", "query_id", "doc_id").agg(F.max("score").alias("score"))
    )
    return scores.join(pairs.select(*KEY, "relevance"), KEY, "inner").select("run", *KEY, "score", "relevance")


def ranked_run_labels(runs: DataFrame, pairs: DataFrame) -> DataFrame:
    """``graded_runs`` with every row's rank in its (run, query)."""
    return rank_within_groups(graded_runs(runs, pairs), LIST, [F.col("score").desc(), F.col("doc_id").asc()]) \
        .select("run", "query_id", "doc_id", "score", "relevance", "rank")


def _graded_runs(spark: SparkSession, folder: str) -> DataFrame:
    return graded_runs(read_table(spark, folder, "ranker_runs"), clean(spark, folder))


def ranked_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Each ranker run's scored clean pairs, ranked per query (ties by doc_id)."""
    return ranked_run_labels(read_table(spark, folder, "ranker_runs"), clean(spark, folder))


def per_query_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """All metrics at 10 for every run and query."""
    return list_metrics(_graded_runs(spark, folder), LIST, k=K)


def _metric(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return list_metrics(_graded_runs(spark, folder), LIST, k=K, first_hits=name == "rr").select(*LIST, name)


def dcg_at_k(spark: SparkSession, folder: str) -> DataFrame:
    """DCG at 10 per run and query."""
    return _metric(spark, folder, "dcg")


def ndcg_at_k(spark: SparkSession, folder: str) -> DataFrame:
    """NDCG at 10 per run and query."""
    return _metric(spark, folder, "ndcg")


def average_precision_at_k(spark: SparkSession, folder: str) -> DataFrame:
    """Average precision at 10 per run and query."""
    return _metric(spark, folder, "ap")


def reciprocal_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Reciprocal rank of the first hit per run and query."""
    return _metric(spark, folder, "rr")


def precision_at_k(spark: SparkSession, folder: str) -> DataFrame:
    """Precision at 10 per run and query."""
    return _metric(spark, folder, "precision")


def recall_at_k(spark: SparkSession, folder: str) -> DataFrame:
    """Recall at 10 per run and query."""
    return _metric(spark, folder, "recall")


def metric_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Mean metrics at 10 per run over its queries."""
    return summarize(per_query_metrics(spark, folder), "run", K)


def ndcg_at_cutoffs(spark: SparkSession, folder: str) -> DataFrame:
    """Mean NDCG at 1, 3, 5 and 10 per run."""
    return ndcg_cutoffs(_graded_runs(spark, folder), LIST, CUTOFFS, "run")


def ranker_lift(spark: SparkSession, folder: str) -> DataFrame:
    """Each run's summary with its percent NDCG change against the production BM25 run."""
    return with_lift(metric_summary(spark, folder), BASELINE_RUN)


def bm25_eval_report(spark: SparkSession, folder: str) -> DataFrame:
    """How well full-text BM25 (fitted on all clean pairs) ranks every judged query."""
    scored = graded_by_bm25(clean(spark, folder), all_pairs_model(spark, folder).stats)
    return evaluate_scores(scored.withColumnRenamed("bm25_score", "score"), None, "BM25", K)


def test_features(spark: SparkSession, folder: str) -> DataFrame:
    """Feature matrix of the clean test split, statistics from the train split."""
    return train_model(spark, folder).transform(split_pairs(spark, folder, "test"))


def evaluate_ranker(spark: SparkSession, folder: str) -> DataFrame:
    """The ctr feature used as a ranker on the test split, at k = 10."""
    feats = test_features(spark, folder)
    return evaluate_scores(feats.withColumn("score", F.col("ctr").cast("double")), None, "ctr", K)


def signal_baseline_report(spark: SparkSession, folder: str) -> DataFrame:
    """Each of the 25 features alone as a ranker on the test split (the value itself is the score)."""
    feats = test_features(spark, folder)
    long = feats.select(
        *KEY, "relevance",
        F.explode(F.array(*[
            F.struct(F.lit(f).alias("model"), F.col(f).cast("double").alias("score"))
            for f in ALL_FEATURES
        ])).alias("m"),
    ).select(*KEY, "relevance", "m.model", "m.score")
    return evaluate_scores(long, "model", None, K, round_digits=None)


def score_both_rankers(spark: SparkSession, folder: str, pairs: DataFrame) -> DataFrame:
    """(model, query_id, doc_id, relevance, score) of whole queries' clean pairs by BM25 and by ltr_main."""
    model = train_model(spark, folder)
    ens = ensembles_from_nodes(read_table(spark, folder, "ranker_nodes"))
    ltr = score_models(model.transform(pairs), {"LambdaMART": ens["ltr_main"]}, KEY + ["relevance"])
    bm25 = (
        BM25Baseline(model.stats).predict_scores(pairs)
        .join(pairs.select(*KEY, "relevance"), KEY)
        .select(F.lit("BM25 Baseline").alias("model"), *KEY, "relevance",
                F.col("bm25_score").alias("score"))
    )
    return bm25.unionByName(ltr.select("model", *KEY, "relevance", "score"))


def full_evaluation(spark: SparkSession, folder: str) -> DataFrame:
    """BM25 baseline against the stored ltr_main ensemble on the test split, with lift."""
    both = score_both_rankers(spark, folder, split_pairs(spark, folder, "test"))
    return with_lift(evaluate_scores(both, "model", None, K), "BM25 Baseline")


# Reference SQL (DuckDB) for the run-evaluation jobs, over tables registered
# as views under their names; ``clean`` comes from the clean-pairs SQL.
RANKED_LABELS_CTE = f"""{CLEAN_PAIRS_CTE},
scored AS (
  SELECT run, query_id, doc_id, max(score) AS score FROM ranker_runs
  WHERE score IS NOT NULL AND NOT isnan(score) GROUP BY run, query_id, doc_id),
ranked AS (
  SELECT s.run, s.query_id, s.doc_id, s.score, c.relevance,
         CAST(row_number() OVER (PARTITION BY s.run, s.query_id ORDER BY s.score DESC, s.doc_id) AS INTEGER) AS rank
  FROM scored s JOIN clean c ON s.query_id = c.query_id AND s.doc_id = c.doc_id),
ideal_order AS (
  SELECT run, query_id, relevance,
         row_number() OVER (PARTITION BY run, query_id ORDER BY relevance DESC) AS irank
  FROM ranked),
lists AS (
  SELECT run, query_id, count(*) AS n_docs, count(*) FILTER (WHERE relevance >= 1) AS n_hits,
         coalesce(sum(CASE WHEN rank <= {K} THEN (pow(2, relevance) - 1) / log2(rank + 1) END), 0)::DOUBLE AS dcg,
         min(rank) FILTER (WHERE relevance >= 1) AS first_hit,
         count(*) FILTER (WHERE relevance >= 1 AND rank <= {K}) AS hits_k
  FROM ranked GROUP BY run, query_id),
ideal AS (
  SELECT run, query_id,
         coalesce(sum(CASE WHEN irank <= {K} THEN (pow(2, relevance) - 1) / log2(irank + 1) END), 0) AS idcg
  FROM ideal_order GROUP BY run, query_id),
prec AS (
  SELECT run, query_id, relevance, rank,
         count(*) FILTER (WHERE relevance >= 1) OVER (
           PARTITION BY run, query_id ORDER BY rank ROWS UNBOUNDED PRECEDING) / rank AS p
  FROM ranked WHERE rank <= {K}),
ap AS (SELECT run, query_id, sum(p) AS ap_sum FROM prec WHERE relevance >= 1 GROUP BY run, query_id),
pq AS (
  SELECT l.run, l.query_id, l.n_docs, l.n_hits, l.dcg,
         CASE WHEN i.idcg > 0 THEN l.dcg / i.idcg ELSE 0 END::DOUBLE AS ndcg,
         CASE WHEN l.n_hits > 0 THEN coalesce(a.ap_sum, 0) / least(l.n_hits, {K}) ELSE 0 END::DOUBLE AS ap,
         CASE WHEN l.first_hit IS NULL THEN 0 ELSE 1 / l.first_hit END::DOUBLE AS rr,
         (l.hits_k / {K})::DOUBLE AS precision,
         CASE WHEN l.n_hits > 0 THEN l.hits_k / l.n_hits ELSE 0 END::DOUBLE AS recall
  FROM lists l JOIN ideal i USING (run, query_id) LEFT JOIN ap a USING (run, query_id)),
summary AS (
  SELECT run AS model, {K}::INTEGER AS k, avg(ndcg) AS ndcg, stddev_pop(ndcg) AS ndcg_std, avg(ap) AS mean_ap,
         avg(rr) AS mrr, avg(precision) AS precision, avg(recall) AS recall, count(*) AS n_queries
  FROM pq GROUP BY run)"""

RANKED_LABELS_SQL = f"WITH {RANKED_LABELS_CTE} SELECT run, query_id, doc_id, score, relevance, rank FROM ranked"
PER_QUERY_METRICS_SQL = (
    f"WITH {RANKED_LABELS_CTE} "
    "SELECT run, query_id, n_docs, n_hits, dcg, ndcg, ap, rr, precision, recall FROM pq"
)
DCG_AT_K_SQL = f"WITH {RANKED_LABELS_CTE} SELECT run, query_id, dcg FROM pq"
NDCG_AT_K_SQL = f"WITH {RANKED_LABELS_CTE} SELECT run, query_id, ndcg FROM pq"
AVERAGE_PRECISION_AT_K_SQL = f"WITH {RANKED_LABELS_CTE} SELECT run, query_id, ap FROM pq"
RECIPROCAL_RANK_SQL = f"WITH {RANKED_LABELS_CTE} SELECT run, query_id, rr FROM pq"
PRECISION_AT_K_SQL = f"WITH {RANKED_LABELS_CTE} SELECT run, query_id, precision FROM pq"
RECALL_AT_K_SQL = f"WITH {RANKED_LABELS_CTE} SELECT run, query_id, recall FROM pq"
METRIC_SUMMARY_SQL = f"WITH {RANKED_LABELS_CTE} SELECT * FROM summary"
NDCG_AT_CUTOFFS_SQL = f"""WITH {RANKED_LABELS_CTE},
cut AS (SELECT * FROM (VALUES {", ".join(f"({c})" for c in CUTOFFS)}) t(k)),
dk AS (
  SELECT r.run, r.query_id, c.k,
         coalesce(sum(CASE WHEN r.rank <= c.k THEN (pow(2, r.relevance) - 1) / log2(r.rank + 1) END), 0) AS dcg
  FROM ranked r CROSS JOIN cut c GROUP BY r.run, r.query_id, c.k),
ik AS (
  SELECT o.run, o.query_id, c.k,
         coalesce(sum(CASE WHEN o.irank <= c.k THEN (pow(2, o.relevance) - 1) / log2(o.irank + 1) END), 0) AS idcg
  FROM ideal_order o CROSS JOIN cut c GROUP BY o.run, o.query_id, c.k)
SELECT run, k::INTEGER AS k, avg(CASE WHEN idcg > 0 THEN dcg / idcg ELSE 0 END)::DOUBLE AS ndcg
FROM dk JOIN ik USING (run, query_id, k) GROUP BY run, k"""
RANKER_LIFT_SQL = f"""WITH {RANKED_LABELS_CTE},
base AS (SELECT ndcg AS b FROM summary WHERE model = '{BASELINE_RUN}')
SELECT s.*, CASE WHEN s.model = '{BASELINE_RUN}' THEN NULL ELSE (s.ndcg - base.b) / (base.b + 1e-9) * 100 END
       AS ndcg_lift_pct
FROM summary s LEFT JOIN base ON TRUE"""

BM25_EVAL_REPORT_SQL = f"""WITH {ALL_PAIRS_TEXT_FEATURES_CTE},
scored AS (
  SELECT 'BM25' AS model, f.query_id, f.doc_id, round(f.bm25_full, 9) AS score, c.relevance
  FROM feats f JOIN clean c ON f.query_id = c.query_id AND f.doc_id = c.doc_id),{list_summary_cte("scored", K)}
SELECT * FROM list_summary"""
_TEST_MATRIX = f"""{FEATURE_MATRIX_CTE},
test_matrix AS (SELECT * FROM matrix WHERE {SPLIT_SQL_EXPR} = 'test')"""
EVALUATE_RANKER_SQL = f"""WITH {_TEST_MATRIX},
scored AS (SELECT 'ctr' AS model, query_id, doc_id, round(ctr::DOUBLE, 9) AS score, relevance FROM test_matrix),
{list_summary_cte("scored", K)}
SELECT * FROM list_summary"""
SIGNAL_BASELINE_REPORT_SQL = f"""WITH {_TEST_MATRIX},
scored AS (
  SELECT feature AS model, query_id, doc_id, v::DOUBLE AS score, relevance
  FROM (UNPIVOT test_matrix ON {", ".join(ALL_FEATURES)} INTO NAME feature VALUE v)),
{list_summary_cte("scored", K)}
SELECT * FROM list_summary"""
FULL_EVALUATION_SQL = f"""WITH RECURSIVE {_TEST_MATRIX},{tree_walk_cte("test_matrix", "model = 'ltr_main'")},
scored AS (
  SELECT 'BM25 Baseline' AS model, b.query_id, b.doc_id, round(b.bm25_full, 9) AS score, m.relevance
  FROM feats b JOIN test_matrix m ON b.query_id = m.query_id AND b.doc_id = m.doc_id
  UNION ALL
  SELECT 'LambdaMART', t.query_id, t.doc_id, round(t.score, 9), m.relevance
  FROM tree_scores t JOIN test_matrix m ON t.query_id = m.query_id AND t.doc_id = m.doc_id),
{list_summary_cte("scored", K)},
lift_base AS (SELECT ndcg AS b FROM list_summary WHERE model = 'BM25 Baseline')
SELECT s.*, CASE WHEN s.model = 'BM25 Baseline' THEN NULL ELSE (s.ndcg - lift_base.b) / (lift_base.b + 1e-9) * 100
       END AS ndcg_lift_pct
FROM list_summary s LEFT JOIN lift_base ON TRUE"""
