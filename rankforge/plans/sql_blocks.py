"""Shared building blocks of the DuckDB reference SQL that the jobs are tested against.

The SQL runs over the project's tables registered as views under their
names. ``FEATURE_MATRIX_CTE`` defines ``matrix``, the 25 float features of
every clean pair with statistics fitted on the train split;
``tree_walk_cte`` scores rows with the stored ensembles by walking the node
table; ``list_summary_cte`` ranks scored rows per model and query and
summarizes each model's lists.
"""

from __future__ import annotations

from rankforge.plans.signal_jobs import (
    BULLET_DENSITY_EXPR, LOG_DOC_LEN_EXPR, SIGNALS_CTE_BODY, SKILL_COUNT_EXPR, YEARS_EXP_NORM_EXPR,
)
from rankforge.plans.text_jobs import TRAIN_FIT_TEXT_FEATURES_CTE
from rankforge.schema import ALL_FEATURES

_TEXT_NAMES = ["bm25_title", "bm25_body", "bm25_full", "tfidf_cosine", "exact_match_frac", "query_coverage",
               "idf_weighted_overlap", "title_exact_match"]
_SIGNAL_NAMES = ["ctr", "ctr_logodds", "dwell_time_sec", "log_dwell", "dwell_norm", "skip_rate",
                 "conversion_rate", "bookmark_rate", "ctr_position_adj", "engagement_score", "log_clicks",
                 "log_impressions", "avg_position"]
_QUALITY_EXPRS = {
    "log_doc_len": LOG_DOC_LEN_EXPR, "years_exp_norm": YEARS_EXP_NORM_EXPR,
    "bullet_density": BULLET_DENSITY_EXPR, "skill_count": SKILL_COUNT_EXPR,
}
_FEATURE_SELECT = ", ".join(
    [f"coalesce(t.{n}, 0)::FLOAT AS {n}" for n in _TEXT_NAMES]
    + [f"coalesce(e.{n}, 0)::FLOAT AS {n}" for n in _SIGNAL_NAMES]
    + [f"coalesce({expr}, 0)::FLOAT AS {n}" for n, expr in _QUALITY_EXPRS.items()]
)
MATRIX_SELECT = f"""
  SELECT e.query_id, e.doc_id, e.relevance, {_FEATURE_SELECT}
  FROM eng e JOIN feats t ON e.query_id = t.query_id AND e.doc_id = t.doc_id"""
FEATURE_MATRIX_CTE = f"""{TRAIN_FIT_TEXT_FEATURES_CTE},{SIGNALS_CTE_BODY},
matrix AS ({MATRIX_SELECT})"""


def tree_walk_cte(rows: str, model_filter: str = "true") -> str:
    """CTEs ending in ``tree_scores(model, query_id, doc_id, score)`` for the rows of ``rows``.

    Every (model, tree, row) starts at node 0 and follows the split rule
    (left when the feature value is at most the threshold) until it reaches
    a leaf; a model's score sums its leaves. Use after ``WITH RECURSIVE``.
    """
    return f"""
long AS (UNPIVOT (SELECT query_id, doc_id, {", ".join(ALL_FEATURES)} FROM {rows})
         ON {", ".join(ALL_FEATURES)} INTO NAME feature VALUE v),
nodes AS (SELECT * FROM ranker_nodes WHERE {model_filter}),
walk AS (
  SELECT n.model, n.tree, m.query_id, m.doc_id, 0 AS node
  FROM nodes n CROSS JOIN {rows} m WHERE n.node = 0
  UNION ALL
  SELECT w.model, w.tree, w.query_id, w.doc_id,
         CASE WHEN l.v::DOUBLE <= n.threshold THEN n."left" ELSE n."right" END
  FROM walk w
  JOIN nodes n ON n.model = w.model AND n.tree = w.tree AND n.node = w.node
  JOIN long l ON l.query_id = w.query_id AND l.doc_id = w.doc_id AND l.feature = n.feature
  WHERE n.feature IS NOT NULL),
tree_scores AS (
  SELECT w.model, w.query_id, w.doc_id, sum(n.value)::DOUBLE AS score
  FROM walk w JOIN nodes n ON n.model = w.model AND n.tree = w.tree AND n.node = w.node
  WHERE n.feature IS NULL
  GROUP BY w.model, w.query_id, w.doc_id)"""


def list_summary_cte(scored: str, k: int = 10) -> str:
    """CTEs ending in ``list_summary``: metric_summary columns per model of ``scored``.

    ``scored`` has model, query_id, doc_id, score and relevance; within each
    (model, query) rows rank by score descending (nulls last), then doc_id.
    """
    return f"""
ls_ranked AS (
  SELECT model, query_id, relevance,
         row_number() OVER (PARTITION BY model, query_id ORDER BY score DESC NULLS LAST, doc_id) AS rank
  FROM {scored}),
ls_ideal AS (
  SELECT model, query_id,
         coalesce(sum(CASE WHEN irank <= {k} THEN (pow(2, relevance) - 1) / log2(irank + 1) END), 0) AS idcg
  FROM (SELECT model, query_id, relevance,
               row_number() OVER (PARTITION BY model, query_id ORDER BY relevance DESC) AS irank
        FROM ls_ranked)
  GROUP BY model, query_id),
ls_prec AS (
  SELECT model, query_id, relevance,
         count(*) FILTER (WHERE relevance >= 1) OVER (
           PARTITION BY model, query_id ORDER BY rank ROWS UNBOUNDED PRECEDING) / rank AS p
  FROM ls_ranked WHERE rank <= {k}),
ls_ap AS (SELECT model, query_id, sum(p) AS ap_sum FROM ls_prec WHERE relevance >= 1 GROUP BY model, query_id),
ls_lists AS (
  SELECT model, query_id, count(*) FILTER (WHERE relevance >= 1) AS n_hits,
         coalesce(sum(CASE WHEN rank <= {k} THEN (pow(2, relevance) - 1) / log2(rank + 1) END), 0) AS dcg,
         min(rank) FILTER (WHERE relevance >= 1) AS first_hit,
         count(*) FILTER (WHERE relevance >= 1 AND rank <= {k}) AS hits_k
  FROM ls_ranked GROUP BY model, query_id),
ls_pq AS (
  SELECT l.model, l.query_id,
         CASE WHEN i.idcg > 0 THEN l.dcg / i.idcg ELSE 0 END::DOUBLE AS ndcg,
         CASE WHEN l.n_hits > 0 THEN coalesce(a.ap_sum, 0) / least(l.n_hits, {k}) ELSE 0 END::DOUBLE AS ap,
         CASE WHEN l.first_hit IS NULL THEN 0 ELSE 1 / l.first_hit END::DOUBLE AS rr,
         (l.hits_k / {k})::DOUBLE AS precision,
         CASE WHEN l.n_hits > 0 THEN l.hits_k / l.n_hits ELSE 0 END::DOUBLE AS recall
  FROM ls_lists l JOIN ls_ideal i USING (model, query_id) LEFT JOIN ls_ap a USING (model, query_id)),
list_summary AS (
  SELECT model, {k}::INTEGER AS k, avg(ndcg) AS ndcg, stddev_pop(ndcg) AS ndcg_std, avg(ap) AS mean_ap,
         avg(rr) AS mrr, avg(precision) AS precision, avg(recall) AS recall, count(*) AS n_queries
  FROM ls_pq GROUP BY model)"""
