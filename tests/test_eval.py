"""Ranked lists and ranking metrics of the ranker runs against their DuckDB reference SQL."""

import pytest

from conftest import assert_same_rows
from rankforge.plans import eval_jobs

CASES = [
    ("ranked_labels", eval_jobs.RANKED_LABELS_SQL),
    ("per_query_metrics", eval_jobs.PER_QUERY_METRICS_SQL),
    ("dcg_at_k", eval_jobs.DCG_AT_K_SQL),
    ("ndcg_at_k", eval_jobs.NDCG_AT_K_SQL),
    ("average_precision_at_k", eval_jobs.AVERAGE_PRECISION_AT_K_SQL),
    ("reciprocal_rank", eval_jobs.RECIPROCAL_RANK_SQL),
    ("precision_at_k", eval_jobs.PRECISION_AT_K_SQL),
    ("recall_at_k", eval_jobs.RECALL_AT_K_SQL),
    ("metric_summary", eval_jobs.METRIC_SUMMARY_SQL),
    ("ndcg_at_cutoffs", eval_jobs.NDCG_AT_CUTOFFS_SQL),
    ("ranker_lift", eval_jobs.RANKER_LIFT_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, duck, small_dir, name, sql):
    assert_same_rows(getattr(eval_jobs, name)(spark, small_dir), duck.execute(sql).fetchall())


REPORTS = [
    ("bm25_eval_report", eval_jobs.BM25_EVAL_REPORT_SQL),
    ("evaluate_ranker", eval_jobs.EVALUATE_RANKER_SQL),
    ("signal_baseline_report", eval_jobs.SIGNAL_BASELINE_REPORT_SQL),
    ("full_evaluation", eval_jobs.FULL_EVALUATION_SQL),
]


@pytest.mark.parametrize("name,sql", REPORTS, ids=[c[0] for c in REPORTS])
def test_report_matches_reference_sql(spark, duck, small_dir, name, sql):
    assert_same_rows(getattr(eval_jobs, name)(spark, small_dir), duck.execute(sql).fetchall(), tol=1e-9)
