"""Reports against reference SQL, and against fixed values on small invented tables."""

import math

import pytest

from conftest import assert_same_rows
from pyspark.sql import functions as F

from rankforge.operators.distributions import float_slice
from rankforge.plans import report_jobs
from rankforge.schema import CANDIDATE_SCHEMA, PAIR_SCHEMA, REQUEST_SCHEMA, RUN_SCHEMA

CASES = [
    ("paired_run_comparison", report_jobs.PAIRED_RUN_COMPARISON_SQL),
    ("feature_skew_report", report_jobs.FEATURE_SKEW_REPORT_SQL),
    ("estimate_position_propensity", report_jobs.ESTIMATE_POSITION_PROPENSITY_SQL),
    ("rerank_latency_profile", report_jobs.RERANK_LATENCY_PROFILE_SQL),
    ("judgment_pool", report_jobs.JUDGMENT_POOL_SQL),
    ("impact_ratio_report", report_jobs.IMPACT_RATIO_REPORT_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, duck, small_dir, name, sql):
    assert_same_rows(getattr(report_jobs, name)(spark, small_dir), duck.execute(sql).fetchall())


def write(spark, folder, name, schema, rows):
    full = [tuple(r.get(f.name) for f in schema.fields) for r in rows]
    spark.createDataFrame(full, schema).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")


def pair(query, doc, relevance, **more):
    return {"query_id": query, "doc_id": doc, "query": "x", "relevance": relevance} | more


def score(run, query, doc, value):
    return {"run": run, "query_id": query, "doc_id": doc, "score": value}


def test_runs_are_compared_on_shared_documents(spark, tmp_path):
    """Invented runs: one wins and loses a query each, one shares a single query, one shares none."""
    write(spark, tmp_path, "judged_pairs", PAIR_SCHEMA, [pair(q, d, r) for q in ("q1", "q2") for d, r in (("a", 1), ("b", 0), ("c", 4))])
    base = [score("bm25_prod", "q1", "b", 2.0), score("bm25_prod", "q1", "a", 1.0), score("bm25_prod", "q2", "a", 2.0), score("bm25_prod", "q2", "b", 1.0)]
    two = [score("two", "q1", "a", 2.0), score("two", "q1", "b", 1.0), score("two", "q1", "c", 9.0), score("two", "q2", "b", 2.0), score("two", "q2", "a", 1.0)]
    one, none = [score("one", "q1", "a", 1.0), score("one", "q1", "b", float("nan"))], [score("none", "q1", "c", 1.0)]
    write(spark, tmp_path, "ranker_runs", RUN_SCHEMA, base + two + one + none)
    second = 1 / math.log2(3)
    found = {r.run: tuple(r)[1:] for r in report_jobs.paired_run_comparison(spark, str(tmp_path)).collect()}
    assert set(found) == {"one", "two"}
    width = 1.96 * math.sqrt(2) * (1 - second) / math.sqrt(2)
    assert found["two"] == pytest.approx((2, (1 + second) / 2, (1 + second) / 2, 0.0, -width, width, 1, 1, 0), abs=1e-8)
    assert found["one"] == (1, 1.0, 1.0, 0.0, None, None, 0, 0, 1)


def test_propensity_has_ten_rows(spark, tmp_path):
    write(spark, tmp_path, "judged_pairs", PAIR_SCHEMA, [])
    rows = report_jobs.estimate_position_propensity(spark, str(tmp_path)).orderBy("position").collect()
    assert [tuple(r) for r in rows] == [(p, 0, 0, 0, None, None) for p in range(1, 11)]
    seen = [(0.2, 100, 50), (1.5, 100, 10), (2.5, 100, 20), (30.0, 10, 20), (3.0, 0, 0)]
    write(spark, tmp_path, "judged_pairs", PAIR_SCHEMA,
          [pair("q", f"d{k}", 0, avg_position=p, impressions=i, clicks=c) for k, (p, i, c) in enumerate(seen)] + [pair("q", "e", 1, avg_position=1.0, impressions=9, clicks=9)])
    rows = {r.position: tuple(r)[1:] for r in report_jobs.estimate_position_propensity(spark, str(tmp_path)).collect()}
    assert rows[1] == (1, 100, 50, 0.5, 1.0) and rows[2] == (2, 200, 30, 0.15, 0.3)
    assert rows[3] == (1, 0, 0, None, None) and rows[10] == (1, 10, 20, 2.0, 4.0)


def test_latency_of_clients_without_candidates(spark, tmp_path):
    from datetime import datetime, timedelta

    sent = datetime(2026, 1, 1)
    requests = [{"request_id": f"r{k}", "query": "x", "submitted_at": sent, "client": c} for k, c in enumerate(["web", "web", None, ""])]
    write(spark, tmp_path, "rerank_requests", REQUEST_SCHEMA, requests)
    got = [{"request_id": "r0", "position": p, "received_at": sent + timedelta(microseconds=d)} for p, d in enumerate([-5, 1_000_001, 3_000_000])]
    write(spark, tmp_path, "rerank_candidates", CANDIDATE_SCHEMA, got + got[:1] + [{"request_id": "unknown", "position": 0, "received_at": sent}])
    found = {r.client: tuple(r)[1:] for r in report_jobs.rerank_latency_profile(spark, str(tmp_path)).collect()}
    assert found["web"] == pytest.approx((2, 3, 1.5, 0, 3, 3, 3_999_996 / 3e6, 1.000001, 3.0, 3.0, 3.0), abs=1e-5)
    assert found[None] == found[""] == (1, 0, 0.0, 0, 0, 0, None, None, None, None, None)


def test_gap_of_distributions(spark):
    same = spark.range(1000).select((F.col("id") / 7).cast("float").alias("x"), F.lit(-1.5).alias("y"))
    moved = spark.range(500).select((F.col("id") / 7 + 1000).cast("float").alias("x"), F.when(F.col("id") < 125, -2e30).otherwise(-1.5).alias("y"))
    found = {r.feature: r for r in report_jobs.compare_features(same, moved, ["x", "y"]).collect()}
    assert found["x"].ks == 1.0 and found["y"].ks == 0.25
    assert [r.ks for r in report_jobs.compare_features(same, same, ["x", "y"]).collect()] == [0.0, 0.0]
    empty = report_jobs.compare_features(same, same.limit(0), ["y"]).first()
    assert (empty.train_mean, empty.live_mean, empty.ks) == (-1.5, None, None)


def test_slices_never_fall_as_values_rise(spark):
    values = [0.0, -0.0, 1e-45, -1e-45, 3.4e38, -3.4e38, 1.0, 1.0000001, -7.5, 1e10, float("inf"), float("-inf")]
    rows = spark.createDataFrame([(v,) for v in values], "v double").select(F.col("v").cast("float").alias("v"))
    slices = [r.s for r in rows.select("v", float_slice(F.col("v")).alias("s")).orderBy("v").collect()]
    assert slices == sorted(slices)
