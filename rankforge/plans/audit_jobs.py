"""Jobs that audit the serving ranker: why a result scored as it did, what a score means, and whether tests are fair."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankforge.functions.text import tokens
from rankforge.operators.calibration import calibrate
from rankforge.operators.ensemble import ensembles_from_nodes
from rankforge.operators.explain import explain_scores
from rankforge.operators.features import KEY
from rankforge.operators.metrics import HIT_THRESHOLD, list_metrics
from rankforge.operators.rerank import best_candidates
from rankforge.operators.split import split_of, with_split
from rankforge.plans.common import clean, split_pairs, train_model
from rankforge.plans.eval_jobs import K, score_both_rankers
from rankforge.plans.pair_jobs import SPLIT_SQL_EXPR
from rankforge.plans.rerank_jobs import CANDIDATE_MATRIX_CTE, RERANK_TOP_K_SQL, SERVING_FILTER, SERVING_MODEL
from rankforge.plans.sql_blocks import FEATURE_MATRIX_CTE, list_summary_cte, tree_walk_cte
from rankforge.plans.text_jobs import SCORE_DIGITS, TRAIN_FILTER
from rankforge.schema import ALL_FEATURES
from rankforge.sources.tables import read_table


def explain_rerank(spark: SparkSession, folder: str) -> DataFrame:
    """How much every feature raised or lowered the score of each live result, against the training pairs' mean."""
    model = train_model(spark, folder)
    ensemble = ensembles_from_nodes(read_table(spark, folder, "ranker_nodes"))[SERVING_MODEL]
    best = best_candidates(read_table(spark, folder, "rerank_candidates"), read_table(spark, folder, "rerank_requests"), model, ensemble)
    results = best.select(F.col("query_id").alias("request_id"), "position", *ALL_FEATURES)
    return explain_scores(results, model.transform(split_pairs(spark, folder, "train")), ensemble, ["request_id", "position"], ALL_FEATURES)


def calibrate_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The probability that a résumé is relevant by its ltr_main score: fitted on validation pairs, checked on test pairs."""
    held_out = clean(spark, folder).where(split_of("query_id") != "train")
    ensemble = ensembles_from_nodes(read_table(spark, folder, "ranker_nodes"))[SERVING_MODEL]
    scored = ensemble.score(train_model(spark, folder).transform(held_out)).select(
        F.round("score", SCORE_DIGITS).alias("score"), (F.col("relevance") >= HIT_THRESHOLD).alias("hit"), (split_of("query_id") == "validation").alias("fitted"))
    return calibrate(scored).withColumnsRenamed({"check_pairs": "test_pairs", "check_hits": "test_hits"})


def query_texts(pairs: DataFrame) -> DataFrame:
    """(query_id, text): the most frequent tokenized query of each id, the first in byte order among equals."""
    counts = pairs.groupBy("query_id", F.array_join(tokens("query"), " ").alias("text")).agg(F.count(F.lit(1)).alias("n"))
    return counts.groupBy("query_id").agg(F.min(F.struct(-F.col("n"), "text"))["text"].alias("text"))


def query_leakage_report(spark: SparkSession, folder: str) -> DataFrame:
    """Both rankers on held-out queries whose text was trained on under another id, and on the others."""
    pairs = with_split(clean(spark, folder)).select(*KEY, "split", "query")
    texts = query_texts(pairs)
    trained = pairs.where("split = 'train'").join(texts.where("text <> ''"), "query_id").select("text", "doc_id").distinct()
    known = trained.select("text").distinct().withColumn("seen", F.lit(True))
    queries = with_split(texts).where("split <> 'train'").join(known, "text", "left").fillna(False, ["seen"])
    held_out = pairs.where("split <> 'train'").select(*KEY).join(queries, "query_id")
    repeated = trained.withColumn("repeated", F.lit(1))
    counts = held_out.join(repeated, ["text", "doc_id"], "left").groupBy("split", "seen").agg(
        F.count(F.lit(1)).alias("n_pairs"), F.count("repeated").alias("n_repeated"))
    scores = score_both_rankers(spark, folder, clean(spark, folder).where(split_of("query_id") != "train"))
    lists = list_metrics(scores.withColumn("score", F.round("score", SCORE_DIGITS)), ["model", "query_id"], k=K, first_hits=False)
    ndcg = {name: F.avg(F.when(F.col("model") == model, F.col("ndcg"))).alias(name) for name, model in (("bm25_ndcg", "BM25 Baseline"), ("ltr_ndcg", "LambdaMART"))}
    means = lists.join(queries, "query_id").groupBy("split", "seen").agg(F.count_if(F.col("model") == "LambdaMART").alias("n_queries"), *ndcg.values())
    return means.join(counts, ["split", "seen"]).select("split", "seen", "n_queries", "n_pairs", "n_repeated", *ndcg)


# Reference SQL (DuckDB) for the audits, over tables registered as views under their names.
_SCORED_MATRIX = f"{FEATURE_MATRIX_CTE}, held_out AS (SELECT * FROM matrix WHERE {SPLIT_SQL_EXPR} <> 'train')"

_LONG = f"ON {', '.join(ALL_FEATURES)} INTO NAME feature VALUE v"
_STEPS = "SELECT w.tree, w.query_id, w.doc_id, w.node FROM walk w"
EXPLAIN_RERANK_SQL = f"""WITH RECURSIVE
passed AS (WITH RECURSIVE {FEATURE_MATRIX_CTE}, train_rows AS (SELECT * FROM matrix WHERE {TRAIN_FILTER}),
  {tree_walk_cte("train_rows", SERVING_FILTER)} {_STEPS}),
live AS (WITH {CANDIDATE_MATRIX_CTE} SELECT * FROM cand_matrix),
taken AS (WITH RECURSIVE {tree_walk_cte("live", SERVING_FILTER).lstrip()} {_STEPS}),
results AS ({RERANK_TOP_K_SQL}),
model AS (SELECT * FROM ranker_nodes WHERE {SERVING_FILTER}),
outputs AS (
  SELECT p.tree, p.query_id, p.doc_id, coalesce(sum(n.value), 0) AS value
  FROM passed p LEFT JOIN model n ON n.tree = p.tree AND n.node = p.node AND n.feature IS NULL GROUP BY ALL),
means AS (SELECT tree, node, avg(value) AS mean FROM passed JOIN outputs USING (tree, query_id, doc_id) GROUP BY tree, node),
known AS (
  SELECT n.tree, n.node, n."left", n."right", CASE WHEN n.feature IS NULL THEN coalesce(n.value, 0) ELSE m.mean END AS mean
  FROM model n LEFT JOIN means m USING (tree, node)),
spread AS (
  SELECT tree, node AS top, node, 1.0::DOUBLE AS weight FROM known
  UNION ALL
  SELECT s.tree, s.top, unnest([k."left", k."right"]), s.weight / 2 FROM spread s JOIN known k USING (tree, node) WHERE k.mean IS NULL),
expected AS (SELECT s.tree, s.top AS node, coalesce(sum(s.weight * k.mean), 0) AS e FROM spread s JOIN known k USING (tree, node) GROUP BY ALL),
long_live AS (UNPIVOT live {_LONG}),
added AS (
  SELECT t.query_id, t.doc_id, p.feature, sum(coalesce(c.e, 0) - e.e) AS credit
  FROM taken t JOIN model p ON p.tree = t.tree AND p.node = t.node AND p.feature IS NOT NULL
  JOIN long_live l ON l.query_id = t.query_id AND l.doc_id = t.doc_id AND l.feature = p.feature
  LEFT JOIN expected c ON c.tree = t.tree AND c.node = CASE WHEN l.v::DOUBLE <= p.threshold THEN p."left" ELSE p."right" END
  JOIN expected e ON e.tree = p.tree AND e.node = p.node GROUP BY ALL)
SELECT r.request_id, r.position, l.feature, l.v AS value, round(coalesce(a.credit, 0), 9) AS contribution,
       round((SELECT sum(e) FROM expected WHERE node = 0), 9) AS base
FROM results r JOIN long_live l ON l.query_id = r.request_id AND l.doc_id = CAST(r.position AS VARCHAR)
LEFT JOIN added a ON a.query_id = l.query_id AND a.doc_id = l.doc_id AND a.feature = l.feature"""

# The levels are the edges of the lower convex hull of (pairs, hits) counted up to each score.
CALIBRATE_SCORES_SQL = f"""WITH RECURSIVE {_SCORED_MATRIX},{tree_walk_cte("held_out", SERVING_FILTER)},
scored AS (
  SELECT round(t.score, 9) AS score, (m.relevance >= 1)::INTEGER AS hit, {SPLIT_SQL_EXPR.replace("query_id", "m.query_id")} AS split
  FROM tree_scores t JOIN held_out m ON t.query_id = m.query_id AND t.doc_id = m.doc_id),
points AS (
  SELECT score, sum(count(*)) OVER w AS x, sum(sum(hit)) OVER w AS y FROM scored WHERE split = 'validation' GROUP BY score
  WINDOW w AS (ORDER BY score ROWS UNBOUNDED PRECEDING)),
hull AS (
  SELECT 0 AS level, 0::HUGEINT AS x, 0::HUGEINT AS y, NULL::DOUBLE AS score
  UNION ALL
  SELECT level + 1, (p).x, (p).y, (p).score FROM (
    SELECT h.level, min_by(p, struct_pack(slope := (p.y - h.y)::DOUBLE / (p.x - h.x)::DOUBLE, back := -p.x)) AS p
    FROM hull h JOIN points p ON p.x > h.x GROUP BY h.level)),
edges AS (
  SELECT level, x - lag(x) OVER o AS n_pairs, y - lag(y) OVER o AS n_hits, score AS max_score, coalesce(lag(score) OVER o, '-inf'::DOUBLE) AS before
  FROM hull WINDOW o AS (ORDER BY level)),
levels AS (SELECT *, (SELECT min(score) FROM points p WHERE p.score > before) AS min_score FROM edges WHERE level > 0),
ranges AS (
  SELECT *, CASE WHEN level = 1 THEN '-inf'::DOUBLE ELSE min_score END AS low, coalesce(lead(min_score) OVER (ORDER BY level), 'inf'::DOUBLE) AS top
  FROM levels)
SELECT level, min_score, max_score, n_pairs::BIGINT, n_hits::BIGINT, n_hits::DOUBLE / n_pairs::DOUBLE AS probability,
       (SELECT count(*) FROM scored s WHERE split = 'test' AND s.score >= low AND s.score < top) AS test_pairs,
       (SELECT count(*) FROM scored s WHERE split = 'test' AND hit = 1 AND s.score >= low AND s.score < top) AS test_hits
FROM ranges"""

QUERY_LEAKAGE_REPORT_SQL = f"""WITH RECURSIVE {_SCORED_MATRIX},{tree_walk_cte("held_out", SERVING_FILTER)},
scored AS (
  SELECT 'bm25' AS model, b.query_id, b.doc_id, round(b.bm25_full, 9) AS score, m.relevance
  FROM feats b JOIN held_out m ON b.query_id = m.query_id AND b.doc_id = m.doc_id
  UNION ALL
  SELECT 'ltr', t.query_id, t.doc_id, round(t.score, 9), m.relevance
  FROM tree_scores t JOIN held_out m ON t.query_id = m.query_id AND t.doc_id = m.doc_id),
{list_summary_cte("scored", K)},
texts AS (
  SELECT query_id, array_to_string(qt, ' ') AS text, {SPLIT_SQL_EXPR} AS split FROM tok GROUP BY query_id, text
  QUALIFY row_number() OVER (PARTITION BY query_id ORDER BY count(*) DESC, text) = 1),
queries AS (
  SELECT *, text <> '' AND text IN (SELECT text FROM texts WHERE split = 'train') AS seen FROM texts WHERE split <> 'train'),
counted AS (
  SELECT q.query_id, count(*) AS n_pairs,
         count(*) FILTER (q.seen AND EXISTS (
           FROM clean t JOIN texts x ON x.query_id = t.query_id WHERE x.split = 'train' AND x.text = q.text AND t.doc_id = c.doc_id)) AS n_repeated
  FROM queries q JOIN clean c ON c.query_id = q.query_id GROUP BY q.query_id)
SELECT q.split, q.seen, count(*) AS n_queries, sum(c.n_pairs)::BIGINT AS n_pairs, sum(c.n_repeated)::BIGINT AS n_repeated,
       avg(b.ndcg) AS bm25_ndcg, avg(l.ndcg) AS ltr_ndcg
FROM queries q JOIN counted c USING (query_id)
JOIN ls_pq b ON b.query_id = q.query_id AND b.model = 'bm25' JOIN ls_pq l ON l.query_id = q.query_id AND l.model = 'ltr'
GROUP BY q.split, q.seen"""
