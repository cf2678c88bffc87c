"""Reports for the people who run the ranker: is a new run better, does serving data fit, where do requests wait."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rankforge.functions.signals import display_position
from rankforge.operators.cleaning import nan_to_null, tag_pairs
from rankforge.operators.distributions import float_slice, percentile, running_counts
from rankforge.operators.features import KEY
from rankforge.operators.metrics import list_metrics
from rankforge.operators.rerank import candidate_features, distinct_candidates
from rankforge.plans.common import clean, split_pairs, train_model
from rankforge.plans.eval_jobs import BASELINE_RUN, K, RANKED_LABELS_CTE, graded_runs
from rankforge.plans.pair_jobs import CLEAN_PAIRS_CTE
from rankforge.plans.rerank_jobs import CANDIDATE_MATRIX_CTE
from rankforge.plans.sql_blocks import FEATURE_MATRIX_CTE
from rankforge.plans.text_jobs import TRAIN_FILTER
from rankforge.schema import ALL_FEATURES
from rankforge.session import apply_recommended_conf, materialize, release
from rankforge.sources.tables import read_table

POSITIONS = 10
CONFIDENCE = 1.96


def paired_run_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Each run against production BM25, query by query on the documents that both scored, with confidence limits."""
    graded = graded_runs(read_table(spark, folder, "ranker_runs"), clean(spark, folder))
    base = graded.where(F.col("run") == BASELINE_RUN).select(*KEY, F.col("score").alias("base"))
    shared = graded.where(F.col("run") != BASELINE_RUN).join(base, KEY)
    sides = F.explode(F.array(F.struct(F.lit(True).alias("own"), "score"), F.struct(F.lit(False).alias("own"), F.col("base").alias("score"))))
    lists = list_metrics(shared.select("run", *KEY, "relevance", sides.alias("s")).select("run", *KEY, "relevance", "s.*"),
                         ["run", "own", "query_id"], k=K, first_hits=False)
    queries = lists.groupBy("run", "query_id").agg(
        F.max(F.when(F.col("own"), F.col("ndcg"))).alias("ndcg"), F.max(F.when(~F.col("own"), F.col("ndcg"))).alias("base_ndcg"))
    diff = F.col("diff")
    spread = F.lit(CONFIDENCE) * F.stddev_samp("diff") / F.sqrt(F.count(F.lit(1)).cast("double"))
    return queries.withColumn("diff", F.round(F.col("ndcg") - F.col("base_ndcg"), 9)).groupBy("run").agg(
        F.count(F.lit(1)).alias("n_queries"), F.avg("ndcg").alias("ndcg"), F.avg("base_ndcg").alias("base_ndcg"), F.avg("diff").alias("mean_diff"),
        (F.avg("diff") - spread).alias("ci_low"), (F.avg("diff") + spread).alias("ci_high"),
        F.count_if(diff > 0).alias("wins"), F.count_if(diff < 0).alias("losses"), F.count_if(diff == 0).alias("ties"))


def compare_features(train: DataFrame, live: DataFrame, names: list[str] = ALL_FEATURES) -> DataFrame:
    """Mean, deviation and largest gap between the distribution functions of each feature in two tables.

    One row per feature; the figures of an empty table, and then the gap, are null.
    """
    spark = train.sparkSession
    values = F.explode(F.array(*(F.struct(F.lit(n).alias("feature"), F.col(n).cast("float").alias("v")) for n in names))).alias("f")
    both = train.select(F.lit(1).alias("train"), *names).unionByName(live.select(F.lit(0).alias("train"), *names))
    stored, path = materialize(both, "compared-features")
    rows = stored.select("train", values).select("train", "f.*")
    side = {"train": F.col("train") == 1, "live": F.col("train") == 0}
    stats = rows.groupBy("feature").agg(
        *(F.avg(F.when(own, F.col("v").cast("double"))).alias(f"{name}_mean") for name, own in side.items()),
        *(F.stddev_pop(F.when(own, F.col("v").cast("double"))).alias(f"{name}_std") for name, own in side.items()),
        *(F.count_if(own).alias(f"all_{name}") for name, own in side.items()))
    counts = rows.groupBy("feature", "v").agg(*(F.count_if(own).alias(name) for name, own in side.items()))
    running = running_counts(counts, ["feature"], "v", list(side), float_slice(F.col("v"))).join(stats, "feature")
    both_known = (F.col("all_train") > 0) & (F.col("all_live") > 0)
    gap = F.when(both_known, F.abs(F.col("train") / F.col("all_train") - F.col("live") / F.col("all_live")))
    found = running.groupBy("feature").agg(*(F.first(c).alias(c) for c in stats.columns[1:5]), F.max(gap).alias("ks"))
    every = spark.createDataFrame([(n,) for n in names], "feature string")
    report = every.join(found, "feature", "left").select("feature", "train_mean", "live_mean", "train_std", "live_std", "ks")
    rows = report.collect()
    release(spark, path)
    return spark.createDataFrame(rows, report.schema)


def feature_skew_report(spark: SparkSession, folder: str) -> DataFrame:
    """The 25 features of training pairs against those of live candidates."""
    model = train_model(spark, folder)
    live = candidate_features(read_table(spark, folder, "rerank_candidates"), read_table(spark, folder, "rerank_requests"), model)
    return compare_features(model.transform(split_pairs(spark, folder, "train")), live)


def estimate_position_propensity(spark: SparkSession, folder: str) -> DataFrame:
    """Clicks per impression of irrelevant documents by display position, relative to the first position."""
    pairs = clean(spark, folder).where("relevance = 0 and avg_position is not null and impressions is not null and clicks is not null")
    found = pairs.groupBy(display_position(F.col("avg_position")).alias("position")).agg(
        F.count(F.lit(1)).alias("n_pairs"), F.sum("impressions").alias("impressions"), F.sum("clicks").alias("clicks"))
    every = spark.range(1, POSITIONS + 1).select(F.col("id").cast("int").alias("position"))
    rates = every.join(found, "position", "left").fillna(0, ["n_pairs", "impressions", "clicks"])
    rates = rates.withColumn("click_rate", F.when(F.col("impressions") != 0, F.col("clicks") / F.col("impressions")))
    first = rates.where("position = 1").select(F.nullif("click_rate", F.lit(0.0)).alias("first"))
    return rates.crossJoin(first).withColumn("propensity", F.col("click_rate") / F.col("first")).drop("first")  # one row


def rerank_latency_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Candidates per request and their delay after it, by client, with exact percentiles."""
    apply_recommended_conf(spark)
    client = [F.col("client").isNull().alias("absent"), F.coalesce("client", F.lit("")).alias("name")]
    keys = ["absent", "name"]
    requests = read_table(spark, folder, "rerank_requests").select("request_id", F.unix_micros("submitted_at").alias("sent"), *client)
    arrived = distinct_candidates(read_table(spark, folder, "rerank_candidates")).select("request_id", F.unix_micros("received_at").alias("got"))
    per_request = requests.join(arrived.groupBy("request_id").agg(F.count(F.lit(1)).alias("n")), "request_id", "left").fillna(0, ["n"])
    delays = requests.join(arrived, "request_id").withColumn("v", F.col("got") - F.col("sent"))

    def profile(rows: DataFrame, value: str, width: int, percents: list[int], scale: float, name: str, kind: str) -> DataFrame:
        counts = rows.groupBy(*keys, F.col(value).alias("v")).agg(F.count(F.lit(1)).alias("rows"))
        running = running_counts(counts.withColumn("up_to", F.col("rows")), keys, "v", ["up_to"], F.floor(F.col("v") / width))
        totals = counts.groupBy(*keys).agg(F.sum("rows").alias("total"), F.sum(F.col("v") * F.col("rows")).alias("sum"), F.max("v").alias("most"))
        return running.join(totals, keys).groupBy(*keys, "total", "sum", "most").agg(
            *(percentile("up_to", "total", "v", p).alias(f"p{p}") for p in percents)
        ).select(*keys, F.col("total").alias(f"{name}_rows"), F.col("sum").alias(f"{name}_sum"), (F.col("sum") / scale / F.col("total")).alias(f"{name}_mean"),
                 *((F.col(f"p{p}") / scale).cast(kind).alias(f"{name}_p{p}") for p in percents), (F.col("most") / scale).cast(kind).alias(f"{name}_max"))

    cands = profile(per_request, "n", 1024, [50, 95], 1.0, "cands", "bigint")
    delay = profile(delays, "v", 1 << 20, [50, 95, 99], 1e6, "delay", "double")
    return cands.join(delay, keys, "left").select(
        F.when(~F.col("absent"), F.col("name")).alias("client"), F.col("cands_rows").alias("n_requests"), F.col("cands_sum").alias("n_candidates"),
        "cands_mean", "cands_p50", "cands_p95", "cands_max", "delay_mean", "delay_p50", "delay_p95", "delay_p99", "delay_max")


def judgment_pool(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that some run ranks in its first ten for a query, but that nobody has judged validly."""
    scores = nan_to_null(read_table(spark, folder, "ranker_runs"), ["score"]).where("score is not null")
    scores = scores.groupBy("run", *KEY).agg(F.max("score").alias("score"))
    best_first = Window.partitionBy("run", "query_id").orderBy(F.col("score").desc(), "doc_id")
    top = scores.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= K)
    pooled = top.groupBy(*KEY).agg(F.count(F.lit(1)).alias("n_runs"), F.min("rank").alias("best_rank"))
    judged = tag_pairs(read_table(spark, folder, "judged_pairs")).groupBy(*KEY).agg(
        *(F.max(F.col("outcome") == outcome).alias(outcome) for outcome in ("clean", "conflict", "bad_grade")))
    reason = F.when(F.col("conflict"), "conflict").when(F.col("bad_grade"), "bad_grade").otherwise("unjudged")
    return pooled.join(judged, KEY, "left").where(~F.coalesce("clean", F.lit(False))).select(*KEY, "n_runs", "best_rank", reason.alias("reason"))


def impact_ratio_report(spark: SparkSession, folder: str) -> DataFrame:
    """How often each run shows résumés of each degree in its first ten, overall and among equally relevant ones."""
    pairs = clean(spark, folder)
    graded = graded_runs(read_table(spark, folder, "ranker_runs"), pairs).join(pairs.select(*KEY, "degree"), KEY)
    best_first = Window.partitionBy("run", "query_id").orderBy(F.col("score").desc(), "doc_id")
    groups = ["run", "degree", "relevance"]
    shown = graded.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= K).groupBy(*groups).agg(F.count(F.lit(1)).alias("n"))
    counted = graded.groupBy(*groups).agg(F.count(F.lit(1)).alias("n_docs"), F.lit(0).cast("bigint").alias("n_shown"))
    counted = counted.unionByName(shown.select(*groups, F.lit(0).cast("bigint").alias("n_docs"), F.col("n").alias("n_shown")))
    # every count appears under its grade and once more over all grades
    grade = F.explode(F.array("relevance", F.lit(None).cast("int")))
    counted = counted.select("run", "degree", grade.alias("relevance"), "n_docs", "n_shown").groupBy(*groups).agg(
        F.sum("n_docs").alias("n_docs"), F.sum("n_shown").alias("n_shown")).withColumn("shown_rate", F.col("n_shown") / F.col("n_docs"))
    best = F.max("shown_rate").over(Window.partitionBy("run", "relevance"))
    return counted.withColumn("impact_ratio", F.col("shown_rate") / F.nullif(best, F.lit(0.0)))


# Reference SQL (DuckDB) for the reports, over tables registered as views under their names.
PAIRED_RUN_COMPARISON_SQL = f"""WITH {RANKED_LABELS_CTE},
shared AS (
  SELECT r.run, r.query_id, r.doc_id, r.relevance, r.score AS own, b.score AS base
  FROM ranked r JOIN ranked b USING (query_id, doc_id) WHERE r.run <> '{BASELINE_RUN}' AND b.run = '{BASELINE_RUN}'),
placed AS (
  SELECT *, row_number() OVER (PARTITION BY run, query_id ORDER BY own DESC, doc_id) AS a,
         row_number() OVER (PARTITION BY run, query_id ORDER BY base DESC, doc_id) AS b,
         row_number() OVER (PARTITION BY run, query_id ORDER BY relevance DESC) AS i
  FROM shared),
sums AS (
  SELECT run, query_id, coalesce(sum((pow(2, relevance) - 1) / log2(a + 1)) FILTER (a <= {K}), 0) AS own,
         coalesce(sum((pow(2, relevance) - 1) / log2(b + 1)) FILTER (b <= {K}), 0) AS base,
         coalesce(sum((pow(2, relevance) - 1) / log2(i + 1)) FILTER (i <= {K}), 0) AS ideal
  FROM placed GROUP BY run, query_id),
per_query AS (
  SELECT run, CASE WHEN ideal > 0 THEN own / ideal ELSE 0 END AS ndcg, CASE WHEN ideal > 0 THEN base / ideal ELSE 0 END AS base_ndcg FROM sums),
diffs AS (SELECT *, round(ndcg - base_ndcg, 9) AS diff FROM per_query)
SELECT run, count(*) AS n_queries, avg(ndcg) AS ndcg, avg(base_ndcg) AS base_ndcg, avg(diff) AS mean_diff,
       avg(diff) - {CONFIDENCE} * stddev_samp(diff) / sqrt(count(*)) AS ci_low, avg(diff) + {CONFIDENCE} * stddev_samp(diff) / sqrt(count(*)) AS ci_high,
       count(*) FILTER (diff > 0) AS wins, count(*) FILTER (diff < 0) AS losses, count(*) FILTER (diff = 0) AS ties
FROM diffs GROUP BY run"""

_LONG = f"ON {', '.join(ALL_FEATURES)} INTO NAME feature VALUE v"
FEATURE_SKEW_REPORT_SQL = f"""WITH train_rows AS (WITH {FEATURE_MATRIX_CTE} SELECT * FROM matrix WHERE {TRAIN_FILTER}),
live_rows AS (WITH {CANDIDATE_MATRIX_CTE} SELECT * FROM cand_matrix),
both_sets AS (
  SELECT feature, v::DOUBLE AS v, 1 AS train FROM (UNPIVOT train_rows {_LONG})
  UNION ALL SELECT feature, v::DOUBLE, 0 FROM (UNPIVOT live_rows {_LONG})),
steps AS (
  SELECT feature, v, sum(train) OVER w / sum(train) OVER (PARTITION BY feature) AS t, sum(1 - train) OVER w / sum(1 - train) OVER (PARTITION BY feature) AS l
  FROM both_sets WINDOW w AS (PARTITION BY feature ORDER BY v RANGE UNBOUNDED PRECEDING)),
ks AS (SELECT feature, max(abs(t - l)) AS ks FROM steps GROUP BY feature)
SELECT feature, avg(v) FILTER (train = 1), avg(v) FILTER (train = 0), stddev_pop(v) FILTER (train = 1), stddev_pop(v) FILTER (train = 0), any_value(ks.ks)
FROM both_sets JOIN ks USING (feature) GROUP BY feature"""

ESTIMATE_POSITION_PROPENSITY_SQL = f"""WITH {CLEAN_PAIRS_CTE},
found AS (
  SELECT least(greatest(round_even(avg_position, 0), 1), {POSITIONS})::INTEGER AS position, count(*) AS n, sum(impressions) AS i, sum(clicks) AS c
  FROM clean WHERE relevance = 0 AND avg_position IS NOT NULL AND impressions IS NOT NULL AND clicks IS NOT NULL GROUP BY 1),
rates AS (
  SELECT p.position::INTEGER AS position, coalesce(n, 0) AS n_pairs, coalesce(i, 0)::BIGINT AS impressions, coalesce(c, 0)::BIGINT AS clicks,
         CASE WHEN i <> 0 THEN c::DOUBLE / i END AS click_rate
  FROM range(1, {POSITIONS + 1}) p(position) LEFT JOIN found USING (position))
SELECT *, click_rate / nullif((SELECT click_rate FROM rates WHERE position = 1), 0) AS propensity FROM rates"""

RERANK_LATENCY_PROFILE_SQL = """WITH arrived AS (SELECT DISTINCT request_id, position, received_at FROM rerank_candidates),
per_request AS (
  SELECT r.client, r.request_id, count(a.request_id) AS n FROM rerank_requests r LEFT JOIN arrived a USING (request_id) GROUP BY ALL),
waits AS (SELECT r.client, (epoch_us(a.received_at) - epoch_us(r.submitted_at)) / 1e6 AS d FROM rerank_requests r JOIN arrived a USING (request_id)),
c AS (
  SELECT client, count(*) AS n_requests, sum(n)::BIGINT AS n_candidates, avg(n) AS cands_mean, quantile_disc(n, 0.5) AS cands_p50,
         quantile_disc(n, 0.95) AS cands_p95, max(n) AS cands_max FROM per_request GROUP BY client),
d AS (
  SELECT client, avg(d) AS delay_mean, quantile_disc(d, 0.5) AS delay_p50, quantile_disc(d, 0.95) AS delay_p95, quantile_disc(d, 0.99) AS delay_p99,
         max(d) AS delay_max FROM waits GROUP BY client)
SELECT c.*, d.* EXCLUDE (client) FROM c LEFT JOIN d ON c.client IS NOT DISTINCT FROM d.client"""

JUDGMENT_POOL_SQL = f"""WITH {CLEAN_PAIRS_CTE},
scored AS (SELECT run, query_id, doc_id, max(score) AS score FROM ranker_runs WHERE score IS NOT NULL AND NOT isnan(score) GROUP BY ALL),
top AS (SELECT *, row_number() OVER (PARTITION BY run, query_id ORDER BY score DESC, doc_id) AS r FROM scored QUALIFY r <= {K})
SELECT t.query_id, t.doc_id, count(*) AS n_runs, min(r)::INTEGER AS best_rank,
       CASE WHEN EXISTS (FROM tagged g WHERE g.query_id = t.query_id AND g.doc_id = t.doc_id AND outcome = 'conflict') THEN 'conflict'
            WHEN EXISTS (FROM tagged g WHERE g.query_id = t.query_id AND g.doc_id = t.doc_id AND outcome = 'bad_grade') THEN 'bad_grade'
            ELSE 'unjudged' END AS reason
FROM top t WHERE NOT EXISTS (FROM clean c WHERE c.query_id = t.query_id AND c.doc_id = t.doc_id) GROUP BY t.query_id, t.doc_id"""

IMPACT_RATIO_REPORT_SQL = f"""WITH {RANKED_LABELS_CTE},
placed AS (SELECT r.run, c.degree, r.relevance, r.rank FROM ranked r JOIN clean c USING (query_id, doc_id)),
counted AS (
  SELECT run, degree, relevance, count(*) AS n_docs, count(*) FILTER (rank <= {K}) AS n_shown FROM placed GROUP BY run, degree, relevance
  UNION ALL SELECT run, degree, NULL, count(*), count(*) FILTER (rank <= {K}) FROM placed GROUP BY run, degree)
SELECT *, n_shown / n_docs AS shown_rate, (n_shown / n_docs) / nullif(max(n_shown / n_docs) OVER (PARTITION BY run, relevance), 0) AS impact_ratio FROM counted"""
