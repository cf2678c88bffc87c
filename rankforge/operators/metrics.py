"""Ranking metrics over scored lists: DCG, NDCG, AP, RR, precision and recall.

Input rows carry a list key (e.g. run and query), a score and a graded relevance; a list is ordered by score,
highest first, then by id. No list is ever sorted whole: Spark keeps each list's k best rows before the
shuffle, and counts by grade, with a map-side partial step, give the ideal order and the number of hits.
Only a list whose best k rows hold no hit needs more: the place of its first hit is one more than
the number of rows ahead of it.
"""

from __future__ import annotations

import math

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rankforge.schema import METRIC_REPORT_COLUMNS

DEFAULT_K = 10
HIT_THRESHOLD = 1
MAX_GRADE = 4


def _gain(rel: Column) -> Column:
    return F.pow(F.lit(2.0), rel.cast("double")) - F.lit(1.0)


def _discount(rank: Column) -> Column:
    return F.lit(1.0) / F.log2(rank.cast("double") + F.lit(1.0))


def _prefix_discounts(k: int) -> Column:
    """Literal array whose element m+1 is the sum of 1/log2(i+1) for i = 1..m."""
    sums, acc = [0.0], 0.0
    for i in range(1, k + 1):
        acc += 1.0 / math.log2(i + 1)
        sums.append(acc)
    return F.array(*[F.lit(s) for s in sums])


def ideal_dcg(at_least: dict[int, Column], k: int, max_grade: int) -> Column:
    """DCG@k of the ideal order, from counts of rows with grade >= g."""
    prefix = _prefix_discounts(k)

    def d(m: Column) -> Column:
        capped = F.when(m > k, F.lit(k)).otherwise(m)
        return F.element_at(prefix, (capped + 1).cast("int"))

    total = F.lit(0.0)
    for g in range(max_grade, 0, -1):
        above = at_least[g + 1] if g < max_grade else F.lit(0)
        total = total + F.lit(float(2 ** g - 1)) * (d(at_least[g]) - d(above))
    return total


def _score(score_col: str) -> Column:
    """The score to order by; rows without one come last."""
    return F.coalesce(F.col(score_col).cast("double"), F.lit(float("-inf")))


def graded_lists(scored: DataFrame, group_cols: list[str], k: int, hit_threshold: int = HIT_THRESHOLD,
                 max_grade: int = MAX_GRADE, score_col: str = "score", id_col: str = "doc_id",
                 rel_col: str = "relevance") -> DataFrame:
    """One row per list: n_docs, n_hits, ``_ge<g>`` (rows of grade g or better), ``_best`` (the highest score
    of a hit) and ``_top`` (the grades of its k best rows, in order)."""
    rel = F.col(rel_col)
    rows = scored.select(*group_cols, F.col(id_col).alias("_id"), rel.alias("_rel"), _score(score_col).alias("_s"))
    counts = rows.groupBy(*group_cols).agg(
        F.count(F.lit(1)).alias("n_docs"),
        F.count_if(F.col("_rel") >= hit_threshold).alias("n_hits"),
        F.max(F.when(F.col("_rel") >= hit_threshold, F.col("_s"))).alias("_best"),
        *[F.count_if(F.col("_rel") >= g).alias(f"_ge{g}") for g in range(1, max_grade + 1)],
    )
    best_first = Window.partitionBy(*group_cols).orderBy(F.col("_s").desc(), F.col("_id").asc())
    top = rows.withColumn("_r", F.row_number().over(best_first)).where(F.col("_r") <= k)
    top = top.groupBy(*group_cols).agg(F.array_sort(F.collect_list(F.struct("_r", "_rel"))).alias("_top"))
    return counts.join(top, group_cols).withColumn("_top", F.col("_top._rel"))


def _late_first_hits(scored: DataFrame, lists: DataFrame, group_cols: list[str], hit_threshold: int, score_col: str,
                     id_col: str, rel_col: str) -> DataFrame:
    """Rank of the first hit in the lists that have hits, but none in their ``_top``."""
    late = lists.where((F.col("n_hits") > 0) & ~F.exists("_top", lambda g: g >= hit_threshold)).select(*group_cols, "_best")
    rows = scored.select(*group_cols, F.col(id_col).alias("_id"), F.col(rel_col).alias("_rel"), _score(score_col).alias("_s"))
    rows = rows.join(late, group_cols).where(F.col("_s") >= F.col("_best"))
    first = rows.where((F.col("_rel") >= hit_threshold) & (F.col("_s") == F.col("_best"))).groupBy(*group_cols).agg(F.min("_id").alias("_first"))
    ahead = (F.col("_s") > F.col("_best")) | (F.col("_id") < F.col("_first"))
    return rows.join(first, group_cols).groupBy(*group_cols).agg((F.count_if(ahead) + 1).alias("_late"))


def _dcg(grades: Column, k: int) -> Column:
    """DCG at ``k`` of an array of grades in ranked order."""
    terms = F.transform(F.slice(grades, 1, k), lambda g, i: _gain(g) * _discount(i + 1))
    return F.aggregate(terms, F.lit(0.0), lambda total, x: total + x)


def list_metrics(scored: DataFrame, group_cols: list[str], k: int = DEFAULT_K, hit_threshold: int = HIT_THRESHOLD,
                 max_grade: int = MAX_GRADE, score_col: str = "score", id_col: str = "doc_id",
                 rel_col: str = "relevance", first_hits: bool = True) -> DataFrame:
    """One row per list: n_docs, n_hits, dcg, ndcg, ap, rr, precision, recall.

    ``first_hits=False`` leaves ``rr`` out, and with it the count of rows ahead of a hit beyond rank k.
    """
    lists = graded_lists(scored, group_cols, k, hit_threshold, max_grade, score_col, id_col, rel_col)
    hits = F.transform("_top", lambda g: g >= hit_threshold)
    idcg = ideal_dcg({g: F.col(f"_ge{g}") for g in range(1, max_grade + 1)}, k, max_grade)
    # Average precision: walk the best rows in order, adding the precision at each hit.
    walked = F.aggregate(
        F.transform(hits, lambda hit, i: F.struct(hit.alias("hit"), (i + 1).cast("double").alias("rank"))),
        F.struct(F.lit(0.0).alias("hits"), F.lit(0.0).alias("total")),
        lambda acc, x: F.struct(
            (acc["hits"] + x["hit"].cast("double")).alias("hits"),
            (acc["total"] + F.when(x["hit"], (acc["hits"] + 1.0) / x["rank"]).otherwise(F.lit(0.0))).alias("total"),
        ),
    )
    n_hits = F.col("n_hits")
    most = F.least(n_hits, F.lit(k)).cast("double")
    measured = lists.withColumns({
        "dcg": _dcg(F.col("_top"), k), "_idcg": idcg, "_hits_k": walked["hits"], "_total": walked["total"],
        "_first": F.nullif(F.array_position(hits, True), F.lit(0)),
    })
    if first_hits:
        late = _late_first_hits(scored, lists, group_cols, hit_threshold, score_col, id_col, rel_col)
        measured = measured.join(late, group_cols, "left")
        rr = [F.coalesce(F.lit(1.0) / F.coalesce("_first", "_late").cast("double"), F.lit(0.0)).alias("rr")]
    else:
        rr = []
    return measured.select(
        *group_cols,
        "n_docs",
        "n_hits",
        "dcg",
        F.when(F.col("_idcg") > 0, F.col("dcg") / F.col("_idcg")).otherwise(F.lit(0.0)).alias("ndcg"),
        F.when(n_hits > 0, F.col("_total") / most).otherwise(F.lit(0.0)).alias("ap"),
        *rr,
        (F.col("_hits_k") / F.lit(float(k))).alias("precision"),
        F.when(n_hits > 0, F.col("_hits_k") / n_hits.cast("double")).otherwise(F.lit(0.0)).alias("recall"),
    )


def ndcg_at_cutoffs(scored: DataFrame, group_cols: list[str], cutoffs: list[int], model_col: str,
                    max_grade: int = MAX_GRADE) -> DataFrame:
    """Mean NDCG at each cutoff per model, from each list's best rows."""
    lists = graded_lists(scored, group_cols, max(cutoffs), max_grade=max_grade)
    at_least = {g: F.col(f"_ge{g}") for g in range(1, max_grade + 1)}
    cols = []
    for k in cutoffs:
        idcg = ideal_dcg(at_least, k, max_grade)
        ndcg = F.when(idcg > 0, _dcg(F.col("_top"), k) / idcg).otherwise(F.lit(0.0))
        cols.append(F.struct(F.lit(k).alias("k"), ndcg.alias("ndcg")))
    exploded = lists.select(model_col, F.explode(F.array(*cols)).alias("c"))
    return (
        exploded.groupBy(model_col, F.col("c.k").alias("k"))
        .agg(F.avg("c.ndcg").alias("ndcg"))
    )


def summarize(per_list: DataFrame, model_col: str, k: int = DEFAULT_K) -> DataFrame:
    """Unweighted means over lists per model; population deviation of NDCG."""
    return per_list.groupBy(F.col(model_col).alias("model")).agg(
        F.lit(k).alias("k"),
        F.avg("ndcg").alias("ndcg"),
        F.stddev_pop("ndcg").alias("ndcg_std"),
        F.avg("ap").alias("mean_ap"),
        F.avg("rr").alias("mrr"),
        F.avg("precision").alias("precision"),
        F.avg("recall").alias("recall"),
        F.count(F.lit(1)).alias("n_queries"),
    ).select(*METRIC_REPORT_COLUMNS)


def with_lift(summary: DataFrame, baseline_model: str) -> DataFrame:
    """Add ``ndcg_lift_pct`` against the baseline model's NDCG; null for the baseline.

    The baseline is a single row, so attaching it is a one-row broadcast.
    """
    base = summary.where(F.col("model") == baseline_model).select(F.col("ndcg").alias("_base"))
    joined = summary.join(F.broadcast(base.limit(1)), how="left")
    lift = (F.col("ndcg") - F.col("_base")) / (F.col("_base") + F.lit(1e-9)) * F.lit(100.0)
    out = joined.withColumn(
        "ndcg_lift_pct", F.when(F.col("model") == baseline_model, F.lit(None).cast("double")).otherwise(lift)
    ).drop("_base")
    return out


def evaluate_scores(
    scored: DataFrame,
    model_col: str | None,
    model_name: str | None = None,
    k: int = DEFAULT_K,
    score_col: str = "score",
    round_digits: int | None = 9,
    hit_threshold: int = HIT_THRESHOLD,
) -> DataFrame:
    """Rank scored pairs per (model, query) and summarize them, one row per model.

    ``scored`` has query_id, doc_id, relevance and a score; scores are
    rounded before ranking and ties rank by doc_id ascending. The scores, which
    often take long to compute, are held in executor memory and disk until the report is done.
    """
    df = scored
    if model_col is None:
        df = df.withColumn("_model", F.lit(model_name))
        model_col = "_model"
    score = F.col(score_col)
    if round_digits is not None:
        score = F.round(score, round_digits)
    df = df.select(model_col, "query_id", "doc_id", "relevance", score.alias("score")).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        report = summarize(list_metrics(df, [model_col, "query_id"], k=k, hit_threshold=hit_threshold), model_col, k)
        return df.sparkSession.createDataFrame(report.collect(), report.schema)
    finally:
        df.unpersist()
