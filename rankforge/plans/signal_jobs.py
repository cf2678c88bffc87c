"""Jobs for the engagement-signal and document-quality features of the clean pairs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankforge.functions import quality as Q
from rankforge.functions import signals as S
from rankforge.operators.features import KEY, user_signal_features as signal_table
from rankforge.plans.common import clean
from rankforge.plans.pair_jobs import CLEAN_PAIRS_CTE


def _pairs(spark: SparkSession, folder: str) -> DataFrame:
    return clean(spark, folder)


def ctr_logodds(spark: SparkSession, folder: str) -> DataFrame:
    """Log-odds of each clean pair's click-through rate."""
    return _pairs(spark, folder).select(*KEY, S.ctr_logodds(F.col("ctr")).alias("ctr_logodds"))


def log_signals(spark: SparkSession, folder: str) -> DataFrame:
    """ln(1 + x) of dwell time, clicks and impressions."""
    return _pairs(spark, folder).select(
        *KEY,
        S.log1p(F.col("dwell_time_sec")).alias("log_dwell"),
        S.log1p(F.col("clicks")).alias("log_clicks"),
        S.log1p(F.col("impressions")).alias("log_impressions"),
    )


def dwell_norm(spark: SparkSession, folder: str) -> DataFrame:
    """Dwell time over the query's largest dwell time (divisor at least 1)."""
    return signal_table(_pairs(spark, folder)).select(*KEY, "dwell_norm")


def position_propensity(spark: SparkSession, folder: str) -> DataFrame:
    """Examination propensity of each pair's rounded, clamped display position."""
    return _pairs(spark, folder).select(*KEY, S.position_propensity(F.col("avg_position")).alias("propensity"))


def ctr_position_adj(spark: SparkSession, folder: str) -> DataFrame:
    """Position-corrected CTR, capped at 1."""
    return _pairs(spark, folder).select(
        *KEY, S.ctr_position_adj(F.col("ctr"), F.col("avg_position")).alias("ctr_position_adj"))


def engagement_score(spark: SparkSession, folder: str) -> DataFrame:
    """The weighted engagement composite of every clean pair."""
    return signal_table(_pairs(spark, folder)).select(*KEY, "engagement_score")


def user_signal_features(spark: SparkSession, folder: str) -> DataFrame:
    """The 13 engagement features of every clean pair, nulls kept."""
    return signal_table(_pairs(spark, folder))


def log_doc_len(spark: SparkSession, folder: str) -> DataFrame:
    """ln(1 + body word count)."""
    return _pairs(spark, folder).select(*KEY, Q.log_doc_len(F.col("doc_body")).alias("log_doc_len"))


def years_exp_norm(spark: SparkSession, folder: str) -> DataFrame:
    """Years of experience scaled to [0, 1]."""
    return _pairs(spark, folder).select(*KEY, Q.years_exp_norm(F.col("years_exp")).alias("years_exp_norm"))


def bullet_density(spark: SparkSession, folder: str) -> DataFrame:
    """Bullets per hundred body words, clipped to [0, 10]."""
    return _pairs(spark, folder).select(
        *KEY, Q.bullet_density(F.col("num_bullets"), F.col("doc_body")).alias("bullet_density"))


def skill_count(spark: SparkSession, folder: str) -> DataFrame:
    """Number of pipe-separated skills (empty parts count; empty gives 1)."""
    return _pairs(spark, folder).select(*KEY, Q.skill_count(F.col("doc_skills")).alias("skill_count"))


# Reference SQL (DuckDB) for the jobs above, over tables registered as views
# under their names; ``clean`` comes from the clean-pairs reference SQL.

# The 29 word-separating characters, as a DuckDB (RE2) character class.
_WORDS_SQL = (
    "len(regexp_extract_all(coalesce(doc_body, ''), "
    "'[^\\x{9}-\\x{D}\\x{1C}-\\x{1F}\\x{20}\\x{85}\\x{A0}\\x{1680}"
    "\\x{2000}-\\x{200A}\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}]+'))"
)
_PROPENSITY_SQL = (
    "CASE WHEN avg_position IS NULL THEN NULL ELSE ("
    "[1.00, 0.68, 0.48, 0.35, 0.27, 0.21, 0.17, 0.14, 0.12, 0.10]::DOUBLE[])"
    "[CAST(least(greatest(round_even(avg_position, 0), 1), 10) AS INTEGER)] END"
)


def signals_cte(source: str) -> str:
    """CTEs ending in ``eng``: the rows of ``source`` with the engagement-signal columns."""
    return f"""
mx AS (SELECT query_id, max(dwell_time_sec) AS mx FROM {source} GROUP BY query_id),
base AS (
  SELECT c.*, (ctr + 1e-6) / (1 - ctr + 1e-6) AS odds, {_PROPENSITY_SQL} AS propensity,
         dwell_time_sec / CASE WHEN mx.mx > 1 THEN mx.mx ELSE 1 END AS dwell_norm
  FROM {source} c LEFT JOIN mx USING (query_id)),
sig AS (
  SELECT *, CASE WHEN odds > 0 THEN ln(odds) END AS ctr_logodds,
         ln(1 + dwell_time_sec) AS log_dwell, ln(1 + clicks) AS log_clicks,
         ln(1 + impressions) AS log_impressions,
         CASE WHEN ctr / propensity > 1 THEN 1.0 ELSE ctr / propensity END AS ctr_position_adj
  FROM base),
eng AS (
  SELECT *, 0.35 * ctr_position_adj + 0.30 * dwell_norm + 0.20 * (1 - skip_rate)
            + 0.10 * conversion_rate + 0.05 * bookmark_rate AS engagement_score
  FROM sig)"""


SIGNALS_CTE_BODY = signals_cte("clean")
_SIGNALS_CTE = f"{CLEAN_PAIRS_CTE},{SIGNALS_CTE_BODY}"
# Quality features as column expressions over a clean-pairs row.
LOG_DOC_LEN_EXPR = f"ln(1 + {_WORDS_SQL})"
YEARS_EXP_NORM_EXPR = (
    "CASE WHEN years_exp / 15.0 < 0 THEN 0.0 WHEN years_exp / 15.0 > 1 THEN 1.0 ELSE years_exp / 15.0 END"
)
BULLET_DENSITY_EXPR = (
    f"CASE WHEN num_bullets / greatest({_WORDS_SQL}, 1) * 100.0 < 0 THEN 0.0 "
    f"WHEN num_bullets / greatest({_WORDS_SQL}, 1) * 100.0 > 10 THEN 10.0 "
    f"ELSE num_bullets / greatest({_WORDS_SQL}, 1) * 100.0 END"
)
SKILL_COUNT_EXPR = "CAST(len(string_split(coalesce(doc_skills, ''), '|')) AS INTEGER)"

CTR_LOGODDS_SQL = f"WITH {_SIGNALS_CTE} SELECT query_id, doc_id, ctr_logodds FROM eng"
LOG_SIGNALS_SQL = f"WITH {_SIGNALS_CTE} SELECT query_id, doc_id, log_dwell, log_clicks, log_impressions FROM eng"
DWELL_NORM_SQL = f"WITH {_SIGNALS_CTE} SELECT query_id, doc_id, dwell_norm FROM eng"
POSITION_PROPENSITY_SQL = f"WITH {_SIGNALS_CTE} SELECT query_id, doc_id, propensity FROM eng"
CTR_POSITION_ADJ_SQL = f"WITH {_SIGNALS_CTE} SELECT query_id, doc_id, ctr_position_adj FROM eng"
ENGAGEMENT_SCORE_SQL = f"WITH {_SIGNALS_CTE} SELECT query_id, doc_id, engagement_score FROM eng"
USER_SIGNAL_FEATURES_SQL = f"""WITH {_SIGNALS_CTE}
SELECT query_id, doc_id, ctr, ctr_logodds, dwell_time_sec, log_dwell, dwell_norm, skip_rate, conversion_rate,
       bookmark_rate, ctr_position_adj, engagement_score, log_clicks, log_impressions, avg_position
FROM eng"""
LOG_DOC_LEN_SQL = f"WITH {CLEAN_PAIRS_CTE} SELECT query_id, doc_id, {LOG_DOC_LEN_EXPR} AS log_doc_len FROM clean"
YEARS_EXP_NORM_SQL = (
    f"WITH {CLEAN_PAIRS_CTE} SELECT query_id, doc_id, {YEARS_EXP_NORM_EXPR} AS years_exp_norm FROM clean"
)
BULLET_DENSITY_SQL = (
    f"WITH {CLEAN_PAIRS_CTE} SELECT query_id, doc_id, {BULLET_DENSITY_EXPR} AS bullet_density FROM clean"
)
SKILL_COUNT_SQL = f"WITH {CLEAN_PAIRS_CTE} SELECT query_id, doc_id, {SKILL_COUNT_EXPR} AS skill_count FROM clean"
