"""Engagement-signal and document-quality jobs against their DuckDB reference SQL."""

import pytest

from conftest import assert_same_rows
from rankforge.functions.text import WORD_PATTERN, word_count
from rankforge.plans import signal_jobs

CASES = [
    ("ctr_logodds", signal_jobs.CTR_LOGODDS_SQL),
    ("log_signals", signal_jobs.LOG_SIGNALS_SQL),
    ("dwell_norm", signal_jobs.DWELL_NORM_SQL),
    ("position_propensity", signal_jobs.POSITION_PROPENSITY_SQL),
    ("ctr_position_adj", signal_jobs.CTR_POSITION_ADJ_SQL),
    ("engagement_score", signal_jobs.ENGAGEMENT_SCORE_SQL),
    ("user_signal_features", signal_jobs.USER_SIGNAL_FEATURES_SQL),
    ("log_doc_len", signal_jobs.LOG_DOC_LEN_SQL),
    ("years_exp_norm", signal_jobs.YEARS_EXP_NORM_SQL),
    ("bullet_density", signal_jobs.BULLET_DENSITY_SQL),
    ("skill_count", signal_jobs.SKILL_COUNT_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, duck, small_dir, name, sql):
    assert_same_rows(getattr(signal_jobs, name)(spark, small_dir), duck.execute(sql).fetchall())


def test_words_are_counted_as_python_splits_them(spark):
    """Printable ASCII must be told by the first range of the pattern, as most of a text is nothing else."""
    blanks = [chr(c) for c in range(0x3001) if chr(c).isspace()]
    texts = [f"a{b}b.~!{b}{b}é\u200b字{b}" for b in blanks] + ["", " ", "one"]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", word_count("t").alias("n")).collect()
    assert all(r.n == len(r.t.split()) for r in rows) and WORD_PATTERN.startswith("[!-~")
