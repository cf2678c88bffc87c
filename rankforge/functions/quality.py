"""Document-quality expressions: length, experience, bullet density, skill count."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from rankforge.functions.text import word_count


def _c(c):
    """A column from a column or a column name."""
    return F.col(c) if isinstance(c, str) else c


YEARS_SCALE = 15.0
MAX_BULLET_DENSITY = 10.0


def clip(c: Column, lo: float, hi: float) -> Column:
    """Clip to [lo, hi] keeping null as null (least/greatest would drop nulls)."""
    return F.when(c < lo, F.lit(lo)).when(c > hi, F.lit(hi)).otherwise(c)


def log_doc_len(body: Column | str = "doc_body") -> Column:
    """ln(1 + number of whitespace-separated words in the body)."""
    body = _c(body)
    return F.log1p(word_count(body).cast("double"))


def years_exp_norm(years: Column | str = "years_exp") -> Column:
    """Years of experience over 15, clipped to [0, 1]."""
    years = _c(years)
    return clip(years / F.lit(YEARS_SCALE), 0.0, 1.0)


def bullet_density(num_bullets: Column | str = "num_bullets", body: Column | str = "doc_body") -> Column:
    """Bullets per hundred body words, clipped to [0, 10]."""
    num_bullets = _c(num_bullets)
    body = _c(body)
    words = word_count(body)
    denom = F.when(words > 1, words).otherwise(F.lit(1)).cast("double")
    return clip(num_bullets / denom * F.lit(100.0), 0.0, MAX_BULLET_DENSITY)


def skill_count(skills: Column | str = "doc_skills") -> Column:
    """Parts of the pipe-separated skill list, empty parts included; empty or null gives 1."""
    skills = _c(skills)
    return F.size(F.split(F.coalesce(skills, F.lit("")), "\\|", -1))
