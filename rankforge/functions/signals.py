"""Engagement-signal expressions: log transforms, position bias, engagement score.

Null inputs give null outputs; missing values are filled only when the
feature matrix is assembled.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(c):
    """A column from a column or a column name."""
    return F.col(c) if isinstance(c, str) else c


CTR_EPS = 1e-6

# Examination propensity of display positions 1 to 10 (probability that a
# result at that position is looked at), used to de-bias click-through rates.
POSITION_PROPENSITY = [1.00, 0.68, 0.48, 0.35, 0.27, 0.21, 0.17, 0.14, 0.12, 0.10]

# Weights of the composite engagement score.
W_CTR_ADJ = 0.35
W_DWELL = 0.30
W_NO_SKIP = 0.20
W_CONVERSION = 0.10
W_BOOKMARK = 0.05


def ctr_logodds(ctr: Column | str = "ctr") -> Column:
    """ln((ctr + eps) / (1 - ctr + eps)); null for a non-positive ratio."""
    ctr = _c(ctr)
    ratio = F.try_divide(ctr + F.lit(CTR_EPS), F.lit(1.0) - ctr + F.lit(CTR_EPS))
    return F.when(ratio > 0, F.log(ratio))


def log1p(c: Column) -> Column:
    """ln(1 + x) as a double; null stays null."""
    return F.log1p(c.cast("double"))


def dwell_norm(dwell: Column, query_max_dwell: Column) -> Column:
    """Dwell time over the query's largest dwell time, the divisor at least 1."""
    divisor = F.when(query_max_dwell > 1.0, query_max_dwell).otherwise(F.lit(1.0))
    return dwell / divisor


def display_position(avg_position: Column | str = "avg_position") -> Column:
    """The position rounded half to even and clamped to 1..10; null stays null."""
    rounded = F.bround(_c(avg_position), 0)
    return F.when(rounded < 1, 1.0).when(rounded > 10, 10.0).otherwise(rounded).cast("int")


def position_propensity(avg_position: Column | str = "avg_position") -> Column:
    """Propensity of the display position."""
    table = F.array(*[F.lit(p) for p in POSITION_PROPENSITY])
    return F.when(_c(avg_position).isNotNull(), F.element_at(table, display_position(avg_position)))


def ctr_position_adj(ctr: Column | str = "ctr", avg_position: Column | str = "avg_position") -> Column:
    """Position-corrected click-through rate, capped at 1."""
    ctr = _c(ctr)
    avg_position = _c(avg_position)
    x = ctr / position_propensity(avg_position)
    return F.when(x > 1.0, F.lit(1.0)).otherwise(x)


def engagement_score(ctr_adj: Column, dwell_n: Column, skip_rate: Column,
                     conversion_rate: Column, bookmark_rate: Column) -> Column:
    """Weighted sum of the five engagement terms; null when any term is null."""
    return (
        F.lit(W_CTR_ADJ) * ctr_adj
        + F.lit(W_DWELL) * dwell_n
        + F.lit(W_NO_SKIP) * (F.lit(1.0) - skip_rate)
        + F.lit(W_CONVERSION) * conversion_rate
        + F.lit(W_BOOKMARK) * bookmark_rate
    )
