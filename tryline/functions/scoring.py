"""Scoring expressions: match outcome, rating tiers and the normal CDF."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def outcome(score, opposition) -> Column:
    """``W`` if ``score`` is greater, ``L`` if less, ``D`` otherwise (null
    scores included)."""
    score, opposition = _col(score), _col(opposition)
    return F.when(score > opposition, "W").when(score < opposition, "L").otherwise("D")


def strict_outcome(score, opposition) -> Column:
    """Like :func:`outcome`, but null when either score is missing."""
    score, opposition = _col(score), _col(opposition)
    return F.when(score.isNull() | opposition.isNull(), None).otherwise(outcome(score, opposition))


# Cut-off columns of a rating threshold row, from the highest tier down, each
# paired with the points it awards.
TIERS = [
    ("pr_90_100", "pr_5"),
    ("pr_50_90", "pr_4"),
    ("pr_25_50", "pr_3"),
    ("pr_10_25", "pr_2"),
    ("pr_0_10", "pr_1"),
]


def tier_points(n, impact) -> Column:
    """Points for count ``n`` against the threshold columns of the same row.

    Positive impact tests the cut-offs from ``pr_90_100`` down and takes the
    first non-null cut-off with ``n >= cut-off``, else ``pr_1``. Negative
    impact tests from ``pr_0_10`` up the same way, else ``pr_5``. Any other
    impact gives null. A null cut-off never matches, so it falls through.
    """
    n, impact = _col(n), _col(impact)

    def chain(pairs, default):
        expr = None
        for cut, pts in pairs:
            cond = F.col(cut).isNotNull() & (n >= F.col(cut))
            expr = F.when(cond, F.col(pts)) if expr is None else expr.when(cond, F.col(pts))
        return expr.otherwise(F.col(default))

    positive = chain(TIERS, "pr_1")
    negative = chain(list(reversed(TIERS)), "pr_5")
    return F.when(impact == "Positive", positive).when(impact == "Negative", negative)


# Abramowitz and Stegun 26.2.17 constants for the standard normal CDF
# (absolute error below 7.5e-8).
AS_P = 0.2316419
AS_B = (0.319381530, -0.356563782, 1.781477937, -1.821255978, 1.330274429)


def normal_cdf(x) -> Column:
    """Standard normal CDF as a column expression (Abramowitz and Stegun
    26.2.17), since Spark SQL has no ``erf``."""
    x = _col(x)
    ax = F.abs(x)
    t = F.lit(1.0) / (F.lit(1.0) + F.lit(AS_P) * ax)
    poly = t * (
        F.lit(AS_B[0])
        + t * (F.lit(AS_B[1]) + t * (F.lit(AS_B[2]) + t * (F.lit(AS_B[3]) + t * F.lit(AS_B[4]))))
    )
    upper_tail = F.exp(-ax * ax / 2.0) / F.lit(math.sqrt(2.0 * math.pi)) * poly
    return F.when(x.isNull(), None).when(x >= 0, F.lit(1.0) - upper_tail).otherwise(upper_tail)
