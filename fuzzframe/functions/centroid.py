"""Centroid defuzzification of the two-term output ``no`` / ``yes`` on [0, 1].

The output terms are ``no(x) = 1 - x`` and ``yes(x) = x``.  With rule
strengths ``n`` (for no) and ``y`` (for yes) the clipped output set is
``m(x) = max(min(n, 1 - x), min(y, x))``.  The set is taken as straight
between the knots ``0, 1 - n, y, 1`` (the universe ends plus the points where
each term meets its own cut), and the score is the centroid of that polyline:
total first moment over total area.  No firing rule gives 0.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from fuzzframe.functions.columns import null_double


def _m(x: Column, n: Column, y: Column) -> Column:
    return F.greatest(F.least(n, F.lit(1.0) - x), F.least(y, x))


def _segment(x0: Column, x1: Column, n: Column, y: Column) -> tuple[Column, Column]:
    m0, m1 = _m(x0, n, y), _m(x1, n, y)
    w = x1 - x0
    area = w * (m0 + m1) / F.lit(2.0)
    moment = w * (x0 * (F.lit(2.0) * m0 + m1) + x1 * (m0 + F.lit(2.0) * m1)) / F.lit(6.0)
    return area, moment


def centroid_parts(n: Column, y: Column) -> tuple[Column, Column]:
    """(area, moment) of the clipped output set, from the four sorted knots."""
    k0 = F.lit(0.0)
    k1 = F.least(F.lit(1.0) - n, y)
    k2 = F.greatest(F.lit(1.0) - n, y)
    k3 = F.lit(1.0)
    parts = [_segment(k0, k1, n, y), _segment(k1, k2, n, y), _segment(k2, k3, n, y)]
    area = parts[0][0] + parts[1][0] + parts[2][0]
    moment = parts[0][1] + parts[1][1] + parts[2][1]
    return area, moment


def centroid_score(n: Column, y: Column, decimals: int = 9) -> Column:
    """Centroid score rounded to ``decimals``; 0 when neither output fires; NULL on NULL input.

    Rounding first keeps exact ties (``n = y``) at 0.5 so that thresholding and
    ROC grouping are not moved by the last floating-point digit.
    """
    area, moment = centroid_parts(n, y)
    raw = F.when(n.isNull() | y.isNull(), null_double()) \
        .when((n <= 0) & (y <= 0), F.lit(0.0)) \
        .otherwise(moment / area)
    return F.round(raw, decimals)
