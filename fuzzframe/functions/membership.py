"""Membership degrees of fuzzy terms as Column expressions."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from fuzzframe.functions.columns import null_double


def _lit(v) -> Column:
    return v if isinstance(v, Column) else F.lit(float(v))


def clip(x: Column, lo, hi) -> Column:
    """Clip to ``[lo, hi]``; a NULL input stays NULL."""
    return F.when(x.isNull(), null_double()).otherwise(F.least(F.greatest(x, _lit(lo)), _lit(hi)))


def triangle(x: Column, a, b, c) -> Column:
    """Degree of ``x`` in the triangle ``(a, b, c)``.

    1 at ``x = b``; rising on ``(a, b)``; falling on ``(b, c)``; 0 elsewhere.
    The tests run in that order, so shoulders with ``a = b`` or ``b = c`` never
    divide by zero.  NULL in, NULL out.
    """
    a, b, c = _lit(a), _lit(b), _lit(c)
    return (F.when(x.isNull(), null_double())
            .when(x == b, F.lit(1.0))
            .when((x > a) & (x < b), (x - a) / (b - a))
            .when((x > b) & (x < c), (c - x) / (c - b))
            .otherwise(F.lit(0.0)))


def clipped_triangle(x: Column, lo, hi, a, b, c) -> Column:
    """Triangle degree after clipping the input to its universe ``[lo, hi]``."""
    return triangle(clip(x, lo, hi), a, b, c)


def gaussian(x: Column, mean, sigma) -> Column:
    """``exp(-(x - mean)^2 / (2 sigma^2))``."""
    m, s = _lit(mean), _lit(sigma)
    return F.exp(-F.pow(x - m, 2) / (F.lit(2.0) * s * s))


def grid_points(x: Column, lo: float, step: float, k: int) -> tuple[Column, Column]:
    """The two grid points ``lo + i * step`` around ``x`` on a grid of ``k`` points.

    Meant to be projected into named columns before ``grid_triangle``, so that
    several triangles share them instead of repeating the arithmetic.
    """
    pos = (x - F.lit(lo)) / F.lit(step)
    i0 = F.least(F.greatest(F.floor(pos), F.lit(0)), F.lit(max(k - 2, 0)))
    return F.lit(lo) + i0 * F.lit(step), F.lit(lo) + (i0 + 1) * F.lit(step)


def grid_triangle(x: Column, g0: Column, g1: Column, lo: float, step: float, k: int,
                  a: float, b: float, c: float) -> Column:
    """Triangle sampled on the grid ``lo + i * step`` (i < k), then linear between grid points.

    ``g0`` and ``g1`` are the neighbouring grid points of ``x`` (see
    ``grid_points``).  Values outside ``[lo, lo + (k - 1) step]`` get 0.  The
    grid itself is never materialised.
    """
    top = lo + (k - 1) * step
    inside = (x >= F.lit(lo)) & (x <= F.lit(top))
    if k < 2:
        value = _triangle_plain(x, a, b, c)
    else:
        d0 = _triangle_plain(g0, a, b, c)
        d1 = _triangle_plain(g1, a, b, c)
        value = d0 + (d1 - d0) * ((x - g0) / F.lit(step))
    return (F.when(x.isNull(), null_double())
            .when(inside, value)
            .otherwise(F.lit(0.0)))


def _triangle_plain(x: Column, a: float, b: float, c: float) -> Column:
    return (F.when(x == F.lit(b), F.lit(1.0))
            .when((x > F.lit(a)) & (x < F.lit(b)), (x - F.lit(a)) / F.lit(b - a) if b != a else F.lit(0.0))
            .when((x > F.lit(b)) & (x < F.lit(c)), (F.lit(c) - x) / F.lit(c - b) if c != b else F.lit(0.0))
            .otherwise(F.lit(0.0)))


GAUSS_NORM = 1.0 / math.sqrt(2.0 * math.pi)
