"""Exact half-up rounding of shares and means, done in integer arithmetic.

Rounding a double quotient can land on the wrong side of a tie (29/200 is 0.145 exactly,
but not as a double). These helpers round the exact fraction n/d instead.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _sql(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _whole(c: Column | str) -> Column:
    return _sql(c).cast("decimal(30,0)")


def _quotient(x: Column, y: Column) -> Column:
    """x / y without the remainder. Taking it off first leaves a division that decimals hold exactly."""
    return F.when(y != 0, (x - x % y) / y)


def share_half_up(n: Column | str, total: Column | str, places: int) -> Column:
    """n / total for non-negative integers, rounded half up to ``places`` decimals, as a double."""
    scale = 10 ** places
    n, total = _whole(n), _whole(total)
    # floor((2*scale*n + total) / (2*total)) == round_half_up(scale * n / total)
    q = _quotient(n * F.lit(2 * scale) + total, total * 2)
    return F.when(total > 0, q.cast("double") / F.lit(float(scale)))


def mean_half_up(total: Column | str, count: Column | str) -> Column:
    """total / count rounded half away from zero to a whole number, as a double; NULL if count is 0."""
    total, count = _whole(total), _whole(count)
    magnitude = _quotient(F.abs(total) * 2 + count, count * 2)
    return F.when(count > 0, (F.signum(total) * magnitude).cast("double"))
