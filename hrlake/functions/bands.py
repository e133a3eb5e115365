"""Age bands used by the employee marts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Default age bands: (lowest age, highest age or None for open-ended, age_group, age_range).
# The range labels are kept as the marts publish them, although 39 falls in '25-38'.
AGE_BANDS = (
    (0, 19, "teenage", "1-19"),
    (20, 24, "young_adult", "20-24"),
    (25, 39, "adult", "25-38"),
    (40, None, "older_adult", ">=39"),
)


def _band_label(age: Column, bands, index: int) -> Column:
    expr = None
    for low, high, *labels in bands:
        cond = age >= low if high is None else age.between(low, high)
        expr = F.when(cond, F.lit(labels[index])) if expr is None else expr.when(cond, F.lit(labels[index]))
    return expr


def age_group(age: Column, bands=AGE_BANDS) -> Column:
    """The band name of an age; NULL for a NULL age or one no band covers (negative ages)."""
    return _band_label(age, bands, 0)


def age_range(age: Column, bands=AGE_BANDS) -> Column:
    """The printed range of an age's band; NULL when no band covers the age."""
    return _band_label(age, bands, 1)
