"""Aggregate expressions with the missing-value rules the analyses rely on."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def rows() -> Column:
    return F.count(F.lit(1))


def skipping_sum(c) -> Column:
    """Sum that skips NULLs and is 0 when every value is NULL."""
    return F.coalesce(F.sum(_col(c)), F.lit(0).cast("long"))


def strict(agg: Column, c) -> Column:
    """``agg`` when no value of ``c`` in the group is NULL, else NULL."""
    return F.when(F.count(_col(c)) == rows(), agg)


def strict_sum(c) -> Column:
    return strict(F.sum(_col(c)), c)


def strict_avg(c) -> Column:
    return strict(F.avg(_col(c)), c)


def distinct_with_null(c) -> Column:
    """Distinct values, counting NULL as one more value when present."""
    c = _col(c)
    return F.count_distinct(c) + F.when(F.count_if(c.isNull()) > 0, F.lit(1)).otherwise(F.lit(0))


def ratio(num, den) -> Column:
    """``num / den`` as double; NULL when either is NULL or ``den`` is 0."""
    return F.try_divide(_col(num).cast("double"), F.nullif(_col(den), F.lit(0)).cast("double"))


def pearson(x, y) -> Column:
    """Pearson correlation on complete pairs; NULL for fewer than two pairs or a constant side."""
    r = F.try_divide(F.regr_sxy(_col(y), _col(x)), F.sqrt(F.regr_sxx(_col(y), _col(x)) * F.regr_syy(_col(y), _col(x))))
    # greatest and least skip NULLs, so clamp only a present value.
    return F.when(r.isNotNull() & ~F.isnan(r), F.least(F.greatest(r, F.lit(-1.0)), F.lit(1.0)))


def slope(x, y) -> Column:
    """Least-squares slope of y on x; NULL for fewer than two pairs or a constant x."""
    return F.try_divide(F.regr_sxy(_col(y), _col(x)), F.nullif(F.regr_sxx(_col(y), _col(x)), F.lit(0.0)))


def intercept(x, y) -> Column:
    """Least-squares intercept of y on x, NULL exactly when the slope is."""
    b = slope(x, y)
    return F.regr_avgy(_col(y), _col(x)) - b * F.regr_avgx(_col(y), _col(x))
