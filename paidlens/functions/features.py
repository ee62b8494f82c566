"""Per-row feature expressions of the spending model.

The label of every model is ``ln(1 + max(paid, 0))``; the ratios use the
unclamped payment, so they may be negative.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def guarded_ratio(numerator: str | Column, divisor: str | Column) -> Column:
    """``numerator / divisor`` when the divisor is positive, else 0.0.

    A zero, negative or missing divisor gives 0.0; a missing numerator over a
    positive divisor stays NULL.
    """
    n, d = _col(numerator), _col(divisor)
    return F.when(d > 0, n.cast("double") / d).otherwise(F.lit(0.0))


def clamp_at_zero(value: str | Column) -> Column:
    """Negative values become 0.0; NULL stays NULL (``greatest`` would not)."""
    v = _col(value)
    return F.when(v < 0, F.lit(0.0)).otherwise(v.cast("double"))


def log_target(target: str | Column) -> Column:
    """``ln(1 + target)``, NULL when the target is NULL."""
    return F.log1p(_col(target))
