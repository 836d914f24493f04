"""Numeric helpers: half-even rounding and guarded division."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_even(col: Column | str, digits: int = 2) -> Column:
    """Round ``x`` as ``rint(x * 10**digits) / 10**digits`` in double precision.

    This is the rounding of NumPy/pandas values (scale, round half to even,
    unscale), which Spark's ``round`` (half up) and ``bround`` (exact decimal)
    do not reproduce on binary doubles.  Adding ``0.0`` turns ``-0.0`` into
    ``0.0`` and leaves NaN as NaN.
    """
    c = F.col(col) if isinstance(col, str) else col
    scale = float(10 ** digits)
    return F.rint(c * F.lit(scale)) / F.lit(scale) + F.lit(0.0)


def is_usable_double(col: Column | str, keep_nan: bool = False) -> Column:
    """True when a value is present (and, unless ``keep_nan``, not NaN)."""
    c = F.col(col) if isinstance(col, str) else col
    if keep_nan:
        return c.isNotNull()
    return c.isNotNull() & ~F.isnan(c)
