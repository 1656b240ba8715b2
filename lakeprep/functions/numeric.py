"""Rounding, exact sums and percentages used by every report."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Amounts are summed as decimals so a total does not depend on the order in which partitions
# are combined. Six decimal places hold the four of USD amounts exactly; 28 digits of precision
# leave the sum (which Spark widens to 38 digits) room for 10^10 summands.
SUM_TYPE = T.DecimalType(28, 6)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_half_up(c: Column | str, scale: int = 3) -> Column:
    """Round half away from zero, treating a double as its shortest decimal text (0.5005 -> 0.501)."""
    return F.round(_col(c), scale)


def exact_sum(c: Column | str, scale: int = 3) -> Column:
    """Aggregate: sum as exact decimals, round half up, return a double. NULL if all inputs are NULL."""
    return F.round(F.sum(_col(c).cast(SUM_TYPE)), scale).cast("double")


def exact_avg(c: Column | str, scale: int = 3) -> Column:
    """Aggregate: mean of the non-NULL values as exact decimals, rounded half up, as a double."""
    return F.round(F.avg(_col(c).cast(SUM_TYPE)), scale).cast("double")


def percent(part: Column | str, whole: Column | str, scale: int = 3) -> Column:
    """``100 * part / whole`` rounded half up; NULL when ``whole`` is 0 (never raises under ANSI)."""
    return F.round(F.try_divide(_col(part) * F.lit(100.0), _col(whole)), scale)


def plain_number_text(c: Column | str) -> Column:
    """A floating-point value as text without an exponent where Spark's default would use one.

    Spark writes doubles of 10^7 and more as ``1.2099853E7``; CSV readers and people expect
    ``12099853.33``. Values from 10^7 up to 10^28 are printed through an exact decimal (the
    double's shortest decimal text) with trailing zeros removed, and so are values between
    1e-10 and 0.001; everything else, including NaN and infinities, keeps Spark's own text.
    """
    col = _col(c)
    default = col.cast("string")
    exact = col.try_cast(T.DecimalType(38, 10)).cast("string")
    trimmed = F.regexp_replace(F.regexp_replace(exact, r"0+$", ""), r"\.$", ".0")
    large = (F.abs(col) >= F.lit(1e7)) & (F.abs(col) < F.lit(1e28))
    small = (F.abs(col) > 0) & (F.abs(col) < F.lit(1e-3)) & (F.abs(col) >= F.lit(1e-10))
    tiny = F.regexp_replace(col.try_cast(T.DecimalType(38, 28)).cast("string"), r"0+$", "")
    return F.when(large, F.coalesce(trimmed, default)).when(small, F.coalesce(tiny, default)).otherwise(default)
