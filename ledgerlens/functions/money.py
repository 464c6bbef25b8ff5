"""Exact money arithmetic.

Amounts are ``decimal(18,2)``. Every reported figure is rounded to one decimal
half to even on the exact value. Sums are rounded with ``bround``; ratios and
averages are rounded through an exact integer quotient and remainder, because
a decimal division first rounds to a fixed scale and can turn ``x.x4999..``
into a false tie.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, DoubleType

from ledgerlens.schema import MONEY

WIDE_INT = DecimalType(38, 0)


def r1(amount: Column) -> Column:
    """Round a decimal amount to one decimal, half to even, as money."""
    return F.bround(amount, 1).cast(MONEY)


def cents(amount: Column) -> Column:
    """The amount in hundredths as an exact integer decimal."""
    return (amount * 100).cast(WIDE_INT)


def half_even_quotient(n: Column, d: Column) -> Column:
    """``n / d`` rounded to an integer, half to even; n and d exact integers.

    Null when ``d`` is zero or either side is null.
    """
    n = n.cast(WIDE_INT)
    d = d.cast(WIDE_INT)
    safe_d = F.when(d != 0, d)
    rem = n % safe_d
    trunc = ((n - rem) / safe_d).cast(WIDE_INT)
    twice = F.abs(rem) * 2
    away = (twice > F.abs(d)) | ((twice == F.abs(d)) & (trunc % 2 != 0))
    sign = F.when((n < 0) != (d < 0), F.lit(-1)).otherwise(F.lit(1))
    return (trunc + F.when(away, sign).otherwise(F.lit(0))).cast(WIDE_INT)


def _tenths(n: Column, d: Column, n_float: Column, d_float: Column) -> Column:
    """Half-even integer rounding of ``n / d``, fast when far from a tie.

    ``n_float / d_float`` approximates the quotient with a relative error
    near 1e-16; when its fractional part is more than 1e-9 (relative) away
    from one half, ordinary rounding of the double is already exact. Only
    near-ties pay for the exact integer quotient and remainder.
    """
    v = n_float / d_float
    frac = v - F.floor(v)
    clear = F.abs(frac - 0.5) > F.greatest(F.abs(v), F.lit(1.0)) * 1e-9
    return F.when(clear, F.floor(v + 0.5).cast(WIDE_INT)).otherwise(half_even_quotient(n, d))


def pct_r1(part: Column, whole: Column, when_zero: Column | None = None) -> Column:
    """``part / whole * 100`` rounded to one decimal, half to even, as double.

    ``when_zero`` (null by default) is returned when ``whole`` is zero.
    """
    tenths = _tenths(
        cents(part) * 1000,
        cents(whole),
        part.cast(DoubleType()) * 1000.0,
        whole.cast(DoubleType()),
    )
    fallback = when_zero if when_zero is not None else F.lit(None).cast(DoubleType())
    return F.when(whole == 0, fallback).otherwise(tenths.cast(DoubleType()) / 10.0)


def avg_r1(total: Column, count: Column) -> Column:
    """``total / count`` rounded to one decimal, half to even, as money."""
    tenths = _tenths(
        cents(total),
        count.cast(WIDE_INT) * 10,
        total.cast(DoubleType()) * 10.0,
        count.cast(DoubleType()),
    )
    return F.when(count != 0, (tenths / 10).cast(MONEY))


def change_pct_r1(current: Column, month_sum: Column, months: Column) -> Column:
    """Change of ``current`` against the mean ``month_sum / months``, in percent.

    ``(current - mean) / mean * 100`` rounded to one decimal, half to even,
    computed as ``(current * months - month_sum) * 100 / month_sum``.
    """
    numer = (cents(current) * months.cast(WIDE_INT) - cents(month_sum)) * 1000
    numer_float = (
        current.cast(DoubleType()) * months.cast(DoubleType()) - month_sum.cast(DoubleType())
    ) * 1000.0
    tenths = _tenths(numer, cents(month_sum), numer_float, month_sum.cast(DoubleType()))
    return tenths.cast(DoubleType()) / 10.0


def sum_if(cond: Column, amount: Column) -> Column:
    """Exact sum of ``amount`` over rows meeting ``cond``; 0 when none."""
    return F.coalesce(F.sum(F.when(cond, amount)), F.lit(0).cast(MONEY))
