"""Money columns: cents, magnitude bands and report rounding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Warehouse balance type, and the type of summed balances in reports.
MONEY = "decimal(18,2)"
MONEY_SUM = "decimal(28,2)"


def to_cents(amount: Column) -> Column:
    """A double amount rounded to cents, half away from zero.

    The rounding starts from the shortest decimal form of the double, so 1.005
    becomes 1.01 and -0.004 becomes 0.00.  Values that do not fit the money
    type fail the job, so that no balance vanishes from a total; NaN, which files
    hold for a missing number, is null.
    """
    too_large = F.when(F.abs(amount) == float("inf"), 1e300).otherwise(amount)  # a cast makes infinity null
    return F.when(~F.isnan(amount), too_large).cast(MONEY)


def exact_sum(amount: Column) -> Column:
    """Exact decimal sum, null when every value is null, as a report sum."""
    return F.sum(amount).cast(MONEY_SUM)


def weighted_amount(amount: Column, weight: Column) -> Column:
    """``amount * weight`` exactly, for a row standing for ``weight`` equal rows."""
    return amount * weight.cast("decimal(20,0)")


def magnitude_band(amount: Column) -> Column:
    """The integer b with 10^b <= amount < 10^(b+1), decided on the exact decimal.

    Only meaningful for positive amounts.  The cents are scaled to a whole
    number whose digit count gives the band without any floating point.
    """
    cents = (amount * 100).cast("decimal(38,0)").cast("string")
    return (F.length(cents) - 3).cast("int")


def python_round2(x: Column) -> Column:
    """Round a double to 2 decimals exactly as Python's ``round(x, 2)`` does.

    Python rounds the exact binary value, half to even.  ``p = x*100`` is
    inexact, so the rounding error of that product is recovered exactly with
    Dekker's splitting (1971) and used to decide the cases where ``p`` lands
    on a half.
    """
    p = x * 100.0
    f = F.floor(p).cast("double")
    split = x * 134217729.0
    hi = split - (split - x)
    err = (hi * 100.0 - p) + (x - hi) * 100.0
    frac = p - f
    up = (frac > 0.5) | ((frac == 0.5) & ((err > 0) | ((err == 0) & (F.pmod(f, 2.0) == 1.0))))
    return F.when(x.isNull(), None).when(up, (f + 1.0) / 100.0).otherwise(f / 100.0)
