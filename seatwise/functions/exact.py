"""Exact percentages and seat arithmetic on integer counts.

Shares are reported in tenths of a percent, rounded half away from zero on the
exact fraction. Dividing counts as doubles would round 23/80 = 28.75 % down to
28.7, so the rounding is done in integer arithmetic: with n votes out of d,
the share in tenths is ``(2000 n + d) div (2 d)``. Differences of two shares
are cross-multiplied in ``decimal(38,0)``, which holds the products of counts
far beyond a national electorate.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SHARE_TYPE = "decimal(4,1)"
_WIDE = "decimal(38,0)"


def idiv(num: Column, den: Column) -> Column:
    """Integer division truncating toward zero (SQL ``div``)."""
    return F.call_function("div", num, den)


def tenths_to_decimal(tenths: Column, kind: str = SHARE_TYPE) -> Column:
    """A count of tenths as a one-decimal number; null when it does not fit."""
    return (tenths.cast("decimal(20,0)") / F.lit(10)).try_cast(kind)


def percent(num: Column, den: Column, kind: str = SHARE_TYPE) -> Column:
    """100 * num / den rounded half up to one decimal; null when den is 0 or null."""
    n = num.cast("long")
    d = den.cast("long")
    tenths = F.when(d > 0, idiv(n * 2000 + d, d * 2))
    return tenths_to_decimal(tenths, kind)


def percent_change(num: Column, den: Column, prev_num: Column, prev_den: Column) -> Column:
    """100 * (num/den - prev_num/prev_den) rounded half away from zero to one
    decimal, computed exactly; null when either share is undefined."""
    n1, d1 = num.cast(_WIDE), den.cast(_WIDE)
    n0, d0 = prev_num.cast(_WIDE), prev_den.cast(_WIDE)
    diff = (n1 * d0 - n0 * d1) * F.lit(1000).cast(_WIDE)
    den_all = d1 * d0
    magnitude = idiv(F.abs(diff) * 2 + den_all, den_all * 2)
    tenths = F.when((d1 > 0) & (d0 > 0), F.signum(diff).cast("long") * magnitude)
    return tenths_to_decimal(tenths)


def half_up_quotient(num: Column, den_num: Column, den_den: Column) -> Column:
    """round_half_up(num / (den_num / den_den)) for a divisor given as a fraction,
    i.e. floor((2 num den_den + den_num) / (2 den_num))."""
    n = num.cast(_WIDE)
    a = den_num.cast(_WIDE)
    b = den_den.cast(_WIDE)
    return idiv(n * b * 2 + a, a * 2)


# The same rounding as SQL text, for the reference queries the tests run on DuckDB.

def percent_sql(num: str, den: str, kind: str = SHARE_TYPE) -> str:
    return (f"CASE WHEN ({den}) > 0 THEN CAST(CAST(((2000 * CAST({num} AS HUGEINT) + ({den})) "
            f"// (2 * CAST({den} AS HUGEINT))) AS DECIMAL(18,0)) * 0.1 AS {kind}) END")


def change_sql(num: str, den: str, prev_num: str, prev_den: str) -> str:
    diff = (f"(1000 * (CAST({num} AS HUGEINT) * ({prev_den}) "
            f"- CAST({prev_num} AS HUGEINT) * ({den})))")
    both = f"(CAST({den} AS HUGEINT) * ({prev_den}))"
    return (f"CASE WHEN ({den}) > 0 AND ({prev_den}) > 0 THEN CAST(CAST(sign({diff}) * "
            f"((2 * abs({diff}) + {both}) // (2 * {both})) AS DECIMAL(18,0)) * 0.1 "
            f"AS DECIMAL(4,1)) END")
