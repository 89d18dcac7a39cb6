"""Column helpers shared by the P&L measures.

Blank handling follows report semantics: a sum over no rows is null (never
zero), subtraction treats one blank side as zero but keeps blank minus blank
blank, and a ratio is blank when its divisor is zero or blank.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(38,6)"

# German calendar names used in captions and the date dimension, January first.
MONTH_NAMES_DE = ["Januar", "Februar", "März", "April", "Mai", "Juni", "Juli", "August",
                  "September", "Oktober", "November", "Dezember"]
MONTH_SHORT_DE = ["Jan", "Feb", "Mär", "Apr", "Mai", "Jun", "Jul", "Aug", "Sep", "Okt",
                  "Nov", "Dez"]
# Weekday names, Monday first.
WEEKDAY_NAMES_DE = ["Montag", "Dienstag", "Mittwoch", "Donnerstag", "Freitag", "Samstag",
                    "Sonntag"]


def col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def money(c: Column | str) -> Column:
    return col(c).cast(MONEY)


def sub(a: Column | str, b: Column | str) -> Column:
    """a - b with one blank side as zero; blank when both are blank."""
    a, b = col(a), col(b)
    return F.when(a.isNotNull() | b.isNotNull(), F.coalesce(a, F.lit(0)) - F.coalesce(b, F.lit(0)))


def div(a: Column | str, b: Column | str) -> Column:
    """a / b in double; blank when b is zero or blank."""
    return F.try_divide(col(a).cast("double"), col(b).cast("double"))


def rel(a: Column | str, b: Column | str) -> Column:
    """a relative to the magnitude of b: a / |b|, blank when b is zero or blank."""
    return div(a, F.abs(col(b)))


def guard(g: Column | str, x: Column) -> Column:
    """x, but blank where g is blank."""
    return F.when(col(g).isNotNull(), x)


def when_sum(cond: Column, value: Column | str) -> Column:
    """Sum of value over rows where cond holds; null over no such rows."""
    return F.sum(F.when(cond, col(value)))


def status(d: Column | str) -> Column:
    """'favourable' above zero, 'unfavourable' below, otherwise 'neutral'."""
    d = col(d)
    return (F.when(d > 0, F.lit("favourable"))
             .when(d < 0, F.lit("unfavourable"))
             .otherwise(F.lit("neutral")))


def arrow(d: Column | str) -> Column:
    """Trend arrow: up for a positive difference, down otherwise (zero, blank)."""
    return F.when(col(d) > 0, F.lit("▲ ")).otherwise(F.lit("▼ "))


def fixed(x: Column | str, places: int) -> Column:
    """x rounded half away from zero to a fixed number of places, as text.

    A blank number gives an empty string.  The decimal point is '.'.
    """
    x = col(x)
    rounded = F.round(x.cast("decimal(38,10)"), places).cast(f"decimal(38,{places})")
    return F.when(x.isNull(), F.lit("")).otherwise(rounded.cast("string"))


def pct1(x: Column | str) -> Column:
    """x as a percentage with one decimal, e.g. 0.0123 -> '1.2%'; blank -> ''."""
    x = col(x)
    return F.when(x.isNull(), F.lit("")).otherwise(F.concat(fixed(x * 100, 1), F.lit("%")))


def pp2(d: Column | str) -> Column:
    """|d| in percentage points with two decimals, e.g. 0.0123 -> '1.23 pp'."""
    d = col(d)
    return F.when(d.isNull(), F.lit("")).otherwise(
        F.concat(fixed(F.abs(d) * 100, 2), F.lit(" pp")))


def month_index(year: Column | str, month: Column | str) -> Column:
    """Months since year 0: consecutive calendar months differ by one."""
    return col(year).cast("int") * 12 + col(month).cast("int") - 1


def month_name_de(month: Column | str) -> Column:
    return F.element_at(F.array(*[F.lit(n) for n in MONTH_NAMES_DE]), col(month).cast("int"))


def month_short_de(month: Column | str) -> Column:
    return F.element_at(F.array(*[F.lit(n) for n in MONTH_SHORT_DE]), col(month).cast("int"))


def round_half_even_ratio(num: Column, den: Column) -> Column:
    """Round the exact quotient num / den of two whole numbers half to even.

    Both sides must be integral decimals.  Exact integer division and
    remainder avoid the rounding a finite-scale decimal division would do
    before the final rounding.
    """
    sign = F.when((num < 0) != (den < 0), F.lit(-1)).otherwise(F.lit(1))
    n = F.abs(num).cast("decimal(38,0)")
    d = F.abs(den).cast("decimal(38,0)")
    q = ((n - F.pmod(n, d)) / d).cast("decimal(38,0)")
    r = n - q * d
    up = (r * 2 > d) | ((r * 2 == d) & (F.pmod(q, F.lit(2)) == 1))
    rounded = F.when(up, q + 1).otherwise(q)
    return F.when(d != 0, rounded * sign)
