"""Reading rules for the shop's text columns, as Spark column expressions.

* Trimming drops leading and trailing spaces, tabs, CRs and LFs; a value is
  missing when it is null or empty after trimming.
* Money: an optional ``-``, digits, then optionally ``.`` and one or two
  digits; the value is that exact decimal.
* Integer: an optional ``-`` and digits, within 64 bits.
* Date: exactly ``yyyy-MM-dd`` naming a real calendar day.
* Booleans and codes compare exactly as stored.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WHITESPACE = " \t\r\n"
MONEY = "decimal(18,2)"
MONEY_PATTERN = r"^-?[0-9]+(\.[0-9]{1,2})?$"
INTEGER_PATTERN = r"^-?[0-9]+$"
DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trimmed(c: Column | str) -> Column:
    return F.btrim(_col(c), F.lit(WHITESPACE))


def is_missing(c: Column | str) -> Column:
    return _col(c).isNull() | (trimmed(c) == F.lit(""))


def is_present(c: Column | str) -> Column:
    return ~is_missing(c)


def money(c: Column | str) -> Column:
    """Parsed money as decimal(18,2); null when missing or unparseable."""
    t = trimmed(c)
    return F.when(t.rlike(MONEY_PATTERN), t.try_cast(MONEY))


def integer(c: Column | str) -> Column:
    """Parsed 64-bit integer; null when missing, unparseable or out of range."""
    t = trimmed(c)
    return F.when(t.rlike(INTEGER_PATTERN), t.try_cast("bigint"))


def date(c: Column | str) -> Column:
    """Parsed calendar date; null when missing, misformatted or impossible."""
    t = trimmed(c)
    return F.when(t.rlike(DATE_PATTERN), F.try_to_date(t, "yyyy-MM-dd"))


def boolean(c: Column | str) -> Column:
    """True for exactly 'true', false for exactly 'false', else null."""
    c = _col(c)
    return F.when(c == F.lit("true"), F.lit(True)).when(c == F.lit("false"), F.lit(False))


def month(d: Column) -> Column:
    """``yyyy-MM`` text of a date column."""
    return F.date_format(d, "yyyy-MM")


def round_half_away(c: Column, places: int) -> Column:
    """Round half away from zero; exact on decimals (Spark's HALF_UP)."""
    return F.round(c, places)


def rounded_mean(c: Column, places: int) -> Column:
    """Round a mean kept as a double half away from zero. The last digits that
    binary fractions leave go first, so that an exact tie is seen as one."""
    return F.round(F.round(c, 12), places)


def unparseable(kind: str, c: Column | str) -> Column:
    """True when a present value does not parse as ``kind``."""
    parsed = {"money": money, "integer": integer, "date": date}[kind](c)
    return is_present(c) & parsed.isNull()
