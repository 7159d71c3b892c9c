"""Column expressions for parsing and rounding numbers.

Rounding is half away from zero.  A double is first written with fifteen significant
digits, the way a database casts a float to ``numeric``, and is then rounded.  Rounding
the double directly would let the binary representation of ties (x.xxxx5) decide
the last digit.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

# Plain decimal text: optional sign, digits, optional point followed by digits.
PLAIN_DECIMAL = r"^[+-]?[0-9]+(\.[0-9]+)?\z"
# Calendar date written as YYYY-MM-DD.
ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def fifteen_digits(c: Column) -> Column:
    """A double as a decimal of fifteen significant digits; NULL for NaN and infinities."""
    return F.format_string("%.14e", c.cast("double")).try_cast(DecimalType(38, 21))


def rounded(c: Column, places: int) -> Column:
    """Round half away from zero to ``places`` and return a double."""
    return F.round(fifteen_digits(c), places).cast("double")


def rounded_decimal(c: Column, precision: int, scale: int, from_double: bool = True) -> Column:
    """Round half away from zero to ``scale`` places into ``decimal(precision, scale)``.

    NULL when the value does not fit the type.  A decimal input
    (``from_double=False``) is rounded exactly, without the extra cast.
    """
    exact = fifteen_digits(c) if from_double else c
    return F.round(exact, scale).try_cast(DecimalType(precision, scale))


def price_refusal(prices: tuple[str, ...], close: str = "close") -> Column:
    """Why a row of double prices can't be stored with four places and eight digits before
    them: ``missing_close``, ``out_of_range``, or NULL if it can.  NaN counts as missing."""
    def fits(c: Column) -> Column:
        # Only values near the limit need the exact rounding.
        return c.isNull() | F.isnan(c) | (F.abs(c) < 10 ** 8 - 1) | rounded_decimal(c, 12, 4).isNotNull()

    all_fit = reduce(lambda a, b: a & b, [fits(F.col(c)) for c in prices])
    return (F.when(F.col(close).isNull() | F.isnan(close), "missing_close")
            .when(~all_fit, "out_of_range"))


def nan_to_null(c: Column) -> Column:
    """NaN becomes NULL; other values are unchanged."""
    return F.when(~F.isnan(c), c)


def is_number(c: Column) -> Column:
    """True for plain decimal text, however long; false for other text and NULL."""
    return F.coalesce(c.rlike(PLAIN_DECIMAL), F.lit(False))


def parse_decimal_text(c: Column) -> Column:
    """Parse plain decimal text exactly; any other text (``nan``, ``1,234.5``, ``-``) is NULL,
    and so is a number of more than 22 integer digits, which no stored type holds."""
    return F.when(c.rlike(PLAIN_DECIMAL), c.try_cast(DecimalType(38, 16)))


def parse_integer_text(c: Column) -> Column:
    """Parse an integral value written as plain decimal text (``1234.0`` gives 1234)."""
    v = parse_decimal_text(c)
    return F.when(v == F.floor(v), v.try_cast("bigint"))


def parse_iso_date(c: Column) -> Column:
    """Parse ``YYYY-MM-DD``; impossible dates and other layouts are NULL."""
    return F.when(c.rlike(ISO_DATE), F.try_to_date(c, "yyyy-MM-dd"))


def ratio(num: Column, den: Column) -> Column:
    """num / den, NULL when den is zero or NULL (never raises under ANSI mode)."""
    return F.try_divide(num, den)
