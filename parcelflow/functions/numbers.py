"""Strict parsing of numeric text cells and money arithmetic.

A number cell is a signed decimal with an optional fraction and exponent,
blanks around allowed.  The word NaN in any case is a number without value.
Spark's own string-to-double cast is looser (it accepts ``1d`` or
``Infinity``), so the shape is checked with a regular expression first.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Shape of a numeric cell: optional sign, digits with optional fraction (or a
# bare fraction), optional exponent; surrounding blanks allowed.
NUMBER_PATTERN = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"
NAN_PATTERN = r"^\s*[nN][aA][nN]\s*$"

# Money is summed exactly at this precision and rounded once per batch.
MONEY_SUM_TYPE = "decimal(28,8)"
MONEY_TYPE = "decimal(18,2)"


def is_number_text(cell: Column) -> Column:
    """True when the cell is a number (NaN included); null for a null cell."""
    return cell.rlike(NUMBER_PATTERN) | cell.rlike(NAN_PATTERN)


def number_value(cell: Column) -> Column:
    """The double value of a number cell; null for NaN, null or non-numbers."""
    return F.when(cell.rlike(NUMBER_PATTERN), F.trim(cell).try_cast("double"))


def whole_number_value(cell: Column) -> Column:
    """Integer value of a number cell, truncated toward zero; null if absent."""
    return number_value(cell).try_cast("int")


def money(col: Column) -> Column:
    """A double amount as an exact decimal, NaN treated as missing."""
    return F.nanvl(col, F.lit(None).cast("double")).try_cast(MONEY_SUM_TYPE)


def exact_total(amount: Column) -> Column:
    """The unrounded sum of doubles, the same whatever order they are added in.

    They are added as decimals; only amounts that no decimal of this size
    holds (10^16 and above) are added as doubles.
    """
    exact = amount.try_cast("decimal(28,12)")
    return F.when(F.count(exact) == F.count(amount), F.sum(exact).cast("double")).otherwise(F.sum(amount))


def round_money(total: Column, scale: int = 2) -> Column:
    """Round half away from zero and store as money."""
    return F.round(total, scale).cast(MONEY_TYPE)


def round_half_up(col: Column, scale: int) -> Column:
    """Round a double half away from zero, decided on its decimal value.

    ``F.round`` on doubles already rounds half up, but works on the binary
    value; going through decimal makes 0.05 round to 0.1 as written.
    """
    return F.round(col.try_cast("decimal(38,12)"), scale).cast("double")


def safe_pct(part: Column, whole: Column) -> Column:
    """100 x part / whole as a double, null when whole is zero or null."""
    return F.try_divide(part.cast("double") * F.lit(100.0), whole.cast("double"))
