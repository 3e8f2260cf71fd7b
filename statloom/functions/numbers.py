"""Numbers printed as text and text read as numbers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from statloom.functions.text import strip

# Plain decimal text: optional sign, digits, optional fraction.
PLAIN_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"
# The same, with an optional exponent.
DECIMAL_WITH_EXPONENT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def plain_number(c: Column) -> Column:
    """The cell as a double when it is plain decimal text, else NULL (no exception under ANSI)."""
    return F.when(c.rlike(PLAIN_DECIMAL), c.try_cast("double"))


def loose_number(c: Column) -> Column:
    """Trimmed text read as a double; blank, ``NA``, ``null``, ``-`` and other junk give NULL."""
    s = F.trim(c)
    return F.when(s.rlike(DECIMAL_WITH_EXPONENT), s.try_cast("double"))


def cell_number(c: Column) -> Column:
    """A sheet cell as a double; blanks, ``-``, ``n.a`` and other text give NULL, ``1d`` and ``NaN`` too."""
    s = strip(c)
    return F.when(s.rlike(DECIMAL_WITH_EXPONENT), s.try_cast("double"))


def decimal_text(c: Column) -> Column:
    """Shortest decimal text with at least one fraction digit: 101.0, 0.5, 12345678.0.

    Spark prints doubles outside [1e-3, 1e7) in scientific notation, which is written out here digit
    by digit, so that no magnitude loses any.
    """
    text = c.cast("string")
    power = F.regexp_extract(text, "E(-?[0-9]+)", 1).try_cast("int")
    digits = F.regexp_replace(F.regexp_replace(text, "E.*|[-.]", ""), "(?<=.)0+$", "")
    small = F.concat(F.lit("0."), F.repeat(F.lit("0"), -power - 1), digits)
    whole, rest = F.rpad(digits, power + 1, "0"), F.substr(digits, power + 2)
    large = F.concat(F.substr(whole, F.lit(1), power + 1), F.lit("."), F.when(rest == "", "0").otherwise(rest))
    sign = F.when(text.startswith("-"), "-").otherwise("")
    return F.when(power.isNull(), text).otherwise(F.concat(sign, F.when(power < 0, small).otherwise(large)))


def integral_text(c: Column) -> Column:
    """``2019.0`` becomes ``2019``; other text is unchanged."""
    return F.regexp_replace(c, r"^([+-]?[0-9]+)\.0+$", "$1")
