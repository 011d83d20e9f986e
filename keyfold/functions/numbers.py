"""Number parsing and rounding with Java's rules, as native Spark expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from keyfold.functions.text import _col, java_trim

# The grammar Double.parseDouble accepts once outer U+0000..U+0020 is trimmed,
# as documented for java.lang.Double.valueOf: optional sign, then NaN,
# Infinity, a decimal with optional point and exponent, or a hexadecimal form
# with a binary exponent; decimals and hex forms may end in f, F, d or D.
JAVA_DOUBLE_PATTERN = (
    r"^[+-]?(NaN|Infinity|"
    r"(([0-9]+\.?[0-9]*([eE][+-]?[0-9]+)?)|"
    r"(\.[0-9]+([eE][+-]?[0-9]+)?)|"
    r"((0[xX][0-9a-fA-F]+\.?)|(0[xX][0-9a-fA-F]*\.[0-9a-fA-F]+))[pP][+-]?[0-9]+"
    r")[fFdD]?)\z"
)


def java_double(text: Column | str) -> Column:
    """The value ``Double.parseDouble`` gives, or NULL where it would throw.

    Spark's cast already parses every Java form (it calls the JDK parser), but
    it also accepts ``inf``, ``nan`` and the like, which Java rejects; the
    grammar check removes those.
    """
    trimmed = java_trim(text)
    return F.when(trimmed.rlike(JAVA_DOUBLE_PATTERN), trimmed.try_cast("double"))


def is_finite(x: Column | str) -> Column:
    x = _col(x)
    return ~F.isnan(x) & (F.abs(x) != F.lit(float("inf")))


def to_cents(x: Column | str) -> Column:
    """A double as an exact decimal with two places.

    The decimal is taken from the double's shortest text that reads back to it
    and rounded half away from zero, so ``2.675`` becomes ``2.68``.
    """
    return _col(x).try_cast("decimal(38,2)")


def whole_units(x: Column | str) -> Column:
    """A finite double cut toward zero to an integer, as an exact decimal."""
    x = _col(x)
    return F.coalesce(x.try_cast("bigint").cast("decimal(38,0)"), x.try_cast("decimal(38,0)"))
