"""Exact sums of doubles of any size, as native expressions.

An amount counts by its shortest decimal text. Most amounts add up as one decimal. Those from 10^24 on are
whole numbers of up to 309 digits, so they add up in sections of nine digits, of which a key has 35 at most.
The result is the double nearest to the exact sum and doesn't depend on partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from keyfold.functions.numbers import is_finite, to_cents, whole_units

LARGE = 1e24
WHOLE = "decimal(38,0)"
SECTION = 9
#: Sections that hold the largest double, in cents, times 10^12.
SECTIONS = 36


def _large_part(amount: Column, places: int) -> tuple[Column, Column]:
    """The section in which the last digit of a large amount lies, and its value there."""
    text = F.abs(amount).cast("string")  # such as 1.25E30
    digits = F.replace(F.substring_index(text, "E", 1), F.lit("."), F.lit(""))
    zeros = F.substring_index(text, "E", -1).cast("int") - F.length(digits) + 1 + places
    value = F.concat(F.when(amount < 0, F.lit("-")).otherwise(F.lit("")), digits, F.repeat(F.lit("0"), zeros % SECTION))
    return F.floor(zeros / SECTION).cast("int"), value.cast(WHOLE)


def exact_sums(rows: DataFrame, by: list[str], amount: str = "amount", places: int = 2) -> DataFrame:
    """`by`, `exact` and `n`: the sum and number of finite amounts per key; keys without any have no row.

    With two `places` amounts are rounded to cents, half away from zero; with none they are cut to whole
    units. :func:`exact_double` turns `exact` into a double, :func:`exact_over` adds it up further.
    """
    value = F.col(amount)
    value = F.when(value.isNotNull() & is_finite(value), value)
    large = F.abs(value) >= LARGE
    section, part = _large_part(value, places)
    small = to_cents(value) if places else whole_units(value)
    parts = rows.groupBy(*by, F.when(large, section).alias("_section")).agg(
        F.sum(F.when(~large, small)).alias("_small"), F.sum(F.when(large, part)).alias("_part"), F.count(value).alias("_n")
    )
    large = F.when(F.col("_section").isNotNull(), F.struct(F.col("_section").alias("section"), F.col("_part").alias("part")))
    exact = F.struct(F.sum("_small").alias("small"), F.collect_list(large).alias("large"))
    return parts.groupBy(*by).agg(exact.alias("exact"), F.sum("_n").alias("n")).where(F.col("n") > 0)


def exact_over(exact: Column | str, window: WindowSpec) -> Column:
    """The exact sum of `exact` over a window."""
    exact = F.col(exact) if isinstance(exact, str) else exact
    return F.struct(
        F.sum(exact.small).over(window).alias("small"), F.flatten(F.collect_list(exact.large).over(window)).alias("large")
    )


def exact_total(exact: str) -> Column:
    """The exact sum of the column `exact` over the rows of a group."""
    return F.struct(F.sum(f"{exact}.small").alias("small"), F.flatten(F.collect_list(f"{exact}.large")).alias("large"))


def exact_double(exact: Column | str, places: int = 2) -> Column:
    """The double nearest to an exact sum."""
    exact = F.col(exact) if isinstance(exact, str) else exact
    zero, base = F.lit(0).cast(WHOLE), F.lit(10**SECTION).cast(WHOLE)
    units = F.coalesce(F.replace(exact.small.cast("string"), F.lit("."), F.lit("")).cast(WHOLE), zero)

    def written(sign: int) -> Column:
        """All digits of the sum times `sign`; what is left at the end is below zero if the sum is."""

        def step(state: Column, section: Column) -> Column:
            here = F.filter(exact.large, lambda part: part.section == section)
            here = F.aggregate(here, F.when(section == 0, units).otherwise(zero), lambda total, part: (total + part.part).cast(WHOLE))
            total = (state.left + here * F.lit(sign)).cast(WHOLE)
            low = F.pmod(total, base).cast(WHOLE)
            digits = F.concat(F.lpad(low.cast("string"), SECTION, "0"), state.digits)
            return F.struct(((total - low) / base).cast(WHOLE).alias("left"), digits.alias("digits"))

        return F.aggregate(F.sequence(F.lit(0), F.lit(SECTIONS)), F.struct(zero.alias("left"), F.lit("").alias("digits")), step)

    above, below = written(1), written(-1)
    digits = F.when(above.left < 0, F.concat(F.lit("-"), below.digits)).otherwise(above.digits)
    return F.when(F.size(exact.large) == 0, exact.small.cast("double")).otherwise(F.concat(digits, F.lit(f"E-{places}")).cast("double"))
