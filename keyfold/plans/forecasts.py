"""Daily sales to expect, from the register logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyfold.functions.numbers import is_finite
from keyfold.functions.text import java_trim
from keyfold.operators.exact import exact_double, exact_sums, exact_total
from keyfold.plans.purchases import counted_unique
from keyfold.plans.sales_reports import DAY, category_spelling_map

#: Days that a forecast covers.
AHEAD = 28
#: Earlier spans of as many days on which each way of weighting is tried.
TRIALS = 3
#: Weeks after which a day counts half as much.
HALF_LIVES = (2, 6, 18, 54)
#: Days before the last one that are looked at.
HISTORY = 728


def forecast(totals: DataFrame) -> DataFrame:
    """Totals to expect for the 28 days after the last one: ``category, day, expected, usual_error``.

    ``totals(category, day, total)`` has one row per category and day with sales; other days since a category's first
    one, within two years, count as 0. A day's forecast is the mean of the same weekday's totals, where recent weeks
    weigh more. How much more is chosen for each category by forecasting the three spans of 28 days before the end
    from what came before them. ``usual_error`` is the mean distance from the real totals there, null for a
    category too young to try; such a one weighs all weeks nearly alike.
    """
    last = totals.agg(F.max("day")).scalar()
    totals = totals.withColumn("age", F.datediff(last, "day")).where(F.col("age") < HISTORY)
    ages = totals.groupBy("category").agg(F.max("age").alias("oldest")).select("category", F.explode(F.sequence(F.lit(0), "oldest")).alias("age"))
    days = ages.join(totals.select("category", "age", "total"), ["category", "age"], "left").fillna(0.0, ["total"])
    days = days.withColumn("weekday", F.col("age") % 7)

    # trial 0 is the forecast itself; trial n stands as many spans before the end and sees only older days
    tried = days.withColumn("trial", F.explode(F.sequence(F.lit(0), F.least(F.lit(TRIALS), F.floor(F.col("age") / AHEAD).cast("int")))))
    tried = tried.withColumn("half_life", F.explode(F.array(*map(F.lit, HALF_LIVES))))
    weight = F.pow(F.lit(0.5), (F.col("age") - F.col("trial") * AHEAD) / (F.col("half_life") * 7))
    means = tried.groupBy("category", "trial", "half_life", "weekday").agg((F.sum(weight * F.col("total")) / F.sum(weight)).alias("expected"))

    real = days.where(F.col("age") < TRIALS * AHEAD).withColumn("trial", F.floor(F.col("age") / AHEAD).cast("int") + 1)
    errors = real.join(means, ["category", "trial", "weekday"]).groupBy("category", "half_life")
    errors = errors.agg(F.avg(F.abs(F.col("total") - F.col("expected"))).alias("error"))
    best = errors.groupBy("category").agg(F.min(F.struct("error", "half_life")).alias("best"))

    found = means.where("trial = 0").join(best, "category", "left").where(F.col("half_life") == F.coalesce("best.half_life", F.lit(HALF_LIVES[-1])))
    ahead = F.explode(F.sequence(7 - F.col("weekday"), F.lit(AHEAD), F.lit(7)))
    found = found.select("category", "expected", F.col("best.error").alias("error"), ahead.alias("ahead"))
    return found.select("category", F.date_add(last, F.col("ahead")).alias("day"), F.round("expected", 2).alias("expected"), F.round("error", 2).alias("usual_error"))


def category_sales_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """:func:`forecast` from the exact daily totals of each category, its spellings taken together.

    Lines without a real date are left out, and so are those dated later than the day after they landed (in UTC): one
    mistyped year would move the end of the log.
    """
    day = java_trim("sale_date")
    day = F.when(day.rlike(DAY), day.try_cast("date"))
    lines = counted_unique(spark, tables_dir, "category", day.alias("day"), "amount", "received_at")
    landed = F.date_from_unix_date(F.ceil(F.unix_seconds("received_at") / 86400).cast("int"))
    lines = lines.where(is_finite("amount") & (F.col("day") <= landed)).select("category", "day", "amount")
    names = category_spelling_map(spark, tables_dir).select(F.col("spelling").alias("category"), F.col("category").alias("name"))
    totals = exact_sums(lines, ["category", "day"]).join(names, "category")
    totals = totals.groupBy(F.col("name").alias("category"), "day").agg(exact_total("exact").alias("exact"))
    return forecast(totals.select("category", "day", exact_double("exact").alias("total")))
