"""Reports on the store register logs that explain or question the totals.

All take the folder holding ``purchase_lines.parquet`` and count the lines that the category totals count;
reports with exact sums leave out NaN and infinite amounts. Amounts add up before any window is taken, so a
window sees one row per key and date, never single lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyfold.functions.numbers import is_finite, to_cents
from keyfold.functions.text import JAVA_TRIM_CHARS, java_trim
from keyfold.operators.aggregates import add_medians
from keyfold.operators.exact import LARGE, exact_double, exact_over, exact_sums, exact_total
from keyfold.plans.purchases import JAVA_TRIM_SET_SQL, REGISTER_LINES_SQL, counted_unique
from keyfold.sources.tables import LINE_KEY, deal_out, read_table

#: An amount this many times its category's median has probably lost its decimal point.
LOST_POINT = 100
#: Business date and store in the name of a landed file.
LANDED_FILE = "^landing/([0-9]{4}-[0-9]{2}-[0-9]{2})/([^/-]+)-"
DAY = "^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def daily_sales_restatements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each day's total grew as its register files landed: ``day, landed_on, added, total``.

    ``day`` is the date written in the lines, ``landed_on`` the UTC date of landing. ``total`` is what a report at
    the end of ``landed_on`` showed for the day. Both sums are exact to the cent.
    """
    landed_on = F.date_from_unix_date(F.floor(F.unix_seconds("received_at") / 86400).cast("int"))
    lines = counted_unique(spark, tables_dir, java_trim("sale_date").alias("day"), "amount", "received_at")
    added = exact_sums(lines.select("day", landed_on.alias("landed_on"), "amount"), ["day", "landed_on"])
    so_far = Window.partitionBy("day").orderBy("landed_on").rowsBetween(Window.unboundedPreceding, 0)
    added = added.select("day", "landed_on", "exact", exact_over("exact", so_far).alias("so_far"))
    return added.select("day", "landed_on", exact_double("exact").alias("added"), exact_double("so_far").alias("total"))


def payment_mix_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each payment's total and share per day: ``day, payment, total, share``.

    ``payment`` is null for lines that end before it. Refunds are subtracted, so a share can be below 0 or above 1;
    it is null where the day's total is 0.
    """
    fields = java_trim("sale_date").alias("day"), java_trim("payment").alias("payment")
    totals = exact_sums(counted_unique(spark, tables_dir, *fields, "amount"), ["day", "payment"])
    totals = totals.select("day", "payment", "exact", exact_over("exact", Window.partitionBy("day")).alias("of_day"))
    totals = totals.select("day", "payment", exact_double("exact").alias("total"), exact_double("of_day").alias("_of_day"))
    share = F.when(F.col("_of_day") != 0, F.col("total") / F.col("_of_day"))
    return totals.select("day", "payment", "total", share.alias("share"))


def missing_decimal_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines with an amount of at least 100 times the median of their category: ``file_name, line_no, category, amount, median``.

    Amounts count without their sign, rounded to cents. The median is the smallest amount that half of the category's
    lines don't exceed; categories whose median is 0 have no rows.
    """
    lines = counted_unique(spark, tables_dir, "category", "amount").where(is_finite("amount"))
    lines = lines.withColumn("size", F.coalesce(to_cents(F.abs("amount")).cast("double"), F.abs("amount")))
    sizes = add_medians(lines.groupBy("category", "size").agg(F.count("*").alias("n")), ["category"], "size", "n")
    in_cents = to_cents("size") >= to_cents("median") * F.lit(LOST_POINT)
    far = F.when((F.col("size") < LARGE) & (F.col("median") < LARGE), in_cents).otherwise(F.col("size") >= F.col("median") * LOST_POINT)
    # few amounts are that large, so what is joined to the lines is small
    found = lines.join(sizes.where((F.col("median") > 0) & far).select("category", "size", "median"), ["category", "size"])
    return found.select(*LINE_KEY, "category", "amount", "median")


def category_spelling_map(spark: SparkSession, tables_dir: str) -> DataFrame:
    """An agreed name for each spelling of a category: ``spelling, category, n_lines``.

    Spellings are the same category if they differ only in case and in blanks (no-break spaces too) at their ends.
    The one with the most lines gives the name; on a tie the first by UTF-8 bytes.
    """
    spellings = counted_unique(spark, tables_dir, "category").groupBy(F.col("category").alias("spelling")).agg(F.count("*").alias("n_lines"))
    same = F.lower(F.btrim("spelling", F.lit(f"{JAVA_TRIM_CHARS} ")))
    most = Window.partitionBy(same).orderBy(F.desc("n_lines"), "spelling")
    return spellings.select("spelling", F.first("spelling").over(most).alias("category"), "n_lines")


def like_for_like_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each month against the same month a year earlier: ``month, n_stores, total, year_before, ratio``.

    Only stores with sales in both months count, so that openings and closures don't pass for growth. Lines without
    a real date are left out; ``ratio`` is null where the year before comes to 0.
    """
    day = java_trim("sale_date")
    day = F.when(day.rlike(DAY), day.try_cast("date"))
    lines = counted_unique(spark, tables_dir, java_trim("store").alias("store"), (F.year(day) * 12 + F.month(day) - 1).alias("month"), "amount")
    now = exact_sums(lines.where("month is not null"), ["store", "month"]).select("store", "month", "exact")
    before = now.select("store", (F.col("month") + 12).alias("month"), F.col("exact").alias("before"))
    months = now.join(before, ["store", "month"]).groupBy("month").agg(
        F.count("*").alias("n_stores"), exact_total("exact").alias("exact"), exact_total("before").alias("before")
    )
    name = F.concat_ws("-", F.lpad(F.floor(F.col("month") / 12).cast("string"), 4, "0"), F.lpad((F.col("month") % 12 + 1).cast("string"), 2, "0"))
    months = months.select(name.alias("month"), "n_stores", exact_double("exact").alias("total"), exact_double("before").alias("year_before"))
    return months.withColumn("ratio", F.when(F.col("year_before") != 0, F.col("total") / F.col("year_before")))


def missing_store_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs of days for which no register log of a store has landed: ``store, first_day, last_day, n_days``.

    Store and day come from the file names. A store's days run from its first file to the last day of any store,
    so one that stopped sending shows up too.
    """
    part = lambda i: F.regexp_extract("file_name", LANDED_FILE, i)
    files = read_table(spark, tables_dir, "purchase_lines").select("file_name").distinct()
    days = files.select(part(2).alias("store"), part(1).try_cast("date").alias("day")).where("day is not null").distinct()
    end = F.date_add(days.select(F.max("day")).scalar(), 1)
    following = F.coalesce(F.lead("day").over(Window.partitionBy("store").orderBy("day")), end)
    gaps = days.select("store", "day", following.alias("following")).withColumn("n_days", F.datediff("following", "day").cast("long") - 1)
    return gaps.where("n_days > 0").select("store", F.date_add("day", 1).alias("first_day"), F.date_sub("following", 1).alias("last_day"), "n_days")


def refunds_without_sale(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Refunds that no earlier sale accounts for: ``file_name, line_no, day, store, category, amount``.

    Each refund uses up one earlier sale of the same store, category and amount. Sales count up and refunds down; a
    refund finds no sale left exactly where the count falls lower than ever before. A running window does that
    without holding a group in memory.
    """
    fields = [java_trim(f).alias(name) for f, name in (("sale_date", "day"), ("sale_time", "time"), ("store", "store"))]
    lines = counted_unique(spark, tables_dir, *fields, "category", "amount").where(is_finite("amount") & (F.col("amount") != 0))
    lines = lines.withColumns({"size": F.abs("amount"), "step": F.signum("amount").cast("int")})
    # the hash stands for the three columns where rows are dealt out: Spark would deal out a double anew for the window
    lines = lines.withColumn("group", F.xxhash64("store", "category", "size"))
    lines = deal_out(lines, read_table(spark, tables_dir, "purchase_lines").count(), "group")
    order = Window.partitionBy("group", "store", "category", "size").orderBy("day", "time", F.desc("step"), *LINE_KEY)
    lines = lines.withColumn("left", F.sum("step").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    lowest = F.min("left").over(order.rowsBetween(Window.unboundedPreceding, -1))
    lines = lines.withColumn("lowest", F.least(F.coalesce(lowest, F.lit(0)), F.lit(0)))
    return lines.where("left < lowest").select(*LINE_KEY, "day", "store", "category", "amount")


# DuckDB statements stating what the reports return; the tests compare against them.

_CENTS = "CAST(CAST(amount AS VARCHAR) AS DECIMAL(38,2))"

DAILY_SALES_RESTATEMENTS_SQL = REGISTER_LINES_SQL.rstrip() + f""", added AS (
  SELECT trim(sale_date, {JAVA_TRIM_SET_SQL}) AS day, CAST(received_at AS DATE) AS landed_on, sum({_CENTS}) AS cents
  FROM pc WHERE reason IS NULL AND isfinite(amount) GROUP BY 1, 2
)
SELECT day, landed_on, CAST(cents AS DOUBLE) AS added, CAST(sum(cents) OVER (PARTITION BY day ORDER BY landed_on) AS DOUBLE) AS total
FROM added
"""

PAYMENT_MIX_BY_DAY_SQL = REGISTER_LINES_SQL.rstrip() + f""", totals AS (
  SELECT trim(sale_date, {JAVA_TRIM_SET_SQL}) AS day, trim(payment, {JAVA_TRIM_SET_SQL}) AS payment, sum({_CENTS}) AS cents
  FROM pc WHERE reason IS NULL AND isfinite(amount) GROUP BY 1, 2
)
SELECT day, payment, CAST(cents AS DOUBLE) AS total,
       CAST(cents AS DOUBLE) / nullif(CAST(sum(cents) OVER (PARTITION BY day) AS DOUBLE), 0) AS share
FROM totals
"""

MISSING_DECIMAL_POINTS_SQL = REGISTER_LINES_SQL.rstrip() + f""", sizes AS (
  SELECT file_name, line_no, category, amount, abs({_CENTS}) AS size FROM pc WHERE reason IS NULL AND isfinite(amount)
), medians AS (
  SELECT category, quantile_disc(size, 0.5) AS median FROM sizes GROUP BY category
)
SELECT file_name, line_no, category, amount, CAST(median AS DOUBLE) AS median
FROM sizes JOIN medians USING (category) WHERE median > 0 AND size >= 100 * median
"""

CATEGORY_SPELLING_MAP_SQL = REGISTER_LINES_SQL.rstrip() + f""", spellings AS (
  SELECT category AS spelling, count(*) AS n_lines FROM pc WHERE reason IS NULL GROUP BY 1
)
SELECT spelling, first_value(spelling) OVER (PARTITION BY lower(trim(spelling, {JAVA_TRIM_SET_SQL} || chr(160)))
                                             ORDER BY n_lines DESC, encode(spelling)) AS category, n_lines
FROM spellings
"""

LIKE_FOR_LIKE_SALES_SQL = REGISTER_LINES_SQL.rstrip() + f""", sold AS (
  SELECT trim(store, {JAVA_TRIM_SET_SQL}) AS store, trim(sale_date, {JAVA_TRIM_SET_SQL}) AS day, {_CENTS} AS cents
  FROM pc WHERE reason IS NULL AND isfinite(amount)
), months AS (
  SELECT store, date_trunc('month', CAST(day AS DATE)) AS month, sum(cents) AS cents
  FROM sold WHERE regexp_full_match(day, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND TRY_CAST(day AS DATE) IS NOT NULL GROUP BY 1, 2
), pairs AS (
  SELECT strftime(a.month, '%Y-%m') AS month, count(*) AS n_stores, CAST(sum(a.cents) AS DOUBLE) AS total, CAST(sum(b.cents) AS DOUBLE) AS year_before
  FROM months a JOIN months b ON a.store = b.store AND a.month = b.month + INTERVAL 1 YEAR GROUP BY 1
)
SELECT month, n_stores, total, year_before, total / nullif(year_before, 0) AS ratio FROM pairs
"""

MISSING_STORE_DAYS_SQL = f"""
WITH days AS (
  SELECT DISTINCT regexp_extract(file_name, '{LANDED_FILE}', 2) AS store, TRY_CAST(regexp_extract(file_name, '{LANDED_FILE}', 1) AS DATE) AS day
  FROM purchase_lines
), gaps AS (
  SELECT store, day, coalesce(lead(day) OVER (PARTITION BY store ORDER BY day), (SELECT max(day) FROM days) + 1) AS following
  FROM days WHERE day IS NOT NULL
)
SELECT store, day + 1 AS first_day, following - 1 AS last_day, following - day - 1 AS n_days FROM gaps WHERE following > day + 1
"""

REFUNDS_WITHOUT_SALE_SQL = REGISTER_LINES_SQL.rstrip() + f""", steps AS (
  SELECT file_name, line_no, trim(sale_date, {JAVA_TRIM_SET_SQL}) AS day, trim(sale_time, {JAVA_TRIM_SET_SQL}) AS time,
         trim(store, {JAVA_TRIM_SET_SQL}) AS store, category, amount, CAST(sign(amount) AS INT) AS step
  FROM pc WHERE reason IS NULL AND isfinite(amount) AND amount <> 0
), counts AS (
  SELECT *, sum(step) OVER (PARTITION BY store, category, abs(amount) ORDER BY day, time, step DESC, file_name, line_no
                            ROWS UNBOUNDED PRECEDING) AS unused FROM steps
), lows AS (
  SELECT *, min(unused) OVER (PARTITION BY store, category, abs(amount) ORDER BY day, time, step DESC, file_name, line_no
                              ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS lowest FROM counts
)
SELECT file_name, line_no, day, store, category, amount FROM lows WHERE unused < least(coalesce(lowest, 0), 0)
"""
