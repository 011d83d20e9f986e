"""Store register logs: validation, quarantine and sales totals.

A register log line is ``date TAB time TAB store TAB category TAB amount TAB
payment``. A line counts when it has at least five fields (after Java's split
drops trailing empty fields) and its amount is a Java double literal; every
other line is rejected with a reason. All totals below share that rule.

The table-level functions take the folder holding ``purchase_lines.parquet``.
Each parses the raw line once, keeps only the few columns it needs, drops
redelivered copies on ``(file_name, line_no)`` (the only full shuffle), and
aggregates with a map-side combine, so a category holding a large share of the
lines adds one partial row per task, not one row per line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from keyfold.functions.numbers import java_double
from keyfold.functions.text import java_trim
from keyfold.operators import aggregates, records
from keyfold.operators.exact import exact_double, exact_sums
from keyfold.session import checkpoint_root, work_folder
from keyfold.sources.tables import LINE_KEY, dedupe_lines, read_table, strip_line_bom

TOO_FEW_FIELDS = "too_few_fields"
BAD_AMOUNT = "bad_amount"

# Line status codes carried through shuffles instead of the reason text.
COUNTED, SHORT, BAD = 0, 1, 2

# Declared layout of the landed register-log table.
PURCHASE_LINES_SCHEMA = StructType(
    [
        StructField("file_name", StringType(), False),
        StructField("line_no", LongType(), False),
        StructField("line", StringType(), False),
        StructField("line_end", StringType(), False),
        StructField("received_at", TimestampType(), False),
    ]
)

PURCHASE_COLUMNS = [
    "file_name", "line_no", "sale_date", "sale_time", "store", "category", "amount", "payment", "received_at",
]


def _field(i: int) -> Column:
    return F.get(F.col("_p"), i)


def parse_register_lines(
    lines: DataFrame, keep: tuple[str, ...] = (), key: tuple[str, ...] = tuple(LINE_KEY)
) -> DataFrame:
    """Fields and validity of every line.

    Output: ``*key, *keep, sale_date, sale_time, store, category, amount_text,
    amount, payment, n_fields, status``. ``amount_text`` and ``category`` are
    stripped of U+0000..U+0020; date, time, store and payment are as written;
    ``payment`` is NULL when the line has only five fields. ``status`` is
    :data:`COUNTED`, :data:`SHORT` (fewer than five fields) or :data:`BAD`
    (amount not a Java double); :func:`reason` turns it into text.

    Filter on ``status`` after a shuffle where possible: Catalyst pushes a
    filter below the projection that computes it, which would run the split
    and the number parse a second time.
    """
    key = tuple(k for k in key if k in lines.columns)
    parts = records.split_fields("line", "\t", 7)
    parsed = lines.select(*key, *keep, parts.alias("_p")).select(
        *key,
        *keep,
        _field(0).alias("sale_date"),
        _field(1).alias("sale_time"),
        _field(2).alias("store"),
        java_trim(_field(3)).alias("category"),
        java_trim(_field(4)).alias("amount_text"),
        java_double(_field(4)).alias("amount"),
        F.when(F.size("_p") >= 6, _field(5)).alias("payment"),
        F.size("_p").alias("n_fields"),
    )
    status = F.when(F.col("n_fields") < 5, F.lit(SHORT)).when(F.col("amount").isNull(), F.lit(BAD))
    return parsed.withColumn("status", F.coalesce(status, F.lit(COUNTED)).cast("tinyint"))


def reason(status: Column | str = "status") -> Column:
    """The rejection reason for a status code; NULL for a counted line."""
    s = F.col(status) if isinstance(status, str) else status
    return F.when(s == SHORT, F.lit(TOO_FEW_FIELDS)).when(s == BAD, F.lit(BAD_AMOUNT))


def counted_lines(
    lines: DataFrame, keep: tuple[str, ...] = (), key: tuple[str, ...] = tuple(LINE_KEY)
) -> DataFrame:
    """The lines the totals count, parsed (see :func:`parse_register_lines`)."""
    parsed = parse_register_lines(lines, keep, key)
    # through `inline` each line is parsed once, as the filter stays above the parse
    return parsed.select(F.inline(F.array(F.struct(*parsed.columns)))).where(F.col("status") == COUNTED)


def _landed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return strip_line_bom(read_table(spark, tables_dir, "purchase_lines"))


def _unique(spark: SparkSession, tables_dir: str, *cols: Column | str) -> DataFrame:
    """Parsed lines narrowed to ``cols`` and ``status``, one row per distinct line.

    The dedup shuffle carries only these few columns, never the raw text.
    """
    landed = _landed(spark, tables_dir)
    raw = tuple(c for c in cols if isinstance(c, str) and c in landed.columns and c not in LINE_KEY)
    parsed = parse_register_lines(landed, keep=raw)
    return dedupe_lines(parsed.select(*LINE_KEY, *cols, "status"))


def counted_unique(spark: SparkSession, tables_dir: str, *cols: Column | str) -> DataFrame:
    return _unique(spark, tables_dir, *cols).where(F.col("status") == COUNTED)


def total_by(counted: DataFrame, field: str, out: str | None = None) -> DataFrame:
    """Double sum of ``amount`` per ``field`` (NaN and opposite infinities give NaN)."""
    totals = aggregates.sum_by_key(counted, field, "amount")
    return totals.withColumnRenamed(field, out) if out else totals


# Table-level plans: each takes the folder holding purchase_lines.parquet.


def project_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines with five or more fields: ``file_name, line_no, category, amount_text``.

    The field count rides through the dedup and is filtered after it, so the
    split runs once per line.
    """
    unique = _unique_fields(spark, tables_dir, "category", "amount_text", "n_fields")
    return unique.where(F.col("n_fields") >= 5).select(*LINE_KEY, "category", "amount_text")


def _unique_fields(spark: SparkSession, tables_dir: str, *cols: str) -> DataFrame:
    """Parsed fields ``cols`` of the distinct lines, without validity."""
    parsed = parse_register_lines(_landed(spark, tables_dir))
    return dedupe_lines(parsed.select(*LINE_KEY, *cols))


def drop_non_numeric(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Projected lines whose amount parses: ``file_name, line_no, category, amount``."""
    return counted_unique(spark, tables_dir, "category", "amount").drop("status")


def sales_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Double sum of the amount per category over the counted lines."""
    return category_totals(_landed(spark, tables_dir))


def sales_by_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Double sum of the amount per store (field 2, trimmed)."""
    return total_by(counted_unique(spark, tables_dir, java_trim("store").alias("store"), "amount"), "store")


def sales_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Double sum of the amount per date field (field 0, trimmed, not parsed).

    The date written in the line decides, so late lines join their own day.
    """
    return total_by(counted_unique(spark, tables_dir, java_trim("sale_date").alias("day"), "amount"), "day")


def sales_by_payment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Double sum of the amount per payment field, for lines with six or more fields."""
    unique = counted_unique(spark, tables_dir, java_trim("payment").alias("payment"), "amount")
    return total_by(unique.where(F.col("payment").isNotNull()), "payment")


#: Decimal places kept by the exact totals.
ROUNDINGS = {"cents": 2, "whole_units": 0}


def category_totals(lines: DataFrame, rounding: str | None = None, by: str = "category") -> DataFrame:
    """Totals per category (or per ``by`` field) of a DataFrame of register lines.

    ``lines`` holds a ``line`` column and, where copies of a line may be
    delivered more than once, ``file_name`` and ``line_no``; copies then count
    once. ``rounding`` picks the sum:

    * ``None``: double sum of the amounts (NaN or opposite infinities give NaN);
    * ``"cents"``: each amount's shortest decimal text rounded to cents, half
      away from zero, summed exactly and returned as the nearest double;
    * ``"whole_units"``: each amount cut toward zero, summed exactly.

    The exact sums leave out NaN and infinite amounts and do not depend on
    partitioning. Output: ``<by>, total``.
    """
    parsed = parse_register_lines(lines)
    if all(c in lines.columns for c in LINE_KEY):
        parsed = dedupe_lines(parsed.select(*LINE_KEY, by, "amount", "status"))
    # a conditional aggregate rather than a filter, which would be pushed down and run the parse twice
    amount = F.when(F.col("status") == COUNTED, F.col("amount"))
    if rounding is None:
        totals = parsed.groupBy(by).agg(F.sum(amount).alias("total"), F.count(amount).alias("_n"))
        return totals.where(F.col("_n") > 0).drop("_n")
    totals = exact_sums(parsed.select(by, amount.alias("amount")), [by], places=ROUNDINGS[rounding])
    return totals.select(by, exact_double("exact", ROUNDINGS[rounding]).alias("total"))


def sales_by_category_cents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Category totals summed exactly in cents, independent of partitioning."""
    return category_totals(_landed(spark, tables_dir), "cents")


def sales_whole_units(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Category totals with each amount first cut toward zero to whole units."""
    return category_totals(_landed(spark, tables_dir), "whole_units")


def rejected_lines(parsed: DataFrame) -> DataFrame:
    """Lines the totals drop, with the reason: ``file_name, line_no, line, reason``."""
    rejected = parsed.where(F.col("status") != COUNTED)
    return rejected.select(*LINE_KEY, "line", reason().alias("reason"))


def rejected_purchase_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write category totals and, beside them, a quarantine of the distinct lines that they drop; return the quarantine.

    Both tables are new folders, ``totals`` and ``quarantine``, under the session's work folder.
    """
    target = work_folder(spark, "category-totals")
    category_totals(_landed(spark, tables_dir)).write.parquet(f"{target}/totals")
    landed = _landed(spark, tables_dir)
    parsed = parse_register_lines(landed, keep=("line",))
    # through `inline` the parsed row is worked out once, and the filter stays below the shuffle
    parsed = parsed.select(F.inline(F.array(F.struct(*LINE_KEY, "line", "status"))))
    rejected_lines(dedupe_lines(parsed.where(F.col("status") != COUNTED), n_rows=landed.count())).write.parquet(f"{target}/quarantine")
    return spark.read.parquet(f"{target}/quarantine")


def load_report(parsed: DataFrame) -> DataFrame:
    """Per file: lines read, counted and rejected by reason, and the landing time."""
    status = F.col("status")
    return parsed.groupBy("file_name").agg(
        F.max("received_at").alias("received_at"),
        F.count(F.lit(1)).alias("n_lines"),
        F.count(F.when(status == COUNTED, 1)).alias("n_counted"),
        F.count(F.when(status == SHORT, 1)).alias("n_too_few_fields"),
        F.count(F.when(status == BAD, 1)).alias("n_bad_amount"),
    )


def purchase_load_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load check per landed file of the register-log table."""
    return load_report(_unique(spark, tables_dir, "received_at"))


def purchase_log_word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whitespace tokens over the raw register lines, malformed lines included."""
    lines = dedupe_lines(_landed(spark, tables_dir).select(*LINE_KEY, "line"))
    return aggregates.word_count(lines, "line")


def load_purchase_log(spark: SparkSession, source: str, target_dir: str) -> DataFrame:
    """Load a landed register-log table into a typed purchases table.

    ``source`` is read with the declared :data:`PURCHASE_LINES_SCHEMA`, not an
    inferred one. Each distinct ``(file_name, line_no)`` lands once: counted
    lines in ``<target_dir>/purchases``, the others with their reason in
    ``<target_dir>/quarantine``. Both tables are replaced as a whole, so a
    rerun or a restart after a failure leaves the same two tables. The parsed
    lines are checkpointed first (to ``spark.checkpoint.dir``), so both tables
    come from one parse and one dedup, and a lost executor does not send the
    second write back to the raw input.
    """
    checkpoint_root(spark)
    landed = strip_line_bom(spark.read.schema(PURCHASE_LINES_SCHEMA).parquet(source))
    parsed = parse_register_lines(landed, keep=("line", "received_at"))
    cols = [c for c in PURCHASE_COLUMNS if c not in LINE_KEY]
    unique = dedupe_lines(parsed.select(*LINE_KEY, *cols, "line", "status")).checkpoint(eager=True)
    unique.where(F.col("status") == COUNTED).select(*PURCHASE_COLUMNS).write.mode("overwrite").parquet(
        f"{target_dir}/purchases"
    )
    rejected = unique.where(F.col("status") != COUNTED)
    rejected.select(*LINE_KEY, "line", reason().alias("reason"), "received_at").write.mode("overwrite").parquet(
        f"{target_dir}/quarantine"
    )
    return spark.read.parquet(f"{target_dir}/purchases")


def purchase_log_to_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the register-log table into purchases and quarantine tables; return purchases."""
    target = work_folder(spark, "purchases-load")
    return load_purchase_log(spark, f"{tables_dir.rstrip('/')}/purchase_lines.parquet", target)



def sales_by_category_and_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Double sum of the amount per category and date field (field 0, trimmed text).

    The usual daily breakdown of the category totals; late lines join the day
    they name. Output: ``category, day, total``.
    """
    unique = counted_unique(spark, tables_dir, "category", java_trim("sale_date").alias("day"), "amount")
    return unique.groupBy("category", "day").agg(F.sum("amount").alias("total"))

def store_category_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Totals per store and category, with each store's share of the category.

    ``share`` is the store's total over the category's total across all
    stores (NULL when that total is zero). The window runs over the already
    aggregated ``(store, category)`` rows, one partition per category, so its
    size is the number of stores, never the number of lines.
    Output: ``store, category, total, share``.
    """
    unique = counted_unique(spark, tables_dir, java_trim("store").alias("store"), "category", "amount")
    cells = unique.groupBy("store", "category").agg(F.sum("amount").alias("total"))
    category_total = F.sum("total").over(Window.partitionBy("category"))
    share = F.when(category_total != 0, F.col("total") / category_total)
    return cells.select("store", "category", "total", share.alias("share"))

def business_date(file_name: Column | str) -> Column:
    """The business date a landed file belongs to: its ``yyyy-MM-dd`` folder.

    Landed register logs sit at ``landing/<business date>/<file>``; a name
    without such a folder gives NULL.
    """
    c = F.col(file_name) if isinstance(file_name, str) else file_name
    text = F.regexp_extract(c, r"(?:^|/)([0-9]{4}-[0-9]{2}-[0-9]{2})/[^/]*$", 1)
    return F.try_to_timestamp(F.nullif(text, F.lit("")), F.lit("yyyy-MM-dd")).cast("date")


def register_file_latency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landed file: business date, landing time, delay and line count.

    ``delay_hours`` counts from the end of the business day (midnight UTC after
    it) to ``received_at``, so late loads stand out. One row per file.
    """
    lines = dedupe_lines(_landed(spark, tables_dir).select(*LINE_KEY, "received_at"))
    per_file = lines.groupBy("file_name").agg(
        F.max("received_at").alias("received_at"), F.count(F.lit(1)).alias("n_lines")
    )
    day = business_date("file_name")
    day_end_hours = (F.unix_date(day) + 1) * F.lit(24.0)
    return per_file.select(
        "file_name",
        day.alias("business_date"),
        "received_at",
        (F.unix_micros("received_at") / F.lit(3.6e9) - day_end_hours).alias("delay_hours"),
        "n_lines",
    )


def late_register_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counted lines dated before their file's business date.

    Columns: ``file_name, line_no, business_date, sale_date, days_late,
    category, amount``. The date field must read as ``yyyy-MM-dd``; such lines
    still count toward the day they name (see :func:`sales_by_day`).
    """
    unique = counted_unique(spark, tables_dir, java_trim("sale_date").alias("day"), "category", "amount")
    dated = unique.select(
        *LINE_KEY,
        business_date("file_name").alias("business_date"),
        F.try_to_timestamp("day", F.lit("yyyy-MM-dd")).cast("date").alias("sale_date"),
        "category",
        "amount",
    )
    late = dated.where(F.col("sale_date") < F.col("business_date"))
    return late.select(
        *LINE_KEY, "business_date", "sale_date",
        F.datediff("business_date", "sale_date").alias("days_late"), "category", "amount",
    )

# DuckDB statements stating what the plans above return, over the tables
# registered as views under their own names; the tests compare against them.

# Characters U+0000..U+0020 as a DuckDB string expression (Java's trim set).
JAVA_TRIM_SET_SQL = "||".join(f"chr({i})" for i in range(0x21))

# Double.parseDouble's grammar (see keyfold.functions.numbers) in RE2 form.
_JAVA_DOUBLE_RE2 = (
    r"[+-]?(NaN|Infinity|(([0-9]+\.?[0-9]*([eE][+-]?[0-9]+)?)|(\.[0-9]+([eE][+-]?[0-9]+)?)|"
    r"((0[xX][0-9a-fA-F]+\.?)|(0[xX][0-9a-fA-F]*\.[0-9a-fA-F]+))[pP][+-]?[0-9]+)[fFdD]?)"
)


def java_double_sql(x: str) -> str:
    """DuckDB expression: ``Double.parseDouble`` of the trimmed text ``x``, or NULL."""
    frac = rf"regexp_extract({x}, '\.([0-9a-fA-F]*)', 1)"
    hex_value = (
        f"(CASE WHEN starts_with({x}, '-') THEN -1 ELSE 1 END)"
        f" * ('0x' || regexp_extract({x}, '0[xX]([0-9a-fA-F]*)', 1) || {frac})::HUGEINT::DOUBLE"
        f" * pow(2, regexp_extract({x}, '[pP]([+-]?[0-9]+)', 1)::INT - 4 * length({frac}))"
    )
    return (
        f"CASE WHEN regexp_full_match({x}, '{_JAVA_DOUBLE_RE2}') THEN"
        f" CASE WHEN regexp_matches({x}, '^[+-]?0[xX]') THEN {hex_value}"
        f" ELSE CAST(regexp_replace({x}, '[fFdD]$', '') AS DOUBLE) END END"
    )


REGISTER_LINES_SQL = f"""
WITH dl AS (
  SELECT DISTINCT ON (file_name, line_no) file_name, line_no, received_at,
         CASE WHEN line_no = 1 AND starts_with(line, chr(65279)) THEN substr(line, 2) ELSE line END AS line
  FROM purchase_lines
), pf AS (
  SELECT *, string_split(rtrim(line, chr(9)), chr(9)) AS p FROM dl
), pv AS (
  SELECT file_name, line_no, received_at, line, len(p) AS n_fields,
         p[1] AS sale_date, p[2] AS sale_time, p[3] AS store,
         trim(p[4], {JAVA_TRIM_SET_SQL}) AS category,
         trim(p[5], {JAVA_TRIM_SET_SQL}) AS amount_text,
         CASE WHEN len(p) >= 6 THEN p[6] END AS payment
  FROM pf
), pa AS (
  SELECT *, {java_double_sql('amount_text')} AS amount FROM pv
), pc AS (
  SELECT *, CASE WHEN n_fields < 5 THEN 'too_few_fields'
                 WHEN amount IS NULL THEN 'bad_amount' END AS reason
  FROM pa
)
"""

PROJECT_FIELDS_SQL = REGISTER_LINES_SQL + """
SELECT file_name, line_no, category, amount_text FROM pc WHERE n_fields >= 5
"""

DROP_NON_NUMERIC_SQL = REGISTER_LINES_SQL + """
SELECT file_name, line_no, category, amount FROM pc WHERE reason IS NULL
"""

SALES_BY_CATEGORY_SQL = REGISTER_LINES_SQL + """
SELECT category, sum(amount) AS total FROM pc WHERE reason IS NULL GROUP BY category
"""

SALES_BY_STORE_SQL = REGISTER_LINES_SQL + f"""
SELECT trim(store, {JAVA_TRIM_SET_SQL}) AS store, sum(amount) AS total
FROM pc WHERE reason IS NULL GROUP BY 1
"""

SALES_BY_DAY_SQL = REGISTER_LINES_SQL + f"""
SELECT trim(sale_date, {JAVA_TRIM_SET_SQL}) AS day, sum(amount) AS total
FROM pc WHERE reason IS NULL GROUP BY 1
"""

SALES_BY_PAYMENT_SQL = REGISTER_LINES_SQL + f"""
SELECT trim(payment, {JAVA_TRIM_SET_SQL}) AS payment, sum(amount) AS total
FROM pc WHERE reason IS NULL AND n_fields >= 6 GROUP BY 1
"""

SALES_BY_CATEGORY_CENTS_SQL = REGISTER_LINES_SQL + """
SELECT category, CAST(sum(CAST(CAST(amount AS VARCHAR) AS DECIMAL(38,2))) AS DOUBLE) AS total
FROM pc WHERE reason IS NULL AND isfinite(amount) GROUP BY category
"""

SALES_WHOLE_UNITS_SQL = REGISTER_LINES_SQL + """
SELECT category, CAST(sum(CAST(trunc(amount) AS HUGEINT)) AS DOUBLE) AS total
FROM pc WHERE reason IS NULL AND isfinite(amount) GROUP BY category
"""

REJECTED_PURCHASE_LINES_SQL = REGISTER_LINES_SQL + """
SELECT file_name, line_no, line, reason FROM pc WHERE reason IS NOT NULL
"""

PURCHASE_LOAD_REPORT_SQL = REGISTER_LINES_SQL + """
SELECT file_name, max(received_at) AS received_at, count(*) AS n_lines,
       count(*) FILTER (WHERE reason IS NULL) AS n_counted,
       count(*) FILTER (WHERE reason = 'too_few_fields') AS n_too_few_fields,
       count(*) FILTER (WHERE reason = 'bad_amount') AS n_bad_amount
FROM pc GROUP BY file_name
"""

PURCHASE_LOG_WORD_COUNT_SQL = REGISTER_LINES_SQL + r"""
SELECT word, count(*) AS n
FROM (SELECT unnest(regexp_extract_all(line, '[^ \t\n\r\f]+')) AS word FROM dl)
GROUP BY word
"""



PURCHASE_LOG_TO_TABLE_SQL = REGISTER_LINES_SQL + """
SELECT file_name, line_no, sale_date, sale_time, store, category, amount, payment, received_at
FROM pc WHERE reason IS NULL
"""

_BUSINESS_DATE_SQL = (
    "TRY_CAST(try_strptime(regexp_extract(file_name, '(?:^|/)([0-9]{4}-[0-9]{2}-[0-9]{2})/[^/]*$', 1), '%Y-%m-%d') AS DATE)"
)

REGISTER_FILE_LATENCY_SQL = REGISTER_LINES_SQL + f"""
SELECT file_name, {_BUSINESS_DATE_SQL} AS business_date, max(received_at) AS received_at,
       epoch_us(max(received_at)) / 3.6e9
         - (date_diff('day', DATE '1970-01-01', {_BUSINESS_DATE_SQL}) + 1) * 24.0 AS delay_hours,
       count(*) AS n_lines
FROM pc GROUP BY file_name
"""

LATE_REGISTER_LINES_SQL = REGISTER_LINES_SQL.rstrip() + f""", late AS (
  SELECT file_name, line_no, {_BUSINESS_DATE_SQL} AS business_date,
         TRY_CAST(try_strptime(trim(sale_date, {JAVA_TRIM_SET_SQL}), '%Y-%m-%d') AS DATE) AS sale_date,
         category, amount
  FROM pc WHERE reason IS NULL
)
SELECT file_name, line_no, business_date, sale_date,
       CAST(date_diff('day', sale_date, business_date) AS INTEGER) AS days_late, category, amount
FROM late WHERE sale_date < business_date
"""

SALES_BY_CATEGORY_AND_DAY_SQL = REGISTER_LINES_SQL + f"""
SELECT category, trim(sale_date, {JAVA_TRIM_SET_SQL}) AS day, sum(amount) AS total
FROM pc WHERE reason IS NULL GROUP BY 1, 2
"""

STORE_CATEGORY_MATRIX_SQL = REGISTER_LINES_SQL.rstrip() + f""", cells AS (
  SELECT trim(store, {JAVA_TRIM_SET_SQL}) AS store, category, sum(amount) AS total
  FROM pc WHERE reason IS NULL GROUP BY 1, 2
)
SELECT store, category, total,
       CASE WHEN sum(total) OVER (PARTITION BY category) != 0
            THEN total / sum(total) OVER (PARTITION BY category) END AS share
FROM cells
"""
