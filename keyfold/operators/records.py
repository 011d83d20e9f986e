"""Row-level operators: field projection, number filtering, token and list explosion.

All of them are narrow (no shuffle) and built from native expressions.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyfold.functions.numbers import java_double
from keyfold.functions.text import _col, cut_first, java_split, java_trim, tokens


def split_fields(c: Column | str, sep: str = "\t", max_fields: int | None = None) -> Column:
    """Fields of a line as Java's ``split`` gives them (trailing empties dropped).

    With ``max_fields`` the array stops after that many pieces, the last one
    holding the rest of the line; a caller that reads fields ``0..k`` passes
    ``k + 2`` so long trailing notes are never cut apart.
    """
    return java_split(c, sep, max_fields or -1)


def project_fields(
    df: DataFrame,
    fields: Mapping[str, int],
    min_fields: int,
    col: str = "line",
    sep: str = "\t",
    keep: Sequence[str] = ("file_name", "line_no"),
    trim: bool = True,
) -> DataFrame:
    """Keep lines with at least ``min_fields`` fields and pick fields by position.

    ``fields`` maps an output name to a zero-based field index. Picked fields
    are stripped of U+0000..U+0020 at both ends unless ``trim`` is false.

    Catalyst pushes the field-count filter below the projection, so the split
    runs in both. Where a shuffle follows anyway (a dedup), carry the count
    through it and filter afterwards instead, as the register-log plans do.
    """
    reach = max(max(fields.values()) + 2, min_fields)
    parts = split_fields(col, sep, reach)
    picked = [F.get(F.col("_parts"), i) for i in fields.values()]
    if trim:
        picked = [java_trim(p) for p in picked]
    keep = [k for k in keep if k in df.columns]
    return (
        df.select(*keep, parts.alias("_parts"))
        .where(F.size("_parts") >= min_fields)
        .select(*keep, *[p.alias(name) for p, name in zip(picked, fields)])
    )


def drop_non_numeric(df: DataFrame, col: str = "amount_text", out: str = "amount") -> DataFrame:
    """Parse ``col`` as a Java double into ``out``; rows that do not parse go.

    ``col`` is replaced by ``out`` in place, so the column order is kept.
    """
    cols = [java_double(col).alias(out) if c == col else F.col(c) for c in df.columns]
    return df.select(*cols).where(F.col(out).isNotNull())


def explode_tokens(df: DataFrame, col: str = "line", keep: Sequence[str] = ("file_name", "line_no")) -> DataFrame:
    """One row per whitespace token: ``keep..., token_no (1-based), word``."""
    keep = [k for k in keep if k in df.columns]
    return df.select(*keep, F.posexplode(tokens(col)).alias("token_no", "word")).withColumn(
        "token_no", (F.col("token_no") + 1).cast("int")
    )


def words(df: DataFrame, col: str = "line") -> DataFrame:
    """Just the token column, for counting: ``word``."""
    return df.select(F.explode(tokens(col)).alias("word"))


def cut_key_value(df: DataFrame, col: str = "line", sep: str = "\t", keep: Sequence[str] = ()) -> DataFrame:
    """Cut ``col`` at its first separator into ``key`` and ``value``."""
    key, value = cut_first(col, sep)
    keep = [k for k in keep if k in df.columns]
    return df.select(*keep, key.alias("key"), value.alias("value"))


def split_list(value: Column | str, sep: str = ",") -> Column:
    """List items of a value, Java ``split`` rules, each item trimmed."""
    return F.transform(java_split(_col(value), sep), java_trim)


def explode_list(
    df: DataFrame,
    key: str = "key",
    value: str = "value",
    sep: str = ",",
    keep: Sequence[str] = ("file_name", "line_no"),
    key_out: str = "headword",
    item_out: str = "item",
) -> DataFrame:
    """One row per list item, with the key and the item trimmed.

    Brackets and quotes do not protect a separator; an empty value gives one
    empty item and a value made only of separators gives none.
    """
    keep = [k for k in keep if k in df.columns]
    return df.select(
        *keep,
        java_trim(key).alias(key_out),
        F.explode(split_list(value, sep)).alias(item_out),
    )
