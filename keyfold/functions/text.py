"""Column expressions for the Java string rules the jobs follow.

Each helper returns a native Spark ``Column``; nothing here runs Python per row,
so every expression stays inside whole-stage code generation.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters Java's String.trim() removes: every code point from U+0000 to
# U+0020 (controls and the plain space). U+00A0 and other Unicode spaces stay.
JAVA_TRIM_CHARS = "".join(chr(c) for c in range(0x21))

# Token delimiters of java.util.StringTokenizer's default: space, TAB, LF, CR
# and form feed. Vertical tab, no-break space and ideographic space are token
# characters.
TOKEN_PATTERN = r"[^ \t\n\r\f]+"

BYTE_ORDER_MARK = "﻿"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def java_trim(c: Column | str) -> Column:
    """Strip U+0000..U+0020 from both ends, as ``String.trim()`` does."""
    return F.btrim(_col(c), F.lit(JAVA_TRIM_CHARS))


def drop_bom(line: Column | str, line_no: Column | str | None = None) -> Column:
    """Remove one leading byte-order mark; with ``line_no`` only on line 1."""
    line = _col(line)
    has_bom = line.startswith(BYTE_ORDER_MARK)
    if line_no is not None:
        has_bom = has_bom & (_col(line_no) == 1)
    return F.when(has_bom, F.substr(line, F.lit(2))).otherwise(line)


def java_split(c: Column | str, sep: str, limit: int = -1) -> Column:
    """``String.split(sep)`` for a one-character separator.

    Java drops trailing empty items, yet an empty input still gives one empty
    item and an input made only of separators gives none. Spark's ``split``
    keeps trailing empties, so they are removed from the text first.

    ``limit`` > 0 caps the number of pieces the way Spark's ``split`` does; the
    last piece then holds the rest of the text. Callers that only look at the
    first few fields use it to avoid cutting long tails.
    """
    if len(sep) != 1:
        raise ValueError("separator must be one character")
    c = _col(c)
    body = F.rtrim(c, F.lit(sep))
    pieces = F.split(body, re.escape(sep), limit)
    empty = F.array().cast("array<string>")
    return F.when(c == "", F.array(F.lit(""))).when(body == "", empty).otherwise(pieces)


def cut_first(c: Column | str, sep: str = "\t") -> tuple[Column, Column]:
    """Cut at the first ``sep``: (before, after); with none, (all, "")."""
    c = _col(c)
    pos = F.instr(c, sep)
    key = F.when(pos == 0, c).otherwise(F.substring(c, F.lit(1), pos - 1))
    value = F.when(pos == 0, F.lit("")).otherwise(F.substr(c, pos + 1))
    return key, value


def tokens(c: Column | str) -> Column:
    """Whitespace tokens of a text, as ``StringTokenizer`` returns them."""
    return F.regexp_extract_all(_col(c), F.lit(TOKEN_PATTERN), 0)


def plain_word(c: Column | str) -> Column:
    """A token without the characters at its ends that are no letters, marks or numbers, in Unicode lower case."""
    kept = r"[\p{L}\p{M}\p{N}]"
    return F.lower(F.regexp_extract(_col(c), f"(?s){kept}(?:.*{kept})?", 0))


def has_letter(c: Column | str) -> Column:
    return _col(c).rlike(r"\p{L}")
