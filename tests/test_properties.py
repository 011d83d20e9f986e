"""Column rules against plain-Python versions of Java's behaviour, on random text."""

from __future__ import annotations

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from keyfold.functions.numbers import java_double
from keyfold.functions.text import cut_first, java_split, java_trim, tokens

# Characters that matter to the rules: separators, controls, Unicode spaces,
# sign and number pieces, letters that form NaN, Infinity and hex floats.
ALPHABET = "\t ,\x00\x01\x0b\x0c\r\n\xa0　ab|.-+eEpPxXdDfF019NaInfity"

JAVA_NUMBER = re.compile(
    r"[+-]?(NaN|Infinity|(([0-9]+\.?[0-9]*([eE][+-]?[0-9]+)?)|(\.[0-9]+([eE][+-]?[0-9]+)?)|"
    r"((0[xX][0-9a-fA-F]+\.?)|(0[xX][0-9a-fA-F]*\.[0-9a-fA-F]+))[pP][+-]?[0-9]+)[fFdD]?)"
)


def py_split(s: str, sep: str) -> list[str]:
    """String.split(sep) for a literal one-character separator."""
    if s == "":
        return [""]
    parts = s.split(sep)
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def py_trim(s: str) -> str:
    i, j = 0, len(s)
    while i < j and ord(s[i]) <= 0x20:
        i += 1
    while j > i and ord(s[j - 1]) <= 0x20:
        j -= 1
    return s[i:j]


def py_is_double(s: str) -> bool:
    return JAVA_NUMBER.fullmatch(py_trim(s)) is not None


texts = st.lists(st.text(alphabet=ALPHABET, max_size=12), min_size=1, max_size=60)


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(texts)
def test_text_rules_match_java(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    k, v = cut_first("s", "\t")
    rows = df.select(
        "s", java_split("s", ","), java_split("s", "\t"), java_trim("s"), k, v, tokens("s")
    ).collect()
    for s, commas, tabs, trimmed, key, value, toks in rows:
        assert commas == py_split(s, ","), s
        assert tabs == py_split(s, "\t"), s
        assert trimmed == py_trim(s), s
        assert (key, value) == (tuple(s.split("\t", 1)) if "\t" in s else (s, "")), s
        assert toks == re.findall(r"[^ \t\n\r\f]+", s), s


numbers = st.lists(
    st.one_of(
        st.text(alphabet="0123456789.eE+-xXpPdDfFaAbBcC \t", max_size=8),
        st.sampled_from(["NaN", "-Infinity", "+NaN", "inf", "nan", "1,5", "0x1p-2", "0x.8p1", "7.", ".5e3"]),
        st.floats(allow_nan=False, allow_infinity=False).map(repr),
    ),
    min_size=1,
    max_size=60,
)


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(numbers)
def test_number_grammar_matches_java(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    for s, parsed in df.select("s", java_double("s")).collect():
        assert (parsed is not None) == py_is_double(s), s
        if parsed is not None and "x" not in s.lower() and "N" not in s and "I" not in s:
            assert parsed == float(py_trim(s).rstrip("dDfF")), s


def py_numbered_lines(data: bytes) -> list[tuple[int, int, str]]:
    """Lines of a file as a line reader splits them: (line_no, byte_offset, text).

    LF, CR LF and a lone CR end a line; a leading byte-order mark is not part
    of line 1, which is at offset 0, but its bytes count toward later lines.
    """
    bom = 3 if data.startswith("﻿".encode()) else 0
    out, i, start = [], bom, bom
    while i < len(data):
        if data[i] in (0x0A, 0x0D):
            out.append((start, data[start:i]))
            i += 2 if data[i] == 0x0D and data[i + 1:i + 2] == b"\n" else 1
            start = i
        else:
            i += 1
    if start < len(data):
        out.append((start, data[start:]))
    return [(n, 0 if n == 1 else off, text.decode()) for n, (off, text) in enumerate(out, 1)]


file_lines = st.lists(
    st.tuples(st.text(alphabet="ab é\t,", max_size=30), st.sampled_from(["\n", "\r\n", "\r"])),
    max_size=25,
)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(file_lines, st.booleans(), st.booleans()), min_size=1, max_size=4))
def test_line_offsets_match_a_plain_reader(spark, files_spec):
    import os
    import tempfile

    from keyfold.sources.files import read_numbered_lines

    folder = tempfile.mkdtemp(prefix="keyfold-test-offsets-")
    want = []
    for k, (lines, bom, open_end) in enumerate(files_spec):
        text = "".join(t + end for t, end in lines)
        if open_end and lines:
            text = text[: -len(lines[-1][1])]
        data = (("﻿" if bom else "") + text).encode()
        name = f"f{k}.txt"
        with open(os.path.join(folder, name), "wb") as f:
            f.write(data)
        want += [(name, *row) for row in py_numbered_lines(data)]
    spark.conf.set("spark.sql.files.maxPartitionBytes", "64")
    spark.conf.set("spark.sql.files.openCostInBytes", "1")
    try:
        got = [tuple(r) for r in read_numbered_lines(spark, folder).collect()]
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
        spark.conf.unset("spark.sql.files.openCostInBytes")
    assert sorted(got) == sorted(want)
