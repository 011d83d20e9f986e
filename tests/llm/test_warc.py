"""Archives: an exact round trip, the format as other readers see it, and damaged files."""

import gzip
from base64 import b32encode
from hashlib import sha1

import pytest

from keyfold.llm.warc import page_number, read_archives, write_archives

PAGES = [
    (5, "http://a.org/é", "<p>é</p>"), (3, "http://a.org/2", "<p>é</p>"), (9, None, "<p>é</p>"), (1, "http://b.org/\r\nX: 1", None),
    (2, "http://b.org/", ""), (4, "http://c.org/", "x\r\n\r\ny" * 500_000), (6, "http://c.org/", "WARC/1.1\r\n\r\n"),
    (7, "http://d.org/", "twice"), (7, "http://d.org/", "twice"), (None, "http://e.org/", "<p>é</p>"), (None, "http://e.org/", "alone"),
]


def pages(spark):
    return spark.createDataFrame([(*p, "other") for p in PAGES], "page_id long, url string, html string, archive string")


def expected(least):
    out = []
    for page_id, _, html in PAGES:
        data = (html or "").encode()
        equal = [p for p, _, other in PAGES if (other or "").encode() == data and p is not None]
        first = min(equal) if equal and len(data) >= least and min(equal) != page_id else None
        digest = b32encode(sha1(data).digest()).decode()
        out.append((page_id, len(data), digest, "response" if first is None else "revisit", first, None if first else data, None))
    return sorted(out, key=str)


@pytest.mark.parametrize(("least", "size"), [(0, 1 << 30), (6, 1)])
def test_round_trip(spark, scratch, least, size):
    archives = write_archives(pages(spark), f"file://{scratch}/a b", least, size=size)
    got = read_archives(archives).withColumn("page_id", page_number("record_id")).withColumn("first", page_number("refers_to"))
    got = got.select("page_id", "payload_bytes", "payload_digest", "record_type", "first", "payload", "error").collect()
    assert sorted(((*r[:5], r[5] if r[5] is None else bytes(r[5]), r[6]) for r in got), key=str) == expected(least)
    assert archives.selectExpr("sum(records)").first()[0] == len(PAGES)
    assert (archives.count() == len(PAGES)) == (size == 1)


def test_empty_table(spark, scratch):
    archives = write_archives(pages(spark).limit(0), f"{scratch}/none")
    assert archives.count() == 0 and read_archives(archives).count() == 0


def warc(*members):
    return b"".join(gzip.compress(m) for m in members)


def test_other_archives(spark, scratch):
    """Records that another program might write, and damaged ones made up for this test."""
    info = b"WARC/1.0\r\nwarc-type: warcinfo\r\nContent-Length: 5\r\n\r\nhello\r\n\r\n"
    wrong = b"WARC/1.0\r\nWARC-Type: resource\r\nWARC-Block-Digest: sha1:AAAA\r\nContent-Length: 2\r\n\r\nhi\r\n\r\n"
    short = b"WARC/1.0\r\nWARC-Type: resource\r\nContent-Length: 50\r\n\r\nhi\r\n\r\n"
    files = {
        "good": (warc(info, info), [("warcinfo", 5, None)] * 2),
        "digest": (warc(info, wrong, info), [("warcinfo", 5, None), ("resource", 2, "does not match"), ("warcinfo", 5, None)]),
        "short": (warc(short, info), [(None, None, "shorter")]),
        "cut": (warc(info, info)[:-12], [("warcinfo", 5, None), (None, None, "ends within")]),
        "text": (b"plain text", [(None, None, "incorrect header")]),
        "empty": (b"", []),
    }
    for name, (data, _) in files.items():
        with open(f"{scratch}/{name}", "wb") as file:
            file.write(data)
    listed = spark.createDataFrame([(f"{scratch}/{name}",) for name in files] + [(None,)], "archive string")
    found = {}
    for r in sorted(read_archives(listed).collect(), key=lambda r: (r.archive, r.position)):
        found.setdefault(r.archive.rpartition("/")[2], []).append(r)
    for name, (_, rows) in files.items():
        got = found.get(name, [])
        assert [(r.record_type, r.payload_bytes) for r in got] == [row[:2] for row in rows], name
        assert all((r.error is None) if part is None else part in r.error for r, (_, _, part) in zip(got, rows)), name
