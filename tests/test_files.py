"""Text folders in and out: offsets, exact bytes, refusals, shards and the jobs."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from conftest import assert_same_rows
from helpers import part_files, write_files
from keyfold.plans import callbacks, jobs
from keyfold.sources import export, files

FILES = {
    "a.txt": "ab\r\né\n\nlast".encode(),
    "sub/b.txt": b"xyz\nq\n",
    "c.txt": "﻿one\rtwo\r\nthree\r".encode(),
    "_skipped": b"no\n",
    ".hidden": b"no\n",
}


@pytest.fixture
def text_dir(scratch):
    return write_files(os.path.join(scratch, "in"), FILES)


def test_read_lines(spark, text_dir):
    got = [tuple(r) for r in files.read_lines(spark, text_dir).collect()]
    assert_same_rows(got, [
        ("a.txt", "ab"), ("a.txt", "é"), ("a.txt", ""), ("a.txt", "last"),
        ("sub/b.txt", "xyz"), ("sub/b.txt", "q"), ("c.txt", "one"), ("c.txt", "two"), ("c.txt", "three"),
    ])


def test_read_line_offsets(spark, text_dir):
    got = [tuple(r) for r in files.read_numbered_lines(spark, text_dir).collect()]
    assert_same_rows(got, [
        ("a.txt", 1, 0, "ab"), ("a.txt", 2, 4, "é"), ("a.txt", 3, 7, ""), ("a.txt", 4, 8, "last"),
        ("sub/b.txt", 1, 0, "xyz"), ("sub/b.txt", 2, 4, "q"),
        ("c.txt", 1, 0, "one"), ("c.txt", 2, 7, "two"), ("c.txt", 3, 12, "three"),
    ])


def test_offsets_across_splits(spark, scratch):
    """A file read in many splits still gets exact offsets and line numbers."""
    lines = [f"line {i} " + "x" * (i % 50) for i in range(20000)]
    data = ("﻿" + "\n".join(lines) + "\n").encode()
    folder = write_files(os.path.join(scratch, "big"), {"big.txt": data})
    spark.conf.set("spark.sql.files.maxPartitionBytes", "65536")
    try:
        got = files.read_numbered_lines(spark, folder).orderBy("line_no").collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    offset = 0
    for i, (row, line) in enumerate(zip(got, lines)):
        assert (row.line_no, row.byte_offset, row.line) == (i + 1, offset, line)
        offset += len(line.encode()) + 1 + (3 if i == 0 else 0)
    assert len(got) == len(lines)


def test_index_lines_job(spark, scratch, text_dir):
    out = os.path.join(scratch, "out")
    got = [tuple(r) for r in jobs.index_lines(spark, [text_dir, out]).orderBy("position").collect()]
    assert got == [
        (1, 0, "ab"), (2, 0, "one"), (3, 0, "xyz"), (4, 4, "q"), (5, 4, "é"), (6, 7, ""), (7, 7, "two"),
        (8, 8, "last"), (9, 12, "three"),
    ]
    assert len(part_files(out)) == 1


def test_exact_export_bytes(spark, scratch):
    rows = [("a\"b", 2.0), ("Tea", 12500000.0), ("TVs", 9999999.5)]
    df = spark.createDataFrame(rows, "key string, value double")
    out = os.path.join(scratch, "sorted")
    export.write_sorted(df, out, single_file=True)
    (part,) = part_files(out)
    assert open(part, "rb").read() == b'TVs\t9999999.5\nTea\t1.25E7\na"b\t2.0\n'


def test_one_sorted_file_from_many_parts(spark, scratch):
    rows = [(f"{i * 7919 % 50021:05}", "é" * (i % 40)) for i in range(50021)]
    df = spark.createDataFrame(rows, "key string, value string").repartition(9)
    export.write_sorted(df, f"{scratch}/a b", single_file=True)
    (part,) = part_files(f"{scratch}/a b")
    assert open(part, encoding="utf-8").read() == "".join(f"{k}\t{v}\n" for k, v in sorted(rows))
    export.write_sorted(df.limit(0), f"{scratch}/a b", single_file=True)
    assert spark.read.text(f"{scratch}/a b").count() == 0


def test_paths_on_the_default_store(spark):
    settings = spark.sparkContext._jsc.hadoopConfiguration()
    before = settings.get("fs.defaultFS")
    settings.set("fs.defaultFS", "hdfs://node:8020")
    try:
        for target in ("/data/in", "hdfs:///data/in/", "hdfs://node/data"):
            for source in ("/data/in/part-0", "hdfs://node:8020/data/in/part-0", "hdfs:/data/in/x/../part-0"):
                with pytest.raises(export.OutputPathError):
                    export.check_not_input(target, [source])
        export.check_not_input("/data/in", ["hdfs://other/data/in/part-0", "file:///data/in/part-0", "/data/input"])
    finally:
        settings.set("fs.defaultFS", before)


def test_a_new_folder_is_written_without_listing_all_inputs(spark, scratch, monkeypatch):
    df = files.read_lines(spark, write_files(f"{scratch}/in", {f"{i}.txt": b"a\n" for i in range(3)}))
    listed, list_files = [], type(df).inputFiles
    monkeypatch.setattr(type(df), "inputFiles", lambda self: listed.append(1) or list_files(self))
    for write in (export.replace_output, export.write_sorted, lambda *a: export.write_sharded(a[0], a[1], 2, *a[2:])):
        write(df, f"{scratch}/out{len(os.listdir(scratch))}", "file_name", "line")
        assert not listed
    for target in (f"{scratch}/in", scratch):
        with pytest.raises(export.OutputPathError):
            export.replace_output(df, target, "file_name", "line")
    assert len(listed) == 2 and len(os.listdir(f"{scratch}/in")) == 3


def test_invalid_utf8(spark, scratch):
    """Bytes made up for the test: an older encoding, cut-off and impossible characters, lone CRs between them."""
    lines = [b"caf\xe9", b"\xe2\x82", b"\xe2\x82x\xf0\x9f\x98", b"\xc3\xa9\xff\xfe", b"\xed\xa0\x80", b"\xc0\xaf", b"", b"ok"]
    folder = write_files(scratch, {"a": b"\r".join(lines[:4]) + b"\r\n" + b"\n".join(lines[4:]) + b"\n", "b": b"k\xe9\tv\xe9\t\n"})
    wanted, offset = [], 0
    for number, line in enumerate(lines, 1):
        wanted.append(("a", number, offset, line.decode(errors="replace")))
        offset += len(line) + (2 if number == 4 else 1)
    wanted.append(("b", 1, 0, "k\ufffd\tv\ufffd\t"))
    got = files.read_numbered_lines(spark, folder).orderBy("file_name", "line_no").collect()
    assert list(map(tuple, got)) == wanted
    assert sorted(map(tuple, files.read_lines(spark, folder).collect())) == sorted((n, line) for n, _, _, line in wanted)
    assert ("k\ufffd", "v\ufffd\t") in list(map(tuple, files.read_key_values(spark, folder).collect()))


def test_write_key_values_refuses_existing(spark, scratch):
    df = spark.createDataFrame([("k", None), ("x\ty", "v")], "key string, value string")
    out = os.path.join(scratch, "kv")
    export.write_key_values(df, out)
    before = sorted(os.listdir(out))
    with pytest.raises(Exception):
        export.write_key_values(df, out)
    assert sorted(os.listdir(out)) == before
    got = [tuple(r) for r in export.read_back(spark, out).collect()]
    assert sorted(got) == [("k", ""), ("x", "y\tv")]


def test_replace_output(spark, scratch):
    df = spark.createDataFrame([(str(i), "v") for i in range(10)], "key string, value string")
    out = os.path.join(scratch, "rep")
    export.replace_output(df, out)
    export.replace_output(df.where(F.col("key") == "3"), out)
    assert [tuple(r) for r in export.read_back(spark, out).collect()] == [("3", "v")]


def test_replace_output_refuses_own_input(spark, scratch):
    src = os.path.join(scratch, "src")
    spark.createDataFrame([("a", "b")], "key string, value string").write.parquet(src)
    df = spark.read.parquet(src)
    for target in (src, scratch):
        with pytest.raises(export.OutputPathError):
            export.replace_output(df, target)
    assert spark.read.parquet(src).count() == 1


def test_write_sharded(spark, scratch):
    df = spark.createDataFrame([(i, f"p{i % 3}") for i in range(1000)], "key long, value string")
    out = os.path.join(scratch, "shards")
    export.write_sharded(df, out, 4)
    parts = part_files(out)
    assert 1 <= len(parts) <= 4
    seen = {}
    for p in parts:
        keys = [line.split("\t")[0] for line in open(p, encoding="utf-8").read().splitlines()]
        assert keys == sorted(keys, key=lambda k: k.encode())
        for k in keys:
            assert seen.setdefault(k, p) == p
    assert len(seen) == 1000


def test_jobs_take_exactly_two_paths(spark, scratch, text_dir):
    with pytest.raises(jobs.UsageError):
        jobs.word_count_export(spark, [text_dir])
    with pytest.raises(jobs.UsageError):
        jobs.word_count_export(spark, [text_dir, scratch, scratch])
    with pytest.raises(export.OutputPathError):
        jobs.word_count_export(spark, [text_dir, os.path.join(text_dir, "out")])
    with pytest.raises(export.OutputPathError):
        jobs.word_count_export(spark, [text_dir, text_dir])
    assert sorted(os.listdir(text_dir)) == sorted(n.split("/")[0] for n in FILES)


def test_word_count_job_sorted_and_replaced(spark, scratch, text_dir):
    out = os.path.join(scratch, "wc")
    jobs.word_count_export(spark, [text_dir, out])
    got = jobs.word_count_export(spark, [text_dir, out])
    assert sorted(tuple(r) for r in got.collect()) == sorted(
        [("ab", 1), ("é", 1), ("last", 1), ("xyz", 1), ("q", 1), ("one", 1), ("two", 1), ("three", 1)]
    )
    text = "".join(open(p, encoding="utf-8").read() for p in part_files(out))
    words = [line.split("\t")[0] for line in text.splitlines()]
    assert words == sorted(words, key=lambda w: w.encode())


def test_custom_job_identity_and_word_count(spark, scratch, text_dir):
    identity = jobs.custom_job_export(spark, [text_dir, os.path.join(scratch, "id")])
    assert identity.count() == 9
    counted = jobs.custom_job_export(
        spark, [text_dir, os.path.join(scratch, "cb")],
        mapper=callbacks.token_mapper, reducer=callbacks.sum_reducer,
        map_schema="key string, value bigint", out_schema="key string, value bigint",
    )
    assert dict((r.key, int(r.value)) for r in counted.collect())["ab"] == 1


def test_purchases_load_rerun_leaves_same_tables(spark, scratch):
    from helpers import line_table
    from keyfold.plans import purchases

    # Register lines made up for the test, every row delivered twice.
    landed = {"landing/2017-01-01/s1.tsv": ["d\tt\ts\tTea\t1.5\tCash", "d\tt\ts\tTea\tn/a", ""]}
    source = line_table(os.path.join(scratch, "tables"), "purchase_lines", landed, copies=2, with_received=True)
    target = os.path.join(scratch, "load")
    first = sorted(map(tuple, purchases.load_purchase_log(spark, source, target).collect()))
    second = sorted(map(tuple, purchases.load_purchase_log(spark, source, target).collect()))
    assert first == second and len(first) == 1
    assert first[0][:8] == ("landing/2017-01-01/s1.tsv", 1, "d", "t", "s", "Tea", 1.5, "Cash")
    quarantine = sorted((r.line_no, r.reason) for r in spark.read.parquet(f"{target}/quarantine").collect())
    assert quarantine == [(2, "bad_amount"), (3, "too_few_fields")]


def test_command_line_rejects_bad_arguments(spark, text_dir):
    assert jobs.main(["no-such-job", text_dir, text_dir]) == -1
    assert jobs.main(["word-count", text_dir]) == -1


def test_command_line_runs_a_job(spark, scratch, text_dir):
    out = os.path.join(scratch, "cli-out")
    assert jobs.main(["word-count", text_dir, out]) == 0
    lines = "".join(open(p, encoding="utf-8").read() for p in part_files(out)).splitlines()
    assert sorted(lines) == sorted(["ab\t1", "é\t1", "last\t1", "xyz\t1", "q\t1", "one\t1", "two\t1", "three\t1"])


def test_file_names_with_special_characters(spark, scratch):
    folder = write_files(os.path.join(scratch, "odd names"), {"a b+c%d é.txt": b"x\n", "sub dir/q#1.txt": b"y\n"})
    got = sorted(tuple(r) for r in files.read_lines(spark, folder).collect())
    assert got == [("a b+c%d é.txt", "x"), ("sub dir/q#1.txt", "y")]
    offsets = sorted((r.file_name, r.byte_offset) for r in files.read_numbered_lines(spark, folder).collect())
    assert offsets == [("a b+c%d é.txt", 0), ("sub dir/q#1.txt", 0)]
