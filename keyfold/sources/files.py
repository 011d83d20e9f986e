"""Reading folders of text files the way a line-oriented file reader does.

LF, CR LF and a lone CR each end a line, a last line needs no terminator, a
leading byte-order mark is dropped and files named ``_*`` or ``.*`` are
skipped. Subfolders are read too; each row names its file relative to the
folder that was read. Text is UTF-8; of what isn't, each longest run of bytes
that starts a character, or else each single byte, becomes one U+FFFD.
"""

from __future__ import annotations

import os
from urllib.parse import urlparse

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyfold.functions.text import cut_first


def _folder_path(folder: str) -> str:
    """The path part of ``folder`` as it appears inside a file URI."""
    parsed = urlparse(folder)
    if parsed.scheme and parsed.scheme != "file":
        path = parsed.path
    else:
        path = os.path.abspath(parsed.path if parsed.scheme == "file" else folder)
    return path.rstrip("/") + "/"


def relative_name(file_path: Column, folder: str) -> Column:
    """The part of a scanned file's URI below ``folder``, percent-decoded."""
    decoded = F.url_decode(F.replace(file_path, F.lit("+"), F.lit("%2B")))
    marker = _folder_path(folder)
    start = F.instr(decoded, marker) + len(marker)
    return F.substr(decoded, start)


def _reader(spark: SparkSession, **options: str):
    return spark.read.option("recursiveFileLookup", "true").options(**options)


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """One row per line of every file below ``folder``: ``(file_name, line)``.

    Blank lines are rows; a file ending in a terminator has no extra empty row.
    """
    raw = _reader(spark).text(folder)
    return raw.select(
        relative_name(F.col("_metadata.file_path"), folder).alias("file_name"),
        F.make_valid_utf8("value").alias("line"),
    )


def read_key_values(spark: SparkSession, folder: str, sep: str = "\t") -> DataFrame:
    """Lines cut at the first ``sep`` into ``(key, value)``.

    A line without ``sep`` is all key with an empty value; later separators
    stay in the value. Nothing is trimmed.
    """
    lines = _reader(spark).text(folder)
    key, value = cut_first(F.make_valid_utf8("value"), sep)
    return lines.select(key.alias("key"), value.alias("value"))


def _at_returns(text: Column) -> Column:
    """The bytes of ``text`` between its CRs, as they stand in the file even where they aren't UTF-8."""
    pieces = F.split(F.decode(text.cast("binary"), "ISO-8859-1"), "\r", -1)
    cut = F.transform(pieces, lambda piece: F.encode(piece, "ISO-8859-1"))
    return F.when(text.contains("\r"), cut).otherwise(F.array(text.cast("binary")))


def read_numbered_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every line with its file, 1-based line number and starting byte offset.

    Columns: ``file_name, line_no, byte_offset, line``. Offsets count file
    bytes, a leading byte-order mark included, and restart in each file.

    The files are read split by split with LF as the only record separator,
    which keeps CR bytes inside the records: a record ending in CR was a CR LF
    line, and a CR inside a record ended a line of its own. Positions then come
    from prefix sums at two levels: a window over the records of one split
    (bounded by the split size) and a window over the few splits of one file.
    A byte-order mark is dropped by the reader; it is recovered by comparing
    the file size with the bytes of its records. Offsets are those of plain
    files: a compressed file is read whole as one split, its offsets count
    decompressed bytes, and its byte-order mark cannot be recovered that way.
    """
    raw = _reader(spark, lineSep="\n").text(folder).select(
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_block_start").alias("block"),
        F.col("_metadata.file_size").alias("size"),
        F.monotonically_increasing_id().alias("seq"),
        F.col("value").alias("rec"),
    )
    crlf = raw.rec.endswith("\r")
    core = F.when(crlf, F.expr("substring(rec, 1, length(rec) - 1)")).otherwise(raw.rec)
    recs = raw.select(
        "path", "block", "size", "seq",
        (F.octet_length("rec") + 1).alias("rec_bytes"),
        _at_returns(core).alias("pieces"),
    ).withColumn("n_pieces", F.size("pieces"))

    in_split = Window.partitionBy("path", "block").orderBy("seq").rowsBetween(
        Window.unboundedPreceding, -1
    )
    recs_in = recs
    recs = recs.select(
        "*",
        F.coalesce(F.sum("rec_bytes").over(in_split), F.lit(0)).alias("bytes_before"),
        F.coalesce(F.sum("n_pieces").over(in_split), F.lit(0)).alias("lines_before"),
    )

    # Split totals come from a second, light read of the same files (byte
    # lengths and line counts only, combined map-side): the two branches need
    # different columns, so they cannot share one exchange, and caching every
    # line to avoid the second read would cost a full extra write.
    splits = recs_in.groupBy("path", "block").agg(
        F.sum("rec_bytes").alias("split_bytes"),
        F.sum("n_pieces").alias("split_lines"),
        F.first("size").alias("size"),
    )
    earlier = Window.partitionBy("path").orderBy("block").rowsBetween(
        Window.unboundedPreceding, -1
    )
    whole = Window.partitionBy("path")
    splits = splits.select(
        "path", "block",
        F.coalesce(F.sum("split_bytes").over(earlier), F.lit(0)).alias("split_base"),
        F.coalesce(F.sum("split_lines").over(earlier), F.lit(0)).alias("split_line_base"),
        F.when(F.col("size") - F.sum("split_bytes").over(whole) >= 2, F.lit(3))
        .otherwise(F.lit(0))
        .alias("bom"),
    )

    # Byte offset of each piece inside its record: running sum of piece bytes.
    piece_offsets = F.aggregate(
        F.col("pieces"),
        F.array(F.lit(0).cast("bigint")),
        lambda acc, p: F.concat(acc, F.array(F.element_at(acc, -1) + F.octet_length(p) + 1)),
    )
    piece_offsets = F.slice(piece_offsets, 1, F.size("pieces"))
    out = (
        recs.join(splits, ["path", "block"])
        .select(
            "path", "bom", "split_base", "split_line_base", "bytes_before", "lines_before",
            F.posexplode(F.arrays_zip(F.col("pieces").alias("line"), piece_offsets.alias("off"))),
        )
    )
    line_no = F.col("split_line_base") + F.col("lines_before") + F.col("pos") + 1
    offset = F.col("split_base") + F.col("bytes_before") + F.col("col.off")
    return out.select(
        relative_name(F.col("path"), folder).alias("file_name"),
        line_no.cast("bigint").alias("line_no"),
        (offset + F.when(line_no > 1, F.col("bom")).otherwise(0)).cast("bigint").alias("byte_offset"),
        F.make_valid_utf8(F.col("col.line").cast("string")).alias("line"),
    )


def read_line_offsets(spark: SparkSession, folder: str) -> DataFrame:
    """``(file_name, byte_offset, line)`` for every line below ``folder``."""
    return read_numbered_lines(spark, folder).select("file_name", "byte_offset", "line")
