"""Free text: token counts and line offsets.

A token is a maximal run of characters other than space, TAB, LF, CR and form
feed; case, digits and punctuation are kept and nothing is normalised. Counts
are ``groupBy`` aggregates with a map-side combine, so the commonest token (a
tenth of all tokens) adds one partial row per task to the shuffle.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from keyfold.operators import aggregates, records
from keyfold.sources.tables import LINE_KEY, distinct_lines, read_table


def text_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct free-text lines, BOM dropped: ``file_name, line_no, line``."""
    return distinct_lines(read_table(spark, tables_dir, "text_lines").select(*LINE_KEY, "line"))


def word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(word, n)`` over all distinct free-text lines."""
    return aggregates.word_count(text_lines(spark, tables_dir), "line")


def word_count_double(spark: SparkSession, tables_dir: str) -> DataFrame:
    """:func:`word_count` with the count as a double."""
    return aggregates.word_count_double(text_lines(spark, tables_dir), "line")


def explode_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``file_name, line_no, token_no, word`` for every token occurrence."""
    return records.explode_tokens(text_lines(spark, tables_dir), "line")


def document_word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(word, n)`` over the texts of the documents table; line breaks separate tokens."""
    docs = read_table(spark, tables_dir, "documents").select("text")
    return aggregates.word_count(docs, "text")


def line_offsets(df: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each text cut at every LF: ``id, byte_offset, line``.

    Every piece is kept, empty ones too; CR stays inside its piece. An offset is
    the running sum of ``bytes + 1`` of the pieces before it, taken over a
    whole Arrow batch, so the time is linear in the number of lines.
    """
    docs = df.where(F.col(text_col).isNotNull()).select(id_col, text_col)
    schema = StructType([docs.schema[id_col], StructField("byte_offset", LongType()), StructField("line", StringType())])

    def cut(batches):
        for batch in batches:
            for first in range(0, len(batch), 500):
                ids, texts = batch.slice(first, 500).columns
                pieces = pc.split_pattern(texts, "\n")
                lines, row = pieces.flatten(), pc.list_parent_indices(pieces).to_numpy()
                ends = np.cumsum(pc.binary_length(lines).to_numpy().astype(np.int64) + 1)
                starts = np.concatenate([[0], ends[:-1]])
                text_starts = starts[np.searchsorted(row, np.arange(len(ids)))]
                columns = [ids.take(pa.array(row)), pa.array(starts - text_starts[row]), lines]
                yield pa.RecordBatch.from_arrays(columns, [id_col, "byte_offset", "line"])

    return docs.mapInArrow(cut, schema)


def document_line_offsets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines of every stored document with their byte offset in the document."""
    return line_offsets(read_table(spark, tables_dir, "documents").select("doc_id", "text"))


# DuckDB statements stating what the plans above return, over the tables
# registered as views under their own names; the tests compare against them.

TEXT_LINES_SQL = r"""
WITH dl AS (
  SELECT DISTINCT ON (file_name, line_no) file_name, line_no,
         CASE WHEN line_no = 1 AND starts_with(line, chr(65279)) THEN substr(line, 2) ELSE line END AS line
  FROM text_lines
), tk AS (
  SELECT file_name, line_no, regexp_extract_all(line, '[^ \t\n\r\f]+') AS t FROM dl
)
"""

WORD_COUNT_SQL = TEXT_LINES_SQL + """
SELECT word, count(*) AS n FROM (SELECT unnest(t) AS word FROM tk) GROUP BY word
"""

WORD_COUNT_DOUBLE_SQL = TEXT_LINES_SQL + """
SELECT word, CAST(count(*) AS DOUBLE) AS n FROM (SELECT unnest(t) AS word FROM tk) GROUP BY word
"""

EXPLODE_TOKENS_SQL = TEXT_LINES_SQL + """
SELECT file_name, line_no, CAST(unnest(generate_series(1, len(t))) AS INTEGER) AS token_no, unnest(t) AS word
FROM tk WHERE len(t) > 0
"""

DOCUMENT_WORD_COUNT_SQL = r"""
SELECT word, count(*) AS n
FROM (SELECT unnest(regexp_extract_all(text, '[^ \t\n\r\f]+')) AS word FROM documents)
GROUP BY word
"""

DOCUMENT_LINE_OFFSETS_SQL = """
SELECT doc_id,
       CAST(coalesce(sum(strlen(line) + 1) OVER (PARTITION BY doc_id ORDER BY pos
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS BIGINT) AS byte_offset,
       line
FROM (SELECT doc_id, unnest(a) AS line, generate_subscripts(a, 1) AS pos
      FROM (SELECT doc_id, string_split(text, chr(10)) AS a FROM documents WHERE text IS NOT NULL))
"""
