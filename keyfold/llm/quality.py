"""Quality of documents: counted rules first, then a model trained on labelled documents."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keyfold.llm import words as w
from keyfold.llm.grades import train

LEAST_WORDS = 50
MOST_REPEATED = 50
LEAST_PROBABILITY = 0.5
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

_SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
_FIRST = (np.arange(256) & 0xC0) != 0x80


def _in_text(code: np.ndarray, text: np.ndarray) -> np.ndarray:
    return w.mix(code ^ w.mix(text.astype(np.uint64) + np.uint64(1)))


def counts(texts: w.Texts) -> list[np.ndarray]:
    """The columns of `COUNTS` for each text."""
    data, bounds, number = texts.data, texts.bounds, len(texts)
    found = w.split(texts, w.SPACED, lower=False)
    sums = lambda values: np.diff(np.concatenate([[0], np.cumsum(values)])[bounds])

    # lines: pieces between line feeds, of which those with a word count
    feeds = np.flatnonzero(data == 0x0A)
    start = np.sort(np.concatenate([bounds[:-1], feeds + 1]))
    stop = np.sort(np.concatenate([feeds, bounds[1:]]))
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(w._CODES[data] * w.powers(w._BASE, len(data)), out=total[1:])
    full = np.searchsorted(found.start, stop) > np.searchsorted(found.start, start)
    start, stop = start[full], stop[full]
    line = (total[stop] - total[start]) * w.powers(w._INVERSE, len(data) + 1)[start]
    text = np.searchsorted(bounds, start, side="right") - 1
    first = np.unique(_in_text(line ^ (stop - start).astype(np.uint64), text), return_index=True)[1]
    lines = np.bincount(text, minlength=number) - np.bincount(text[first], minlength=number)

    code, cuts = w.windows(found, 3)
    text = np.repeat(np.arange(number), np.diff(cuts))
    _, same, times = np.unique(_in_text(code, text), return_inverse=True, return_counts=True)
    often = times[same] > 1
    begin = (np.arange(len(code)) + (found.cuts[:-1] - cuts[:-1])[text])[often]
    steps = np.zeros(len(found.start) + 1, np.int64)
    np.add.at(steps, begin, 1)
    np.add.at(steps, begin + 3, -1)
    repeated = np.concatenate([[0], np.cumsum(np.cumsum(steps[:-1]) > 0)])[found.cuts]
    return [np.diff(found.cuts), sums(_FIRST[data] & w.SPACED[data]), sums(_SYMBOLS[data]), lines, np.diff(repeated)]


def judge_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of `docs` with the columns of `COUNTS`, `base_failed`, `probability` and `kept`.

    A text fails the counted rules with under 50 words, or if over half of its words stand in word
    triples that it repeats. Of the others those are kept which the model finds good with a probability
    of a half or more; it learns from `labels(doc_id, quality)`, and without labels of both kinds it has
    no say and `probability` is null. A null text has no words and fails. Columns of `docs` that have the
    name of a new one are replaced.
    """
    model = train(docs, labels, "quality", power=1.0)
    new = [*COUNTS, "probability"]
    docs = docs.drop(*new, "base_failed", "kept")
    at = docs.columns.index("text")

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in w.slices(batch.column(at)):
                good = pa.array(model.above(texts)[:, 0]) if model else pa.nulls(len(texts), pa.float64())
                columns = [*batch.slice(texts.first, len(texts)).columns, *map(pa.array, counts(texts)), good]
                yield pa.RecordBatch.from_arrays(columns, [*batch.schema.names, *new])

    added = [T.StructField(c, T.LongType()) for c in COUNTS] + [T.StructField("probability", T.DoubleType())]
    schema = T.StructType([*docs.schema.fields, *added])
    failed = (F.col("n_words") < LEAST_WORDS) | (F.col("n_repeat_words") * 100 > F.col("n_words") * MOST_REPEATED)
    judged = docs.mapInArrow(judge, schema).withColumn("base_failed", failed)
    return judged.withColumn("kept", ~failed & (F.coalesce("probability", F.lit(1.0)) >= LEAST_PROBABILITY))
