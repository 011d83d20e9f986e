"""Severity of toxic language, as an expected grade."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from keyfold.llm import words as w
from keyfold.llm.grades import train


def judge_severity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Per document: `doc_id`, expected `severity` from 0 to the highest grade, most likely `grade`, and `toxic`.

    Grades are learned from `labels(doc_id, toxic)`: 0 is clean, 1 and more are ever more toxic. Labels of only 0 and
    1 are parted further, into 1 (toxic) and 2 (toxic with more telling words than half of the toxic texts). A
    document is toxic if grade 1 or more is likelier than grade 0. Null and empty texts are clean. Repeated rows are
    judged alike, other columns ignored. Without labels of both kinds the three columns are null.
    """
    model = train(docs, labels, "toxic", power=0.5, split_top=True, stems=True)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in w.slices(batch.column(1)):
                columns = [batch.column(0).slice(texts.first, len(texts))]
                if model:
                    above = model.above(texts) * (np.diff(texts.bounds) > 0)[:, None]
                    reached = np.pad(above, ((0, 0), (1, 1)), constant_values=((0, 0), (1, 0)))
                    grade = np.argmax(reached[:, :-1] - reached[:, 1:], axis=1)
                    columns += [pa.array(above.sum(1)), pa.array(grade.astype(np.int32)), pa.array(above[:, 0] >= 0.5)]
                else:
                    columns += [pa.nulls(len(texts), t) for t in (pa.float64(), pa.int32(), pa.bool_())]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "severity", "grade", "toxic"])

    kinds = "doc_id long, severity double, grade int, toxic boolean"
    return docs.selectExpr("cast(doc_id as long) doc_id", "text").mapInArrow(judge, kinds)
