"""Ordered grades of texts, predicted from hashed word and character n-grams.

The model is a cumulative-link regression: one weight per n-gram gives a text a single score, and
ordered thresholds on that score separate the grades. With two grades this is logistic regression.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyfold.llm import words as w

BINS = 1 << 17
#: Lengths in characters of the word beginnings that stand for stems. Their bins follow the others.
STEMS = (5, 6, 7, 8)
#: Standard errors that are taken off an n-gram's log odds where stems count.
DOUBT = 2
FIELDS = "weights binary, thresholds array<double>"


@dataclass
class Model:
    """An n-gram counts by its number in a text over `length ** power`: 1 asks for its share of the text,
    0.5 lets a few telling words stand out in a long one."""

    weights: np.ndarray
    thresholds: np.ndarray
    power: float
    stems: bool = False

    def above(self, texts: w.Texts) -> np.ndarray:
        """Probability of each text (row) to lie above each threshold (column)."""
        score = sum(_sums(self.weights[bins], cuts, self.power) for bins, cuts in ngrams(texts, self.stems))
        return _sigmoid(score[:, None] - self.thresholds)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _sums(values: np.ndarray, cuts: np.ndarray, power: float) -> np.ndarray:
    total = np.concatenate([[0.0], np.cumsum(values, dtype=np.float64)])
    return (total[cuts[1:]] - total[cuts[:-1]]) / np.maximum(np.diff(cuts), 1) ** power


def ngrams(texts: w.Texts, stems: bool = False) -> list[tuple[np.ndarray, np.ndarray]]:
    """Bins of all words, word pairs and runs of four bytes, each with the cuts between texts.

    With `stems` also the bins of how words begin, which all forms of an inflected word share.
    """
    found = w.split(texts, w.PLAIN)
    data = np.concatenate([texts.data, np.zeros(3, np.uint8)])
    runs = np.ascontiguousarray(np.lib.stride_tricks.sliding_window_view(data, 4)).view("<u4").ravel()
    runs = (runs * np.uint32(0x9E3779B1)) >> np.uint32(16)
    half = np.uint64(BINS // 4 - 1)
    single = (found.hash & half).astype(np.int64) + BINS // 2
    pairs, cuts = w.windows(found, 2)
    pairs = (pairs & half).astype(np.int64) + 3 * BINS // 4
    families = [(single, found.cuts), (pairs, cuts), (runs.astype(np.int64), texts.bounds)]
    for size in STEMS if stems else ():
        code, cuts = w.beginnings(texts, found, size)
        families.append(((code & np.uint64(BINS - 1)).astype(np.int64) + BINS, cuts))
    return families


def _fit(column: pa.Array, grade: np.ndarray, split_top: bool, power: float, stems: bool = False, rounds: int = 60) -> Model:
    """Fit weights on three quarters of the texts, and scale and thresholds on the rest."""
    bins, value, size = [], [], []
    for texts in w.slices(column):
        families = ngrams(texts, stems)
        for i in range(len(texts)):
            parts = [np.unique(b[c[i] : c[i + 1]], return_counts=True) for b, c in families]
            bins.append(np.concatenate([b for b, _ in parts]))
            value.append(np.concatenate([n / max(1, n.sum()) ** power for _, n in parts]))
            size.append(len(bins[-1]))
    row = np.repeat(np.arange(len(size)), size)
    bins, value = np.concatenate(bins), np.concatenate(value)
    held, space = np.arange(len(size)) % 4 == 3, BINS * (1 + stems)

    # start from how much more often an n-gram stands in higher grades, which keeps rare ones small
    seen = [np.bincount(bins[k], minlength=space) for k in ((grade[row] > 0) & ~held[row], (grade[row] == 0) & ~held[row])]
    tell = np.log((seen[0] + 1) / (1 + (grade[~held] > 0).sum())) - np.log((seen[1] + 1) / (1 + (grade[~held] == 0).sum()))
    tell *= (seen[0] + seen[1]) / (seen[0] + seen[1] + 20)
    if stems:
        # what chance alone could explain says nothing, so that many weak n-grams don't drown a few telling ones
        doubt = DOUBT * np.sqrt(1 / (seen[0] + 1) + 1 / (seen[1] + 1))
        tell = np.sign(tell) * np.maximum(np.abs(tell) - doubt, 0)
        telling = tell[bins] != 0
        row, bins, value = row[telling], bins[telling], value[telling]
    value = value * tell[bins]
    if split_top and grade.max() == 1:
        strength = np.bincount(row, value, len(size))
        grade = grade + ((grade > 0) & (strength > np.median(strength[grade > 0])))
    steps = np.arange(max(1, grade.max()))
    target = grade[:, None] > steps
    thresholds = np.log((1 + (~target).sum(0)) / (1 + target.sum(0)))

    train, usual = ~held[row], 0.7 * 100 ** (power - 0.5)
    row_t, bins_t, value_t = row[train], bins[train], value[train]
    weight, speed, mean = np.full(space, usual), np.zeros(space), np.zeros(space)
    for turn in range(1, rounds + 1):
        score = np.bincount(row_t, weight[bins_t] * value_t, len(size))
        error = (_sigmoid(score[:, None] - thresholds) - target) * ~held[:, None] / (~held).sum()
        slope = np.bincount(bins_t, error.sum(1)[row_t] * value_t, space) + 1e-6 * (weight - usual)
        mean, speed = 0.9 * mean + 0.1 * slope, 0.99 * speed + 0.01 * slope**2
        weight -= 0.4 * usual * (mean / (1 - 0.9**turn)) / (np.sqrt(speed / (1 - 0.99**turn)) + 1e-5)
        thresholds = np.sort(thresholds + 2 * error.sum(0))

    score = np.bincount(row, weight[bins] * value, len(size))[held]
    scale = 1.0
    for _ in range(400):
        error = _sigmoid(scale * score[:, None] - thresholds) - target[held]
        thresholds = np.sort(thresholds + 4 * error.mean(0))
        scale = max(0.01, scale - 0.5 * (error.sum(1) * score).mean() / (1 + (score**2).mean()))
    return Model((scale * weight * tell).astype(np.float32), thresholds, power, stems)


def train(
    docs: DataFrame, labels: DataFrame, label: str, power: float, split_top: bool = False, stems: bool = False, rows: int = 4000,
) -> Model | None:
    """A model of `label` (0, 1, ...) from at most `rows` labelled documents, fitted in one task.

    The sample holds the `rows` labelled ids with the smallest hashes. `split_top` parts the texts of
    grade 1 into two halves, grades 1 and 2, by how telling their n-grams are, if no label has a higher grade; `stems` lets word
    beginnings count too, and of all n-grams only those that chance doesn't explain. Labels without an id or a
    grade don't count. Without texts of two grades there is no model.
    """
    sample = labels.select("doc_id", F.col(label).cast("int").alias("grade")).dropna()
    sample = sample.groupBy("doc_id").agg(F.max("grade").alias("grade")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    texts = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select("text", "grade", "doc_id")
    texts = texts.orderBy(F.xxhash64("doc_id"), "text").limit(2 * rows).select("text", "grade").coalesce(1)

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches, pa.schema([("text", pa.string()), ("grade", pa.int32())])).combine_chunks()
        grade = table["grade"].to_numpy()
        if len(set(grade[np.arange(len(grade)) % 4 != 3])) > 1 and len(grade) > 7:
            model = _fit(table["text"].combine_chunks(), grade, split_top, power, stems)
            columns = [pa.array([model.weights.tobytes()]), pa.array([model.thresholds.tolist()])]
            yield pa.RecordBatch.from_arrays(columns, ["weights", "thresholds"])

    found = texts.mapInArrow(fit, FIELDS).first()
    return found and Model(np.frombuffer(found.weights, np.float32), np.array(found.thresholds), power, stems)
