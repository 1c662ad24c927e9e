"""Document quality from statistics of the text.

Random Fourier features of the statistics approximate a Gaussian kernel.  Each
partition sums its part of the normal equations, Spark adds the parts, and a ridge
solution of fixed size gives scores, which isotonic regression calibrates.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tremorlens.llm.calibration import Isotonic, calibrated
from tremorlens.llm.frames import stored, values, with_computed
from tremorlens.llm.words import LETTER, NUMBER, OTHER, SPACE, blocks, char_classes, split

STATISTICS = 12
FEATURES = 256
KERNEL_WIDTH = 3.0
# Counts as noise in the labels, so few labelled documents are not fitted too closely.
RIDGE = 0.3


def _piece_counts(parts: list[str]) -> np.ndarray:
    """Counts for each piece, from which the statistics follow."""
    text = "".join(parts)
    chars = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    bounds = np.concatenate([[0], np.cumsum(np.fromiter(map(len, parts), np.int64, len(parts)))])
    kind = char_classes()[chars]

    def sums(mask: np.ndarray, at: np.ndarray = bounds) -> np.ndarray:
        return np.diff(np.concatenate([[0], np.cumsum(mask, dtype=np.int64)])[at])

    capital = (chars >= 65) & (chars <= 90)
    sign = kind == OTHER
    pairs = np.zeros(len(chars), bool)
    pairs[1:] = sign[1:] & (chars[1:] == chars[:-1])
    cut = split(parts, keep_spaces=False)
    owner = np.repeat(np.arange(len(parts)), np.diff(cut.offsets))
    alpha = np.fromiter((w[:1].isalpha() or w[:1] > b"\x7f" for w in cut.words.to_pylist()), bool, len(cut.words))[cut.codes]
    owner, codes = owner[alpha], cut.codes[alpha]
    again = np.zeros(len(codes), bool)
    again[1:] = (codes[1:] == codes[:-1]) & (owner[1:] == owner[:-1])
    distinct = np.unique(owner * (len(cut.words) + 1) + codes) // (len(cut.words) + 1)
    count = lambda x: np.bincount(x, minlength=len(parts))
    return np.stack([np.diff(bounds), sums(kind == LETTER), sums(kind == NUMBER), sums(kind == SPACE), sums(sign), sums(capital), sums(pairs), sums(chars == 10), sums(chars == 0x7C), count(owner), count(owner[again]), count(distinct)], 1)


def statistics(texts: Iterator[str | None], rows: int) -> np.ndarray:
    """One row of STATISTICS numbers for each text: shares of kinds of characters, repetition, word length and size."""
    counts = np.zeros((rows, 12))
    for owner, parts in blocks(texts):
        np.add.at(counts, owner, _piece_counts(parts))
    chars, letters, numbers, spaces, signs, capitals, pairs, lines, bars, words, again, distinct = counts.T
    per = lambda a, b: a / np.maximum(b, 1)
    return np.stack([per(letters, chars), per(numbers, chars), per(spaces, chars), per(signs, words), per(capitals, letters), per(pairs, words), per(lines, words), per(bars, words), per(letters, words) / 10, per(again, words), per(distinct, words), np.log1p(words) / 10], 1)


@dataclass
class QualityModel:
    """Everything that scoring needs; its size does not depend on the data's."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    calibration: Isotonic | None = None

    def raw(self, stats: np.ndarray) -> np.ndarray:
        return fourier(stats, self.mean, self.scale) @ self.weights


def fourier(stats: np.ndarray, mean: np.ndarray, scale: np.ndarray) -> np.ndarray:
    """Random Fourier features of standardised statistics, and a constant."""
    draw = np.random.default_rng(7)
    directions = draw.normal(0, 1 / KERNEL_WIDTH, (STATISTICS, FEATURES))
    phases = draw.uniform(0, 2 * np.pi, FEATURES)
    standard = np.clip((stats - mean) / scale, -6, 6)
    return np.hstack([np.cos(standard @ directions + phases) * np.sqrt(2 / FEATURES), np.ones((len(stats), 1))])


def _summed(rows: DataFrame, width: int, part) -> np.ndarray:
    """Sum over all partitions of the matrix that ``part`` makes of a batch, added up row by row in Spark."""

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                total = part(batch) if total is None else total + part(batch)
        if total is not None:
            yield pa.RecordBatch.from_pydict({"i": np.arange(len(total), dtype=np.int32), "v": pa.array(list(total))})

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            table = np.asarray(batch.column("v").flatten()).reshape(-1, width)
            for i, row in zip(batch.column("i").to_pylist(), table):
                sums[i] = sums.get(i, 0) + row
        if sums:
            yield pa.RecordBatch.from_pydict({"i": pa.array(list(sums), pa.int32()), "v": pa.array(list(sums.values()))})

    schema = "i int, v array<double>"
    found = rows.mapInArrow(partial, schema).repartition("i").mapInArrow(add, schema).collect()
    return np.array([r["v"] for r in sorted(found, key=lambda r: r["i"])]).reshape(-1, width)


def _stats(batch: pa.RecordBatch) -> np.ndarray:
    return np.asarray(batch.column("stats").flatten()).reshape(-1, STATISTICS)


def fit_quality(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "quality") -> QualityModel:
    """Learn from every document of ``docs`` that has a non-null label.

    Only statistics are joined with the labels, never texts.  Without labels the model scores everything 0.
    """
    known = labels.where(F.col(label).isNotNull()).select(key, F.col(label).cast("double").alias("y"))
    numbers = with_computed(docs.select(key, text), "stats array<double>", lambda b: [pa.array(list(statistics(values(b, text), b.num_rows)))])
    rows = stored(numbers.select(key, "stats").join(known, key).select("stats", "y"), "quality-statistics")

    def moments(batch: pa.RecordBatch) -> np.ndarray:
        x = _stats(batch)
        return np.stack([np.full(STATISTICS, len(x)), x.sum(0), (x**2).sum(0)])

    first = _summed(rows, STATISTICS, moments)
    if not len(first):
        return QualityModel(np.zeros(STATISTICS), np.ones(STATISTICS), np.zeros(FEATURES + 1), Isotonic(*(np.zeros(0),) * 3))
    mean = first[1] / first[0]
    scale = np.sqrt(np.maximum(first[2] / first[0] - mean**2, 1e-8))

    def equations(batch: pa.RecordBatch) -> np.ndarray:
        z = fourier(_stats(batch), mean, scale)
        return np.hstack([z.T @ z, z.T @ batch.column("y").to_numpy()[:, None]])

    both = _summed(rows, FEATURES + 2, equations)
    ridge = RIDGE * np.eye(FEATURES + 1)
    model = QualityModel(mean, scale, np.linalg.solve(both[:, :-1] + ridge, both[:, -1]))
    scored = with_computed(rows, "raw double", lambda b: [model.raw(_stats(b))])
    model.calibration = calibrated(scored, "raw", "y", -0.5, 1.5)
    return model


def score_quality(docs: DataFrame, model: QualityModel, text: str = "text") -> DataFrame:
    """``docs`` with ``score`` (0 to 1) and ``predicted`` (1 from a score of 0.5 on); null text counts as empty."""

    def scores(batch: pa.RecordBatch) -> list:
        score = model.calibration(model.raw(statistics(values(batch, text), batch.num_rows)))
        return [score, (score >= 0.5).astype(np.int32)]

    return with_computed(docs, "score double, predicted int", scores)
